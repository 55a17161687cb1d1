"""Find a column's frequent values with a top-k sketch, in one scan and without grouping by value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, lit, spark_partition_id

# A frequent-items sketch tracking n items has a maximum error of _SKETCH_ERROR / n of the row count.
_SKETCH_ERROR = 3.5
_MAX_TRACKED_ITEMS = 1_000_000
_MERGE_GROUPS = 256


def find_frequent_values(
    rows: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Return every ``value``, including null, that occurs in at least ``share`` of the rows.

    Values below ``share - tolerance`` are never returned, which bounds the result size. ``total``
    is exact, and the error in ``count`` is at most ``tolerance * total``.
    """
    frequent_df = frequent_value_lists(rows, [column], share, tolerance)
    return frequent_df.select(inline(column), "total").toDF("value", "count", "total")


def frequent_value_lists(
    rows: DataFrame, columns: Sequence[str], share: float, tolerance: float
) -> DataFrame:
    """Find frequent values in one scan, returning one row with an array per column (no rows if empty).

    Spark's sketch cannot achieve a tolerance below 7e-6.
    """
    if not 0 < tolerance < share:
        raise ValueError("the tolerance must lie between 0 and the share")
    top_k = min(math.ceil(1 / (share - tolerance)), _MAX_TRACKED_ITEMS)
    tracked_items = min(
        max(math.ceil(_SKETCH_ERROR / (tolerance / 2)), top_k), _MAX_TRACKED_ITEMS
    )

    def build_exprs(template: str) -> list[Column]:
        return [expr(template.format(f"`{name}`")).alias(name) for name in columns]

    estimate_template = f"approx_top_k_estimate({{}}, {top_k})"
    # Merge sketches in two stages so that no task receives one from every input partition.
    # The second stage groups by a constant because Spark fails when merging zero sketches.
    return (
        rows.select(
            *columns, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("total"),
            *build_exprs(f"approx_top_k_accumulate({{}}, {tracked_items})"),
        )
        .groupBy(lit("all"))
        .agg(
            F.sum("total").alias("total"),
            *build_exprs(f"approx_top_k_combine({{}}, {tracked_items})"),
        )
        .select(
            "total",
            *build_exprs(
                f"filter({estimate_template}, e -> e.count >= total * {share - tolerance / 2})"
            ),
        )
    )
