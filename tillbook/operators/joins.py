"""Skew-resistant joins using key salting.

Hot keys are detected with a sketch of the join key columns. Their rows are salted across a number
of tasks proportional to their frequency, and matching rows are replicated to each task. AQE skew
handling is not enough on its own: it skips joins with a freshly aggregated side, never splits the
right side of a left join, and considers only join input sizes. Salting affects only partitioning;
the result always equals that of the unsalted join.
"""

import math
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillbook.operators.frequent import frequent_value_lists
from tillbook.sources.literal import create_dataframe

JoinType = Literal["inner", "left"]

# Target salt bucket size as a fraction of a partition, kept small so collisions cause little skew.
_SALT_BUCKET_FRACTION = 0.25


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark estimates the rows to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_broadcast_threshold(df)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the DataFrame's source tables."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class KeyCounts:
    """Approximate row counts per ``hot`` key value, including null, and the ``total`` row count."""

    hot: Counter = field(default_factory=Counter)
    total: int = 0

    def __add__(self, other: "KeyCounts") -> "KeyCounts":
        return KeyCounts(self.hot + other.hot, self.total + other.total)

    def __mul__(self, other: "KeyCounts") -> "KeyCounts":
        """Estimate the counts after a join on this key, assuming one row per non-hot key."""
        joined_counts = {
            key: (self.hot[key] or 1) * (other.hot[key] or 1)
            for key in self.hot | other.hot
        }
        joined_counts[None] = self.hot[None]
        non_hot_count = max(side.total - side.hot.total() for side in (self, other))
        return KeyCounts(
            +Counter(joined_counts), max(non_hot_count, 0) + sum(joined_counts.values())
        )

    def carried(self, table: DataFrame, key: str, target_key: str) -> "KeyCounts":
        """Estimate the rows that hot values in a join on ``key`` add to the table's ``target_key``."""
        if not self.hot.keys() - {None}:
            return KeyCounts()
        schema = f"{key} {table.schema[key].dataType.simpleString()}, rows bigint"
        hot_keys_df = broadcast(
            create_dataframe(table.sparkSession, self.hot.items(), schema)
        )
        counts_df = (
            table.join(hot_keys_df, key)
            .groupBy(target_key)
            .agg(F.sum("rows").alias("rows"))
        )
        top_counts = Counter(
            dict(
                counts_df.orderBy(desc("rows")).take(2 * get_shuffle_partitions(table))
            )
        )
        return KeyCounts(top_counts, top_counts.total())

    def pieces(self, value: Hashable, num_partitions: int) -> float:
        """Return the target number of salt buckets for a key value."""
        return max(
            1.0,
            self.hot[value]
            / max(self.total, 1)
            * num_partitions
            / _SALT_BUCKET_FRACTION,
        )


@dataclass(frozen=True)
class KeySketch:
    """Hot key counts for several columns of a table, computed in a single scan on first access.

    A value is hot if it would fill half of an average shuffle partition, so there are at most a
    few hot values per partition.
    """

    table: DataFrame
    keys: tuple[str, ...]

    def __getitem__(self, key: str) -> KeyCounts:
        return self.counts()[key]

    def counts(self) -> Mapping[str, KeyCounts]:
        return _count_keys(self, 0.5 / get_shuffle_partitions(self.table))


@lru_cache(maxsize=16)
def _count_keys(sketch: KeySketch, share: float) -> Mapping[str, KeyCounts]:
    """Compute hot key counts. Cached because plans in one run repeatedly join the orders table."""
    for row in frequent_value_lists(
        sketch.table, sketch.keys, share, share / 2
    ).collect():
        return {
            key: KeyCounts(Counter(dict(row[key])), row.total) for key in sketch.keys
        }
    return dict.fromkeys(sketch.keys, KeyCounts())


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    source: DataFrame | KeySketch | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one or a few rows per key.

    If ``fact_df`` is expensive to compute, pass the table its key comes from, or a sketch of it,
    as ``source``. Sketching is skipped if the lookup can be broadcast or the facts fit in one
    task. Filter ``fact_df`` first: the salt is the input partition ID, which is stable across
    retries and distributes even identical rows, but blocks predicate pushdown.
    """
    sketch = (
        source
        if isinstance(source, KeySketch)
        else KeySketch(source or fact_df, (key,))
    )
    if fits_broadcast(lookup_df) or estimate_input_bytes(
        sketch.table
    ) <= _get_broadcast_threshold(fact_df):
        return fact_df.join(lookup_df, key, how)
    counts = sketch[key]
    num_partitions = get_shuffle_partitions(fact_df)
    if not counts.hot:
        return fact_df.join(lookup_df, key, how)
    num_buckets = _salt_bucket_count(
        key, {value: counts.pieces(value, num_partitions) for value in counts.hot}
    )
    salted_df = fact_df.withColumn("_salt", spark_partition_id() % num_buckets)
    replicated_df = lookup_df.filter(isnotnull(key)).withColumn(
        "_salt", _explode_salts(num_buckets)
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


class JoinSide(NamedTuple):
    """One side of a join: its rows, the columns that identify a row within a key, and its key counts."""

    rows: DataFrame
    identity: Sequence[str]
    counts: KeyCounts = KeyCounts()


def fanout_join(
    left: JoinSide, right: JoinSide, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Perform a many-to-many join, salting hot keys on both sides.

    Each hot key is partitioned over a 2D grid. Each side is salted along one axis by a hash of its
    identity columns and replicated along the other. Salting is skipped if ``right`` can be broadcast.
    """
    num_partitions = get_shuffle_partitions(left.rows)
    output_counts = left.counts * right.counts
    has_fanout = any(value is not None for value in right.counts.hot)
    if fits_broadcast(right.rows) or not output_counts.hot:
        left_df = (
            left.rows.repartition(num_partitions, *left.identity)
            if has_fanout
            else left.rows
        )
        return left_df.join(right.rows, key, how)

    heights, widths = {}, {}
    for value in output_counts.hot:
        num_cells = output_counts.pieces(value, num_partitions)
        # Replication is minimised when the grid's aspect ratio matches the ratio of the row counts.
        optimal_height = math.sqrt(
            num_cells * (left.counts.hot[value] or 1) / (right.counts.hot[value] or 1)
        )
        heights[value] = max(
            min(optimal_height, num_cells), left.counts.pieces(value, num_partitions)
        )
        if value is not None and right.counts.hot[value]:
            widths[value] = max(
                num_cells / heights[value], right.counts.pieces(value, num_partitions)
            )
    height = _salt_bucket_count(key, heights)
    width = _salt_bucket_count(key, widths)
    join_keys = [key, "_row", "_column"]
    salted_dfs = [
        left.rows.withColumns(
            {"_row": _hash_salt(left, height), "_column": _explode_salts(width)}
        ),
        right.rows.filter(isnotnull(key)).withColumns(
            {
                "_row": _explode_salts(height),
                "_column": _hash_salt(right, width),
                "_matched": lit(True),
            }
        ),
    ]
    if has_fanout:
        # Without an explicit partition count, AQE coalesces small inputs regardless of output size.
        salted_dfs = [df.repartition(num_partitions, *join_keys) for df in salted_dfs]
    joined_df = salted_dfs[0].join(salted_dfs[1], join_keys, how)
    # A replicated left row always has a match in some cell, so drop its unmatched replicas.
    return joined_df.filter(col("_matched") | (width == 1)).drop(
        "_row", "_column", "_matched"
    )


def _salt_bucket_count(key: str, buckets_by_value: Mapping[Hashable, float]) -> Column:
    """Return the key's salt bucket count (default 1), rounded to a power of two to limit set lookups."""
    values_by_count = {}
    for value, count in buckets_by_value.items():
        values_by_count.setdefault(2 ** round(math.log2(count)), []).append(value)
    num_buckets = lit(1)
    for count, values in values_by_count.items():
        is_match = col(key).isin([value for value in values if value is not None])
        num_buckets = when(
            is_match | isnull(key) if None in values else is_match, count
        ).otherwise(num_buckets)
    return num_buckets


def _hash_salt(side: JoinSide, num_buckets: Column) -> Column:
    return pmod(xxhash64(*side.identity), num_buckets).cast("int")


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
