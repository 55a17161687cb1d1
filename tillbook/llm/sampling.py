"""Deterministic, size-bounded sampling of labelled rows for training the small classifiers."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

_HASH_RANGE = 1 << 52
_MAX_STRATA = 1000


def sample_rows(df: DataFrame, limit: int, stratum: str | None = None) -> DataFrame:
    """Sample at most ``limit`` distinct rows, split equally across non-null ``stratum`` values.

    Rows with the lowest hashes are selected, so the result is independent of partitioning. A hash
    threshold filters out nearly all other rows during the scan, so only their hashes are shuffled.
    The threshold is based on the number of distinct hashes, so duplicate rows do not affect it.
    """
    stratum_col = col(stratum) if stratum else lit("all")
    hashed_df = df.filter(isnotnull(stratum_col)).select(
        struct("*").alias("row"),
        stratum_col.alias("stratum"),
        pmod(xxhash64("*"), lit(_HASH_RANGE)).alias("draw"),
    )
    stratum_sizes = (
        hashed_df.groupBy("stratum").agg(count_distinct("draw")).take(_MAX_STRATA + 1)
    )
    if len(stratum_sizes) > min(limit, _MAX_STRATA):
        raise ValueError(f"{stratum} has too many values to sample each")
    if not stratum_sizes:
        return df.limit(0)
    quota = limit // len(stratum_sizes)
    # Oversample by 2x plus a margin, so it is very unlikely that too few rows pass the threshold.
    thresholds = [
        (value, min(1.0, (2 * quota + 50) / size) * _HASH_RANGE)
        for value, size in stratum_sizes
    ]
    threshold_map = create_map(*(lit(item) for pair in thresholds for item in pair))
    return (
        hashed_df.filter(col("draw") < threshold_map[col("stratum")])
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("stratum").orderBy("draw"))
        )
        .filter(col("place") <= quota)
        .select("row.*")
    )


def collect_sample(df: DataFrame, limit: int, stratum: str | None = None) -> list[Row]:
    """Collect a sorted sample to the driver. Rows must have no nulls and be of bounded size."""
    return sorted(sample_rows(df, limit, stratum).collect())
