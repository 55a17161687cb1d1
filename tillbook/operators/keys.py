"""Primary and foreign key checks, since Parquet tables have no key constraints."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook.functions.aggregates import sum_or_zero
from tillbook.operators.frames import union_all
from tillbook.operators.joins import KeySketch, get_shuffle_partitions

KEYS_PER_TASK = 500_000


def count_distinct_keys(
    keys_df: DataFrame, groups_df: DataFrame, keys_per_task: int = KEYS_PER_TASK
) -> DataFrame:
    """Count the rows and distinct ``key`` values in ``keys_df`` for each group in ``groups_df``.

    Null counts as one value, so two null keys are duplicates. Most keys are unique, so only null
    and hot keys are pre-aggregated before the shuffle. The rest are repartitioned to about
    ``keys_per_task`` per task. ``keys_df`` is scanned three times; stage it if it is expensive.
    """
    row_count = col("count")
    group_columns = [*groups_df.columns, "key"]
    key_counts = KeySketch(keys_df, ("key",))["key"]
    num_partitions = max(
        get_shuffle_partitions(keys_df), math.ceil(key_counts.total / keys_per_task)
    )
    is_hot = isnull("key") | col("key").isin(
        [key for key in key_counts.hot if key is not None]
    )
    split_dfs = keys_df.filter(is_hot), keys_df.filter(~is_hot).repartition(
        num_partitions, *group_columns
    )
    return (
        union_all(df.groupBy(*group_columns).count() for df in split_dfs)
        .unionByName(groups_df, allowMissingColumns=True)
        .groupBy(*groups_df.columns)
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            count(row_count).alias("key_count"),
            sum_or_zero(when(isnull("key"), row_count)).alias("null_keys"),
        )
        .withColumn("has_duplicates", col("key_count") < col("row_count"))
    )


def count_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row with the child table's row count and its null and orphaned foreign key counts."""
    row_count = col("rows")
    is_orphan = isnotnull(key) & ~col("known")
    return (
        child_df.select(key, lit(False).alias("known"))
        .union(parent_df.select(key, lit(True)))
        .groupBy(key)
        .agg(count_if(~col("known")).alias("rows"), bool_or("known").alias("known"))
        .agg(
            sum_or_zero(row_count).alias("child_rows"),
            sum_or_zero(when(isnull(key), row_count)).alias("null_count"),
            sum_or_zero(when(is_orphan, row_count)).alias("orphan_count"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
