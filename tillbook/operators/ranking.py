"""Global row numbering and ranking for tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import stage

SortOrder = Sequence[Column | str]


def with_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add ``position``, a consecutive row number starting at 1.

    An unpartitioned window would send every row through one task. Instead, rows are range
    partitioned, numbered within each partition and offset by the size of the preceding partitions.
    """
    return _number_range_partitions(df, order_by).drop("_slice")


def with_rank(
    df: DataFrame, order_by: SortOrder, tie_column: str, rank_column: str
) -> DataFrame:
    """Add ``position`` and a rank: the lowest position among rows with the same ``tie_column``."""
    numbered_df = _number_range_partitions(df, order_by).withColumn(
        "_tie", struct(tie_column)
    )
    # Include the partition ID in the join key so frequent values stay distributed as in the sort.
    ranks_df = (
        numbered_df.groupBy("_slice", "_tie")
        .agg(F.min("position").alias(rank_column))
        .withColumn(rank_column, F.min(rank_column).over(Window.partitionBy("_tie")))
    )
    return numbered_df.join(ranks_df, ["_slice", "_tie"]).drop("_slice", "_tie")


def _number_range_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    # Range boundaries are sampled and can change on recomputation, so materialise the sort.
    sorted_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_id"), count("*")).collect()
    )
    offsets, next_position = [], 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_position - first_id))
        next_position += row_count
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets_df = broadcast(
        create_dataframe(df.sparkSession, offsets, "_slice int, _shift bigint")
    )
    position = (col("_id") + col("_shift")).alias("position")
    return sorted_df.join(offsets_df, "_slice").select(*df.columns, position, "_slice")
