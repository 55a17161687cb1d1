"""Helpers for backfilling a stream from a table of historical data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tillbook.sources import files
from tillbook.sources.landing_writer import deliver_uploads
from tillbook.sources.scratch import Scratch

NUM_BATCHES = 3


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Run a streaming query from its checkpoint until all available data has been processed."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(
    df: DataFrame,
    batch_col: Column,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay a DataFrame through a file stream, one batch at a time in ``batch_col`` order.

    The query stops after each batch and restarts from its checkpoint for the next, as it would
    under a scheduler.
    """
    spark = df.sparkSession
    with Scratch(spark) as scratch:
        staging_dir = scratch.path("waiting")
        input_dir = scratch.path("inbox")
        df.withColumn("delivery", batch_col).write.parquet(
            staging_dir, partitionBy="delivery"
        )
        files.make_folder(spark, input_dir)
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        writer = build_writer(reader.parquet(input_dir))
        batch_dirs = files.glob(spark, staging_dir, "delivery=*")
        for batch_dir in sorted(
            batch_dirs, key=lambda path: int(path.rpartition("=")[2])
        ):
            files.move(spark, batch_dir, f"{input_dir}/{batch_dir.rpartition('/')[2]}")
            run_available_now(writer, scratch.path("checkpoint"))


def replay_as_files(
    lines_df: DataFrame,
    build_writer: Callable[[str], DataStreamWriter],
    mtime_column: str = "uploaded_at",
) -> None:
    """Replay upload lines as CSV files in a landing zone, in arrival order.

    File modification times come from ``mtime_column``. The query is restarted for each batch.
    """
    batch_col = assign_batches_by_time(lines_df, "uploaded_at")
    with Scratch(lines_df.sparkSession) as scratch:
        landing_dir = scratch.path("uploads")
        for batch_number in range(NUM_BATCHES):
            deliver_uploads(
                lines_df.filter(batch_col == batch_number), landing_dir, mtime_column
            )
            run_available_now(build_writer(landing_dir), scratch.path("checkpoint"))


def assign_batches_by_time(
    df: DataFrame, time_column: str, deliveries: int = NUM_BATCHES
) -> Column:
    """Assign rows to time-ordered batches of similar size; equal timestamps share a batch."""
    epoch_micros = unix_micros(time_column)
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        df.agg(percentile_approx(epoch_micros, quantiles, 100)).first()[0] or []
    )
    return sum(((epoch_micros > bound).cast("int") for bound in upper_bounds), lit(0))


def assign_batches_by_hash(key: str, deliveries: int = NUM_BATCHES) -> Column:
    """Spread rows across batches by key hash, for tables that have no arrival time."""
    return pmod(xxhash64(key), deliveries)
