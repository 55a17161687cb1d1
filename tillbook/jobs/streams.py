"""Jobs that backfill the streaming queries from stored orders or pending uploads.

Rows are replayed in several batches, and the stream restarts from its checkpoint for each batch.
Each job returns the output that its stream persisted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from tillbook.entities import BILLING, ENTITIES, ORDER, read_by_folder
from tillbook.operators.frames import count_rows
from tillbook.sources.scratch import Scratch
from tillbook.sources.store import Store
from tillbook.sources.uploads import (
    filter_csv_lines,
    read_branch_lines,
    read_upload_lines,
)
from tillbook.streaming import summaries
from tillbook.streaming.late_parents import CategorySales
from tillbook.streaming.loads import StreamLoader
from tillbook.streaming.replay import (
    assign_batches_by_hash,
    assign_batches_by_time,
    replay,
    replay_as_files,
)


def stream_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each new order exactly once as order files arrive, and return the inserted rows."""
    loader = StreamLoader(Store.writable_copy(spark, data_dir, keep_keys=True), [ORDER])
    lines = filter_csv_lines(read_upload_lines(spark, data_dir), [ORDER])
    replay(lines, assign_batches_by_time(lines, "uploaded_at"), loader.from_lines)
    return loader.store.read_additions(ORDER)


def stream_load_all_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all uploads into their tables with one restart, quarantining invalid lines."""
    loader = _create_quarantine_loader(spark, data_dir)
    lines = read_upload_lines(spark, data_dir)
    replay(
        lines,
        assign_batches_by_time(lines, "uploaded_at", deliveries=2),
        loader.from_lines,
    )
    return _summarize_load(loader)


def stream_load_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pending uploads to a landing zone and stream its CSV files into the store."""
    loader = _create_quarantine_loader(spark, data_dir)
    replay_as_files(read_upload_lines(spark, data_dir), loader.from_landing_zone)
    return _summarize_load(loader)


def stream_load_branch_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream in branch office files, which keep their original names and modification times."""
    loader = _create_quarantine_loader(spark, data_dir)
    replay_as_files(
        read_branch_lines(spark, data_dir), loader.from_landing_zone, "modified_at"
    )
    return _summarize_load(loader)


def stream_upload_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the line count and invalid rate per entity and day as uploads arrive."""
    table = summaries.upload_quality_table(spark, Scratch(spark).path("upload_quality"))
    lines = read_upload_lines(spark, data_dir)
    batch_assignment = assign_batches_by_time(lines, "uploaded_at")
    replay(
        lines,
        batch_assignment,
        lambda stream: summaries.track_upload_quality(stream, table),
    )
    return table.read()


def stream_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update units sold per category and day, including late-arriving orders."""
    table = summaries.category_units_table(spark, Scratch(spark).path("category_units"))
    store = Store(spark, data_dir)
    orders = store.read(ORDER)
    batch_assignment = assign_batches_by_hash("order_id")
    replay(
        orders,
        batch_assignment,
        lambda stream: summaries.track_category_units(stream, store, table),
    )
    return table.read()


def stream_customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a table of order counts per customer as orders arrive."""
    table = summaries.customer_orders_table(
        spark, Scratch(spark).path("customer_orders")
    )
    store = Store(spark, data_dir)
    orders = store.read(ORDER)
    batch_assignment = assign_batches_by_hash("order_id")
    replay(
        orders,
        batch_assignment,
        lambda stream: summaries.track_customer_orders(stream, store, table),
    )
    return table.read()


def stream_match_orders_to_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match uploaded orders to uploaded bills, flagging orders with no bill within three days."""
    table = summaries.billing_match_table(spark, Scratch(spark).path("billing_match"))
    lines = filter_csv_lines(read_upload_lines(spark, data_dir), [ORDER, BILLING])
    batch_assignment = assign_batches_by_time(lines, "uploaded_at")
    replay(
        lines,
        batch_assignment,
        lambda stream: summaries.match_orders_to_bills(stream, table),
    )
    return table.read().filter(isnotnull("order_seen_at"))


def stream_sales_with_late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly category sales, handling late-arriving products and categories."""
    store = Store.writable_copy(spark, data_dir, keep_keys=True)
    sales = CategorySales(store, f"{store.root}/category_sales")
    lines = filter_csv_lines(read_upload_lines(spark, data_dir), sales.entities)
    sales.count_stored_orders()
    replay(lines, assign_batches_by_time(lines, "uploaded_at"), sales.follow)
    return sales.read()


def _create_quarantine_loader(spark: SparkSession, data_dir: str) -> StreamLoader:
    store = Store.writable_copy(spark, data_dir, keep_keys=True)
    return StreamLoader(store, ENTITIES, f"{store.root}/quarantine")


def _summarize_load(loader: StreamLoader) -> DataFrame:
    quarantine_counts = (
        loader.quarantine.read().groupBy("folder").agg(count("*").alias("quarantined"))
    )
    return (
        count_rows("folder", inserted=read_by_folder(loader.store.read_additions))
        .join(quarantine_counts, "folder", "left")
        .join(
            count_rows("folder", rows_after=read_by_folder(loader.store.read)), "folder"
        )
        .fillna(0)
    )
