"""Summary tables maintained from streams. None uses a watermark, so late rows are never dropped.

Most are stateful streaming aggregations. A summary that needs a join first instead aggregates each
micro-batch and merges the result into the stored rows, which lets it use the same skew-safe joins
as any batch plan. In both cases, a batch writes only the rows it changes.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from tillbook.entities import BILLING, CUSTOMER, ORDER
from tillbook.functions.checks import is_true
from tillbook.functions.labels import utc_day
from tillbook.operators.fields import value_by_folder, field_text
from tillbook.operators.line_checks import validate_lines
from tillbook.plans.charts import daily_category_orders
from tillbook.plans.upload_quality import count_invalid_lines
from tillbook.sources.batched import UpsertTable
from tillbook.sources.scratch import Scratch
from tillbook.sources.store import Shop, Store


def upload_quality_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table for ``track_upload_quality``."""
    schema = (
        "folder string, upload_day date, rows_read bigint, invalid_rows bigint, "
        "invalid_share double"
    )
    return UpsertTable(spark, path, schema, ("folder", "upload_day"))


def track_upload_quality(lines_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Count total and invalid incoming lines per entity folder and UTC day."""
    upload_day = utc_day("uploaded_at").alias("upload_day")
    daily_counts_df = count_invalid_lines(
        validate_lines(lines_df), "folder", upload_day
    )
    invalid_share = col("invalid_rows") / col("rows_read")
    return _upsert_changes(
        daily_counts_df, table, lambda df: df.withColumn("invalid_share", invalid_share)
    )


def category_units_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table for ``track_category_units``."""
    schema = (
        "order_date date, category_id bigint, category_name string, order_count bigint, "
        "units_sold bigint"
    )
    return UpsertTable(spark, path, schema, ("order_date", "category_id"))


def track_category_units(
    orders_df: DataFrame, store: Store, table: UpsertTable
) -> DataStreamWriter:
    """Aggregate incoming orders by order date and category; late orders update their order date."""

    def sum_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("order_date", "category_id", "category_name").agg(
            F.sum("order_count").alias("order_count"),
            F.sum("units_sold").alias("units_sold"),
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        shop = Shop(store.read).replacing(ORDER, batch_df)
        table.merge(batch_id, daily_category_orders(shop), sum_totals)

    return orders_df.writeStream.foreachBatch(apply_batch)


def customer_orders_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table for ``track_customer_orders``."""
    schema = (
        "customer_id bigint, first_name string, last_name string, number_of_orders bigint, "
        "last_order_date date"
    )
    return UpsertTable(spark, path, schema, ("customer_id",))


def track_customer_orders(
    orders_df: DataFrame, store: Store, table: UpsertTable
) -> DataStreamWriter:
    """Count incoming orders per known customer. Names are joined after the aggregation."""

    def join_customer_names(updates_df: DataFrame) -> DataFrame:
        return updates_df.join(store.read(CUSTOMER), "customer_id")

    counts_df = orders_df.groupBy("customer_id").agg(
        count("*").alias("number_of_orders"),
        F.max("order_date").alias("last_order_date"),
    )
    return _upsert_changes(counts_df, table, join_customer_names)


def billing_match_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table for ``match_orders_to_bills``. A bill whose order has not arrived
    yet is stored with a null ``order_seen_at``."""
    schema = "order_id string, order_seen_at timestamp, bill_seen_at timestamp, overdue boolean"
    return UpsertTable(spark, path, schema, ("order_id",))


def match_orders_to_bills(
    lines_df: DataFrame, table: UpsertTable, due_within: timedelta = timedelta(hours=72)
) -> DataStreamWriter:
    """Record the arrival times of each order and its first bill, which may come in either order.

    An order is ``overdue`` unless it has a bill that arrived no later than ``due_within`` after it.
    """
    entity_by_column = {"order_seen_at": ORDER, "bill_seen_at": BILLING}
    entities = list(entity_by_column.values())
    delay_micros = unix_micros("bill_seen_at") - unix_micros("order_seen_at")
    is_overdue = ~is_true(delay_micros <= due_within // timedelta(microseconds=1))
    order_id = value_by_folder(
        entities, lambda entity: field_text(entity, "order_id")
    ).alias("order_id")
    first_seen_cols = [
        F.min(when(col("folder") == entity.folder, col("uploaded_at"))).alias(name)
        for name, entity in entity_by_column.items()
    ]
    first_seen_df = (
        validate_lines(lines_df, entities)
        .filter("valid")
        .groupBy(order_id)
        .agg(*first_seen_cols)
    )
    return _upsert_changes(
        first_seen_df, table, lambda df: df.withColumn("overdue", is_overdue)
    )


def _upsert_changes(
    aggregated_df: DataFrame,
    table: UpsertTable,
    enrich: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Upsert a streaming aggregation's updates into a table; ``enrich`` adds the other columns."""

    def apply_batch(updates_df: DataFrame, batch_id: int) -> None:
        # The streaming state only advances if the batch is fully evaluated. Staging forces that
        # even when the table has already committed this batch.
        with Scratch(updates_df.sparkSession) as scratch:
            table.upsert(batch_id, enrich(scratch.stage(updates_df)))

    return aggregated_df.writeStream.outputMode("update").foreachBatch(apply_batch)
