"""Incrementally refresh a saved product sales report from newly loaded orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tillbook.entities import ORDER
from tillbook.functions.aggregates import any_row_matches, sum_or_zero
from tillbook.plans.reports import units_per_product
from tillbook.sources.batched import UpsertTable
from tillbook.sources.store import Shop


def save_product_sales(shop: Shop, path: str) -> UpsertTable:
    """Save the rows of ``product_sales_rank`` as batch 0 of an incrementally refreshed table."""
    schema = (
        "product_id string, product_name string, quantity_sold bigint, added_quantity bigint, "
        "change_kind string"
    )
    table = UpsertTable(shop.orders.sparkSession, path, schema, ("product_id",))
    initial_change_cols = {"added_quantity": lit(0), "change_kind": lit("unchanged")}
    table.upsert(0, units_per_product(shop).withColumns(initial_change_cols))
    return table


def refresh_product_sales(
    table: UpsertTable, shop: Shop, new_orders_df: DataFrame, batch_id: int
) -> None:
    """Merge a batch of new orders into the saved report, without reading the older orders.

    ``added_quantity`` and ``change_kind`` describe the last batch that affected a product.
    The merge is idempotent: reapplying a batch has no effect.
    """

    def aggregate_sales(df: DataFrame) -> DataFrame:
        is_existing = isnotnull("change_kind")
        return df.groupBy("product_id", "product_name").agg(
            F.sum("quantity_sold").alias("quantity_sold"),
            sum_or_zero(when(~is_existing, col("quantity_sold"))).alias(
                "added_quantity"
            ),
            when(any_row_matches(is_existing), "updated")
            .otherwise("inserted")
            .alias("change_kind"),
        )

    table.merge(
        batch_id,
        units_per_product(shop.replacing(ORDER, new_orders_df)),
        aggregate_sales,
    )
