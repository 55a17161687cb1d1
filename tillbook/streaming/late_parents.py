"""Monthly category sales from order, product and category streams, with late-arriving dimensions.

An order whose product or category is still unknown is counted under a null category and recorded as
pending. When the parent row arrives, the order's contribution is retracted and reapplied. Each step
writes a numbered batch and reads only the output of earlier steps, so replays are idempotent.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from tillbook.entities import CATEGORY, ORDER, PRODUCT, Entity
from tillbook.functions.aggregates import sum_or_zero
from tillbook.functions.labels import year_month
from tillbook.operators.frames import union_with_missing_columns
from tillbook.operators.joins import lookup_join
from tillbook.operators.line_checks import validate_lines, filter_entity_lines
from tillbook.operators.loading import (
    BY_ARRIVAL,
    deduplicate_lines,
    staged_lines,
    read_stored_keys,
)
from tillbook.plans.orders import aggregate_orders_by_product
from tillbook.session import run_concurrently
from tillbook.sources.batched import AppendTable, UpsertTable
from tillbook.sources.scratch import Scratch
from tillbook.sources.store import Store

_GROUP_KEYS = ("category_id", "year_month")
# Track how many orders contribute to each sum, to distinguish an empty sum (null) from zero.
_TOTALS_SCHEMA = (
    "order_count bigint, quantified_orders bigint, units bigint, valued_orders bigint, "
    "revenue decimal(38,4), waited bigint"
)
_PENDING_SCHEMA = (
    "product_id string, year_month string, arrived_at timestamp, order_count bigint, "
    "quantified_orders bigint, units bigint"
)


@dataclass(frozen=True)
class CategorySales:
    """Sales totals for a store and subsequent uploads, persisted with their state under ``path``.

    Existing store rows form batch 0 and have no arrival time. The store itself is not modified.
    """

    store: Store
    path: str

    entities = (ORDER, PRODUCT, CATEGORY)

    def count_stored_orders(self) -> None:
        """Initialize the sales table from the stored orders. This is idempotent."""
        self._count(
            0, self.store.read(ORDER).withColumn("arrived_at", expr("timestamp(NULL)"))
        )

    def follow(self, lines_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the table from a stream with the ``upload_lines`` schema."""
        return lines_df.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        """Insert the first valid line for each new key and update the sales table."""
        batch_number = batch_id + 1
        with staged_lines(
            validate_lines(lines_df, self.entities).filter("valid"), "uploaded_at"
        ) as valid_df:
            run_concurrently(
                self.store.spark,
                partial(self._add_rows, batch_number, valid_df),
                self.entities,
            )
        self._count(batch_number, self._added(ORDER).read([batch_number]))

    def read(self) -> DataFrame:
        """Return orders, units and revenue per category and month.

        ``waited`` counts the orders that arrived before their product or category.
        """
        return (
            self._sales.read()
            .filter("order_count > 0")
            .selectExpr(
                *_GROUP_KEYS,
                "order_count",
                "if(quantified_orders > 0, units, NULL) AS units_sold",
                "if(valued_orders > 0, double(revenue), NULL) AS revenue",
                "waited",
            )
        )

    def _add_rows(self, batch_number: int, valid_df: DataFrame, entity: Entity) -> None:
        lines_df = filter_entity_lines(valid_df, entity)
        added_table = self._added(entity)
        new_df = (
            deduplicate_lines(lines_df, entity, BY_ARRIVAL)
            .join(
                read_stored_keys(self.store, lines_df, entity), entity.key, "left_anti"
            )
            .join(added_table.read(range(batch_number)), entity.key, "left_anti")
        )
        added_table.append(
            batch_number, new_df.withColumnRenamed("uploaded_at", "arrived_at")
        )

    def _count(self, batch_number: int, orders_df: DataFrame) -> None:
        pending_table = AppendTable(
            self.store.spark, f"{self.path}/waiting", _PENDING_SCHEMA
        )
        totals_df = aggregate_orders_by_product(
            orders_df, year_month("order_date").alias("year_month"), "arrived_at"
        )
        with Scratch(self.store.spark) as scratch:
            products_df = scratch.stage(self._catalogue(batch_number))
            new_df = scratch.stage(totals_df.join(products_df, "product_id", "left"))
            pending_table.append(batch_number, new_df.filter("category_id IS NULL"))
            # Only orders that were still pending before this batch can be reassigned.
            pending_df = pending_table.read(range(batch_number))
            previous_df = pending_df.join(
                self._catalogue(batch_number - 1), "product_id", "left"
            )
            unmatched_df = scratch.stage(previous_df.filter("category_id IS NULL"))
            reassigned_df = unmatched_df.select(pending_df.columns).join(
                products_df, "product_id", "left"
            )
            deltas = [
                _signed_delta(new_df, 1),
                _signed_delta(reassigned_df, 1),
                _signed_delta(unmatched_df, -1),
            ]
            self._sales.merge(
                batch_number,
                _sum_by_group(union_with_missing_columns(deltas)),
                _sum_by_group,
            )

    def _catalogue(self, batch_number: int) -> DataFrame:
        """Return products as of a batch, with their category if known and the later arrival time."""

        def read_snapshot(entity: Entity, *columns: str) -> DataFrame:
            rows = union_with_missing_columns(
                [
                    self.store.read(entity),
                    self._added(entity).read(range(batch_number + 1)),
                ]
            )
            return rows.select(*columns, col("arrived_at").alias(f"{entity.key}_at"))

        categories_df = read_snapshot(CATEGORY, "category_id").withColumn(
            "known_id", col("category_id")
        )
        products_df = read_snapshot(PRODUCT, "product_id", "category_id", "price")
        return lookup_join(
            products_df, categories_df, "category_id", "left"
        ).selectExpr(
            "product_id",
            "price",
            "known_id AS category_id",
            "greatest(product_id_at, category_id_at) AS ready_at",
        )

    def _added(self, entity: Entity) -> AppendTable:
        schema = f"{entity.schema}, arrived_at timestamp"
        return AppendTable(self.store.spark, f"{self.path}/{entity.table}", schema)

    @cached_property
    def _sales(self) -> UpsertTable:
        schema = f"category_id bigint, year_month string, {_TOTALS_SCHEMA}"
        return UpsertTable(self.store.spark, f"{self.path}/sales", schema, _GROUP_KEYS)


def _signed_delta(totals_df: DataFrame, sign: int) -> DataFrame:
    arrived_before_parent = "category_id IS NOT NULL AND coalesce(arrived_at < ready_at, ready_at IS NOT NULL)"
    measures = {
        "order_count": "order_count",
        "quantified_orders": "quantified_orders",
        "units": "units",
        "valued_orders": "if(price IS NULL, 0, quantified_orders)",
        "revenue": "units * price",
        "waited": f"if({arrived_before_parent}, order_count, 0)",
    }
    return totals_df.selectExpr(
        *_GROUP_KEYS, *(f"{sign} * {sql} AS {name}" for name, sql in measures.items())
    )


def _sum_by_group(rows: DataFrame) -> DataFrame:
    sums = [
        sum_or_zero(name).alias(name)
        for name in rows.columns
        if name not in _GROUP_KEYS
    ]
    return rows.groupBy(*_GROUP_KEYS).agg(*sums)
