"""Aggregates of the denormalized sales relation, computed without materializing its rows.

In that relation, an order fans out to one row per combination of its customer's addresses and
reviews, its bills' shipments, and its category's subcategories and promotions. Here each of those
tables is pre-aggregated to a count per join key, and the order is weighted by the product of the
counts (Yan and Larson, "Eager Aggregation and Lazy Aggregation", VLDB 1995).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when
from pyspark.sql.types import NumericType

from tillbook.operators.frames import (
    cast_decimals_to_double,
    union_with_missing_columns,
)
from tillbook.operators.joins import lookup_join
from tillbook.plans.orders import sketch_order_keys
from tillbook.sources.store import Shop

# Multipliers are stored as integer basis points. Spark would round the product of the weights and
# two scale-4 decimals to scale 6, but preserves the scale when there is only one decimal.
_BASIS_POINTS = 10_000
# Weights for orders with a null or unmatched category.
_DEFAULT_CATEGORY_WEIGHTS = {
    "category_rows": 1,
    "points": _BASIS_POINTS,
    "lowest_points": _BASIS_POINTS,
}
_UNPRICED_CONDITION = "price IS NULL OR quantity IS NULL"


def orders_with_fanout(shop: Shop) -> DataFrame:
    """Return each order row with ``parcel_rows``, its fan-out from joining bills and shipments.

    This is the largest join behind the totals; callers that need several totals can reuse it.
    """
    # Fan-out defaults to 1, so only the few keys with a higher fan-out need to be joined.
    multi_shipment_bills = (
        shop.shipments.groupBy("billing_id").count().filter("count > 1")
    )
    order_fanout = (
        shop.bills.join(multi_shipment_bills, "billing_id", "left")
        .groupBy("order_id")
        .agg(expr("sum(coalesce(count, 1)) AS parcel_rows"))
        .filter("parcel_rows > 1")
    )
    orders = lookup_join(
        shop.orders, order_fanout, "order_id", "left", source=sketch_order_keys(shop)
    )
    return orders.fillna({"parcel_rows": 1}).drop("order_id")


def category_totals(shop: Shop, orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate sales rows by ``category_name`` and any extra ``orders_with_fanout`` columns.

    ``known_amount`` sums the non-null amounts, and ``score_sum`` sums the review scores of the
    ``scored_rows``. ``unpriced_orders`` and ``unscored_orders`` count the orders that have a row
    with a null amount or score, respectively. ``sales_rows`` counts all rows, while ``order_rows``
    and ``order_amount`` include each order once, at its lowest multiplier.
    """
    weighted_orders = lookup_join(
        orders, _customer_weights(shop), "customer_id", source=sketch_order_keys(shop)
    )
    products = shop.products.select("product_id", "category_id", "price")
    partial_totals = (
        lookup_join(
            weighted_orders,
            products,
            "product_id",
            "left",
            source=sketch_order_keys(shop),
        )
        .withColumn("copies", expr("parcel_rows * addresses"))
        .groupBy(*extra_keys, "category_id")
        .agg(
            expr("sum(copies * review_rows) AS sales_rows"),
            expr(f"count_if({_UNPRICED_CONDITION}) AS unpriced_orders"),
            expr("sum(price * (quantity * copies * review_rows)) AS list_amount"),
            expr("count_if(scores < review_rows) AS unscored_orders"),
            # Use doubles: one customer's orders times their reviews can overflow a bigint.
            expr("sum(double(copies) * scores) AS scored_rows"),
            expr("sum(double(copies) * score_sum) AS score_sum"),
            expr("count(*) AS order_rows"),
            expr("sum(price * quantity) AS order_amount"),
        )
    )
    row_metrics = ("sales_rows", "scored_rows", "score_sum")
    order_metrics = ("order_rows", "unpriced_orders", "unscored_orders")
    return (
        partial_totals.join(_category_weights(shop), "category_id", "left")
        .fillna(_DEFAULT_CATEGORY_WEIGHTS)
        .groupBy(*extra_keys, "category_name")
        .agg(
            *(expr(f"sum({name} * category_rows) AS {name}") for name in row_metrics),
            *(F.sum(name).alias(name) for name in order_metrics),
            _basis_points_to_currency("sum(list_amount * points)").alias(
                "known_amount"
            ),
            _basis_points_to_currency("sum(order_amount * lowest_points)").alias(
                "order_amount"
            ),
        )
    )


def location_totals(shop: Shop, orders: DataFrame) -> DataFrame:
    """Aggregate sales rows by ``country`` and ``city``, given the output of ``orders_with_fanout``.

    ``missing_rows`` counts the rows with a null amount. Orders are aggregated per customer before
    the join to addresses, which avoids a row explosion for customers with many of both.
    """
    products = (
        lookup_join(shop.products, _category_weights(shop), "category_id", "left")
        .fillna(_DEFAULT_CATEGORY_WEIGHTS)
        .selectExpr("product_id", "category_rows", "price * points AS price")
    )
    customer_totals = (
        lookup_join(
            orders, products, "product_id", "left", source=sketch_order_keys(shop)
        )
        .fillna({"category_rows": 1})
        .groupBy("customer_id")
        .agg(
            expr("sum(price * (quantity * parcel_rows)) AS amount"),
            expr(f"count_if({_UNPRICED_CONDITION}) AS unpriced_orders"),
            expr(
                f"sum(if({_UNPRICED_CONDITION}, parcel_rows * category_rows, 0)) AS missing_rows"
            ),
        )
        .join(_customer_weights(shop), "customer_id")
    )
    return (
        lookup_join(shop.addresses, customer_totals, "customer_id")
        .groupBy("country", "city")
        .agg(
            _basis_points_to_currency("sum(amount * review_rows)").alias(
                "known_amount"
            ),
            expr("sum(unpriced_orders) AS unpriced_orders"),
            expr("sum(missing_rows * review_rows) AS missing_rows"),
        )
    )


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll totals up to a coarser grain by summing every numeric column per ``keys``."""
    numeric_columns = [
        field.name for field in totals.schema if isinstance(field.dataType, NumericType)
    ]
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in numeric_columns)
    )


def amount_if_complete() -> Column:
    """Return a group's total amount, or null if any of its sales rows has a null amount."""
    return when(col("unpriced_orders") == 0, col("known_amount"))


def overcount_by_category(shop: Shop) -> DataFrame:
    """Measure how much join fan-out inflates each category's charted sales."""
    overcount_factor = try_divide(col("known_amount").cast("double"), "order_amount")
    return cast_decimals_to_double(
        category_totals(shop, orders_with_fanout(shop)).select(
            "category_name",
            "sales_rows",
            col("known_amount").alias("charted_amount"),
            "order_rows",
            "order_amount",
            overcount_factor.alias("overcount_factor"),
        )
    )


def _category_weights(shop: Shop) -> DataFrame:
    """Return each stored category's fan-out from subcategories and promotions (``category_rows``),
    with the sum (``points``) and minimum (``lowest_points``) of those rows' multipliers.
    """
    categories = shop.categories.selectExpr(
        "category_id", "category_name", "true AS known"
    )
    subcategories = shop.subcategories.select("category_id", "sub_category_id")
    promotions = shop.promotions.select(
        "category_id", "promotion_id", "promotion_price"
    )
    return (
        union_with_missing_columns([categories, subcategories, promotions])
        .groupBy("category_id")
        .agg(
            expr("bool_or(known) AS known"),
            expr("max(category_name) AS category_name"),
            expr("greatest(count(sub_category_id), 1) AS subcategories"),
            expr("greatest(count(promotion_id), 1) AS promotions"),
            expr("coalesce(sum(1 - promotion_price), 0) AS discounts"),
            expr("min(promotion_price) AS promotion_price"),
        )
        .filter("known")
        .selectExpr(
            "category_id",
            "category_name",
            "subcategories * promotions AS category_rows",
            f"subcategories * bigint((promotions - discounts) * {_BASIS_POINTS}) AS points",
            f"bigint(promotion_price * {_BASIS_POINTS}) AS lowest_points",
        )
    )


def _customer_weights(shop: Shop) -> DataFrame:
    """For each stored customer with an address, return the fan-out from ``addresses`` and from
    reviews (``review_rows``), with the count and sum of their review scores."""
    customers = shop.customers.selectExpr("customer_id", "true AS known")
    addresses = shop.addresses.selectExpr("customer_id", "true AS is_address")
    reviews = shop.reviews.selectExpr(
        "customer_id", "true AS is_review", "review_score"
    )
    return (
        union_with_missing_columns([customers, addresses, reviews])
        .groupBy("customer_id")
        .agg(
            expr("bool_or(known) AS known"),
            expr("count(is_address) AS addresses"),
            expr("greatest(count(is_review), 1) AS review_rows"),
            expr("count(review_score) AS scores"),
            expr("sum(review_score) AS score_sum"),
        )
        .filter("known AND addresses > 0")
        .drop("known")
    )


def _basis_points_to_currency(basis_points_expr: str) -> Column:
    return expr(f"CAST({basis_points_expr} AS decimal(33, 4)) * {1 / _BASIS_POINTS}")
