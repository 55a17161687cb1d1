"""The six ranking reports. Each result is sorted, with ties broken by the report's key.

``most_profitable_products`` and ``category_wise_sales`` default to legacy aggregation logic that
their names do not suggest, so that results stay comparable with earlier reports. Pass
``summed=True`` to either for a plain sum.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    least,
    try_divide,
)

from tillbook.functions.aggregates import min_row
from tillbook.operators.frames import cast_decimals_to_double
from tillbook.plans.orders import (
    order_value_sort_keys,
    categorised_products,
    list_value,
    aggregate_orders_by_product,
    order_values,
)
from tillbook.sources.store import Shop


def rank_order_value(shop: Shop, k: int = 10) -> DataFrame:
    """Return the top ``k`` orders by value at list price."""
    return cast_decimals_to_double(
        order_values(shop).orderBy(*order_value_sort_keys()).limit(k)
    )


def customers_most_orders(shop: Shop, k: int = 5) -> DataFrame:
    """Return the top ``k`` known customers by number of order rows."""
    return (
        shop.orders.groupBy("customer_id")
        .agg(count("*").alias("number_of_orders"))
        .join(shop.customers, "customer_id")
        .select("customer_id", "first_name", "last_name", "number_of_orders")
        .orderBy(desc("number_of_orders"), "customer_id")
        .limit(k)
    )


def most_profitable_products(shop: Shop, k: int = 5, summed: bool = False) -> DataFrame:
    """Return the top ``k`` product names by first order value, or total revenue if ``summed``."""
    amounts = (
        _revenue_by_product_name(shop) if summed else _first_order_by_product_name(shop)
    )
    ranked = amounts.orderBy(
        desc_nulls_last("total_amount_sold"), asc_nulls_last("product_name")
    )
    return cast_decimals_to_double(ranked.limit(k))


def _revenue_by_product_name(shop: Shop) -> DataFrame:
    return (
        aggregate_orders_by_product(shop.orders)
        .join(shop.products, "product_id")
        .groupBy("product_name")
        .agg(F.sum(list_value("units")).alias("total_amount_sold"))
    )


def _first_order_by_product_name(shop: Shop) -> DataFrame:
    """Return each product name's value at its lowest ``order_id``; ties take the smallest value."""
    order_id = col("order_id")
    quantity = col("quantity")
    # Prices can be negative, so the smallest value may come from either the min or max quantity.
    first_orders = shop.orders.groupBy("product_id").agg(
        min_row(order_id=order_id, quantity=quantity).alias("fewest"),
        min_row(order_id=order_id, negated=-quantity.cast("bigint")).alias("most"),
    )
    min_amount = least(list_value("fewest.quantity"), -list_value("most.negated"))
    first_order = min_row(order_id=col("fewest.order_id"), amount=min_amount)
    return (
        first_orders.join(shop.products, "product_id")
        .groupBy("product_name")
        .agg(first_order["amount"].alias("total_amount_sold"))
    )


def products_highest_reviews(shop: Shop, k: int = 5) -> DataFrame:
    """Return the top ``k`` product names by mean score, each with its lowest reviewed product id."""
    return (
        shop.reviews.groupBy("product_id")
        .agg(
            F.sum("review_score").alias("score_sum"),
            count("review_score").alias("scores"),
        )
        .join(shop.products, "product_id")
        .groupBy("product_name")
        .agg(
            F.min("product_id").alias("product_id"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_review_rating"),
        )
        .select("product_id", "product_name", "avg_review_rating")
        .orderBy(desc_nulls_last("avg_review_rating"), asc_nulls_last("product_name"))
        .limit(k)
    )


def product_sales_rank(shop: Shop) -> DataFrame:
    """Return units sold for every ordered product, in descending order."""
    return units_per_product(shop).orderBy(
        desc_nulls_last("quantity_sold"), "product_id"
    )


def units_per_product(shop: Shop) -> DataFrame:
    """Return the rows of ``product_sales_rank``, unsorted."""
    return (
        aggregate_orders_by_product(shop.orders)
        .join(shop.products, "product_id")
        .select("product_id", "product_name", col("units").alias("quantity_sold"))
    )


def category_wise_sales(shop: Shop, summed: bool = False) -> DataFrame:
    """Count orders with a non-null quantity per category, or sum their units if ``summed``."""
    return (
        aggregate_orders_by_product(shop.orders)
        .join(categorised_products(shop, "category_name"), "product_id")
        .groupBy("category_id", "category_name")
        .agg(F.sum("units" if summed else "quantified_orders").alias("total_sold_unit"))
        .orderBy(desc_nulls_last("total_sold_unit"), "category_id")
    )


REPORTS: dict[str, Callable[[Shop], DataFrame]] = {
    "rank_order_value": rank_order_value,
    "customers_most_orders": customers_most_orders,
    "most_profitable_products": most_profitable_products,
    "products_highest_reviews": products_highest_reviews,
    "product_sales_rank": product_sales_rank,
    "category_wise_sales": category_wise_sales,
}
