"""Order analytics and the order-to-product joins shared by other plans.

Orders have no price column, so an order's list value is its quantity times the product price.
Where possible, orders are pre-aggregated by product before joining the product table, which
reduces the join input and avoids skew from best-selling products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    col,
    count,
    count_if,
    desc_nulls_last,
    trunc,
)

from tillbook.functions.aggregates import all_rows_match, min_row
from tillbook.functions.labels import year_month
from tillbook.operators.frames import cast_decimals_to_double
from tillbook.operators.joins import JoinType, KeySketch, lookup_join
from tillbook.operators.ranking import with_rank
from tillbook.sources.store import Shop


def list_value(quantity_col: str = "quantity") -> Column:
    """Return quantity times price as an exact decimal, before promotions."""
    return col(quantity_col) * col("price")


def categorised_products(
    shop: Shop, *columns: str, how: JoinType = "inner"
) -> DataFrame:
    """Join products to categories, keeping ``product_id``, ``category_id`` and ``columns``."""
    categories = shop.categories.select(
        "category_id", *(name for name in columns if name in shop.categories.columns)
    )
    products = shop.products.select(
        "product_id",
        "category_id",
        *(name for name in columns if name in shop.products.columns)
    )
    return lookup_join(products, categories, "category_id", how)


def filter_known_categories(shop: Shop, totals: DataFrame) -> DataFrame:
    """Keep rows whose ``category_id`` exists in the category table. Apply this after aggregation
    to avoid joining the raw orders on a low-cardinality key."""
    return totals.join(shop.categories.select("category_id"), "category_id")


def sketch_order_keys(shop: Shop) -> KeySketch:
    """Return a single key sketch of the orders, for plans that join them on multiple keys."""
    return KeySketch(shop.orders, ("order_id", "customer_id", "product_id"))


def priced_orders(
    shop: Shop, how: JoinType = "inner", where: Column | str = "true"
) -> DataFrame:
    """Return orders matching ``where``, with ``category_id``, ``price`` and the list ``value``.

    Unlike a filter on the result, this predicate is always pushed down to the scan.
    """
    products = shop.products.select("product_id", "category_id", "price")
    orders = shop.orders.filter(where)
    return lookup_join(orders, products, "product_id", how).withColumn(
        "value", list_value()
    )


def valued_orders(shop: Shop) -> DataFrame:
    """Return priced orders with a non-null quantity and price."""
    return priced_orders(shop, where="quantity IS NOT NULL").filter("price IS NOT NULL")


def aggregate_orders_by_product(
    orders: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Group by ``product_id`` and ``extra_keys``, returning ``order_count``, the count of non-null
    quantities (``quantified_orders``) and their sum (``units``, null if there are none).
    """
    return orders.groupBy("product_id", *extra_keys).agg(
        count("*").alias("order_count"),
        count("quantity").alias("quantified_orders"),
        F.sum("quantity").alias("units"),
    )


def order_values(shop: Shop) -> DataFrame:
    """Return ``total_value`` per ``order_id`` and ``customer_id``, excluding unmatched products."""
    return (
        priced_orders(shop)
        .groupBy("order_id", "customer_id")
        .agg(F.sum("value").alias("total_value"))
    )


def order_value_sort_keys() -> list[Column]:
    """Return the keys that sort ``order_values`` by descending value, with ties broken by id."""
    return [
        desc_nulls_last("total_value"),
        asc_nulls_last("order_id"),
        asc_nulls_last("customer_id"),
    ]


def rank_orders_by_value(shop: Shop) -> DataFrame:
    """Rank all orders by descending value; ties share a ``value_rank``."""
    ranked = with_rank(
        order_values(shop), order_value_sort_keys(), "total_value", "value_rank"
    )
    return cast_decimals_to_double(ranked)


def fulfilment_by_month(shop: Shop) -> DataFrame:
    """Count each month's orders that were billed, billed repeatedly, shipped and fully delivered."""
    all_delivered = all_rows_match(col("shipment_status") == "Delivered")
    bill_status = shop.shipments.groupBy("billing_id").agg(
        all_delivered.alias("delivered")
    )
    order_status = (
        shop.bills.join(bill_status, "billing_id", "left")
        .groupBy("order_id")
        .agg(count("*").alias("bills"), bool_and("delivered").alias("delivered"))
    )
    return (
        lookup_join(shop.orders, order_status, "order_id", "left")
        .groupBy(trunc("order_date", "month").alias("year_month"))
        .agg(
            count("*").alias("order_count"),
            count("bills").alias("billed"),
            count_if(col("bills") > 1).alias("billed_twice"),
            count("delivered").alias("shipped"),
            count_if("delivered").alias("delivered"),
        )
        .withColumn("year_month", year_month("year_month"))
    )


def get_primary_addresses(shop: Shop) -> DataFrame:
    """Return the ``city`` and ``country`` of each known customer's address with the lowest id."""
    primary_address = min_row(
        address_id=col("address_id"), city=col("city"), country=col("country")
    )
    return (
        shop.addresses.groupBy("customer_id")
        .agg(primary_address.alias("home"))
        .join(shop.customers.select("customer_id"), "customer_id")
        .select("customer_id", "home.city", "home.country")
    )
