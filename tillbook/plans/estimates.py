"""Approximate metrics from mergeable sketches whose size does not grow with order volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    trunc,
)

from tillbook.functions.labels import year_month
from tillbook.operators.frequent import find_frequent_values
from tillbook.plans.orders import filter_known_categories, priced_orders, valued_orders
from tillbook.sources.store import Shop

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def buyers_by_category_month(shop: Shop) -> DataFrame:
    """Estimate distinct buyers per category and month, plus an ``all`` row for each category.

    The ``all`` estimate merges the monthly sketches, so the orders are scanned only once.
    """
    monthly_sketches = (
        priced_orders(shop, where="customer_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("category_id", trunc("order_date", "month").alias("month"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", _HLL_PRECISION_BITS).alias("buyers"),
        )
    )
    return (
        filter_known_categories(shop, monthly_sketches)
        .withColumn("year_month", explode(array(year_month("month"), lit("all"))))
        .groupBy("category_id", "year_month")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def order_value_quantiles(
    shop: Shop, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per category, as columns named ``p50``, ``p90``, etc."""
    probabilities = [p / 100 for p in percentiles]
    quantiles = percentile_approx(
        col("value").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    percentile_cols = [
        col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)
    ]
    category_stats = (
        valued_orders(shop)
        .groupBy("category_id")
        .agg(count("*").alias("order_count"), quantiles.alias("quantiles"))
    )
    return filter_known_categories(shop, category_stats).select(
        "category_id", "order_count", *percentile_cols
    )


def best_sellers(
    shop: Shop, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products with at least ``min_support`` of the orders, without shuffling by product.

    Products below ``min_support - tolerance`` are never returned, and counts are accurate to
    within ``tolerance``.
    """
    orders = shop.orders.filter(isnotnull("product_id"))
    heavy_hitters = find_frequent_values(orders, "product_id", min_support, tolerance)
    return heavy_hitters.toDF("product_id", "approx_orders", "total_orders")
