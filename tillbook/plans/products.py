"""Product, price and seller analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from tillbook.functions.aggregates import sum_or_zero
from tillbook.functions.labels import range_label, year_month
from tillbook.operators.frames import (
    cast_decimals_to_double,
    union_with_missing_columns,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import with_row_number
from tillbook.plans.charts import (
    OTHER_PRICES_LABEL,
    PRICE_RANGES,
    PRICE_STEP,
    TOP_PRICE,
)
from tillbook.plans.orders import (
    categorised_products,
    list_value,
    aggregate_orders_by_product,
)
from tillbook.sources.store import Shop


def rank_products_by_revenue(shop: Shop) -> DataFrame:
    """Rank products by descending non-null revenue, with revenue share and an above-mean flag."""
    revenue = col("revenue")
    product_revenue = (
        aggregate_orders_by_product(shop.orders)
        .join(shop.products, "product_id")
        .select("product_id", "product_name", list_value("units").alias("revenue"))
        .filter(revenue.isNotNull())
    )
    ranked = with_row_number(product_revenue, [revenue.desc(), "product_id"])
    totals = ranked.agg(
        struct(F.sum(revenue).alias("total"), count("*").alias("products"))
    )
    return cast_decimals_to_double(
        ranked.withColumn("overall", totals.scalar()).select(
            *ranked.columns,
            (revenue * col("overall.products") > col("overall.total")).alias(
                "above_mean"
            ),
            try_divide(revenue.cast("double"), "overall.total").alias("revenue_share"),
        )
    )


def top_per_category_and_month(shop: Shop, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue for each category and month."""
    orders = shop.orders.dropna(subset=["order_date", "quantity"])
    products = categorised_products(shop, "product_name", "price").dropna(
        subset="price"
    )
    # Spark limits each group to k rows before the shuffle for this window (WindowGroupLimit).
    rank_window = Window.partitionBy("category_id", "month").orderBy(
        desc("revenue"), "product_id"
    )
    return cast_decimals_to_double(
        aggregate_orders_by_product(orders, trunc("order_date", "month").alias("month"))
        .join(products, "product_id")
        .withColumn("revenue", list_value("units"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .select(
            "category_id",
            year_month("month").alias("year_month"),
            "position",
            "product_id",
            "product_name",
            "units",
            "revenue",
        )
    )


def price_histogram(shop: Shop) -> DataFrame:
    """Return the product count and units sold per price bucket, using contiguous buckets.

    Negative and null prices are grouped into a single row with a null range.
    """
    price = col("price")
    bucket_start = least(price - price % PRICE_STEP, lit(TOP_PRICE))
    label = range_label(col("range_start"), PRICE_RANGES, OTHER_PRICES_LABEL)
    return (
        shop.products.join(
            aggregate_orders_by_product(shop.orders), "product_id", "left"
        )
        .groupBy(when(price >= 0, bucket_start).cast("int").alias("range_start"))
        .agg(
            count("*").alias("product_count"), sum_or_zero("units").alias("units_sold")
        )
        .select(when(isnotnull("range_start"), label).alias("price_range"), "*")
    )


def reviews_vs_sales(shop: Shop) -> DataFrame:
    """Return each product's overall and verified-purchase review scores, with its units sold."""
    keys = ["product_id", "customer_id"]
    purchases = shop.orders.select(
        *keys, "quantity", isnotnull("customer_id").alias("bought")
    )
    has_purchased = col("bought")
    product_totals = (
        union_with_missing_columns(
            [purchases, shop.reviews.select(*keys, "review_score")]
        )
        .groupBy(*keys)
        .agg(
            bool_or(has_purchased).alias("bought"),
            F.sum("quantity").alias("units"),
            count("review_score").alias("scores"),
            F.sum("review_score").alias("score_sum"),
        )
        .groupBy("product_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("units", "scores", "score_sum")),
            F.sum(when(has_purchased, col("scores"))).alias("verified"),
            F.sum(when(has_purchased, col("score_sum"))).alias("verified_sum"),
        )
    )
    return (
        shop.products.join(product_totals, "product_id", "left")
        .select(
            "product_id",
            col("scores").alias("review_count"),
            try_divide("score_sum", "scores").alias("mean_score"),
            col("verified").alias("verified_count"),
            try_divide("verified_sum", "verified").alias("verified_score"),
            col("units").alias("units_sold"),
        )
        .fillna(0, ["review_count", "verified_count", "units_sold"])
    )


def seller_scorecard(shop: Shop) -> DataFrame:
    """Return catalogue, review and demand metrics per seller.

    A product offered by multiple sellers is attributed in full to each of them.
    """
    offers = shop.offers.select("seller_id", "product_id").dropna()
    exclusivity_flags = offers.groupBy("product_id").agg(
        (F.min("seller_id") == F.max("seller_id")).alias("sole")
    )
    review_totals = shop.reviews.groupBy("product_id").agg(
        count("review_score").alias("scores"), F.sum("review_score").alias("score_sum")
    )
    product_metrics = (
        shop.products.select("product_id", "category_id")
        .join(exclusivity_flags, "product_id")
        .join(review_totals, "product_id", "left")
        .join(aggregate_orders_by_product(shop.orders), "product_id", "left")
    )
    return (
        lookup_join(offers.distinct(), product_metrics, "product_id", source=offers)
        .groupBy("seller_id")
        .agg(
            count("*").alias("product_count"),
            count_distinct("category_id").alias("category_count"),
            count_if("sole").alias("sole_products"),
            sum_or_zero("scores").alias("review_count"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
            sum_or_zero("units").alias("units_ordered"),
        )
    )
