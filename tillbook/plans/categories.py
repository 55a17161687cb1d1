"""Category analytics: sales, growth, average order value and promotions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    explode,
    expr,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    year,
)

from tillbook.functions.aggregates import sum_or_zero
from tillbook.functions.labels import year_month
from tillbook.operators.clipping import sigma_clip
from tillbook.operators.frames import (
    cast_decimals_to_double,
    union_with_missing_columns,
)
from tillbook.operators.regression import fit_linear_regression
from tillbook.plans.orders import (
    filter_known_categories,
    list_value,
    aggregate_orders_by_product,
    priced_orders,
    valued_orders,
)
from tillbook.sources.store import Shop


def units_and_revenue(shop: Shop) -> DataFrame:
    """Return product, order, buyer, unit and revenue totals per category, even those without sales."""
    sales_df = (
        shop.products.join(
            aggregate_orders_by_product(shop.orders), "product_id", "left"
        )
        .groupBy("category_id")
        .agg(
            count("*").alias("product_count"),
            count_if(isnull("order_count")).alias("unsold_products"),
            F.sum("order_count").alias("order_count"),
            F.sum("units").alias("units_sold"),
            F.sum(list_value("units")).cast("double").alias("revenue"),
        )
    )
    buyer_counts_df = (
        priced_orders(shop)
        .groupBy("category_id")
        .agg(count_distinct("customer_id").alias("buyer_count"))
    )
    return (
        shop.categories.join(sales_df, "category_id", "left")
        .join(buyer_counts_df, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            "product_count",
            "unsold_products",
            "order_count",
            "buyer_count",
            "units_sold",
            "revenue",
        )
        .fillna(0)
    )


def daily_revenue(
    shop: Shop, condition: Column | str = "order_date IS NOT NULL"
) -> DataFrame:
    """Return ``revenue`` and ``order_count`` per category and day for orders with a known value."""
    return (
        priced_orders(shop, where=condition)
        .dropna(subset=["category_id", "order_date", "quantity", "price"])
        .groupBy("category_id", "order_date")
        .agg(F.sum("value").alias("revenue"), count("*").alias("order_count"))
    )


def fit_revenue_trends(shop: Shop, start_date: date, end_date: date) -> DataFrame:
    """Fit a linear trend to each category's daily revenue, with x as days since 1970-01-01."""
    return filter_known_categories(
        shop,
        daily_revenue(shop, col("order_date").between(start_date, end_date))
        .groupBy("category_id")
        .agg(
            fit_linear_regression(unix_date("order_date"), col("revenue")).alias("line")
        )
        .select(
            "category_id",
            col("line.points").alias("day_count"),
            "line.slope",
            "line.intercept",
            "line.r_squared",
        ),
    )


def monthly_growth(shop: Shop, start_date: date, end_date: date) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year ratios."""
    month = trunc("order_date", "month").alias("month")
    monthly_revenue_df = (
        priced_orders(shop, where=col("order_date").between(start_date, end_date))
        .groupBy("category_id", month)
        .agg(F.sum("value").alias("revenue"))
    )
    one_month = expr("INTERVAL 1 MONTH")
    months = sequence(lit(start_date.replace(day=1)), lit(end_date), one_month)
    revenue = coalesce("revenue", lit(0))
    category_window = Window.partitionBy("category_id").orderBy("month")
    ytd_window = Window.partitionBy("category_id", year("month")).orderBy("month")
    ratios = [
        try_divide(
            revenue.cast("double"), lag(revenue, lag_months).over(category_window)
        ).alias(name)
        for name, lag_months in (("month_ratio", 1), ("year_ratio", 12))
    ]
    return cast_decimals_to_double(
        shop.categories.select("category_id", explode(months).alias("month"))
        .join(monthly_revenue_df, ["category_id", "month"], "left")
        .select(
            "category_id",
            year_month("month").alias("year_month"),
            revenue.alias("revenue"),
            *ratios,
            F.sum(revenue).over(ytd_window).alias("year_to_date"),
        )
    )


def sigma_clipped_order_value(
    shop: Shop, sigmas: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Return each category's mean order value after removing outliers by iterative sigma clipping."""
    histogram_df = (
        valued_orders(shop)
        .groupBy("category_id", col("value").cast("double").alias("value"))
        .agg(count("*").alias("weight"))
    )
    return sigma_clip(
        filter_known_categories(shop, histogram_df),
        "category_id",
        sigmas,
        max_iterations,
    ).select(
        "category_id",
        col("total").alias("order_count"),
        col("kept").alias("kept_count"),
        col("passes").alias("rounds"),
        col("mean").alias("kept_mean"),
        col("sd").alias("kept_sd"),
    )


def promotion_discount_cost(shop: Shop) -> DataFrame:
    """Return each promotion's discount cost, assuming every order used the best unexpired one.

    Expiry dates and daily totals are unioned into one timeline per category. In descending date
    order, each promotion enters the window at its expiry date, so a running minimum gives the best
    offer for each day and avoids a range join between orders and promotions.
    """
    offers_by_expiry_df = (
        shop.promotions.dropna(subset=["category_id", "promotion_price"])
        .groupBy("category_id", col("promo_expiration_date").alias("order_date"))
        .agg(F.min(struct("promotion_price", "promotion_id")).alias("offer"))
    )
    unexpired_window = Window.partitionBy("category_id").orderBy(
        desc_nulls_first("order_date")
    )
    usage_df = (
        union_with_missing_columns([daily_revenue(shop), offers_by_expiry_df])
        .withColumn(
            "promotion_id", F.min("offer").over(unexpired_window)["promotion_id"]
        )
        .groupBy("promotion_id")
        .agg(
            sum_or_zero("order_count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    list_amount = col("revenue").cast("double")
    return (
        shop.promotions.join(usage_df, "promotion_id", "left")
        .select(
            "promotion_id",
            "order_count",
            list_amount.alias("list_amount"),
            (list_amount * (1 - col("promotion_price"))).alias("discount_amount"),
        )
        .fillna(0)
    )
