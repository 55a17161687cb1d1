"""Datasets for the shop's charts, including their means, bands and trend lines.

The sales charts are built from the aggregates in ``sales_totals``. A null amount propagates to its
total and to every mean over the totals; the ``known_`` columns compute the same metrics with
nulls ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    month,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)
from pyspark.sql.window import WindowSpec

from tillbook.functions import labels
from tillbook.functions.aggregates import aggregate_propagating_nulls
from tillbook.operators.frames import cast_decimals_to_double
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import with_row_number
from tillbook.operators.regression import fit_linear_regression, evaluate_fitted_line
from tillbook.plans.orders import aggregate_orders_by_product
from tillbook.plans.sales_totals import amount_if_complete, roll_up
from tillbook.sources.scratch import checkpoint
from tillbook.sources.store import Shop

# Legend labels for the review score vs. sales chart.
ABOVE_AVERAGE_LABEL = "1. Over the average sales by category"
BELOW_AVERAGE_LABEL = "2. Below the average sales by category"

# Price buckets from 0-99 to 900-999, and the fallback label for all other prices.
PRICE_STEP, TOP_PRICE = 100, 1000
PRICE_RANGES = tuple(
    (low, low + PRICE_STEP - 1) for low in range(0, TOP_PRICE, PRICE_STEP)
)
OTHER_PRICES_LABEL = "1000+"


def sales_by_category(category_totals: DataFrame) -> DataFrame:
    """Return sales per category and the mean across categories, numbered by ascending sales."""
    window = _global_window()
    return cast_decimals_to_double(
        category_totals.withColumn("sales_amount", amount_if_complete()).select(
            "category_name",
            "sales_amount",
            aggregate_propagating_nulls(avg, "sales_amount", window).alias(
                "mean_sales"
            ),
            "known_amount",
            avg("known_amount").over(window).alias("known_mean"),
            _axis_position("sales_amount", "category_name"),
        )
    )


def category_reviews_vs_sales(category_totals: DataFrame) -> DataFrame:
    """Return each category's mean review score, labelled by above- or below-average sales.

    The score covers all reviews by the category's buyers, regardless of the product reviewed.
    """
    window = _global_window()
    mean_score = try_divide("score_sum", "scored_rows")
    category_metrics = category_totals.withColumns(
        {
            "sales_amount": amount_if_complete(),
            "average_review_score": when(col("unscored_orders") == 0, mean_score),
        }
    )

    def legend_label(amount_col: str, mean: Column) -> Column:
        return labels.side_of_mean(
            col(amount_col), mean, ABOVE_AVERAGE_LABEL, BELOW_AVERAGE_LABEL
        )

    return cast_decimals_to_double(
        category_metrics.select(
            "category_name",
            "average_review_score",
            "sales_amount",
            legend_label(
                "sales_amount", aggregate_propagating_nulls(avg, "sales_amount", window)
            ).alias("color"),
            mean_score.alias("known_score"),
            "known_amount",
            legend_label("known_amount", avg("known_amount").over(window)).alias(
                "known_color"
            ),
            _axis_position("average_review_score", "category_name"),
        )
    )


def geographic_sales_bands(place_totals: DataFrame) -> DataFrame:
    """Return sales per city, banded by deviation from the mean across cities.

    The output has one row per country and city, but the mean and standard deviation are computed
    over totals grouped by city name only.
    """
    locations = checkpoint(place_totals)
    city_totals = roll_up(locations, "city").withColumn(
        "sales_amount", amount_if_complete()
    )
    stats_expr = struct(
        aggregate_propagating_nulls(avg, "sales_amount").alias("mean"),
        aggregate_propagating_nulls(stddev_samp, "sales_amount").alias("sd"),
        avg("known_amount").alias("known_mean"),
        stddev_samp("known_amount").alias("known_sd"),
    )
    stats = col("over_cities")
    amount = amount_if_complete()
    known_amount = col("known_amount")
    return cast_decimals_to_double(
        locations.withColumn(
            "over_cities", city_totals.agg(stats_expr).scalar()
        ).select(
            "country",
            "city",
            amount.alias("sales_amount"),
            labels.deviation_band(amount, stats["mean"], stats["sd"]).alias(
                "color_condition"
            ),
            "known_amount",
            labels.deviation_band(
                known_amount, stats["known_mean"], stats["known_sd"]
            ).alias("known_condition"),
        )
    )


def sales_by_country(place_totals: DataFrame) -> DataFrame:
    """Return sales per country, with the count of sales rows whose amount is null."""
    return cast_decimals_to_double(
        roll_up(place_totals, "country").select(
            "country",
            amount_if_complete().alias("total_sales_amount"),
            "known_amount",
            "missing_rows",
        )
    )


def sales_by_date(daily_totals: DataFrame) -> DataFrame:
    """Return sales per day and category, with calendar columns. Days without sales are omitted."""
    return cast_decimals_to_double(
        daily_totals.select(
            "order_date",
            "category_name",
            amount_if_complete().alias("sales_amount"),
            "known_amount",
            year("order_date").alias("year"),
            month("order_date").alias("month"),
            labels.year_month("order_date").alias("year_month"),
        )
    )


def sales_trend(
    daily_totals: DataFrame, steps: int = 80, confidence: float = 0.95
) -> DataFrame:
    """Fit a linear trend to the ``sales_by_date`` points and return it with its confidence band."""
    epoch_day = unix_date("order_date")
    amount = col("sales_amount")
    regression = daily_totals.withColumn("sales_amount", amount_if_complete()).agg(
        fit_linear_regression(epoch_day, amount).alias("line"),
        aggregate_propagating_nulls(avg, "sales_amount").alias("mean_sales"),
        avg(when(epoch_day.isNotNull(), amount)).alias("known_mean"),
    )
    trend_points = evaluate_fitted_line(regression, col("line"), steps, confidence)
    trend_points = trend_points.withColumnRenamed("x", "epoch_day")
    return cast_decimals_to_double(
        trend_points.select(
            "step",
            "epoch_day",
            "fit",
            "se_fit",
            "lower",
            "upper",
            "mean_sales",
            "known_mean",
        )
    )


def monthly_sales(daily_totals: DataFrame) -> DataFrame:
    """Sum the daily totals by month. As in a stacked bar chart, a null total is skipped entirely."""
    return cast_decimals_to_double(
        daily_totals.groupBy(labels.year_month("order_date").alias("year_month")).agg(
            F.sum(amount_if_complete()).alias("sales_amount"),
            F.sum("known_amount").alias("known_amount"),
        )
    )


def units_by_parent_category(shop: Shop, summed: bool = False) -> DataFrame:
    """Count orders with a non-null quantity (or sum their units, if ``summed``) per category,
    multiplied by its subcategory count. Each row shows the subcategory with the lowest id.
    """
    subcategory_stats = shop.subcategories.groupBy("category_id").agg(
        count("*").alias("subcategories"),
        F.min(struct("sub_category_id", "sub_category_name")).alias("first"),
    )
    return (
        aggregate_orders_by_product(shop.orders)
        .join(shop.products, "product_id")
        .groupBy("category_id")
        .agg(F.sum("units" if summed else "quantified_orders").alias("sold"))
        .join(subcategory_stats, "category_id")
        .join(shop.categories, "category_id")
        .select(
            col("category_id").alias("parent_category_id"),
            col("category_name").alias("parent_category_name"),
            "first.*",
            (col("sold") * col("subcategories")).alias("total_sold_units"),
        )
        .orderBy(desc("total_sold_units"), "parent_category_id")
    )


def category_units_over_time(shop: Shop) -> DataFrame:
    """Return units sold per day and category, sorted by ascending date."""
    return (
        daily_category_orders(shop)
        .drop("order_count")
        .orderBy("order_date", "category_id")
    )


def daily_category_orders(shop: Shop) -> DataFrame:
    """Return ``order_count`` and ``units_sold`` per ``order_date`` and known category."""
    products = shop.products.select("product_id", "category_id")
    return (
        lookup_join(shop.orders, products, "product_id")
        .groupBy("order_date", "category_id")
        .agg(count("*").alias("order_count"), F.sum("quantity").alias("units_sold"))
        .join(shop.categories, "category_id")
        .select(
            "order_date", "category_id", "category_name", "order_count", "units_sold"
        )
    )


def price_distribution(shop: Shop) -> DataFrame:
    """Count products per legacy price bucket, numbered in lexicographic label order.

    The buckets have gaps, so a price such as 99.5 is labelled ``1000+``, as are negative and null
    prices. ``products.price_histogram`` uses contiguous buckets.
    """
    label = labels.range_label(col("price"), PRICE_RANGES, OTHER_PRICES_LABEL)
    return (
        shop.products.groupBy(label.alias("price_range"))
        .agg(count("*").alias("product_count"))
        .select("*", _axis_position("price_range"))
    )


def customers_per_city(shop: Shop) -> DataFrame:
    """Count the addresses of known customers per city, numbered by descending count."""
    city_counts = (
        lookup_join(shop.addresses, shop.customers.select("customer_id"), "customer_id")
        .groupBy("city")
        .agg(count("*").alias("num_customer_id"))
    )
    ranked = with_row_number(city_counts, [desc("num_customer_id"), "city"])
    return ranked.withColumn("position", col("position").cast("int")).orderBy(
        "position"
    )


def _global_window() -> WindowSpec:
    """Return an unpartitioned window, for results with one row per category or price bucket."""
    return Window.partitionBy()


def _axis_position(*sort_cols: str) -> Column:
    window = _global_window().orderBy(*map(asc_nulls_last, sort_cols))
    return row_number().over(window).alias("position")
