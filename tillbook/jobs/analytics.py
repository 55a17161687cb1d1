"""Analytics jobs for orders, products, categories and customers beyond the standard reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.defaults import FIRST_DAY, LAST_DAY
from tillbook.plans import categories, customers, orders, products
from tillbook.sources.store import open_shop


def rank_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by value, without a top-10 limit."""
    return orders.rank_orders_by_value(open_shop(spark, data_dir))


def order_fulfilment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of placed, billed, shipped and delivered orders."""
    return orders.fulfilment_by_month(open_shop(spark, data_dir))


def product_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and flag those above the mean."""
    return products.rank_products_by_revenue(open_shop(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per category and month."""
    return products.top_per_category_and_month(open_shop(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts and units sold in contiguous price buckets."""
    return products.price_histogram(open_shop(spark, data_dir))


def product_reviews_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall and verified-buyer review scores and units sold per product."""
    return products.reviews_vs_sales(open_shop(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and category counts, review scores and units ordered per seller."""
    return products.seller_scorecard(open_shop(spark, data_dir))


def category_units_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual units sold, revenue and buyers per category, including those with no sales."""
    return categories.units_and_revenue(open_shop(spark, data_dir))


def category_trend_lines(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Fit a linear regression to each category's daily revenue to identify growth trends."""
    return categories.fit_revenue_trends(
        open_shop(spark, data_dir), first_day, last_day
    )


def monthly_category_growth(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return gap-filled monthly revenue per category, with MoM and YoY growth ratios."""
    return categories.monthly_growth(open_shop(spark, data_dir), first_day, last_day)


def promotion_discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total discount per promotion, excluding orders placed after it expired."""
    return categories.promotion_discount_cost(open_shop(spark, data_dir))


def trim_order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value statistics per category after iterative three-sigma clipping."""
    return categories.sigma_clipped_order_value(open_shop(spark, data_dir))


def customer_spend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to a band by their deviation from the mean spend."""
    return customers.spend_bands(open_shop(spark, data_dir))


def customer_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return retention and cumulative revenue per customer for monthly first-purchase cohorts."""
    return customers.cohort_retention(open_shop(spark, data_dir), first_day, last_day)


def regional_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers and revenue by city, country and overall, counting each order once."""
    return customers.regional_subtotals(open_shop(spark, data_dir))


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customers into connected components by shared email, phone or card."""
    return customers.find_duplicate_accounts(open_shop(spark, data_dir))
