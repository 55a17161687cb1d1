"""Jobs that build the denormalised sales tables and the dataset for each chart."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import charts, sales, sales_totals
from tillbook.plans.store_quality import with_uploaded_sellers
from tillbook.sources.store import open_shop
from tillbook.sources.uploads import read_upload_lines


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-table sales join, which fans orders out to one row per match combination."""
    return sales.sales_detail(open_shop(spark, data_dir))


def seller_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join products to their category, sellers (including uploaded ones) and review scores."""
    lines = read_upload_lines(spark, data_dir)
    return sales.seller_detail(with_uploaded_sellers(open_shop(spark, data_dir), lines))


def order_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table with exactly one row per order."""
    return sales.order_facts(open_shop(spark, data_dir))


def sales_overcount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out inflates each category's charted sales."""
    return sales_totals.overcount_by_category(open_shop(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per category alongside the mean across categories."""
    return charts.sales_by_category(_compute_category_totals(spark, data_dir))


def category_reviews_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score of each category's buyers, flagging above-average sales."""
    return charts.category_reviews_vs_sales(_compute_category_totals(spark, data_dir))


def geographic_sales_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per city, banded by deviation from the mean across cities."""
    return charts.geographic_sales_bands(_compute_location_totals(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per country."""
    return charts.sales_by_country(_compute_location_totals(spark, data_dir))


def sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per category."""
    return charts.sales_by_date(_compute_category_totals(spark, data_dir, "order_date"))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of sales over time, with its 95% confidence band."""
    return charts.sales_trend(_compute_category_totals(spark, data_dir, "order_date"))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per calendar month."""
    return charts.monthly_sales(_compute_category_totals(spark, data_dir, "order_date"))


def units_by_parent_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per category, counting each order once per subcategory."""
    return charts.units_by_parent_category(open_shop(spark, data_dir))


def category_units_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per category and day."""
    return charts.category_units_over_time(open_shop(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products in each predefined price bucket."""
    return charts.price_distribution(open_shop(spark, data_dir))


def customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer addresses per city, ranked by descending count."""
    return charts.customers_per_city(open_shop(spark, data_dir))


def _compute_category_totals(
    spark: SparkSession, data_dir: str, *also_by: str
) -> DataFrame:
    shop = open_shop(spark, data_dir)
    return sales_totals.category_totals(
        shop, sales_totals.orders_with_fanout(shop), *also_by
    )


def _compute_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = open_shop(spark, data_dir)
    return sales_totals.location_totals(shop, sales_totals.orders_with_fanout(shop))
