"""Jobs that produce estimates using sketches and fitted models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.jobs.defaults import FIRST_DAY, LAST_DAY
from tillbook.plans import estimates, models
from tillbook.sources.store import open_shop


def approx_buyers_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and month, and per category overall."""
    return estimates.buyers_by_category_month(open_shop(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per category."""
    return estimates.order_value_quantiles(open_shop(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.5% of all orders, with approximate counts."""
    return estimates.best_sellers(open_shop(spark, data_dir))


def forecast_category_orders(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Forecast daily orders per category for the last four weeks, training on earlier dates."""
    train_end_date = last_day - timedelta(weeks=4)
    shop = open_shop(spark, data_dir)
    return models.forecast_category_orders(shop, first_day, train_end_date, last_day)


def predict_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scores for holdout reviews (IDs ending in 0 or 5), training on the rest."""
    reviews_df = models.get_valid_reviews(open_shop(spark, data_dir))
    is_holdout = col("review_id").endswith("0") | col("review_id").endswith("5")
    return models.predict_review_scores(
        reviews_df.filter(~is_holdout), reviews_df.filter(is_holdout)
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by order frequency, spend and quantity."""
    return models.segment_customers(open_shop(spark, data_dir))
