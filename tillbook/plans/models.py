"""Models for order forecasting, review score prediction and customer segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofweek,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    month,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_pop,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.operators.frames import cast_decimals_to_double
from tillbook.operators.joins import lookup_join
from tillbook.plans.orders import priced_orders
from tillbook.sources.scratch import stage
from tillbook.sources.store import Shop

LOWEST_SCORE, HIGHEST_SCORE = 1, 5

# Pseudo-counts that shrink each estimate towards "no effect".
_PRIOR_ORDERS = 20
_PRIOR_PRODUCT_REVIEWS = 1
_PRIOR_CUSTOMER_REVIEWS = 3


def forecast_category_orders(
    shop: Shop, train_start: date, train_end: date, forecast_end: date
) -> DataFrame:
    """Forecast daily orders per category after ``train_end``, alongside the actual counts.

    The model is a linear trend with multiplicative day-of-week and month-of-year seasonality.
    ``baseline_orders`` is the daily mean over the training period. Each window partition holds at
    most one row per day, regardless of order volume.
    """
    order_date = col("order_date")
    actual_orders = coalesce("count", lit(0))
    daily_counts = (
        priced_orders(shop, where=order_date.between(train_start, forecast_end))
        .groupBy("category_id", "order_date")
        .count()
    )
    date_spine = explode(sequence(lit(train_start), lit(forecast_end))).alias(
        "order_date"
    )
    series = (
        shop.categories.select("category_id", date_spine)
        .join(daily_counts, ["category_id", "order_date"], "left")
        .withColumns(
            {"seen": when(order_date <= train_end, actual_orders), "season": lit(1.0)}
        )
    )
    # Seasonality biases a trend fitted to raw counts, so refit it on the deseasonalised series.
    for _ in range(2):
        series = series.withColumn("trend", _linear_trend(col("seen") / col("season")))
        series = series.withColumn(
            "season",
            _seasonal_factor(dayofweek(order_date))
            * _seasonal_factor(month(order_date)),
        )
    return series.select(
        "category_id",
        "order_date",
        actual_orders.alias("actual_orders"),
        avg("seen").over(Window.partitionBy("category_id")).alias("baseline_orders"),
        (col("trend") * col("season")).alias("forecast_orders"),
    ).filter(order_date > train_end)


def _linear_trend(target: Column) -> Column:
    """Return each day's least-squares fit of ``target`` per category, floored at zero."""
    window = Window.partitionBy("category_id")
    epoch_day = unix_date("order_date")
    slope = regr_slope(target, epoch_day).over(window)
    fitted = regr_intercept(target, epoch_day).over(window) + slope * epoch_day
    return greatest(coalesce(fitted, avg(target).over(window)), lit(0.0))


def _seasonal_factor(season_key: Column) -> Column:
    """Return the smoothed ratio of training orders to trend, per category and ``season_key``."""
    window = Window.partitionBy("category_id", season_key)
    observed = F.sum(coalesce("seen", lit(0))).over(window)
    expected = F.sum(when(isnull("seen"), 0).otherwise(col("trend"))).over(window)
    return (observed + _PRIOR_ORDERS) / (expected + _PRIOR_ORDERS)


def get_valid_reviews(shop: Shop) -> DataFrame:
    """Return reviews with non-null customer and product ids and a score in the valid range."""
    reviews = shop.reviews.dropna(subset=["customer_id", "product_id"])
    return reviews.filter(col("review_score").between(LOWEST_SCORE, HIGHEST_SCORE))


def predict_review_scores(train_reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a ``predicted_score`` to each pair of ``customer_id`` and ``product_id``.

    The prediction is the global mean score of ``train_reviews`` plus a product bias and a customer
    bias. Both biases shrink towards zero when based on few reviews, and are zero for unseen
    products or customers (Koren, "Factor in the Neighbors", 2010).
    """
    midpoint = (LOWEST_SCORE + HIGHEST_SCORE) / 2
    global_mean = train_reviews.agg(
        coalesce(avg("review_score"), lit(midpoint))
    ).first()[0]

    def estimate_bias(
        reviews: DataFrame, key: str, residual: Column, prior_count: int
    ) -> DataFrame:
        bias = F.sum(residual) / (count("*") + prior_count)
        return reviews.groupBy(key).agg(bias.alias(f"{key}_effect"))

    residual = col("review_score") - global_mean
    product_biases = estimate_bias(
        train_reviews, "product_id", residual, _PRIOR_PRODUCT_REVIEWS
    )
    customer_biases = estimate_bias(
        lookup_join(train_reviews, product_biases, "product_id"),
        "customer_id",
        residual - col("product_id_effect"),
        _PRIOR_CUSTOMER_REVIEWS,
    )
    joined = lookup_join(pairs, product_biases, "product_id", "left")
    joined = lookup_join(joined, customer_biases, "customer_id", "left", source=pairs)
    score = (
        global_mean + zeroifnull("product_id_effect") + zeroifnull("customer_id_effect")
    )
    clipped_score = least(greatest(score, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
    return joined.select(*pairs.columns, clipped_score.alias("predicted_score"))


def segment_customers(shop: Shop, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster buyers with k-means on order count, total spend and mean quantity.

    These features span orders of magnitude, so they are log-transformed and standardised.
    """
    buyers = stage(
        cast_decimals_to_double(
            priced_orders(shop, where="quantity > 0")
            .filter("price > 0")
            .groupBy("customer_id")
            .agg(
                count("*").alias("order_count"),
                F.sum("value").alias("spend"),
                avg("quantity").alias("mean_quantity"),
            )
            .join(shop.customers.select("customer_id"), "customer_id")
        )
    )
    log_features = [log(name) for name in ("order_count", "spend", "mean_quantity")]
    feature_stats = buyers.agg(
        *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return buyers.withColumn("segment", lit(0))
    scaled_features = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features, feature_stats)
    ]
    features_df = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
