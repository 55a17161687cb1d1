"""Test approximate aggregations against exact results, and models against held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from tests.messy_shop import generate_messy_tables
from tests.support import assert_same_rows, collect_rows, run_sql
from tillbook.jobs import estimates
from tillbook.jobs.charts_sql import CATEGORISED_ORDERS
from tillbook.jobs.reports_sql import PRICED_ORDERS


@pytest.fixture(params=["large", "messy", "empty"])
def data_dir(request, test_data, messy_dir, make_data):
    data_dirs = {
        "large": str(test_data / "sf0.1"),
        "messy": messy_dir,
        "empty": make_data(),
    }
    return data_dirs[request.param]


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT category_id, coalesce(year_month, 'all'), count(*), count(DISTINCT customer_id)
            FROM ({CATEGORISED_ORDERS}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
            GROUP BY category_id, ROLLUP (year_month)""",
    )
    estimated = sorted(
        collect_rows(estimates.approx_buyers_by_category_month(spark, data_dir))
    )
    for (*group, estimate), (*expected_group, buyer_count) in zip(
        estimated, sorted(exact), strict=True
    ):
        assert group == expected_group
        assert abs(estimate - buyer_count) <= max(2, 0.05 * buyer_count)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT category_id, list(amount::double ORDER BY amount)
            FROM ({CATEGORISED_ORDERS}) WHERE amount IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    estimated = sorted(
        collect_rows(estimates.approx_order_value_quantiles(spark, data_dir))
    )
    assert len(estimated) == len(exact)
    for (category, count, *quantiles), (expected_category, values) in zip(
        estimated, exact
    ):
        assert (category, count) == (expected_category, len(values))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_best_sellers_include_all_heavy_hitters_within_error_bound(spark, data_dir):
    sql = "SELECT product_id, count(*) FROM shop_order WHERE product_id IS NOT NULL GROUP BY 1"
    exact = dict(run_sql(data_dir, sql)[1])
    total = sum(exact.values())
    best_sellers = collect_rows(estimates.approx_best_sellers(spark, data_dir))
    assert {row[0] for row in best_sellers} >= {
        p for p, n in exact.items() if n >= 0.005 * total
    }
    for product, estimate, total_orders in best_sellers:
        assert exact[product] >= 0.004 * total and total_orders == total
        assert abs(estimate - exact[product]) <= 0.001 * total


def test_forecast_covers_every_category_and_day_and_beats_mean_baseline(
    spark, data_dir
):
    forecast = estimates.forecast_category_orders(spark, data_dir).toPandas()
    _, [(category_count, holdout_count, train_count)] = run_sql(
        data_dir,
        f"""SELECT (SELECT count(*) FROM shop_category),
                   count(*) FILTER (order_date BETWEEN '2024-06-03' AND '2024-06-30'),
                   count(*) FILTER (order_date BETWEEN '2022-01-01' AND '2024-06-02')
            FROM ({CATEGORISED_ORDERS})""",
    )
    assert (
        len(forecast) == 28 * category_count
        and forecast.actual_orders.sum() == holdout_count
    )
    assert forecast.baseline_orders.sum() == pytest.approx(28 * train_count / 884)
    assert (
        np.isfinite(forecast.forecast_orders).all()
        and (forecast.forecast_orders >= 0).all()
    )
    if category_count:
        forecast_rmse = rmse(forecast.forecast_orders, forecast.actual_orders)
        baseline_rmse = rmse(forecast.baseline_orders, forecast.actual_orders)
        assert forecast_rmse <= (0.8 if holdout_count >= 5000 else 1.15) * baseline_rmse


def test_held_out_orders_and_scores_do_not_leak_into_predictions(
    spark, messy_dir, make_data
):
    tables = generate_messy_tables(seed=1)
    tables["shop_order"] += [
        ("x", day, 1, "p1", 1) for day in [date(2024, 6, 3), None] * 50
    ]
    tables["shop_review"] = [
        (
            review_id,
            *foreign_keys,
            6 - score if review_id[-1] in "05" and score else score,
        )
        for review_id, *foreign_keys, score in tables["shop_review"]
    ]
    modified_dir = make_data(**tables)
    for job, columns in [
        (
            estimates.forecast_category_orders,
            ["category_id", "order_date", "forecast_orders"],
        ),
        (estimates.predict_review_scores, ["review_id", "predicted_score"]),
    ]:
        before, after = (
            collect_rows(job(spark, folder), *columns)
            for folder in (messy_dir, modified_dir)
        )
        assert before
        assert_same_rows(after, before)


def test_predicted_scores_beat_mean_baseline(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    predicted = estimates.predict_review_scores(spark, data_dir).toPandas()
    _, [(train_mean, holdout_count)] = run_sql(
        data_dir,
        """SELECT avg(review_score) FILTER (review_id[-1] NOT IN ('0', '5')),
                  count(*) FILTER (review_id[-1] IN ('0', '5'))
           FROM shop_review
           WHERE review_score BETWEEN 1 AND 5 AND customer_id NOTNULL AND product_id NOTNULL""",
    )
    assert (
        len(predicted) == holdout_count
        and predicted.predicted_score.between(1, 5).all()
    )
    actual = predicted.review_score
    assert rmse(predicted.predicted_score, actual) <= 0.85 * rmse(train_mean, actual)


def test_predicts_default_score_without_training_data(spark, make_data):
    predictions_df = estimates.predict_review_scores(
        spark, make_data(shop_review=[("10", 1, "p", 5)])
    )
    assert collect_rows(predictions_df) == [("10", 1, "p", 5, 3.0)]


@pytest.mark.parametrize("scale", ["messy", "sf0.001", "sf0.01", "sf0.1"])
def test_segments_form_five_compact_clusters(spark, test_data, messy_dir, scale):
    data_dir = messy_dir if scale == "messy" else str(test_data / scale)
    rows = collect_rows(estimates.segment_customers(spark, data_dir))
    _, expected_features = run_sql(
        data_dir,
        f"""SELECT customer_id, count(*), sum(amount)::double, avg(quantity)
            FROM ({PRICED_ORDERS}) JOIN shop_customer USING (customer_id)
            WHERE quantity > 0 AND price > 0 GROUP BY 1""",
    )
    assert_same_rows([row[:4] for row in rows], expected_features)

    log_features = np.log([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize(
    ("quantities", "segments"), [([], 0), ([2, 2, 2], 1), ([1, 1, 9, 9], 2)]
)
def test_fewer_distinct_buyers_than_segments(spark, make_data, quantities, segments):
    data_dir = make_data(
        shop_customer=[(n, "", "", "", "", None) for n in range(4)],
        shop_product=[("p", 1, "", "", None, Decimal("0.1"), "")],
        shop_order=[
            ("o", None, quantity, "p", n) for n, quantity in enumerate(quantities)
        ],
    )
    assignments = set(
        collect_rows(
            estimates.segment_customers(spark, data_dir), "mean_quantity", "segment"
        )
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == segments
