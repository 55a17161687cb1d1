"""Tests comparing the generic operators with brute-force implementations on skewed input."""

import random
import re
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
)

from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    settings,
    disable_broadcast_joins,
)
from tillbook.operators import rules
from tillbook.operators.clipping import sigma_clip
from tillbook.operators.components import connected_components
from tillbook.operators.frames import union_with_missing_columns, union_all
from tillbook.operators.joins import KeySketch, JoinSide, fanout_join, lookup_join
from tillbook.operators.keys import count_distinct_keys
from tillbook.operators.ranking import with_rank
from tillbook.operators.regression import fit_linear_regression, evaluate_fitted_line
from tillbook.sources.literal import create_dataframe

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, hot_key: str, num_rows: int = 3000):
    """Build an eight-partition DataFrame where a third of the rows have the key ``hot_key``."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key"
    )


@pytest.mark.parametrize(
    ("hot", "expected"), [("7", [7]), ("NULL", [None]), ("id", [])]
)
def test_detects_hot_keys(spark, hot, expected):
    assert list(KeySketch(make_skewed_df(spark, hot), ("key",))["key"].hot) == expected


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    df = spark.range(200_000).selectExpr("if(id < 140, 0, id) AS key")
    assert not KeySketch(df, ("key",))["key"].hot
    with settings(spark, {"spark.sql.shuffle.partitions": 20_000}):
        assert list(KeySketch(df, ("key",))["key"].hot) == [0]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot", ["7", "-1", "NULL"])
def test_lookup_join_matches_plain_join_and_distributes_duplicate_rows(spark, how, hot):
    facts = make_skewed_df(spark, hot)
    lookup = spark.range(2900).selectExpr("id AS key", "id * 2 AS twice")
    expected = collect_rows(facts.join(lookup, "key", how))
    with disable_broadcast_joins(spark), settings(spark, NO_COALESCING):
        rows = collect_rows(
            lookup_join(facts, lookup, "key", how).select("*", spark_partition_id())
        )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert max(Counter(row[-1] for row in rows).values()) < 0.25 * len(rows)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("hot_left", "hot_right"), [("7", "8"), ("7", "7"), ("NULL", "NULL")]
)
def test_fanout_join_matches_plain_join(spark, how, hot_left, hot_right):
    left = make_skewed_df(spark, hot_left, 120).withColumn(
        "a", monotonically_increasing_id() % 7
    )
    right = make_skewed_df(spark, hot_right, 90).withColumn(
        "b", monotonically_increasing_id() % 2
    )
    sides = [
        JoinSide(df, df.columns, KeySketch(df, ("key",))["key"]) for df in (left, right)
    ]
    with disable_broadcast_joins(spark):
        salted_rows = collect_rows(fanout_join(*sides, "key", how))
    assert_same_rows(salted_rows, collect_rows(left.join(right, "key", how)))


def test_small_lookup_is_broadcast_without_salt(spark):
    plan = physical_plan(
        lookup_join(make_skewed_df(spark, "7"), spark.range(9).toDF("key"), "key")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_ranks_are_correct_when_ties_span_partitions(spark):
    rng = random.Random(0)
    rows = [(n, rng.choice([5, 5, None, rng.randrange(40)])) for n in range(2000)]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    rank_by_value = {}
    expected = [
        (n, value, row_number, rank_by_value.setdefault(value, row_number))
        for row_number, (n, value) in enumerate(sorted_rows, start=1)
    ]
    df = create_dataframe(spark, rows, "n int, value int")
    with settings(spark, NO_COALESCING):
        ranked_df = with_rank(df, [desc_nulls_last("value"), "n"], "value", "rank")
        assert_same_rows(collect_rows(ranked_df), expected)
        assert "SinglePartition" not in physical_plan(ranked_df)


@pytest.mark.parametrize("edges_per_batch", [8, 10_000])
def test_connected_components_on_chain_star_and_small_graphs(spark, edges_per_batch):
    expected = [
        range(300),
        range(1000, 1400),
        [-(2**63), 2**63 - 1],
        [5000, 5001, 5002],
    ]
    edges = [(n, n + 1) for n in range(299)] + [(1399, n) for n in range(1000, 1399)]
    edges += [
        (-(2**63), 2**63 - 1),
        (5000, 5001),
        (5001, 5002),
        (5002, 5000),
        (5000, 5000),
    ]
    random.Random(0).shuffle(edges)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)}
    ):
        components_df = connected_components(
            create_dataframe(spark, edges, "a bigint, b bigint")
        )
    actual = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == sorted(map(list, expected))


def reference_sigma_clip(values: list[float], max_passes: int) -> tuple:
    retained, passes = values, 0
    while passes < max_passes and len(retained) > 1:
        mean, stddev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if inliers == retained:
            break
        retained, passes = inliers, passes + 1
    stddev = statistics.stdev(retained) if len(retained) > 1 else None
    return len(values), len(retained), passes, statistics.mean(retained), stddev


@pytest.mark.parametrize("max_passes", [0, 2, 10])
def test_sigma_clip_matches_reference_implementation(spark, max_passes):
    rng = random.Random(0)
    groups = {
        "heavy tail": [round(rng.paretovariate(2), 1) for _ in range(400)],
        "both tails": [0.0] * 50 + [1.0] * 50 + [-40.0, 900.0],
        "constant": [0.1] * 7,
        "lone": [3.0],
        "far from zero": [1e9] * 30 + [1e9 + 0.25],
    }
    histogram = [
        (name, *bucket)
        for name, values in groups.items()
        for bucket in Counter(values).items()
    ]
    df = create_dataframe(spark, histogram, "name string, value double, weight bigint")
    expected = [
        (name, *reference_sigma_clip(values, max_passes))
        for name, values in groups.items()
    ]
    assert_same_rows(collect_rows(sigma_clip(df, "name", 3, max_passes)), expected)


def test_sigma_clip_keeps_values_at_exactly_three_sigma(spark):
    histogram = [
        (f"{mean} ± {offset}", round(mean + sign * offset, 4), weight)
        for mean in (0.3, 7.7, 1234.56)
        for offset in (0.1, 0.7, 1.1)
        for sign, weight in [(-1, 1), (0, 17), (1, 1)]
    ]
    df = create_dataframe(spark, histogram, "name string, value double, weight bigint")
    assert set(collect_rows(sigma_clip(df, "name", 3, 10), "kept", "passes")) == {
        (19, 0)
    }


def collect_trend_rows(spark, points, steps=3):
    fitted_df = create_dataframe(spark, points, "x int, y double").agg(
        fit_linear_regression(col("x"), col("y")).alias("line")
    )
    trend_df = evaluate_fitted_line(fitted_df, col("line"), steps, confidence=0.95)
    return collect_rows(trend_df, "x", "fit", "se_fit", "lower", "upper")


def test_regression_skips_null_points_and_computes_confidence_band(spark):
    _, middle, last = collect_trend_rows(
        spark, [(1, 2.0), (2, 3.0), (3, 7.0), (4, None), (None, 9.0)]
    )
    margin = 12.706204736 * np.sqrt(0.5)
    assert middle == pytest.approx((2, 4, np.sqrt(0.5), 4 - margin, 4 + margin))
    assert last[:2] == pytest.approx((3, 6.5))


def test_regression_has_no_band_for_two_points_and_no_fit_for_constant_x(spark):
    assert collect_trend_rows(spark, [(0, 1.0), (2, 5.0)])[1] == (
        1.0,
        3.0,
        None,
        None,
        None,
    )
    assert (
        collect_trend_rows(spark, [(1, 1.0), (1, 2.0), (1, 4.0)])
        == collect_trend_rows(spark, [])
        == []
    )


def test_validation_reports_all_failed_rules_and_preserves_rows(spark):
    df = create_dataframe(spark, [(2,), (3,), (-1,), (None,)], "n int")
    rules_by_name = {"positive": col("n") > 0, "even": col("n") % 2 == 0}
    valid_df, rejected_df = rules.split_valid(rules.validate(df, rules_by_name))
    assert collect_rows(valid_df) == [(2,)]
    assert collect_rows(rejected_df) == [
        (3, "even"),
        (-1, "positive,even"),
        (None, "positive,even"),
    ]
    assert collect_rows(rules.count_rule_failures(df, rules_by_name)) == [
        ("positive", 4, 2),
        ("even", 4, 3),
    ]


def test_missing_columns_are_null_filled_unless_union_is_strict(spark):
    dfs = [
        create_dataframe(spark, [(1, 2)], "a int, b int"),
        create_dataframe(spark, [(3,)], "b int"),
    ]
    assert collect_rows(union_with_missing_columns(dfs)) == [(1, 2), (None, 3)]
    with pytest.raises(AnalysisException):
        union_all(dfs)


@pytest.mark.parametrize("size", [3_000, 6_000])
def test_count_distinct_keys_scales_partitions_with_input_size(spark, size):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id > 2 THEN string(greatest(id, 5)) END AS key"
    keys = spark.range(size).selectExpr("'a' AS name", key_expr)
    counts = count_distinct_keys(
        keys, create_dataframe(spark, zip("ab"), "name string"), keys_per_task=200
    )
    assert re.search(
        rf"hashpartitioning\([^)]*key#\d+, {size // 200}\)", physical_plan(counts)
    )
    expected = [("a", size, size * 2 // 3 - 1, 2, True), ("b", 0, 0, 0, False)]
    assert_same_rows(collect_rows(counts), expected)
