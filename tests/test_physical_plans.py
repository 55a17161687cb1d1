"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import physical_plan, settings, disable_broadcast_joins
from tillbook.entities import ORDER
from tillbook.jobs import analytics
from tillbook.jobs import estimates as estimate_jobs
from tillbook.operators import joins
from tillbook.operators.line_checks import validate_lines, get_valid_rows
from tillbook.plans import (
    categories,
    charts,
    customers,
    estimates,
    orders,
    products,
    reports,
    sales,
    sales_totals,
    store_quality,
)
from tillbook.sources.store import open_shop
from tillbook.sources.uploads import read_upload_lines

PLAN_BUILDERS = [
    *reports.REPORTS.values(),
    sales.sales_detail,
    sales.seller_detail,
    sales.order_facts,
    sales_totals.overcount_by_category,
    charts.units_by_parent_category,
    charts.category_units_over_time,
    orders.fulfilment_by_month,
    products.top_per_category_and_month,
    products.reviews_vs_sales,
    products.seller_scorecard,
    categories.units_and_revenue,
    categories.promotion_discount_cost,
    customers.spend_bands,
    customers.regional_subtotals,
    estimates.buyers_by_category_month,
    store_quality.foreign_key_orphans,
]


@pytest.fixture(scope="module")
def shop(spark, messy_dir):
    return open_shop(spark, messy_dir)


@pytest.mark.parametrize("plan", PLAN_BUILDERS, ids=lambda plan: plan.__name__)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(spark, shop, plan):
    with disable_broadcast_joins(spark):
        plan_text = physical_plan(plan(shop))
    assert not re.search(
        "Broadcast|CartesianProduct|EvalPython|InPandas|collect_list", plan_text
    )


def test_scans_prune_unused_columns(shop):
    plan_text = physical_plan(reports.product_sales_rank(shop))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert sorted(schemas) == [
        "product_id:string,product_name:string",
        "quantity:int,product_id:string",
    ]


def test_top_n_limit_is_applied_before_shuffle(shop):
    assert "TakeOrderedAndProject" in physical_plan(reports.rank_order_value(shop))
    per_group_plan = physical_plan(products.top_per_category_and_month(shop))
    assert re.search(r"WindowGroupLimit .* Partial", per_group_plan)


def test_hot_product_key_is_salted_when_products_cannot_be_broadcast(spark, shop):
    with disable_broadcast_joins(spark):
        plan_text = physical_plan(orders.priced_orders(shop).select("value"))
    assert "ReadSchema: struct<quantity:int,product_id:string>" in plan_text
    assert re.search(r"hashpartitioning\(product_id#\d+, _salt", plan_text)


def test_filter_on_validated_lines_does_not_reparse_them(spark, messy_dir):
    validated_df = validate_lines(read_upload_lines(spark, messy_dir), [ORDER])
    plan_text = physical_plan(get_valid_rows(validated_df, ORDER).where("quantity > 1"))
    filters = [line for line in plan_text.splitlines() if re.search(r"- Filter ", line)]
    assert filters and not any("line_text" in line for line in filters)
    assert re.search(r"PushedFilters: \[[^]]*folder", plan_text)


def test_line_validation_is_not_evaluated_in_interpreted_generator(spark, messy_dir):
    plan_text = physical_plan(
        validate_lines(read_upload_lines(spark, messy_dir), [ORDER])
    )
    assert "RLIKE" in plan_text and not re.search(r"Generate .*RLIKE", plan_text)


@pytest.mark.parametrize(
    "job",
    [
        analytics.monthly_category_growth,
        analytics.category_trend_lines,
        estimate_jobs.forecast_category_orders,
    ],
    ids=lambda job: job.__name__,
)
def test_date_filter_is_pushed_down_through_salted_join(spark, messy_dir, job):
    with disable_broadcast_joins(spark), settings(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    ):
        plan_text = physical_plan(job(spark, messy_dir))
    assert "_salt" in plan_text
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date.*LessThanOrEqual", plan_text
    )


def test_sales_detail_sketches_only_base_tables_once_each(
    spark, messy_dir, monkeypatch
):
    original_sketch = joins.frequent_value_lists
    scanned_files = []

    def capture_input_files(df, *args):
        scanned_files.append(df.inputFiles())
        return original_sketch(df, *args)

    monkeypatch.setattr(joins, "frequent_value_lists", capture_input_files)
    with disable_broadcast_joins(spark):
        sales.sales_detail(open_shop(spark, messy_dir))
    assert (
        len(scanned_files)
        == len(sum(scanned_files, []))
        == len(set(sum(scanned_files, [])))
        == 6
    )


def make_skewed_tables(num_rows: int = 900) -> dict:
    """Build single-file tables where a third of the rows reference product 0 and customer 0."""
    key_pairs = [(i, i if i % 3 else 0) for i in range(num_rows)]
    return {
        "shop_product": [(f"p{i}", *[None] * 6) for i in range(num_rows)],
        "shop_customer": [(i, "", "", "", "", None) for i in range(num_rows)],
        "shop_address": [(f"a{i}", "", "", "", "", i) for i in range(num_rows)],
        "shop_provide": [
            (f"f{i}", None, f"p{foreign_key}") for i, foreign_key in key_pairs
        ],
        "shop_review": [
            (f"r{i}", foreign_key, f"p{foreign_key}", 5) for i, foreign_key in key_pairs
        ],
        "shop_order": [
            (f"o{i}", None, 1, f"p{foreign_key}", foreign_key)
            for i, foreign_key in key_pairs
        ],
    }


@pytest.mark.parametrize("threshold", ["-1", "10m"], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize(
    "plan", [sales.seller_detail, sales.sales_detail], ids=lambda f: f.__name__
)
def test_key_skewed_on_both_sides_is_spread_across_partitions(
    spark, make_data, plan, threshold
):
    shop = open_shop(spark, make_data(**make_skewed_tables()))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, conf):
        partition_sizes = dict(
            plan(shop).groupBy(spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) >= 300 * 300 and max(partition_sizes) < 0.15 * sum(
        partition_sizes
    )
