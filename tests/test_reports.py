"""Tests for reports, charts and audits, using datasets small enough to verify by hand."""

import csv
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tests.messy_shop import generate_fully_priced_tables
from tests.support import assert_same_rows, collect_rows, run_sql
from tillbook.entities import ORDER
from tillbook.jobs import audits, charts, charts_sql, reports
from tillbook.plans import charts as chart_plans
from tillbook.plans import reports as report_plans
from tillbook.sources.literal import create_dataframe
from tillbook.sources.store import open_shop
from tillbook.workflows import report_refresh

DAY = date(2024, 1, 1)


def customer(number):
    return (number, "", "First", "Last", "", None)


def make_product(product_id, price, name="Kite"):
    return (
        product_id,
        1,
        name,
        "",
        DAY,
        None if price is None else Decimal(price),
        "Brand",
    )


def read_export(folder, prefix):
    [export] = folder.glob(f"{prefix}_*.csv")
    parts = sorted(export.glob("part-*")) if export.is_dir() else [export]
    return [
        record
        for part in parts
        for record in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.fixture
def kite_shop(make_data):
    """Create orders of 2 and 5 kites at 10 each, three subcategories, two reviews and 50% off."""
    return make_data(
        shop_order=[("b", DAY, 5, "p", 1), ("a", DAY, 2, "p", 1)],
        shop_customer=[customer(1)],
        shop_address=[("1", "Aby", "X", "", "", 1)],
        shop_product=[make_product("p", "10"), make_product("q", "1", "Ball")],
        shop_category=[(1, "Toys", "")],
        shop_subcategory=[("9", "Nine", 1), ("10", None, 1), ("11", "Eleven", 1)],
        shop_promotion=[("AB12", 1, Decimal("0.5"), None, date(2000, 1, 1))],
        shop_review=[("r1", 1, "q", 2), ("r2", 1, "q", 5)],
    )


def test_sales_detail_fans_out_orders_but_order_facts_do_not(spark, kite_shop):
    detail = collect_rows(charts.sales_detail(spark, kite_shop), "sales_amount")
    assert sorted(detail) == [(10.0,)] * 6 + [(25.0,)] * 6
    facts = collect_rows(charts.order_sales_facts(spark, kite_shop), "sales_amount")
    assert sorted(facts) == [(10.0,), (25.0,)]
    overcount = collect_rows(charts.sales_overcount_by_category(spark, kite_shop))
    assert overcount == [("Toys", 12, 210.0, 2, 35.0, 6.0)]


@pytest.mark.parametrize(
    ("summed", "amount", "units"), [(False, 20.0, 2), (True, 70.0, 7)]
)
def test_legacy_and_summed_measures(spark, kite_shop, summed, amount, units):
    shop = open_shop(spark, kite_shop)
    assert collect_rows(report_plans.most_profitable_products(shop, summed=summed)) == [
        ("Kite", amount)
    ]
    assert collect_rows(report_plans.category_wise_sales(shop, summed)) == [
        (1, "Toys", units)
    ]
    by_parent = collect_rows(chart_plans.units_by_parent_category(shop, summed))
    assert by_parent == [(1, "Toys", "10", None, 3 * units)]


def test_report_is_written_sorted_with_ties_broken_by_key(spark, make_data, tmp_path):
    data_dir = make_data(
        shop_customer=map(customer, range(1, 8)),
        shop_order=[
            (None, None, None, None, customer_id)
            for customer_id in (6, 5, 4, 3, 2, 1, 7, 7)
        ],
    )
    reports.customers_most_orders(spark, data_dir, str(tmp_path / "out"))
    records = read_export(tmp_path / "out", "customers_most_orders")
    assert [record["customer_id"] for record in records] == ["7", "1", "2", "3", "4"]


def test_prices_outside_all_ranges_fall_into_highest_bucket(spark, make_data):
    prices = ["0", "99", "99.5", "100", "1000", "-1", None]
    data_dir = make_data(
        shop_product=[make_product(str(n), price) for n, price in enumerate(prices)]
    )
    expected = [("0-99", 2, 1), ("100-199", 1, 2), ("1000+", 4, 3)]
    assert_same_rows(collect_rows(charts.price_distribution(spark, data_dir)), expected)


@pytest.mark.parametrize("data", ["ordinary", "messy"])
def test_sales_trend_matches_sql_and_band_uses_t_distribution(
    spark, test_data, messy_dir, data
):
    data_dir = messy_dir if data == "messy" else str(test_data / "sf0.001")
    trend = charts.sales_trend(spark, data_dir).collect()
    columns, expected = run_sql(data_dir, charts_sql.SALES_TREND_WITHOUT_BAND)
    assert_same_rows([[row[name] for name in columns] for row in trend], expected)
    assert len(trend) == 80
    for row in trend:
        assert row.upper - row.fit == pytest.approx(row.fit - row.lower)
        assert 1.96 < (row.upper - row.fit) / row.se_fit < 2.1


@pytest.mark.parametrize(
    ("chart", "sql", "column"),
    [
        (charts.sales_by_category, charts_sql.SALES_BY_CATEGORY, "mean_sales"),
        (
            charts.category_reviews_vs_sales,
            charts_sql.CATEGORY_REVIEWS_VS_SALES,
            "color",
        ),
        (
            charts.geographic_sales_bands,
            charts_sql.GEOGRAPHIC_SALES_BANDS,
            "color_condition",
        ),
        (charts.sales_trend, charts_sql.SALES_TREND_WITHOUT_BAND, "mean_sales"),
    ],
    ids=["categories", "reviews", "cities", "trend"],
)
def test_means_and_labels_are_populated_when_no_amount_is_null(
    spark, make_data, chart, sql, column
):
    data_dir = make_data(**generate_fully_priced_tables())
    columns, expected = run_sql(data_dir, sql)
    assert any(row[list(columns).index(column)] is not None for row in expected)
    assert_same_rows(collect_rows(chart(spark, data_dir), *columns), expected)


def test_refresh_is_idempotent_for_same_batch(spark, kite_shop, tmp_path):
    shop = open_shop(spark, kite_shop)
    sales_table = report_refresh.save_product_sales(shop, str(tmp_path / "saved"))
    new_orders = create_dataframe(
        spark, [("c", DAY, 1, "p", 1), ("d", DAY, 3, "q", 1)], ORDER.schema
    )
    for _ in range(2):
        report_refresh.refresh_product_sales(sales_table, shop, new_orders, batch_id=1)
        expected = [("p", "Kite", 8, 1, "updated"), ("q", "Ball", 3, 3, "inserted")]
        assert_same_rows(collect_rows(sales_table.read()), expected)


def test_custom_rules_partition_orders_by_outcome(spark, kite_shop, tmp_path):
    rules = {"large": expr("quantity * price > 30")}
    rejected_df = audits.validate_orders_custom_rules(
        spark, kite_shop, str(tmp_path / "out"), rules
    )
    assert collect_rows(rejected_df, "order_id", "failed_rules") == [("a", "large")]
    [passed_dir] = (tmp_path / "out").glob("validated_orders_*/outcome=passed")
    assert collect_rows(spark.read.parquet(str(passed_dir)), "order_id") == [("b",)]


def test_audit_counts_stored_rows_violating_upload_rules(spark, make_data):
    data_dir = make_data(
        shop_order=[("a", DAY, 11, " ", 1), (None, None, 10, "p", None)] * 2
    )
    counts = collect_rows(
        audits.audit_stored_rules(spark, data_dir).filter("row_count > 0")
    )
    validated_columns = ("order_id", "order_date", "quantity", "product_id")
    assert_same_rows(
        counts, [("shop_order", column, 4, 2) for column in validated_columns]
    )
