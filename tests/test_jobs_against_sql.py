"""Test every job expressible in SQL against its reference query on ordinary, messy and empty data."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    disable_broadcast_joins,
    write_tables,
)
from tillbook.jobs import (
    analytics,
    analytics_sql,
    audits,
    audits_sql,
    charts,
    charts_sql,
    loads,
    loads_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)

SQL = {
    reports.update_store_and_reports: reports_sql.UPDATE_SUMMARY,
    reports.export_reports: reports_sql.EXPORTED_REPORTS,
    reports.export_chart_datasets: reports_sql.EXPORTED_CHART_DATASETS,
    reports.refresh_product_sales_rank: reports_sql.REFRESHED_PRODUCT_SALES,
    reports.rank_order_value: reports_sql.RANK_ORDER_VALUE,
    reports.customers_most_orders: reports_sql.CUSTOMERS_MOST_ORDERS,
    reports.most_profitable_products: reports_sql.MOST_PROFITABLE_PRODUCTS,
    reports.products_highest_reviews: reports_sql.PRODUCTS_HIGHEST_REVIEWS,
    reports.product_sales_rank: reports_sql.PRODUCT_SALES_RANK,
    reports.category_wise_sales: reports_sql.CATEGORY_WISE_SALES,
    reports.top_product_names_by_revenue: reports_sql.TOP_PRODUCT_NAMES_BY_REVENUE,
    reports.compare_report_runs: reports_sql.REPORT_CHANGES,
    reports.run_sql_over_store: reports_sql.SALES_PER_BRAND,
    charts.sales_detail: charts_sql.SALES_DETAIL,
    charts.seller_detail: charts_sql.SELLER_DETAIL,
    charts.order_sales_facts: charts_sql.ORDER_SALES_FACTS,
    charts.sales_overcount_by_category: charts_sql.SALES_OVERCOUNT_BY_CATEGORY,
    charts.sales_by_category: charts_sql.SALES_BY_CATEGORY,
    charts.units_by_parent_category: charts_sql.UNITS_BY_PARENT_CATEGORY,
    charts.geographic_sales_bands: charts_sql.GEOGRAPHIC_SALES_BANDS,
    charts.sales_by_country: charts_sql.SALES_BY_COUNTRY,
    charts.category_reviews_vs_sales: charts_sql.CATEGORY_REVIEWS_VS_SALES,
    charts.sales_by_date: charts_sql.SALES_BY_DATE,
    charts.monthly_sales: charts_sql.MONTHLY_SALES,
    charts.category_units_over_time: charts_sql.CATEGORY_UNITS_OVER_TIME,
    charts.price_distribution: charts_sql.PRICE_DISTRIBUTION,
    charts.customers_per_city: charts_sql.CUSTOMERS_PER_CITY,
    loads.create_store_tables: loads_sql.STORE_DESCRIPTION,
    loads.load_customers: loads_sql.ADDED_CUSTOMERS,
    loads.load_categories: loads_sql.ADDED_CATEGORIES,
    loads.load_products: loads_sql.ADDED_PRODUCTS,
    loads.load_promotions: loads_sql.ADDED_PROMOTIONS,
    loads.load_addresses: loads_sql.ADDED_ADDRESSES,
    loads.load_shipments: loads_sql.ADDED_SHIPMENTS,
    loads.load_orders: loads_sql.ADDED_ORDERS,
    loads.load_subcategories: loads_sql.ADDED_SUBCATEGORIES,
    loads.load_provides: loads_sql.ADDED_PROVIDES,
    loads.load_reviews: loads_sql.ADDED_REVIEWS,
    loads.load_sellers: loads_sql.ADDED_SELLERS,
    loads.load_billings: loads_sql.ADDED_BILLINGS,
    loads.load_all_uploads: loads_sql.LOAD_STATUS,
    loads.resume_stopped_load: loads_sql.RESUMED_LOAD,
    loads.load_orders_week_by_week: loads_sql.ORDERS_ADDED_WEEKLY,
    loads.load_orders_day_first_dates: loads_sql.ORDERS_ADDED_WITH_DAY_FIRST_DATES,
    loads.load_all_or_nothing: loads_sql.ALL_OR_NOTHING_LOAD,
    loads.load_branch_all_or_nothing: loads_sql.BRANCH_ALL_OR_NOTHING_LOAD,
    loads.load_clean_files_only: loads_sql.CLEAN_FILES_LOAD,
    loads.apply_corrections_with_history: loads_sql.CORRECTED_ROW_VERSIONS,
    loads.enforce_store_keys: loads_sql.KEY_CONSTRAINT_VIOLATIONS,
    audits.audit_foreign_keys: audits_sql.FOREIGN_KEY_ORPHANS,
    audits.audit_primary_keys: audits_sql.STORED_KEY_COUNTS,
    audits.audit_stored_rules: audits_sql.STORED_RULE_FAILURES,
    audits.double_entered_orders: audits_sql.DOUBLE_ENTERED_ORDERS,
    audits.orphan_orders_awaiting_parents: audits_sql.ORPHANS_AWAITING_PARENTS,
    audits.check_stored_customers: audits_sql.STORED_CUSTOMER_FLAGS,
    audits.validate_orders_custom_rules: audits_sql.IMPLAUSIBLE_ORDERS,
    analytics.rank_all_orders: analytics_sql.ALL_ORDERS_RANKED,
    analytics.order_fulfilment_by_month: analytics_sql.ORDER_FULFILMENT_BY_MONTH,
    analytics.product_revenue_rank: analytics_sql.PRODUCT_REVENUE_RANK,
    analytics.top_products_per_category: analytics_sql.TOP_PRODUCTS_PER_CATEGORY,
    analytics.price_histogram: analytics_sql.PRICE_HISTOGRAM,
    analytics.product_reviews_vs_sales: analytics_sql.PRODUCT_REVIEWS_VS_SALES,
    analytics.seller_scorecard: analytics_sql.SELLER_SCORECARD,
    analytics.category_units_and_revenue: analytics_sql.CATEGORY_UNITS_AND_REVENUE,
    analytics.category_trend_lines: analytics_sql.CATEGORY_TREND_LINES,
    analytics.monthly_category_growth: analytics_sql.MONTHLY_CATEGORY_GROWTH,
    analytics.promotion_discount_cost: analytics_sql.PROMOTION_DISCOUNT_COST,
    analytics.trim_order_value_outliers: analytics_sql.TYPICAL_ORDER_VALUES,
    analytics.customer_spend_bands: analytics_sql.CUSTOMER_SPEND_BANDS,
    analytics.customer_cohort_retention: analytics_sql.CUSTOMER_COHORT_RETENTION,
    analytics.regional_revenue_subtotals: analytics_sql.REGIONAL_REVENUE_SUBTOTALS,
    analytics.duplicate_customer_groups: analytics_sql.DUPLICATE_CUSTOMER_GROUPS,
    streams.stream_load_orders: streams_sql.ORDERS_ADDED_ON_ARRIVAL,
    streams.stream_load_all_with_restart: streams_sql.STREAMED_LOAD_OUTCOME,
    streams.stream_load_landing_zone: streams_sql.STREAMED_LOAD_OUTCOME,
    streams.stream_load_branch_uploads: streams_sql.STREAMED_BRANCH_OUTCOME,
    streams.stream_upload_quality_by_day: streams_sql.UPLOAD_QUALITY_BY_DAY,
    streams.stream_category_units: streams_sql.DAILY_CATEGORY_ORDERS,
    streams.stream_customer_order_counts: streams_sql.CUSTOMER_ORDER_COUNTS,
    streams.stream_sales_with_late_parents: streams_sql.CATEGORY_SALES_WITH_LATE_PARENTS,
    streams.stream_match_orders_to_bills: streams_sql.ORDERS_MATCHED_TO_BILLS,
}


@pytest.fixture(scope="module", params=["ordinary", "messy", "empty"])
def outcomes(request, spark, test_data, messy_dir, tmp_path_factory):
    """Run the selected jobs concurrently and yield the data directory and a future per job.

    Automatic broadcast joins are disabled for the messy dataset to exercise the join
    strategies used for large tables.
    """
    data_dir = {
        "ordinary": str(test_data / "sf0.001"),
        "messy": messy_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }[request.param]

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df.dtypes, collect_rows(result_df)

    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items]
    selected_jobs = [case["job"] for case in cases if case["outcomes"] == request.param]
    conf_context = (
        disable_broadcast_joins(spark) if request.param == "messy" else nullcontext()
    )
    with conf_context, ThreadPoolExecutor(5) as pool:
        yield data_dir, {job: pool.submit(run_job, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(outcomes, job):
    data_dir, futures = outcomes
    expected_schema, expected_rows = run_sql(data_dir, SQL[job])
    schema, rows = futures[job].result()
    assert schema == list(expected_schema.items())
    assert_same_rows(rows, expected_rows)
