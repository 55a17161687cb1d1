"""Jobs that write reports. Without ``output_dir`` they write to a new folder on shared storage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.entities import ORDER
from tillbook.jobs.defaults import EXPORT_TIMESTAMP
from tillbook.operators.frames import summarise_frames
from tillbook.operators.loading import load_uploads
from tillbook.plans import reports
from tillbook.sources.exports import Export, OutputFolder
from tillbook.sources.landing_writer import write_landing_zone
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import Scratch, checkpoint
from tillbook.sources.store import Shop, Store, open_shop
from tillbook.sources.uploads import read_upload_lines
from tillbook.workflows import publishing, report_changes, report_refresh

SALES_PER_BRAND = """
SELECT p.brand,
       sum(o.orders) AS order_count,
       count(*) AS product_count,
       sum(o.units) AS units,
       CAST(sum(o.units * p.price) AS double) AS revenue
FROM (SELECT product_id, count(*) AS orders, sum(quantity) AS units
      FROM SHOP_ORDER GROUP BY product_id) AS o
JOIN Shop_Product AS p ON p.product_id = o.product_id
GROUP BY p.brand
"""


def rank_order_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the top ten orders by value at list price."""
    return _publish_report("rank_order_value", spark, data_dir, output_dir)


def customers_most_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the five customers who placed the most orders."""
    return _publish_report("customers_most_orders", spark, data_dir, output_dir)


def most_profitable_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the top five product names, each ranked by the value of a single order."""
    return _publish_report("most_profitable_products", spark, data_dir, output_dir)


def products_highest_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the five product names with the highest mean review score."""
    return _publish_report("products_highest_reviews", spark, data_dir, output_dir)


def product_sales_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the units sold per ordered product, in descending order."""
    return _publish_report("product_sales_rank", spark, data_dir, output_dir)


def category_wise_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the order count per category."""
    return _publish_report("category_wise_sales", spark, data_dir, output_dir)


def top_product_names_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by revenue across all orders rather than a single one."""
    return reports.most_profitable_products(open_shop(spark, data_dir), summed=True)


def export_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = EXPORT_TIMESTAMP,
) -> DataFrame:
    """Write all six ranking reports and verify each by reading it back."""
    shop = open_shop(spark, data_dir).pinned()
    exports = publishing.write_reports(shop, OutputFolder.of(spark, output_dir, clock))
    return _verify_exports(spark, exports, totals=True).withColumnRenamed(
        "name", "report"
    )


def export_chart_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = EXPORT_TIMESTAMP,
) -> DataFrame:
    """Write all chart datasets from one store snapshot and verify each by reading it back."""
    shop = open_shop(spark, data_dir).pinned()
    exports = publishing.write_chart_datasets(
        shop, OutputFolder.of(spark, output_dir, clock)
    )
    summary_df = _verify_exports(spark, exports, totals=False).withColumnRenamed(
        "name", "dataset"
    )
    return summary_df.select("dataset", "output_name", "row_count")


def update_store_and_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = EXPORT_TIMESTAMP,
) -> DataFrame:
    """Stage pending uploads in a landing zone, load them and write all outputs."""
    with Scratch(spark) as scratch:
        upload_dir = scratch.path("uploads")
        write_landing_zone(read_upload_lines(spark, data_dir), upload_dir)
        store = Store.writable_copy(spark, data_dir)
        return publishing.load_and_publish(
            store, upload_dir, OutputFolder.of(spark, output_dir, clock)
        )


def compare_report_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime = EXPORT_TIMESTAMP,
) -> DataFrame:
    """Write the rankings before a load and a day after it, and compare the two runs.

    The result shows which items entered, left or changed position in each ranking.
    """
    store = Store.writable_copy(spark, data_dir)
    output_before = OutputFolder.of(spark, output_dir, clock)
    output_after = OutputFolder(output_before.root, clock + timedelta(days=1))
    publishing.write_reports(Shop(store.read).pinned(), output_before)
    load_uploads(store, read_upload_lines(spark, data_dir))
    publishing.write_reports(Shop(store.read).pinned(), output_after)
    return report_changes.compare_runs(
        spark, output_before.root, output_before.clock, output_after.clock
    )


def refresh_product_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the product sales report, load pending orders and merge them in incrementally."""
    shop = open_shop(spark, data_dir)
    sales_table = report_refresh.save_product_sales(
        shop, Scratch(spark).path("product_sales_rank")
    )
    store = Store.writable_copy(spark, data_dir)
    [load_result] = load_uploads(store, read_upload_lines(spark, data_dir), [ORDER])
    report_refresh.refresh_product_sales(
        sales_table, shop, load_result.added, batch_id=1
    )
    return sales_table.read()


def run_sql_over_store(
    spark: SparkSession, data_dir: str, statement: str = SALES_PER_BRAND
) -> DataFrame:
    """Run ad hoc SQL that references the stored tables by name. Defaults to sales per brand."""
    return open_shop(spark, data_dir).sql(statement)


def _publish_report(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    report_df = checkpoint(reports.REPORTS[name](open_shop(spark, data_dir)))
    publishing.write_report(name, report_df, OutputFolder.of(spark, output_dir))
    return report_df


def _verify_exports(
    spark: SparkSession, exports: dict[str, Export], totals: bool
) -> DataFrame:
    metadata_df = create_dataframe(
        spark,
        [
            (name, export.name, ",".join(export.rows.columns))
            for name, export in exports.items()
        ],
        "name string, output_name string, header_names string",
    )
    stats_df = summarise_frames(
        {name: export.rows for name, export in exports.items()}, totals
    )
    return metadata_df.join(stats_df, "name")
