"""Writing the reports and chart datasets, and the whole run from uploads to those files."""

from collections import ChainMap
from collections.abc import Callable
from functools import partial
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillbook.entities import ENTITIES
from tillbook.operators.frames import summarise_frames, union_all
from tillbook.operators.loading import load_uploads, build_status_df
from tillbook.plans import charts, sales_totals
from tillbook.plans.reports import REPORTS
from tillbook.session import run_concurrently
from tillbook.sources.exports import TIMESTAMP_FORMAT_MINUTES, Export, OutputFolder
from tillbook.sources.landing import scan_landing_zone
from tillbook.sources.scratch import Scratch
from tillbook.sources.store import Shop, Store

# The chart datasets whose files are known under another prefix than the dataset's name.
CHART_PREFIXES = {
    "sales_by_category": "sales_trend_by_category",
    "units_by_parent_category": "sales_unit_by_category",
    "geographic_sales_bands": "geographical_sales_heatmap",
    "category_reviews_vs_sales": "category_by_review",
    "sales_trend": "sales_trend_over_time",
    "monthly_sales": "total_sales_by_year_and_month",
    "category_units_over_time": "unit_sold_by_category",
    "customers_per_city": "number_of_customer_each_city",
}
_DAILY_SALES_CHARTS = (charts.sales_trend, charts.sales_by_date, charts.monthly_sales)
_TABLE_CHARTS = (
    charts.units_by_parent_category,
    charts.category_units_over_time,
    charts.price_distribution,
    charts.customers_per_city,
)


def load_and_publish(store: Store, upload_dir: str, output: OutputFolder) -> DataFrame:
    """Load the uploads in a landing zone, then write all reports and chart datasets.

    Each entity's load status is written beside them. The result has one row per table, report and
    chart, with its ``row_count`` as read back and, for a report, the ``total`` of its last column.
    """
    spark = store.spark
    loads = load_uploads(store, scan_landing_zone(spark, upload_dir))
    shop = Shop(store.read).pinned()
    status = build_status_df(spark, loads).coalesce(1)
    writers = [
        partial(write_chart_datasets, shop, output),
        partial(write_reports, shop, output),
        partial(output.write_csv, status, "load_status", single_file=True),
    ]
    datasets, reports, _ = run_concurrently(spark, call, writers)
    tables = {entity.table: shop.table(entity) for entity in ENTITIES}
    kinds = {
        "table": summarise_frames(tables),
        "report": summarise_frames(
            {name: export.rows for name, export in reports.items()}, totals=True
        ),
        "chart": summarise_frames(
            {name: export.rows for name, export in datasets.items()}
        ),
    }
    return union_all(
        rows.select(lit(kind).alias("kind"), "*") for kind, rows in kinds.items()
    )


def write_report(name: str, rows: DataFrame, output: OutputFolder) -> Export:
    """Write a ranking report: as one file, unless it has a row for every product."""
    return output.write_csv(rows, name, single_file=name != "product_sales_rank")


def write_reports(shop: Shop, output: OutputFolder) -> dict[str, Export]:
    """Write the six ranking reports, and return the exports by report name."""

    def write(name: str) -> Export:
        return write_report(name, REPORTS[name](shop), output)

    return dict(
        zip(REPORTS, run_concurrently(shop.orders.sparkSession, write, REPORTS))
    )


def write_chart_datasets(shop: Shop, output: OutputFolder) -> dict[str, Export]:
    """Write the eleven chart datasets, and return the exports by dataset name.

    The seven sales charts share one join of orders to parcels and two small tables of totals. Each
    dataset is written as soon as what it needs is there.
    """
    spark = shop.orders.sparkSession

    def write_all(source: Shop | DataFrame, *datasets: Callable) -> dict[str, Export]:
        def write(chart: Callable) -> tuple[str, Export]:
            prefix = CHART_PREFIXES.get(chart.__name__, chart.__name__)
            return chart.__name__, output.write_csv(
                chart(source), prefix, TIMESTAMP_FORMAT_MINUTES
            )

        return dict(run_concurrently(spark, write, datasets))

    def side_by_side(*branches: Callable[[], dict[str, Export]]) -> dict[str, Export]:
        return dict(ChainMap(*run_concurrently(spark, call, branches)))

    def by_category(orders: DataFrame) -> dict[str, Export]:
        totals = sales_totals.category_totals(shop, orders, "order_date").drop(
            "sales_rows"
        )
        daily = scratch.stage(totals)
        overall = sales_totals.roll_up(daily, "category_name")
        return side_by_side(
            partial(write_all, daily, *_DAILY_SALES_CHARTS),
            partial(
                write_all,
                overall,
                charts.sales_by_category,
                charts.category_reviews_vs_sales,
            ),
        )

    def by_place(orders: DataFrame) -> dict[str, Export]:
        places = scratch.stage(sales_totals.location_totals(shop, orders))
        return write_all(places, charts.geographic_sales_bands, charts.sales_by_country)

    def sales() -> dict[str, Export]:
        orders = scratch.stage(sales_totals.orders_with_fanout(shop))
        return side_by_side(partial(by_category, orders), partial(by_place, orders))

    with Scratch(spark) as scratch:
        return side_by_side(sales, partial(write_all, shop, *_TABLE_CHARTS))
