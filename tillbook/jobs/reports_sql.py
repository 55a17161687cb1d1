"""DuckDB SQL reference queries for the report jobs."""

from tillbook.jobs import charts_sql
from tillbook.jobs.loads_sql import ADDED_ORDERS, loaded_rows
from tillbook.jobs.uploads_sql import TABLES, union_all

PRICED_ORDERS = """
SELECT *, quantity * price::decimal(20, 4) AS amount
FROM shop_order JOIN shop_product USING (product_id)
"""

RANK_ORDER_VALUE = f"""
SELECT order_id, customer_id, sum(amount)::double AS total_value
FROM ({PRICED_ORDERS}) GROUP BY ALL
ORDER BY sum(amount) DESC NULLS LAST, order_id NULLS LAST, customer_id NULLS LAST LIMIT 10
"""

CUSTOMERS_MOST_ORDERS = """
SELECT customer_id, first_name, last_name, count(*) AS number_of_orders
FROM shop_order JOIN shop_customer USING (customer_id) GROUP BY ALL
ORDER BY number_of_orders DESC, customer_id LIMIT 5
"""

MOST_PROFITABLE_PRODUCTS = f"""
SELECT product_name, amount::double AS total_amount_sold
FROM ({PRICED_ORDERS})
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_name ORDER BY order_id NULLS LAST, amount NULLS LAST)
ORDER BY amount DESC NULLS LAST, product_name NULLS LAST LIMIT 5
"""

TOP_PRODUCT_NAMES_BY_REVENUE = f"""
SELECT product_name, sum(amount)::double AS total_amount_sold
FROM ({PRICED_ORDERS}) GROUP BY ALL
ORDER BY sum(amount) DESC NULLS LAST, product_name NULLS LAST LIMIT 5
"""

PRODUCTS_HIGHEST_REVIEWS = """
SELECT min(product_id) AS product_id, product_name, avg(review_score) AS avg_review_rating
FROM shop_review JOIN shop_product USING (product_id) GROUP BY product_name
ORDER BY avg_review_rating DESC NULLS LAST, product_name NULLS LAST LIMIT 5
"""

PRODUCT_SALES_RANK = f"""
SELECT product_id, product_name, sum(quantity)::bigint AS quantity_sold
FROM ({PRICED_ORDERS}) GROUP BY ALL ORDER BY quantity_sold DESC NULLS LAST, product_id
"""

CATEGORY_WISE_SALES = f"""
SELECT category_id, category_name, count(quantity) AS total_sold_unit
FROM ({charts_sql.CATEGORISED_ORDERS}) GROUP BY ALL ORDER BY total_sold_unit DESC, category_id
"""

SALES_PER_BRAND = f"""
SELECT brand, count(*) AS order_count, count(DISTINCT product_id) AS product_count,
       sum(quantity)::bigint AS units, sum(amount)::double AS revenue
FROM ({PRICED_ORDERS}) GROUP BY brand
"""

REFRESHED_PRODUCT_SALES = f"""
SELECT product_id, product_name, sum(quantity)::bigint AS quantity_sold,
       coalesce(sum(quantity) FILTER (is_new), 0)::bigint AS added_quantity,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (SELECT *, false AS is_new FROM shop_order UNION ALL SELECT *, true FROM ({ADDED_ORDERS}))
JOIN shop_product USING (product_id)
GROUP BY product_id, product_name
"""

# Report name -> (query, CSV header).
_REPORTS = {
    "rank_order_value": (RANK_ORDER_VALUE, "order_id,customer_id,total_value"),
    "customers_most_orders": (
        CUSTOMERS_MOST_ORDERS,
        "customer_id,first_name,last_name,number_of_orders",
    ),
    "most_profitable_products": (
        MOST_PROFITABLE_PRODUCTS,
        "product_name,total_amount_sold",
    ),
    "products_highest_reviews": (
        PRODUCTS_HIGHEST_REVIEWS,
        "product_id,product_name,avg_review_rating",
    ),
    "product_sales_rank": (PRODUCT_SALES_RANK, "product_id,product_name,quantity_sold"),
    "category_wise_sales": (
        CATEGORY_WISE_SALES,
        "category_id,category_name,total_sold_unit",
    ),
}

# Chart dataset name -> (query, file name prefix).
_CHARTS = {
    "sales_by_category": (charts_sql.SALES_BY_CATEGORY, "sales_trend_by_category"),
    "units_by_parent_category": (
        charts_sql.UNITS_BY_PARENT_CATEGORY,
        "sales_unit_by_category",
    ),
    "geographic_sales_bands": (
        charts_sql.GEOGRAPHIC_SALES_BANDS,
        "geographical_sales_heatmap",
    ),
    "sales_by_country": (charts_sql.SALES_BY_COUNTRY, "sales_by_country"),
    "category_reviews_vs_sales": (
        charts_sql.CATEGORY_REVIEWS_VS_SALES,
        "category_by_review",
    ),
    "sales_by_date": (charts_sql.SALES_BY_DATE, "sales_by_date"),
    "sales_trend": (charts_sql.SALES_TREND_WITHOUT_BAND, "sales_trend_over_time"),
    "monthly_sales": (charts_sql.MONTHLY_SALES, "total_sales_by_year_and_month"),
    "category_units_over_time": (
        charts_sql.CATEGORY_UNITS_OVER_TIME,
        "unit_sold_by_category",
    ),
    "price_distribution": (charts_sql.PRICE_DISTRIBUTION, "price_distribution"),
    "customers_per_city": (
        charts_sql.CUSTOMERS_PER_CITY,
        "number_of_customer_each_city",
    ),
}

EXPORTED_REPORTS = union_all(
    f"""SELECT '{name}' AS report, '{name}_2024-08-01_06_05_09.csv' AS output_name,
               '{header}' AS header_names, count(*) AS row_count,
               sum({header.split(",")[-1]})::double AS total
        FROM ({query})""" for name, (query, header) in _REPORTS.items()
)

EXPORTED_CHART_DATASETS = union_all(
    f"""SELECT '{name}' AS dataset, '{prefix}_2024-08-01_06_05.csv' AS output_name,
               count(*) AS row_count
        FROM ({query})""" for name, (query, prefix) in _CHARTS.items()
)

_LOADED_TABLE_CTES = ",\n".join(
    f"loaded_{table} AS MATERIALIZED ({loaded_rows(folder)})"
    for folder, table in TABLES.items()
)
_LOADED_TABLE_ALIASES = ", ".join(
    f"{name} AS (FROM loaded_{name})" for name in TABLES.values()
)
_TABLE_ROW_COUNTS = union_all(
    f"SELECT 'table', '{table}', count(*), NULL FROM {table}"
    for table in TABLES.values()
)

UPDATE_SUMMARY = f"""
WITH {_LOADED_TABLE_CTES}
SELECT * FROM (
    WITH {_LOADED_TABLE_ALIASES}
    SELECT 'report' AS kind, report AS name, row_count, total FROM ({EXPORTED_REPORTS})
    UNION ALL
    SELECT 'chart', dataset, row_count, NULL FROM ({EXPORTED_CHART_DATASETS})
    UNION ALL
    {_TABLE_ROW_COUNTS})
"""


def _report_records_query(name: str) -> str:
    query, header = _REPORTS[name]
    item_column, *detail_columns, value_column = header.split(",")
    return f"""
SELECT '{name}' AS report, {item_column}::string AS item, {[*detail_columns, "NULL"][0]}::string AS detail,
       row_number() OVER () AS position, {value_column}::double AS value
FROM ({query})
"""


_ALL_REPORT_RECORDS = union_all(map(_report_records_query, _REPORTS))

REPORT_CHANGES = f"""
WITH {_LOADED_TABLE_CTES}
SELECT report, item, detail,
       min(position) FILTER (NOT is_new) AS old_position,
       min(position) FILTER (is_new) AS new_position,
       min(value) FILTER (NOT is_new) AS old_value, min(value) FILTER (is_new) AS new_value
FROM (SELECT false AS is_new, * FROM ({_ALL_REPORT_RECORDS})
      UNION ALL
      (WITH {_LOADED_TABLE_ALIASES} SELECT true, * FROM ({_ALL_REPORT_RECORDS})))
GROUP BY ALL
"""
