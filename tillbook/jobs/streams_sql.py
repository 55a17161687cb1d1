"""DuckDB SQL reference queries for the final output of the streaming jobs."""

from tillbook.jobs.charts_sql import CATEGORISED_ORDERS
from tillbook.jobs.loads_sql import (
    LOAD_STATUS,
    added_rows,
    line_outcomes,
    for_branch_uploads,
)
from tillbook.jobs.uploads_sql import (
    ALL_VALIDATED_LINES,
    TABLES,
    validated_lines,
    column_names,
)

ORDERS_ADDED_ON_ARRIVAL = added_rows(
    "order_data", line_outcomes("order_data", first_by="uploaded_at, file_name")
)

STREAMED_LOAD_OUTCOME = f"""
SELECT folder, inserted, rejected AS quarantined, rows_after FROM ({LOAD_STATUS})
"""

STREAMED_BRANCH_OUTCOME = for_branch_uploads(STREAMED_LOAD_OUTCOME)

UPLOAD_QUALITY_BY_DAY = f"""
SELECT folder, (uploaded_at AT TIME ZONE 'UTC')::date AS upload_day, count(*) AS rows_read,
       count(*) FILTER (NOT valid) AS invalid_rows, invalid_rows / rows_read AS invalid_share
FROM ({ALL_VALIDATED_LINES}) GROUP BY 1, 2
"""

DAILY_CATEGORY_ORDERS = f"""
SELECT order_date, category_id, category_name, count(*) AS order_count,
       sum(quantity)::bigint AS units_sold
FROM ({CATEGORISED_ORDERS}) GROUP BY ALL
"""

CUSTOMER_ORDER_COUNTS = """
SELECT customer_id, first_name, last_name, count(*) AS number_of_orders,
       max(order_date) AS last_order_date
FROM shop_order JOIN shop_customer USING (customer_id) GROUP BY ALL
"""

ORDERS_MATCHED_TO_BILLS = f"""
SELECT order_id, order_seen_at, bill_seen_at,
       (bill_seen_at <= order_seen_at + INTERVAL 72 HOUR) IS NOT TRUE AS overdue
FROM (SELECT order_id, min(uploaded_at AT TIME ZONE 'UTC') AS order_seen_at
      FROM ({validated_lines("order_data")}) WHERE valid GROUP BY 1)
LEFT JOIN (SELECT order_id, min(uploaded_at AT TIME ZONE 'UTC') AS bill_seen_at
           FROM ({validated_lines("transaction_billing_data")}) WHERE valid GROUP BY 1)
USING (order_id)
"""


def _rows_with_arrival_time(folder: str) -> str:
    return f"""(
SELECT *, '-infinity'::timestamptz AS arrived FROM {TABLES[folder]}
UNION ALL
SELECT {", ".join(column_names(folder))}, uploaded_at
FROM ({line_outcomes(folder, first_by="uploaded_at, file_name")}) WHERE outcome = 'inserted')"""


CATEGORY_SALES_WITH_LATE_PARENTS = f"""
SELECT c.category_id, strftime(order_date, '%Y-%m') AS year_month, count(*) AS order_count,
       sum(quantity)::bigint AS units_sold,
       sum(quantity * price::decimal(20, 4))::double AS revenue,
       count(c.category_id) FILTER (o.arrived < p.arrived OR o.arrived < c.arrived) AS waited
FROM {_rows_with_arrival_time("order_data")} AS o
LEFT JOIN {_rows_with_arrival_time("product_data")} AS p USING (product_id)
LEFT JOIN {_rows_with_arrival_time("category_data")} AS c ON c.category_id = p.category_id
GROUP BY ALL
"""
