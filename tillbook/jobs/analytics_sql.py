"""DuckDB SQL reference queries for the analytics jobs."""

from tillbook.jobs.charts_sql import CATEGORISED_ORDERS, deviation_band
from tillbook.jobs.reports_sql import PRICED_ORDERS

_PERIOD_FILTER = "order_date BETWEEN DATE '2022-01-01' AND DATE '2024-06-30'"
_UNITS_PER_PRODUCT = (
    "SELECT product_id, sum(quantity) AS units FROM shop_order GROUP BY 1"
)

ALL_ORDERS_RANKED = f"""
SELECT order_id, customer_id, sum(amount)::double AS total_value,
       row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, order_id NULLS LAST,
                                   customer_id NULLS LAST) AS position,
       rank() OVER (ORDER BY sum(amount) DESC NULLS LAST) AS value_rank
FROM ({PRICED_ORDERS}) GROUP BY order_id, customer_id
"""

ORDER_FULFILMENT_BY_MONTH = """
WITH progress AS (
    SELECT order_id, count(DISTINCT b.billing_id) AS bills, count(s.billing_id) AS shipments,
           count(*) FILTER (shipment_status = 'Delivered') AS arrived
    FROM shop_billing AS b LEFT JOIN shop_shipping AS s ON s.billing_id = b.billing_id
    GROUP BY order_id)
SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS order_count,
       count(*) FILTER (bills > 0) AS billed, count(*) FILTER (bills > 1) AS billed_twice,
       count(*) FILTER (shipments > 0) AS shipped,
       count(*) FILTER (shipments > 0 AND arrived = shipments) AS delivered
FROM shop_order LEFT JOIN progress USING (order_id) GROUP BY 1
"""

PRODUCT_REVENUE_RANK = f"""
SELECT product_id, product_name, total::double AS revenue,
       row_number() OVER (ORDER BY total DESC, product_id) AS position,
       total * count(*) OVER () > sum(total) OVER () AS above_mean,
       total::double / nullif(sum(total) OVER (), 0)::double AS revenue_share
FROM (SELECT product_id, product_name, sum(amount) AS total
      FROM ({PRICED_ORDERS}) WHERE amount IS NOT NULL GROUP BY ALL)
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category_id, year_month,
       row_number() OVER (PARTITION BY category_id, year_month
                          ORDER BY sum(amount) DESC, product_id)::int AS position,
       product_id, product_name, sum(quantity)::bigint AS units, sum(amount)::double AS revenue
FROM ({CATEGORISED_ORDERS}) WHERE amount IS NOT NULL AND order_date IS NOT NULL
GROUP BY category_id, year_month, product_id, product_name
QUALIFY position <= 5
"""

PRICE_HISTOGRAM = f"""
SELECT CASE WHEN range_start = 1000 THEN '1000+' ELSE range_start || '-' || (range_start + 99) END
           AS price_range,
       range_start, count(*) AS product_count, coalesce(sum(units), 0)::bigint AS units_sold
FROM (SELECT product_id,
             CASE WHEN price >= 0 THEN least(floor(price / 100) * 100, 1000)::int END AS range_start
      FROM shop_product)
LEFT JOIN ({_UNITS_PER_PRODUCT}) USING (product_id)
GROUP BY range_start
"""

PRODUCT_REVIEWS_VS_SALES = f"""
SELECT product_id, count(review_score) AS review_count, avg(review_score) AS mean_score,
       count(review_score) FILTER (verified) AS verified_count,
       avg(review_score) FILTER (verified) AS verified_score,
       coalesce(units, 0)::bigint AS units_sold
FROM shop_product
LEFT JOIN (SELECT *, EXISTS (FROM shop_order AS o WHERE o.product_id = r.product_id
                                                    AND o.customer_id = r.customer_id) AS verified
           FROM shop_review AS r) USING (product_id)
LEFT JOIN ({_UNITS_PER_PRODUCT}) USING (product_id)
GROUP BY product_id, units
"""

SELLER_SCORECARD = f"""
WITH offers AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sellers
    FROM (SELECT DISTINCT seller_id, product_id, category_id
          FROM shop_provide JOIN shop_product USING (product_id) WHERE seller_id IS NOT NULL)),
scores AS (
    SELECT product_id, count(review_score) AS n, sum(review_score) AS points
    FROM shop_review GROUP BY 1)
SELECT seller_id, count(*) AS product_count, count(DISTINCT category_id) AS category_count,
       count(*) FILTER (sellers = 1) AS sole_products, coalesce(sum(n), 0)::bigint AS review_count,
       sum(points) / nullif(sum(n), 0) AS mean_score,
       coalesce(sum(units), 0)::bigint AS units_ordered
FROM offers LEFT JOIN scores USING (product_id) LEFT JOIN ({_UNITS_PER_PRODUCT}) USING (product_id)
GROUP BY seller_id
"""

CATEGORY_UNITS_AND_REVENUE = """
SELECT c.category_id, category_name, count(DISTINCT p.product_id) AS product_count,
       product_count - count(DISTINCT o.product_id) AS unsold_products,
       count(o.product_id) AS order_count, count(DISTINCT customer_id) AS buyer_count,
       coalesce(sum(quantity), 0)::bigint AS units_sold,
       coalesce(sum(quantity * price::decimal(20, 4)), 0)::double AS revenue
FROM shop_category AS c
LEFT JOIN shop_product AS p ON p.category_id = c.category_id
LEFT JOIN shop_order AS o ON o.product_id = p.product_id
GROUP BY 1, 2
"""

CATEGORY_TREND_LINES = f"""
SELECT category_id, count(*) AS day_count,
       CASE WHEN day_count > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN day_count > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT category_id, order_date - DATE '1970-01-01' AS x, sum(amount)::double AS y
      FROM ({CATEGORISED_ORDERS}) WHERE amount IS NOT NULL AND {_PERIOD_FILTER} GROUP BY ALL)
GROUP BY category_id
"""

MONTHLY_CATEGORY_GROWTH = f"""
WITH grid AS (
    SELECT category_id, strftime(
        unnest(range(DATE '2022-01-01', DATE '2024-07-01', INTERVAL 1 MONTH)),
        '%Y-%m') AS year_month
    FROM shop_category),
series AS (
    SELECT category_id, year_month, coalesce(sum(amount), 0) AS total
    FROM grid LEFT JOIN ({CATEGORISED_ORDERS}) USING (category_id, year_month) GROUP BY ALL)
SELECT category_id, year_month, total::double AS revenue,
       revenue / nullif(lag(total, 1) OVER months, 0)::double AS month_ratio,
       revenue / nullif(lag(total, 12) OVER months, 0)::double AS year_ratio,
       sum(total) OVER (PARTITION BY category_id, year_month[:4] ORDER BY year_month)::double
           AS year_to_date
FROM series WINDOW months AS (PARTITION BY category_id ORDER BY year_month)
"""

PROMOTION_DISCOUNT_COST = f"""
WITH uses AS (
    SELECT amount, (SELECT promotion_id FROM shop_promotion AS p
                    WHERE p.category_id = o.category_id AND promotion_price IS NOT NULL
                      AND coalesce(promo_expiration_date >= order_date, true)
                    ORDER BY promotion_price, promotion_id LIMIT 1) AS promotion_id
    FROM ({PRICED_ORDERS}) AS o WHERE amount IS NOT NULL AND order_date IS NOT NULL)
SELECT promotion_id, count(amount) AS order_count, coalesce(sum(amount), 0)::double AS list_amount,
       coalesce(sum(amount * (1 - promotion_price)), 0)::double AS discount_amount
FROM shop_promotion LEFT JOIN uses USING (promotion_id) GROUP BY promotion_id
"""

_CLIPPING_PASSES = ",\n".join(
    f"""kept_{iteration} AS MATERIALIZED (
        SELECT category_id, amount, dropped_in + bool_or(far) OVER alike::int AS dropped_in
        FROM (SELECT *, (abs(amount - avg(amount) OVER alike)
                         > 3 * nullif(stddev_samp(amount) OVER alike, 0)) IS TRUE AS far
              FROM kept_{iteration - 1} WINDOW alike AS (PARTITION BY category_id))
        WINDOW alike AS (PARTITION BY category_id) QUALIFY NOT far)"""
    for iteration in range(1, 11)
)

TYPICAL_ORDER_VALUES = f"""
WITH kept_0 AS (
    SELECT category_id, amount, 0 AS dropped_in
    FROM ({CATEGORISED_ORDERS}) WHERE amount IS NOT NULL),
{_CLIPPING_PASSES}
SELECT category_id, order_count, count(*) AS kept_count, max(dropped_in) AS rounds,
       avg(amount) AS kept_mean, stddev_samp(amount) AS kept_sd
FROM kept_10 JOIN (SELECT category_id, count(*) AS order_count FROM kept_0 GROUP BY 1)
     USING (category_id)
GROUP BY ALL
"""

CUSTOMER_SPEND_BANDS = f"""
SELECT *, {deviation_band("spend", "mean_spend", "sd_spend")} AS band
FROM (SELECT customer_id, sum(amount)::double AS spend, avg(sum(amount)) OVER () AS mean_spend,
             stddev_samp(sum(amount)) OVER () AS sd_spend
      FROM ({PRICED_ORDERS}) JOIN shop_customer USING (customer_id)
      WHERE amount IS NOT NULL GROUP BY customer_id)
"""

REGIONAL_REVENUE_SUBTOTALS = """
SELECT ['city', 'country', 'all'][grouping(country) + grouping(city) + 1] AS area_level,
       country, city, count(*) AS order_count, count(DISTINCT customer_id) AS buyer_count,
       coalesce(sum(quantity * price::decimal(20, 4)), 0)::double AS revenue
FROM shop_order
JOIN (SELECT DISTINCT ON (customer_id) customer_id, city, country
      FROM shop_address JOIN shop_customer USING (customer_id)
      ORDER BY address_id) USING (customer_id)
LEFT JOIN shop_product USING (product_id)
GROUP BY ROLLUP (country, city)
"""

DUPLICATE_CUSTOMER_GROUPS = r"""
WITH RECURSIVE details AS (
    SELECT customer_id, unnest([1, 2, 3]) AS kind,
           trim(unnest([translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                         'abcdefghijklmnopqrstuvwxyz'),
                        contact_number, card_number]), e' \t\r\n') AS detail
    FROM shop_customer WHERE customer_id IS NOT NULL),
stars AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY kind, detail) AS b
    FROM details WHERE detail <> ''),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached AS (
    SELECT DISTINCT customer_id, customer_id AS origin FROM details
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
"""

CUSTOMER_COHORT_RETENTION = """
WITH bought AS (
    SELECT customer_id, date_trunc('month', order_date) AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort,
           quantity * price::decimal(20, 4) AS amount
    FROM shop_order JOIN shop_customer USING (customer_id) LEFT JOIN shop_product USING (product_id)
    WHERE order_date BETWEEN '2022-01-01' AND '2024-06-30'),
calendar AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(cohort, DATE '2024-06-01', INTERVAL 1 MONTH)) AS month
    FROM bought GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, month)::int AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(amount), 0)::double AS revenue,
       coalesce(sum(sum(amount)) OVER (PARTITION BY cohort ORDER BY month), 0)::double / cohort_size
           AS value_per_customer
FROM calendar LEFT JOIN bought USING (cohort, month) GROUP BY cohort, month, cohort_size
"""
