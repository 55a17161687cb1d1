"""DuckDB SQL reference queries for the chart jobs, computed over the full sales join fan-out."""

from tillbook.jobs.uploads_sql import UPLOADED_SELLERS

SALES_ROWS = """
SELECT c.customer_id, a.city, a.country, o.quantity, s.shipment_status, p.price, p.brand,
       sub.sub_category_name, r.review_score, cat.category_name, p.product_name, p.product_id,
       promo.promotion_price, o.order_date,
       p.price::decimal(20, 4) * o.quantity * coalesce(promo.promotion_price, 1) AS sales_amount
FROM shop_customer AS c
JOIN shop_address AS a ON a.customer_id = c.customer_id
JOIN shop_order AS o ON o.customer_id = c.customer_id
LEFT JOIN shop_product AS p ON p.product_id = o.product_id
LEFT JOIN shop_category AS cat ON cat.category_id = p.category_id
LEFT JOIN shop_billing AS b ON b.order_id = o.order_id
LEFT JOIN shop_shipping AS s ON s.billing_id = b.billing_id
LEFT JOIN shop_subcategory AS sub ON sub.category_id = cat.category_id
LEFT JOIN shop_promotion AS promo ON promo.category_id = cat.category_id
LEFT JOIN shop_review AS r ON r.customer_id = c.customer_id
"""


def _aggregate_propagating_nulls(agg_func: str, column: str, over: str = "") -> str:
    return f"if(count({column}) {over} = count(*) {over}, {agg_func}({column}) {over}, NULL)"


def _totals_query(group_keys: str) -> str:
    return f"""
SELECT {group_keys}, {_aggregate_propagating_nulls("sum", "sales_amount")} AS total, sum(sales_amount) AS known,
       {_aggregate_propagating_nulls("avg", "review_score")} AS score, avg(review_score) AS known_score,
       count(*) AS sales_rows, count(*) - count(sales_amount) AS missing_rows
FROM ({SALES_ROWS}) GROUP BY {group_keys}
"""


def deviation_band(value: str, mean: str, stddev: str) -> str:
    """Build a CASE expression that assigns a heat map label by deviation from the mean."""
    return f"""CASE WHEN {value} > {mean} THEN '1. Over the average'
                    WHEN {value} > {mean} - {stddev} THEN '2. Slightly below the average'
                    WHEN {value} > {mean} - 2 * {stddev} THEN '3. Below the average' END"""


def _colour_label(value: str, mean: str) -> str:
    return f"""CASE {value} > {mean} WHEN true THEN '1. Over the average sales by category'
                                     WHEN false THEN '2. Below the average sales by category' END"""


SALES_DETAIL = f"""
SELECT * REPLACE (price::double AS price, promotion_price::double AS promotion_price,
                  sales_amount::double AS sales_amount)
FROM ({SALES_ROWS})
"""

SELLER_DETAIL = f"""
SELECT category_name, product_name, known.seller_id, review_score
FROM shop_product AS p
LEFT JOIN shop_provide AS offer ON offer.product_id = p.product_id
LEFT JOIN ({UPLOADED_SELLERS}) AS known ON known.seller_id = offer.seller_id
LEFT JOIN shop_category AS cat ON cat.category_id = p.category_id
LEFT JOIN shop_review AS r ON r.product_id = p.product_id
"""

_ORDER_FACTS = """
WITH homes AS (
    SELECT DISTINCT ON (customer_id) customer_id, city, country
    FROM shop_address JOIN shop_customer USING (customer_id) ORDER BY address_id),
first_shipments AS (
    SELECT DISTINCT ON (order_id) order_id, shipment_status
    FROM shop_billing JOIN shop_shipping USING (billing_id)
    WHERE shipping_id IS NOT NULL ORDER BY shipping_id),
best AS (
    SELECT category_id, min(promotion_price) AS promotion_price FROM shop_promotion GROUP BY 1),
scores AS (SELECT product_id, avg(review_score) AS product_score FROM shop_review GROUP BY 1)
SELECT o.*, city, country, category_name, promotion_price, shipment_status, product_score,
       price::decimal(20, 4) * quantity * coalesce(promotion_price, 1) AS sales_amount
FROM shop_order AS o
JOIN homes ON homes.customer_id = o.customer_id
LEFT JOIN shop_product AS p ON p.product_id = o.product_id
LEFT JOIN shop_category AS cat ON cat.category_id = p.category_id
LEFT JOIN best ON best.category_id = cat.category_id
LEFT JOIN first_shipments ON first_shipments.order_id = o.order_id
LEFT JOIN scores ON scores.product_id = p.product_id
"""

ORDER_SALES_FACTS = f"""
SELECT * REPLACE (promotion_price::double AS promotion_price, sales_amount::double AS sales_amount)
FROM ({_ORDER_FACTS})
"""

SALES_OVERCOUNT_BY_CATEGORY = f"""
SELECT charted.category_name, sales_rows, known::double AS charted_amount, order_rows,
       order_amount, charted_amount / nullif(order_amount, 0) AS overcount_factor
FROM ({_totals_query("category_name")}) AS charted
JOIN (SELECT category_name, count(*) AS order_rows, sum(sales_amount)::double AS order_amount
      FROM ({_ORDER_FACTS}) GROUP BY 1) AS single
  ON single.category_name IS NOT DISTINCT FROM charted.category_name
"""

SALES_BY_CATEGORY = f"""
SELECT category_name, total::double AS sales_amount,
       {_aggregate_propagating_nulls("avg", "total", "OVER ()")} AS mean_sales,
       known::double AS known_amount, avg(known) OVER () AS known_mean,
       row_number() OVER (ORDER BY total NULLS LAST, category_name NULLS LAST)::int AS position
FROM ({_totals_query("category_name")})
"""

CATEGORY_REVIEWS_VS_SALES = f"""
SELECT category_name, score AS average_review_score, total::double AS sales_amount,
       {_colour_label("total", _aggregate_propagating_nulls("avg", "total", "OVER ()"))} AS color,
       known_score, known::double AS known_amount,
       {_colour_label("known", "avg(known) OVER ()")} AS known_color,
       row_number() OVER (ORDER BY score NULLS LAST, category_name NULLS LAST)::int AS position
FROM ({_totals_query("category_name")})
"""

GEOGRAPHIC_SALES_BANDS = f"""
WITH spread AS (
    SELECT {_aggregate_propagating_nulls("avg", "total")} AS mean, {_aggregate_propagating_nulls("stddev_samp", "total")} AS sd,
           avg(known) AS known_mean, stddev_samp(known) AS known_sd
    FROM ({_totals_query("city")}))
SELECT country, city, total::double AS sales_amount,
       {deviation_band("total", "cities.mean", "cities.sd")} AS color_condition,
       known::double AS known_amount,
       {deviation_band("known", "cities.known_mean", "cities.known_sd")} AS known_condition
FROM (SELECT *, (SELECT spread FROM spread) AS cities FROM ({_totals_query("country, city")}))
"""

SALES_BY_COUNTRY = f"""
SELECT country, total::double AS total_sales_amount, known::double AS known_amount, missing_rows
FROM ({_totals_query("country")})
"""

_DAILY_TOTALS = _totals_query("order_date, category_name")

SALES_BY_DATE = f"""
SELECT order_date, category_name, total::double AS sales_amount, known::double AS known_amount,
       year(order_date)::int AS year, month(order_date)::int AS month,
       strftime(order_date, '%Y-%m') AS year_month
FROM ({_DAILY_TOTALS})
"""

MONTHLY_SALES = f"""
SELECT strftime(order_date, '%Y-%m') AS year_month, sum(total)::double AS sales_amount,
       sum(known)::double AS known_amount
FROM ({_DAILY_TOTALS}) GROUP BY 1
"""

# The confidence limits are omitted because SQL has no t-distribution function.
SALES_TREND_WITHOUT_BAND = f"""
WITH totals AS ({_DAILY_TOTALS}),
points AS (
    SELECT order_date - DATE '1970-01-01' AS x, total::double AS y FROM totals
    WHERE order_date IS NOT NULL AND total IS NOT NULL),
line AS (
    SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, avg(x) AS mean_x, avg(y) AS known_mean,
           min(x) AS first_x, max(x) AS last_x
    FROM points HAVING first_x < last_x)
SELECT step::int AS step, first_x + (last_x - first_x) * (step - 1) / 79 AS epoch_day,
       intercept + slope * epoch_day AS fit,
       CASE WHEN n > 2 THEN sqrt(greatest(syy - slope * slope * sxx, 0) / (n - 2)
                                 * (1 / n + (epoch_day - mean_x) ** 2 / sxx)) END AS se_fit,
       (SELECT {_aggregate_propagating_nulls("avg", "total")} FROM totals) AS mean_sales, known_mean
FROM (SELECT *, unnest(range(1, 81)) AS step FROM line)
"""

CATEGORISED_ORDERS = """
SELECT *, quantity * price::decimal(20, 4) AS amount, strftime(order_date, '%Y-%m') AS year_month
FROM shop_order JOIN shop_product USING (product_id) JOIN shop_category USING (category_id)
"""

UNITS_BY_PARENT_CATEGORY = f"""
SELECT category_id AS parent_category_id, category_name AS parent_category_name,
       min(sub_category_id) AS sub_category_id,
       first(sub_category_name ORDER BY sub_category_id) AS sub_category_name,
       count(quantity) AS total_sold_units
FROM ({CATEGORISED_ORDERS}) JOIN shop_subcategory USING (category_id)
GROUP BY 1, 2
"""

CATEGORY_UNITS_OVER_TIME = f"""
SELECT order_date, category_id, category_name, sum(quantity)::bigint AS units_sold
FROM ({CATEGORISED_ORDERS}) GROUP BY ALL
"""

PRICE_DISTRIBUTION = """
SELECT CASE WHEN low BETWEEN 0 AND 900 AND price <= low + 99 THEN low || '-' || (low + 99)
            ELSE '1000+' END AS price_range,
       count(*) AS product_count, row_number() OVER (ORDER BY price_range)::int AS position
FROM (SELECT price, floor(price / 100)::bigint * 100 AS low FROM shop_product)
GROUP BY 1
"""

CUSTOMERS_PER_CITY = """
SELECT city, count(*) AS num_customer_id,
       row_number() OVER (ORDER BY count(*) DESC, city)::int AS position
FROM shop_customer JOIN shop_address USING (customer_id) GROUP BY city
"""
