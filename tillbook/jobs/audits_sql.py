"""DuckDB SQL reference queries for the audit jobs."""

from tillbook.jobs.loads_sql import stored_rows
from tillbook.jobs.uploads_sql import (
    COLUMNS,
    TABLES,
    UPLOADED_SELLERS,
    validated_lines,
    union_all,
)

# Maps each foreign key column to (parent table, child tables).
_FOREIGN_KEYS = {
    "category_id": (
        "shop_category",
        ["shop_product", "shop_promotion", "shop_subcategory"],
    ),
    "product_id": ("shop_product", ["shop_provide", "shop_order", "shop_review"]),
    "customer_id": ("shop_customer", ["shop_order", "shop_review", "shop_address"]),
    "order_id": ("shop_order", ["shop_billing"]),
    "billing_id": ("shop_billing", ["shop_shipping"]),
    "seller_id": ("shop_seller", ["shop_provide"]),
}

FOREIGN_KEY_ORPHANS = f"WITH shop_seller AS ({UPLOADED_SELLERS})\n" + union_all(f"""
SELECT '{child}' AS child_table, '{key}' AS column_name, '{parent}' AS parent_table,
       count(*) AS child_rows, count(*) - count({key}) AS null_count,
       count({key}) FILTER (unmatched) AS orphan_count,
       count(DISTINCT {key}) FILTER (unmatched) AS orphan_keys
FROM (SELECT {key}, NOT EXISTS (FROM {parent} AS p WHERE p.{key} = c.{key}) AS unmatched
      FROM {child} AS c)
""" for key, (parent, children) in _FOREIGN_KEYS.items() for child in children)

STORED_KEY_COUNTS = union_all(f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               count(DISTINCT [{COLUMNS[folder][0][0]}]) AS key_count,
               count(*) - count({COLUMNS[folder][0][0]}) AS null_keys,
               key_count < row_count AS has_duplicates
        FROM {stored_rows(folder)}""" for folder, table in TABLES.items())

STORED_RULE_FAILURES = union_all(
    rf"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
                count(*) FILTER ((regexp_matches({column}::string, '[^ \t\r\n]') AND {rule})
                                 IS NOT TRUE) AS failed_rows
         FROM {stored_rows(folder)}"""
    for folder, table in TABLES.items()
    for column, _, rule in COLUMNS[folder]
    if rule
)

DOUBLE_ENTERED_ORDERS = """
SELECT DISTINCT order_id,
       min(order_id) OVER (PARTITION BY order_date, customer_id, product_id, quantity)
           AS kept_order_id,
       order_date, customer_id, product_id, quantity,
       (price::decimal(20, 4) * quantity)::double AS surplus_value
FROM shop_order LEFT JOIN shop_product USING (product_id)
WHERE order_date NOTNULL AND customer_id NOTNULL AND product_id NOTNULL AND quantity NOTNULL
QUALIFY order_id != kept_order_id
"""

ORPHANS_AWAITING_PARENTS = union_all(f"""
SELECT '{parent}' AS parent_kind, {parent}_id::string AS parent_key, count(*) AS order_count,
       min(order_date) AS first_order_date,
       CASE any_valid WHEN true THEN 'ready' WHEN false THEN 'rejected' ELSE 'absent' END
           AS upload_state
FROM shop_order
ANTI JOIN shop_{parent} USING ({parent}_id)
LEFT JOIN (SELECT {parent}_id, bool_or(valid) AS any_valid
           FROM ({validated_lines(parent + "_data")}) GROUP BY 1) USING ({parent}_id)
WHERE {parent}_id IS NOT NULL
GROUP BY {parent}_id, any_valid
""" for parent in ("product", "customer"))

STORED_CUSTOMER_FLAGS = r"""
SELECT customer_id,
       regexp_full_match(email, '[A-Za-z0-9._&%+-]+@[A-Za-z0-9.-]+\.com') IS TRUE AS email_ok,
       regexp_full_match(contact_number, '044-[0-9]{11}') IS TRUE AS phone_ok,
       regexp_full_match(card_number, '[0-9]{16}') IS TRUE AS card_ok,
       (regexp_matches(first_name, '[^ \t\r\n]') AND regexp_matches(last_name, '[^ \t\r\n]'))
           IS TRUE AS names_present,
       (regexp_full_match(first_name, '[A-Za-z]+') AND regexp_full_match(last_name, '[A-Za-z]+'))
           IS TRUE AS names_alphabetic
FROM shop_customer
"""

IMPLAUSIBLE_ORDERS = """
SELECT o.*, concat_ws(',',
    CASE WHEN order_id IS NULL THEN 'has_id' END,
    CASE WHEN (quantity BETWEEN 1 AND 10) IS NOT TRUE THEN 'quantity_range' END,
    CASE WHEN (price > 0) IS NOT TRUE THEN 'product_priced' END,
    CASE WHEN (order_date >= registration_date) IS NOT TRUE THEN 'after_registration' END,
    CASE WHEN (order_date <= DATE '2024-08-01') IS NOT TRUE THEN 'not_future' END) AS failed_rules
FROM shop_order AS o LEFT JOIN shop_product AS p ON p.product_id = o.product_id
WHERE failed_rules <> ''
"""
