"""DuckDB SQL reference queries for the upload jobs, with the upload schemas and validation rules.

The rules are deliberately duplicated here so that the tests compare two independent
implementations that share no code.
"""

_EMAIL_RULE = r"regexp_full_match(email, '[A-Za-z0-9._&%+-]+@[A-Za-z0-9.-]+\.com')"
_REQUIRED_RULE = "true"

# Table name and (column, type, validation rule) schema per folder. Columns with a rule are required.
TABLES = {
    "customer_data": "shop_customer",
    "category_data": "shop_category",
    "product_data": "shop_product",
    "promotion_data": "shop_promotion",
    "address_data": "shop_address",
    "shipping": "shop_shipping",
    "order_data": "shop_order",
    "sub_category_data": "shop_subcategory",
    "provide_data": "shop_provide",
    "review": "shop_review",
    "seller_data": "shop_seller",
    "transaction_billing_data": "shop_billing",
}
COLUMNS = {
    "customer_data": [
        ("customer_id", "bigint", _REQUIRED_RULE),
        ("email", "string", _EMAIL_RULE),
        ("first_name", "string", _REQUIRED_RULE),
        ("last_name", "string", _REQUIRED_RULE),
        (
            "contact_number",
            "string",
            "regexp_full_match(contact_number, '044-[0-9]{11}')",
        ),
        ("card_number", "string", "regexp_full_match(card_number, '[0-9]{16}')"),
    ],
    "category_data": [
        ("category_id", "bigint", _REQUIRED_RULE),
        ("category_name", "string", _REQUIRED_RULE),
        ("category_description", "string", "length(category_description) < 50"),
    ],
    "product_data": [
        ("product_id", "string", _REQUIRED_RULE),
        ("category_id", "bigint", None),
        ("product_name", "string", "length(product_name) < 50"),
        ("product_description", "string", "length(product_description) < 100"),
        ("registration_date", "date", _REQUIRED_RULE),
        ("price", "decimal(14,4)", "price <= 10000"),
        ("brand", "string", _REQUIRED_RULE),
    ],
    "promotion_data": [
        ("promotion_id", "string", "regexp_matches(promotion_id, '[A-Z]{2}[0-9]{2}')"),
        ("category_id", "bigint", None),
        ("promotion_price", "decimal(6,4)", "promotion_price BETWEEN 0.1 AND 1"),
        ("promotion_description", "string", None),
        ("promo_expiration_date", "date", None),
    ],
    "address_data": [
        ("address_id", "string", _REQUIRED_RULE),
        ("city", "string", _REQUIRED_RULE),
        ("country", "string", _REQUIRED_RULE),
        ("postal_code", "string", "length(postal_code) = 7 AND postal_code[4] = ' '"),
        ("detailed_address", "string", _REQUIRED_RULE),
        ("customer_id", "bigint", None),
    ],
    "shipping": [
        ("shipping_id", "bigint", _REQUIRED_RULE),
        ("billing_id", "bigint", None),
        (
            "shipment_status",
            "string",
            "shipment_status IN ('In-Transit', 'Shipped', 'Delivered', 'Out for Delivery')",
        ),
    ],
    "order_data": [
        ("order_id", "string", _REQUIRED_RULE),
        ("order_date", "date", _REQUIRED_RULE),
        ("quantity", "int", "quantity BETWEEN 1 AND 10"),
        ("product_id", "string", _REQUIRED_RULE),
        ("customer_id", "bigint", None),
    ],
    "sub_category_data": [
        ("sub_category_id", "string", _REQUIRED_RULE),
        ("sub_category_name", "string", _REQUIRED_RULE),
        ("category_id", "bigint", None),
    ],
    "provide_data": [
        ("provide_id", "string", _REQUIRED_RULE),
        ("seller_id", "bigint", None),
        ("product_id", "string", None),
    ],
    "review": [
        ("review_id", "string", _REQUIRED_RULE),
        ("customer_id", "bigint", None),
        ("product_id", "string", None),
        ("review_score", "int", "review_score BETWEEN 1 AND 5"),
    ],
    "seller_data": [
        ("seller_id", "bigint", _REQUIRED_RULE),
        ("seller_name", "string", _REQUIRED_RULE),
        ("contact", "string", "regexp_full_match(contact, '44-[0-9]{11}')"),
        ("email", "string", _EMAIL_RULE),
    ],
    "transaction_billing_data": [
        ("billing_id", "bigint", _REQUIRED_RULE),
        ("order_id", "string", None),
    ],
}

_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def column_names(folder: str) -> list[str]:
    """Return the column names of a folder's table, primary key first."""
    return [name for name, _, _ in COLUMNS[folder]]


def union_all(queries) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _fields(line_expr: str) -> str:
    return rf"""list_transform(
        regexp_extract_all(',' || regexp_replace({line_expr}, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _try_cast(text_expr: str, data_type: str) -> str:
    if data_type == "string":
        return text_expr
    format_check = f"regexp_full_match({text_expr}, '{_TYPE_PATTERNS[data_type.partition('(')[0]]}')"
    if data_type == "date":
        format_check += f" AND {text_expr} NOT LIKE '0000%'"
    return f"CASE WHEN {format_check} THEN try_cast({text_expr} AS {data_type}) END"


SPLIT_LINES = rf"""
SELECT *, list_transform(written, lambda f: nullif(nullif(trim(f, e' \t'), ''), 'NA')) AS vals
FROM (SELECT *,
             list_transform({_fields("ltrim(header_text, chr(65279))")},
                            lambda n: trim(n, e' \t')) AS names,
             {_fields("line_text")} AS written
      FROM upload_lines WHERE ends_with(file_name, '.csv'))
"""


def validated_lines(folder: str, order_date_expr: str | None = None) -> str:
    """Build a query that parses and validates a folder's lines.

    The result has each column as text and as a typed value, a ``reasons`` list and a ``valid``
    flag. ``order_date_expr`` overrides how ``order_date`` is parsed from ``order_date_text``.
    """
    text_columns = []
    typed_columns = []
    reason_exprs = []
    for name, data_type, rule in COLUMNS[folder]:
        cast_expr = (name == "order_date" and order_date_expr) or _try_cast(
            f"{name}_text", data_type
        )
        text_columns.append(f"vals[list_position(names, '{name}')] AS {name}_text")
        typed_columns.append(f"{cast_expr} AS {name}")
        reason_exprs.append(
            f"""CASE WHEN {name}_text IS NULL THEN '{"missing" if rule else "passed"}'
                     WHEN {name} IS NULL THEN 'mistyped'
                     WHEN {rule or "true"} THEN 'passed' ELSE 'broke_rule' END"""
        )
    return f"""
SELECT *, [{", ".join(reason_exprs)}] AS reasons, list_distinct(reasons) = ['passed'] AS valid
FROM (SELECT *, {", ".join(typed_columns)}
      FROM (SELECT folder, file_name, line_no, uploaded_at, line_text, {", ".join(text_columns)}
            FROM ({SPLIT_LINES}) WHERE folder = '{folder}'))
"""


ALL_VALIDATED_LINES = union_all(
    f"""SELECT folder, file_name, line_no, uploaded_at, line_text, reasons, valid,
               {column_names(folder)[0]}_text AS key_text
        FROM ({validated_lines(folder)})""" for folder in TABLES
)

FOLDERS = union_all(
    f"SELECT '{folder}' AS folder, '{table}' AS table_name, {column_names(folder)} AS declared"
    for folder, table in TABLES.items()
)

UPLOADED_SELLERS = (
    f"SELECT DISTINCT seller_id FROM ({validated_lines('seller_data')}) WHERE valid"
)

UPLOAD_MANIFEST = rf"""
SELECT folder, file_name, table_name, count(*) AS row_count,
       count(*) FILTER (regexp_full_match(line_text, '[, \t]*\r?')) AS blank_rows
FROM upload_lines LEFT JOIN ({FOLDERS}) USING (folder)
WHERE ends_with(file_name, '.csv')
GROUP BY ALL
"""

UPLOAD_HEADER_DRIFT = f"""
WITH headers AS (
    SELECT folder, file_name, header_text, declared, count(*) AS line_count,
           list_filter(names, lambda n, i: n <> '' AND list_position(names, n) = i) AS named
    FROM ({SPLIT_LINES}) JOIN ({FOLDERS}) USING (folder)
    GROUP BY ALL)
SELECT folder, file_name, header_text, line_count,
       coalesce(array_to_string(list_filter(declared, lambda c: c NOT IN named), ','), '')
           AS missing_columns,
       coalesce(array_to_string(list_filter(named, lambda n: n NOT IN declared), ','), '')
           AS extra_columns,
       list_filter(named, lambda n: n IN declared) <> list_filter(declared, lambda c: c IN named)
           AS reordered
FROM headers
"""

MERGED_CUSTOMER_FILES = f"""
SELECT file_name, {", ".join(f"{name}_text AS {name}" for name in column_names("customer_data"))}
FROM ({validated_lines("customer_data")})
"""

_VERBATIM_PRODUCT_COLUMNS = ", ".join(
    f"nullif(written[list_position(names, '{name}')], 'NA') AS {name}"
    for name in column_names("product_data")
)

STRICT_PRODUCT_FILES = f"""
SELECT file_name, {_VERBATIM_PRODUCT_COLUMNS}
FROM ({SPLIT_LINES})
WHERE folder = 'product_data' AND list_sort(names) = {sorted(column_names("product_data"))}
"""

INFERRED_UPLOAD_TYPES = rf"""
WITH cells AS (
    SELECT folder, file_name, column_name, vals[list_position(names, column_name)] AS val
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM ({SPLIT_LINES}))
    WHERE column_name <> ''),
guesses AS (
    SELECT folder, file_name, column_name, count(val) AS value_count,
           CASE WHEN count(val) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(val, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                              AND NOT regexp_matches(val, '^[+-]?0[0-9]')) THEN 'number'
                WHEN count({_try_cast("val", "date")}) = count(val) THEN 'date'
                ELSE 'text' END AS guessed_type
    FROM cells GROUP BY folder, file_name, column_name)
SELECT *, count(DISTINCT nullif(guessed_type, 'empty'))
              OVER (PARTITION BY folder, column_name) > 1 AS type_conflict
FROM guesses
"""

UPLOAD_DATE_AUDIT = union_all(
    f"""
SELECT '{folder}' AS folder, '{column}' AS column_name,
       count(*) FILTER (val IS NULL) AS null_values,
       count(day) AS real_days,
       count(*) FILTER (day IS NULL AND regexp_full_match(val, '{_TYPE_PATTERNS["date"]}')) AS shape_only,
       count(*) FILTER (regexp_replace(val, '[0-9]', '9', 'g') IN ('99-99-9999', '99/99/9999'))
           AS day_first,
       count(*) - null_values - real_days - shape_only - day_first AS other_values,
       min(day) AS first_day, max(day) AS last_day
FROM (SELECT {column}_text AS val, {column} AS day FROM ({validated_lines(folder)}))
"""
    for folder, column in [
        ("order_data", "order_date"),
        ("product_data", "registration_date"),
        ("promotion_data", "promo_expiration_date"),
    ]
)

RULE_FAILURE_COUNTS = f"""
SELECT folder, column_name, count(reason) AS rows_read,
       count(*) FILTER (reason = 'missing') AS missing,
       count(*) FILTER (reason = 'mistyped') AS mistyped,
       count(*) FILTER (reason = 'broke_rule') AS broke_rule,
       count(*) FILTER (reason = 'passed') AS passed
FROM (SELECT folder, column_name, reasons[list_position(declared, column_name)] AS reason
      FROM (SELECT *, unnest(declared) AS column_name FROM ({FOLDERS}))
      LEFT JOIN ({ALL_VALIDATED_LINES}) USING (folder))
GROUP BY ALL
"""

DUPLICATE_UPLOAD_KEYS = f"""
SELECT folder, count(line_no) AS row_count,
       count(DISTINCT key_text) + (count(line_no) > count(key_text))::int AS key_count,
       count(line_no) - count(key_text) AS null_keys,
       key_count < row_count AS has_duplicates
FROM ({FOLDERS}) LEFT JOIN ({ALL_VALIDATED_LINES}) USING (folder)
GROUP BY folder
"""

RESENT_UPLOAD_FILES = f"""
WITH keys AS (
    SELECT DISTINCT folder, file_name, key_text,
           first(file_name) OVER (PARTITION BY folder, key_text ORDER BY uploaded_at, file_name)
               AS original_file
    FROM ({ALL_VALIDATED_LINES}) WHERE key_text IS NOT NULL)
SELECT DISTINCT ON (folder, file_name) *
FROM (SELECT folder, file_name,
             sum(count(*)) OVER (PARTITION BY folder, file_name)::bigint AS key_count,
             original_file, count(*) AS shared_keys
      FROM keys GROUP BY folder, file_name, original_file)
WHERE original_file <> file_name AND 2 * shared_keys >= key_count
ORDER BY shared_keys DESC, original_file
"""

INVALID_LINES = f"""
SELECT folder, file_name, line_no, line_text,
       array_to_string(failed, ',') AS failed_columns, len(failed)::int AS failure_count
FROM (SELECT *, list_filter(declared, lambda c, i: reasons[i] <> 'passed') AS failed
      FROM ({ALL_VALIDATED_LINES}) JOIN ({FOLDERS}) USING (folder))
WHERE NOT valid
"""


def _changed_lines_query(folder: str) -> str:
    key, *value_columns = column_names(folder)
    change_exprs = (
        f"if(u.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)"
        for name in value_columns
    )
    return f"""
SELECT folder, file_name, line_no, {key}::string AS row_key,
       concat_ws(',', {", ".join(change_exprs)}) AS changed_columns
FROM ({validated_lines(folder)}) AS u JOIN {TABLES[folder]} AS s USING ({key})
WHERE valid AND changed_columns <> ''
"""


IGNORED_REUPLOAD_CHANGES = union_all(
    map(
        _changed_lines_query,
        ["customer_data", "product_data", "address_data", "shipping"],
    )
)
