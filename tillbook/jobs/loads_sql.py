"""DuckDB SQL reference queries for the load jobs."""

from tillbook.jobs.uploads_sql import (
    COLUMNS,
    TABLES,
    validated_lines,
    column_names,
    union_all,
)

_UNVALIDATED_FOLDERS = ["order_data", "provide_data", "transaction_billing_data"]


def stored_rows(folder: str) -> str:
    """Return the SQL relation for a folder's table. The seller table has no file and starts empty."""
    if folder != "seller_data":
        return TABLES[folder]
    null_columns = ", ".join(
        f"NULL::{data_type} AS {name}" for name, data_type, _ in COLUMNS[folder]
    )
    return f"(SELECT {null_columns} WHERE false)"


def line_outcomes(
    folder: str,
    first_by: str = "file_name",
    last_by: str = "line_no",
    usable: str = "valid",
    lines: str | None = None,
) -> str:
    """Build a query that labels each validated line of a folder with its load ``outcome``.

    Lines that fail the ``usable`` predicate are rejected.
    """
    key = column_names(folder)[0]
    sort_columns = ", ".join(f"{name} NULLS FIRST" for name in column_names(folder))
    return f"""
SELECT *, CASE WHEN NOT usable THEN 'rejected'
               WHEN {key} IN (SELECT {key} FROM {stored_rows(folder)}) THEN 'already_stored'
               WHEN row_number() OVER (PARTITION BY usable, {key}
                                       ORDER BY {first_by}, {sort_columns}, {last_by}) = 1 THEN 'inserted'
               ELSE 'repeated' END AS outcome
FROM (SELECT *, {usable} AS usable FROM ({lines or validated_lines(folder)}))
"""


def added_rows(
    folder: str, outcomes_query: str | None = None, *extra_columns: str
) -> str:
    """Build a query for the typed rows that a load inserts, with decimals cast to double."""
    columns = [
        f"{name}::double AS {name}" if data_type.startswith("decimal") else name
        for name, data_type, _ in COLUMNS[folder]
    ]
    return f"""
SELECT {", ".join([*columns, *extra_columns])}
FROM ({outcomes_query or line_outcomes(folder)}) WHERE outcome = 'inserted'
"""


def loaded_rows(folder: str) -> str:
    """Build a query for the contents of a folder's table after a load."""
    return f"""
SELECT * FROM {stored_rows(folder)}
UNION ALL
SELECT {", ".join(column_names(folder))} FROM ({line_outcomes(folder)}) WHERE outcome = 'inserted'
"""


ADDED_CUSTOMERS = added_rows("customer_data")
ADDED_CATEGORIES = added_rows("category_data")
ADDED_PRODUCTS = added_rows("product_data")
ADDED_PROMOTIONS = added_rows("promotion_data")
ADDED_ADDRESSES = added_rows("address_data")
ADDED_SHIPMENTS = added_rows("shipping")
ADDED_ORDERS = added_rows("order_data")
ADDED_SUBCATEGORIES = added_rows("sub_category_data")
ADDED_PROVIDES = added_rows("provide_data")
ADDED_REVIEWS = added_rows("review")
ADDED_SELLERS = added_rows("seller_data")
ADDED_BILLINGS = added_rows("transaction_billing_data")

STORE_DESCRIPTION = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position,
               '{data_type}' AS data_type, count(*) AS row_count,
               count(*) - count({name}) AS null_count
        FROM {stored_rows(folder)}"""
    for folder, table in TABLES.items()
    for position, (name, data_type, _) in enumerate(COLUMNS[folder], start=1)
)

LOAD_STATUS = union_all(f"""
SELECT '{folder}' AS folder, count(*) AS rows_read,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'already_stored') AS already_stored,
       count(*) FILTER (outcome = 'repeated') AS repeated,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       (SELECT count(*) FROM {stored_rows(folder)}) + inserted AS rows_after
FROM ({line_outcomes(folder)})
""" for folder in TABLES)

RESUMED_LOAD = f"""
SELECT folder,
       CASE WHEN folder IN {list(TABLES)[:7]} THEN inserted ELSE 0 END AS added_first,
       inserted - added_first AS added_second,
       0::bigint AS added_third,
       rows_after
FROM ({LOAD_STATUS})
"""

ALL_OR_NOTHING_LOAD = f"""
SELECT folder, rows_read, rejected AS invalid_rows, rejected = 0 AS all_valid,
       rejected < rows_read AS any_valid, all_valid OR folder IN {_UNVALIDATED_FOLDERS} AS loaded,
       CASE WHEN loaded THEN status.inserted ELSE 0 END AS inserted
FROM ({LOAD_STATUS}) AS status
"""

_FILE_IS_CLEAN = "bool_and(valid) OVER (PARTITION BY file_name)"

CLEAN_FILES_LOAD = union_all(f"""
SELECT folder, file_name, count(*) AS rows_read, count(*) FILTER (NOT valid) AS invalid_rows,
       invalid_rows = 0 AS accepted, count(*) FILTER (outcome = 'inserted') AS inserted
FROM ({line_outcomes(folder, usable=_FILE_IS_CLEAN)})
GROUP BY folder, file_name
""" for folder in TABLES)

_WEEK = "date_trunc('week', uploaded_at AT TIME ZONE 'UTC')::date"

ORDERS_ADDED_WEEKLY = added_rows(
    "order_data",
    line_outcomes("order_data", f"{_WEEK}, file_name"),
    f"{_WEEK} AS run_week",
)

_DATE_FORMAT_NO = """list_position(['9999-99-99', '99-99-9999', '99/99/9999'],
                                   regexp_replace(order_date_text, '[0-9]', '9', 'g'))"""
_ANY_FORMAT_DATE = rf"""
CASE WHEN {_DATE_FORMAT_NO} > 0 AND order_date_text NOT LIKE '%0000%'
     THEN try_cast(regexp_replace(order_date_text, '^(..)[-/](..)[-/](....)$', '\3-\2-\1') AS date)
END"""

ORDERS_ADDED_WITH_DAY_FIRST_DATES = added_rows(
    "order_data",
    line_outcomes(
        "order_data",
        last_by=_DATE_FORMAT_NO,
        lines=validated_lines("order_data", _ANY_FORMAT_DATE),
    ),
    f"['yyyy-MM-dd', 'dd-MM-yyyy', 'dd/MM/yyyy'][{_DATE_FORMAT_NO}] AS date_pattern",
)


def _row_versions_query(folder: str) -> str:
    key, *value_columns = column_names(folder)
    change_exprs = ", ".join(
        f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER in_time THEN '{name}' END"
        for name in value_columns
    )
    window_clause = (
        f"WINDOW in_time AS (PARTITION BY {key} ORDER BY valid_from NULLS FIRST)"
    )
    return f"""
WITH sent AS (
    SELECT {key}, {", ".join(value_columns)}, uploaded_at AT TIME ZONE 'UTC' AS valid_from
    FROM ({validated_lines(folder)}) WHERE valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {key}, uploaded_at ORDER BY file_name DESC, line_no DESC)),
compared AS (
    SELECT {key}, valid_from,
           CASE WHEN row_number() OVER in_time > 1 THEN concat_ws(',', {change_exprs}) END AS changed
    FROM (FROM sent UNION ALL SELECT *, NULL FROM {TABLES[folder]} SEMI JOIN sent USING ({key}))
    {window_clause})
SELECT '{folder}' AS folder, {key}::string AS row_key, (row_number() OVER in_time)::int AS version,
       valid_from, lead(valid_from) OVER in_time AS valid_to, changed AS changed_columns
FROM compared WHERE changed IS DISTINCT FROM '' {window_clause}
"""


CORRECTED_ROW_VERSIONS = union_all(
    map(
        _row_versions_query,
        ["customer_data", "product_data", "address_data", "shipping"],
    )
)

_FOLDER_BY_PRIMARY_KEY = {column_names(folder)[0]: folder for folder in TABLES}


def _parent_folders(folder: str) -> dict[str, str]:
    return {
        key: _FOLDER_BY_PRIMARY_KEY[key]
        for key in column_names(folder)[1:]
        if key in _FOLDER_BY_PRIMARY_KEY
    }


def _dependency_depth(folder: str) -> int:
    return 1 + max(map(_dependency_depth, _parent_folders(folder).values()), default=0)


def _key_check_cte(folder: str) -> str:
    key = column_names(folder)[0]
    sort_columns = ", ".join(f"{name} NULLS LAST" for name in column_names(folder))
    foreign_key_checks = " ".join(
        f"""WHEN {name} NOTNULL AND NOT EXISTS (
                FROM judged_{parent} AS p WHERE p.{name} = r.{name} AND {parent_filter}) THEN '{reason}'"""
        for reason, parent_filter in {
            "orphan": "true",
            "parent_removed": "p.reason ISNULL",
        }.items()
        for name, parent in _parent_folders(folder).items()
    )
    return f"""judged_{folder} AS MATERIALIZED (
    SELECT *, CASE WHEN {key} ISNULL THEN 'null_key' WHEN place > 1 THEN 'repeated_key'
                   {foreign_key_checks} END AS reason
    FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {sort_columns}) AS place
          FROM ({loaded_rows(folder)})) AS r)"""


_KEY_CHECK_CTES = ", ".join(map(_key_check_cte, sorted(TABLES, key=_dependency_depth)))

KEY_CONSTRAINT_VIOLATIONS = f"WITH {_KEY_CHECK_CTES}\n" + union_all(
    f"""SELECT '{table}' AS table_name, {column_names(folder)[0]}::string AS row_key, reason
        FROM judged_{folder} WHERE reason NOTNULL"""
    for folder, table in TABLES.items()
)


def for_branch_uploads(query: str) -> str:
    """Wrap a query so that it reads the branch office's uploads."""
    return f"WITH upload_lines AS (FROM branch_lines) FROM ({query})"


BRANCH_ALL_OR_NOTHING_LOAD = for_branch_uploads(ALL_OR_NOTHING_LOAD)
