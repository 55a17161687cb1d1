"""Helpers for writing small test datasets and comparing results."""

import math
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.entities import ENTITIES, SELLER

NOON_UTC = datetime(2024, 7, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(14,4)": pa.decimal128(14, 4),
    "decimal(6,4)": pa.decimal128(6, 4),
}
_SCHEMAS = {
    entity.table: pa.schema(
        (field.name, _ARROW_TYPES[field.data_type]) for field in entity.fields
    )
    for entity in ENTITIES
    if entity != SELLER
}
_SCHEMAS["upload_lines"] = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "uploaded_at": pa.timestamp("us", "UTC"),
        "header_text": pa.string(),
        "line_text": pa.string(),
    }
)
_SCHEMAS["branch_lines"] = _SCHEMAS["upload_lines"].append(
    pa.field("modified_at", pa.timestamp("us", "UTC"))
)
_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given rows to one Parquet file per table. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(_SCHEMAS)
    for name, schema in _SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def upload(
    folder: str, file_name: str, header: str, *lines: str, at: datetime = NOON_UTC
) -> list:
    """Build the ``upload_lines`` rows for one file."""
    return [
        (folder, file_name, line_no, at, header, line)
        for line_no, line in enumerate(lines, start=2)
    ]


def run_sql(data_dir: str, sql: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a DuckDB query and return its schema (column name to Spark type name) and rows."""
    with duckdb.connect() as connection:
        for name in _SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in map(str.lower, map(str, result.types))
        ]
        return dict(zip(result.columns, types)), result.fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    selected_df = df.select(*columns) if columns else df
    return [tuple(map(normalize, row)) for row in selected_df.collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""

    def sort_key(row: Sequence) -> list:
        rounded = (float(f"{v:.6g}") if isinstance(v, float) else v for v in row)
        return [(value is None, value) for value in rounded]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def disable_broadcast_joins(spark: SparkSession):
    """Temporarily disable automatic broadcast joins to simulate large tables."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()
