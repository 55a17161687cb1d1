"""General-purpose DataFrame helpers shared across plans."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import DecimalType

from tillbook.sources.literal import create_dataframe


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Mismatched columns raise an error."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_missing_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the union by a common key takes a single shuffle and avoids skew, compared with
    aggregating each table separately and joining the results.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Predicate pushdown inlines a projected expression everywhere a filter references its column.
    Spark does not push a filter below the generator that produces the column.
    """
    return df.withColumn(name, explode(array(expr)))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply after all arithmetic and comparisons."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def count_rows(label: str, **columns: Mapping[str, DataFrame]) -> DataFrame:
    """Return a table of row counts with one row per name and one column per keyword argument.

    Each keyword argument maps names to the DataFrames to count. The ``label`` column holds the names.
    """
    count_dfs = [
        summarise_frames(dfs).drop("total").toDF(label, name)
        for name, dfs in columns.items()
    ]
    return reduce(lambda left, right: left.join(right, label), count_dfs)


def summarise_frames(dfs: Mapping[str, DataFrame], totals: bool = False) -> DataFrame:
    """Return each DataFrame's ``name``, ``row_count`` and, optionally, its last column's ``total``."""

    def select_metrics(name: str, df: DataFrame) -> DataFrame:
        amount_expr = df.columns[-1] if totals else "NULL"
        return df.selectExpr(
            f"'{name}' AS name", "1 AS rows", f"double({amount_expr}) AS amount"
        )

    spark = next(iter(dfs.values())).sparkSession
    default_rows = [(name, 0, None) for name in dfs]
    return (
        union_all(select_metrics(name, df) for name, df in dfs.items())
        .union(
            create_dataframe(
                spark, default_rows, "name string, rows int, amount double"
            )
        )
        .groupBy("name")
        .agg(F.sum("rows").alias("row_count"), F.sum("amount").alias("total"))
    )
