"""Aggregate expressions with explicit null handling and tie-breaking."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def aggregate_propagating_nulls(
    agg_func: Callable[[str], Column], column: str, window: WindowSpec | None = None
) -> Column:
    """Aggregate a column, returning null if any input is null (SQL aggregates skip nulls)."""
    result = agg_func(column)
    any_null = bool_or(isnull(column))
    if window is not None:
        result = result.over(window)
        any_null = any_null.over(window)
    return when(~any_null, result)


def all_rows_match(condition: Column) -> Column:
    """Check that all rows meet the condition. Null counts as false; empty input returns true."""
    return count_if(condition) == count("*")


def any_row_matches(condition: Column) -> Column:
    """Check that at least one row meets the condition. Empty input returns false."""
    return count_if(condition) > 0


def min_row(**columns: Column) -> Column:
    """Return the first row as a struct, ordering by the given columns ascending with nulls last.

    Unlike a window function, this partially aggregates each group before the shuffle, however
    large the group is.
    """
    sort_keys = []
    for name, column in columns.items():
        sort_keys += [column.isNull().alias(f"{name}_is_null"), column.alias(name)]
    return F.min(struct(*sort_keys))
