"""Label expressions for dates, numeric ranges and deviation from the mean."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    unix_seconds,
    when,
)

# Legend labels for the sales heat map, from highest band to lowest.
DEVIATION_BANDS = (
    "1. Over the average",
    "2. Slightly below the average",
    "3. Below the average",
)


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs; null if none matches."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def year_month(date_col: Column | str) -> Column:
    """Format a date as a label such as ``2024-03``. A null date returns null."""
    return date_format(date_col, "yyyy-MM")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def range_label(
    value: Column, ranges: Iterable[tuple[int, int]], default: str
) -> Column:
    """Return ``low-high`` for the first inclusive range containing the value, else ``default``."""
    cases = ((value.between(low, high), f"{low}-{high}") for low, high in ranges)
    return first_match(cases).otherwise(default)


def side_of_mean(value: Column, mean: Column, above: str, below: str) -> Column:
    """Return ``above`` if the value exceeds the mean, else ``below``; null if either is null."""
    return when(value > mean, above).when(value <= mean, below)


def deviation_band(value: Column, mean: Column, deviation: Column) -> Column:
    """Bucket a value as above the mean, or less than one or two standard deviations below it.

    Lower values and nulls return null.
    """
    lower_bounds = (mean, mean - deviation, mean - 2 * deviation)
    return first_match(
        (value > bound, band) for bound, band in zip(lower_bounds, DEVIATION_BANDS)
    )
