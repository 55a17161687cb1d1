"""Critical values of Student's t distribution, which Spark SQL does not provide.

The formulas are 26.7.3 to 26.7.5 of Abramowitz and Stegun, Handbook of Mathematical Functions.
"""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, when

# Above this many degrees of freedom the asymptotic series is accurate to nine digits.
_MAX_EXACT_DEGREES = 80


def critical_value(degrees: Column, confidence: float = 0.95) -> Column:
    """Return the two-tailed critical t value at ``confidence``, or null if ``degrees`` < 1."""
    exact_values = expr(
        f"array({', '.join(f'{t!r}D' for t in _exact_critical_values(confidence))})"
    )
    series = lit(0.0)
    for coefficient in reversed(_series_coefficients(confidence)):
        series = series / degrees + coefficient
    return when(degrees > _MAX_EXACT_DEGREES, series).otherwise(
        get(exact_values, degrees.cast("int") - 1)
    )


@cache
def _exact_critical_values(confidence: float) -> tuple[float, ...]:
    return tuple(
        _solve_critical_value(confidence, degrees)
        for degrees in range(1, _MAX_EXACT_DEGREES + 1)
    )


def _solve_critical_value(confidence: float, degrees: int) -> float:
    """Solve for t by bisection on the angle atan(t / sqrt(degrees)), which has a finite range."""
    low, high = 0.0, math.pi / 2
    while high - low > 1e-15:
        middle = (low + high) / 2
        if _central_probability(middle, degrees) < confidence:
            low = middle
        else:
            high = middle
    return math.sqrt(degrees) * math.tan(low)


def _central_probability(angle: float, degrees: int) -> float:
    parity, cosine = degrees % 2, math.cos(angle)
    total, term = 0.0, cosine**parity
    for power in range(parity, degrees - 1, 2):
        total += term
        term *= cosine**2 * (power + 1) / (power + 2)
    area = math.sin(angle) * total
    return (angle + area) * 2 / math.pi if parity else area


def _series_coefficients(confidence: float) -> tuple[float, ...]:
    """Return the asymptotic series coefficients of 1, 1/degrees, 1/degrees**2, and so on."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    return (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
