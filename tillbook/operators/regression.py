"""Least-squares linear regression with confidence bands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillbook.functions.student_t import critical_value


def fit_linear_regression(x: Column, y: Column) -> Column:
    """Return an aggregate that fits y on x by least squares, ignoring rows where either is null.

    The result is a struct. ``slope`` and ``intercept`` are null without two distinct x values,
    ``r_squared`` also when y is constant, and ``residual_variance`` with fewer than three points.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    num_points = regr_count(y, x)
    sxx = regr_sxx(y, x)
    sxy = regr_sxy(y, x)
    syy = regr_syy(y, x)
    slope = when(F.max(x) > F.min(x), try_divide(sxy, sxx))
    explained_ss = slope * sxy
    residual_ss = when(explained_ss >= syy, 0.0).otherwise(syy - explained_ss)
    return struct(
        num_points.alias("points"),
        slope.alias("slope"),
        (avg(y.cast("double")) - slope * avg(x)).alias("intercept"),
        when(F.max(y) > F.min(y), try_divide(explained_ss, syy)).alias("r_squared"),
        when(num_points > 2, try_divide(residual_ss, num_points - 2)).alias(
            "residual_variance"
        ),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        avg(x).alias("mean_x"),
        sxx.alias("sxx"),
    )


def evaluate_fitted_line(
    models_df: DataFrame, model: Column, num_steps: int, confidence: float
) -> DataFrame:
    """Evaluate each fitted line at evenly spaced points from its minimum to its maximum x.

    Adds ``step``, ``x``, ``fit``, its standard error ``se_fit`` and the confidence limits
    ``lower`` and ``upper``. Rows with a null slope are dropped.
    """
    if num_steps < 2:
        raise ValueError("a line needs at least two steps")
    x, fit = col("x"), col("fit")
    leverage = 1 / model["points"] + (x - model["mean_x"]) ** 2 / model["sxx"]
    margin = critical_value(model["points"] - 2, confidence) * col("se_fit")
    x_range = model["max_x"] - model["min_x"]
    return (
        models_df.filter(model["slope"].isNotNull())
        .withColumn("step", explode(sequence(lit(1), lit(num_steps))))
        .withColumn(
            "x", model["min_x"] + x_range * (col("step") - 1.0) / (num_steps - 1)
        )
        .withColumn("fit", model["intercept"] + model["slope"] * x)
        .withColumn("se_fit", sqrt(model["residual_variance"] * leverage))
        .withColumns({"lower": fit - margin, "upper": fit + margin})
    )
