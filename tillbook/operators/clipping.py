"""Sigma clipping: iteratively remove outliers that lie far from their group's mean."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from tillbook.operators.joins import fits_broadcast, lookup_join
from tillbook.sources.scratch import Scratch, checkpoint

# Prevents floating-point error from dropping a value that lies exactly on the threshold.
_ROUNDING_TOLERANCE = 1 + 1e-11


def sigma_clip(
    histogram: DataFrame, key: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Sigma-clip each group of a histogram with ``value`` and ``weight`` (row count) columns.

    Each pass permanently drops values more than ``sigmas`` sample standard deviations from the mean
    of the remaining values. Returns one row per group with the ``total`` weight, the ``kept``
    weight with its ``mean`` and ``sd``, and the number of ``passes`` that dropped a value.

    The retained values always form an interval, so each pass is a single aggregation of the
    histogram joined to one state row per group. A group's values are never collected.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation could drop a whole group")
    scratch = Scratch(histogram.sparkSession)
    values = scratch.stage(histogram.select(key, col("value").cast("double"), "weight"))
    total_weight = F.sum("weight")
    state = scratch.stage(
        values.groupBy(key).agg(
            total_weight.alias("total"),
            total_weight.alias("kept"),
            lit(0).alias("passes"),
            (F.sum(col("value") * col("weight")) / total_weight).alias("mean"),
            lit(None).cast("double").alias("sd"),
            lit(-math.inf).alias("low"),
            lit(math.inf).alias("high"),
        )
    )
    # The state has the same row count in every pass, so one size check covers all broadcasts.
    can_broadcast = fits_broadcast(state)
    # The first pass clips nothing; it only computes the standard deviation around the initial mean.
    for pass_number in range(max_passes + 1):
        if can_broadcast:
            joined = values.join(broadcast(state), key)
        else:
            joined = lookup_join(values, state, key)
        observation = Observation()
        clipped = _clip_once(joined, key, sigmas).observe(
            observation, expr("max(passes) AS passes")
        )
        state = checkpoint(clipped)
        if observation.get["passes"] != pass_number:
            break
    return state.drop("low", "high")


def _clip_once(joined: DataFrame, key: str, sigmas: float) -> DataFrame:
    # Center the moments on the previous mean to keep the variance numerically stable.
    moments = (
        joined.filter("value BETWEEN low AND high")
        .filter(
            f"sd IS NULL OR abs(value - mean) <= {sigmas * _ROUNDING_TOLERANCE} * sd"
        )
        .groupBy(key, "total", "kept", "passes", "mean")
        .agg(
            expr("sum(weight) AS n"),
            expr("sum(weight * (value - mean)) AS offsets"),
            expr("sum(weight * (value - mean) * (value - mean)) AS squares"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
    )
    return moments.selectExpr(
        key,
        "total",
        "n AS kept",
        "passes + int(n < kept) AS passes",
        "if(low = high, low, mean + offsets / n) AS mean",
        """CASE WHEN n = 1 THEN NULL WHEN low = high THEN 0
                ELSE sqrt(greatest(squares - offsets * offsets / n, 0) / (n - 1)) END AS sd""",
        "low",
        "high",
    )
