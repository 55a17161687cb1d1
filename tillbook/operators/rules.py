"""Apply named validation rules to a DataFrame. A rule is a boolean column; null counts as a failure."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillbook.functions.checks import is_true

Rules = Mapping[str, Column]


class ValidationSplit(NamedTuple):
    """Passed and rejected rows. Every input row appears in exactly one of the two."""

    passed: DataFrame
    rejected: DataFrame


def add_rule_flags(df: DataFrame, rules: Rules) -> DataFrame:
    """Add one non-null boolean column per rule, named after the rule."""
    return df.withColumns({name: is_true(rule) for name, rule in rules.items()})


def validate(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``failed_rules``, the comma-separated names of the rules a row fails, in rule order,
    and ``outcome``, which is ``passed`` or ``rejected``."""
    failed_rules = concat_ws(
        ",", *(when(~is_true(rule), name) for name, rule in rules.items())
    )
    outcome = when(col("failed_rules") == "", "passed").otherwise("rejected")
    return df.withColumn("failed_rules", failed_rules).withColumn("outcome", outcome)


def split_valid(validated_df: DataFrame) -> ValidationSplit:
    """Split the output of ``validate`` into passed and rejected rows."""
    return ValidationSplit(
        validated_df.filter("outcome = 'passed'").drop("outcome", "failed_rules"),
        validated_df.filter("outcome = 'rejected'").drop("outcome"),
    )


def count_rule_failures(df: DataFrame, rules: Rules) -> DataFrame:
    """Return ``rule``, ``row_count`` and ``failed_rows`` for each rule, using a single scan."""
    failure_counts = [
        struct(lit(name).alias("rule"), count_if(~is_true(rule)).alias("failed_rows"))
        for name, rule in rules.items()
    ]
    totals_df = df.agg(
        count("*").alias("row_count"), array(*failure_counts).alias("counts")
    )
    return totals_df.select("row_count", inline("counts")).select(
        "rule", "row_count", "failed_rows"
    )
