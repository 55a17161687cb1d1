"""Run the standard load in weekly batches or with custom date formats, and report the results."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, trunc

from tillbook.entities import Entity, read_by_folder
from tillbook.functions.labels import utc_day
from tillbook.operators.fields import align_fields
from tillbook.operators.frames import count_rows, union_all
from tillbook.operators.line_checks import (
    validate_fields,
    validate_lines,
    normalise_dates,
)
from tillbook.operators.loading import (
    LoadResult,
    DedupPrecedence,
    load_validated_lines,
    load_uploads,
    log_status,
    staged_lines,
    build_status_df,
)
from tillbook.sources.literal import create_dataframe
from tillbook.sources.store import Store


def load_and_report(
    store: Store, lines: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Load all entities. Returns each one's status, and its table's row count as ``rows_after``."""
    status_df = build_status_df(
        store.spark, load_uploads(store, lines, date_formats=date_formats)
    )
    return status_df.join(
        count_rows("folder", rows_after=read_by_folder(store.read)), "folder"
    )


def load_until_stopped(store: Store, lines: DataFrame, stop_after: Entity) -> None:
    """Start a load of all entities and interrupt it, to test failure recovery.

    It stops at the worst point: after appending to ``stop_after`` but before logging its status.
    """

    def log_or_interrupt(load: LoadResult) -> None:
        if load.entity == stop_after:
            raise InterruptedError(f"stopped after appending to {load.entity.table}")
        log_status(load)

    with suppress(InterruptedError):
        load_uploads(store, lines, report=log_or_interrupt)


def load_weekly_batches(store: Store, lines: DataFrame, entity: Entity) -> DataFrame:
    """Load one batch per upload week (starting Monday, UTC), in chronological order.

    Returns the inserted rows with their batch's Monday as ``run_week``. Each batch only needs to
    read its own week's lines, because all valid keys from earlier weeks are already stored.
    """
    week_start = trunc(utc_day("uploaded_at"), "week")
    added_dfs = [create_dataframe(store.spark, [], f"{entity.schema}, run_week date")]
    store.create_missing([entity])
    validated_df = validate_lines(lines, [entity]).withColumn("week", week_start)
    with staged_lines(validated_df, by="week") as staged_df:
        for (week,) in sorted(staged_df.select("week").distinct().collect()):
            [load] = load_validated_lines(
                store, staged_df.filter(col("week") == week), [entity]
            )
            added_dfs.append(load.added.withColumn("run_week", lit(week)))
    return union_all(added_dfs)


def load_with_date_formats(
    store: Store,
    lines: DataFrame,
    entity: Entity,
    date_col: str,
    date_formats: Sequence[str],
) -> DataFrame:
    """Load an entity whose date column may use any of the given formats.

    Returns the inserted rows with the format each one matched as ``date_pattern``. When
    deduplicating otherwise equal lines, the format listed first takes precedence.
    """
    normalised_df = normalise_dates(
        align_fields(lines, [entity]), entity, date_col, date_formats
    )
    precedence = DedupPrecedence(leading=("file_name",), trailing=("format_no",))
    store.create_missing([entity])
    validated_df = validate_fields(normalised_df, [entity])
    [load] = load_validated_lines(
        store, validated_df, [entity], precedence, keep_origins=True
    )
    matched_format = get(lit(list(date_formats)), "format_no")
    return load.origins.select(*entity.columns, matched_format.alias("date_pattern"))
