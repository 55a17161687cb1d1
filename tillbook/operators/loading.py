"""Append validated lines to the store, inserting one row per new key.

Stored rows are never updated or deleted, and the stored keys are the only state. Loads are
therefore idempotent: rerunning one, even after a failure, inserts only the missing rows.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from tillbook.entities import ENTITIES, Entity
from tillbook.functions.aggregates import sum_or_zero
from tillbook.operators.joins import fits_broadcast, get_shuffle_partitions
from tillbook.operators.line_checks import (
    validate_lines,
    filter_entity_lines,
    typed_columns,
    get_valid_rows,
)
from tillbook.session import run_concurrently
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import Scratch, checkpoint
from tillbook.sources.store import Store

log = logging.getLogger(__name__)

# Hash tables cannot spill, so batches above this size per task use a sort-merge join instead.
_MAX_HASH_BYTES_PER_TASK = 256 << 20
_ROW_BYTES = 128


class DedupPrecedence(NamedTuple):
    """Sort order that determines which valid line is loaded for a duplicate key.

    Lines are ordered by the ``leading`` columns, then their typed values in schema order, then
    the ``trailing`` columns; all ascending, nulls first. The first line is kept.
    """

    leading: tuple[str, ...]
    trailing: tuple[str, ...] = ()


BY_FILE_NAME = DedupPrecedence(("file_name",))
BY_ARRIVAL = DedupPrecedence(("uploaded_at", "file_name"))


class LoadStatus(NamedTuple):
    """Line counts by outcome for one entity. The last four counts sum to ``rows_read``."""

    folder: str
    rows_read: int
    rejected: int
    already_stored: int
    repeated: int
    inserted: int


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one entity.

    ``added`` holds the inserted rows as read back from the table. ``origins``, if requested,
    holds the same rows with the precedence columns of their source lines.
    """

    entity: Entity
    status: LoadStatus
    added: DataFrame
    origins: DataFrame | None


def log_status(load: LoadResult) -> None:
    """Log the status of a completed load, as a warning if any lines were rejected."""
    level = logging.WARNING if load.status.rejected else logging.INFO
    log.log(level, "%s: %s", load.entity.table, load.status)


def load_uploads(
    store: Store,
    lines: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    precedence: DedupPrecedence = BY_FILE_NAME,
    *,
    date_formats: Sequence[str] = (),
    report: Callable[[LoadResult], None] = log_status,
) -> list[LoadResult]:
    """Create missing tables, validate all lines and append the valid ones with new keys."""
    store.create_missing(entities)
    checked = validate_lines(lines, entities, date_formats)
    # Staging is skipped only for a single load into a small table, which scans the lines once.
    if len(entities) == 1 and fits_broadcast(
        store.read(*entities).select(entities[0].key)
    ):
        return load_validated_lines(store, checked, entities, precedence, report=report)
    with staged_lines(checked, *chain(*precedence)) as staged_df:
        return load_validated_lines(
            store, staged_df, entities, precedence, report=report
        )


def build_status_df(spark: SparkSession, loads: Iterable[LoadResult]) -> DataFrame:
    """Return a DataFrame with one ``LoadStatus`` row per load."""
    counts_ddl = ", ".join(f"{name} bigint" for name in LoadStatus._fields[1:])
    return create_dataframe(
        spark, [load.status for load in loads], f"folder string, {counts_ddl}"
    )


@contextmanager
def staged_lines(
    checked: DataFrame, *also_keep: str, by: str = "folder"
) -> Iterator[DataFrame]:
    """Stage the columns needed for loading, partitioned by ``by``, until the context exits.

    Lines are then parsed only once, and each load reads only its own partition.
    """
    projected_df = checked.select(
        sorted({"folder", "file_name", "fields", "valid", *also_keep, by})
    )
    with Scratch(checked.sparkSession) as scratch:
        yield scratch.stage(projected_df, by)


def load_validated_lines(
    store: Store,
    checked: DataFrame,
    entities: Iterable[Entity],
    precedence: DedupPrecedence = BY_FILE_NAME,
    keep_origins: bool = False,
    report: Callable[[LoadResult], None] = log_status,
) -> list[LoadResult]:
    """Append the first valid line for each new key, collecting line counts in the same pass.

    The appends are prepared concurrently, then published and reported sequentially in entity
    order.
    """
    with Scratch(store.spark, parent=store.root) as scratch:

        def prepare(entity: Entity) -> Callable[[], LoadResult]:
            return _prepare_load(
                store, checked, entity, precedence, keep_origins, scratch
            )

        loads = []
        for publish in run_concurrently(store.spark, prepare, entities):
            loads.append(publish())
            report(loads[-1])
        return loads


def _prepare_load(
    store: Store,
    checked: DataFrame,
    entity: Entity,
    precedence: DedupPrecedence,
    keep_origins: bool,
    scratch: Scratch,
) -> Callable[[], LoadResult]:
    lines = filter_entity_lines(checked, entity)
    line_count = col("_lines")
    input_metrics = Observation()
    outcome_metrics = Observation()
    # Collect metrics in the write stage, where Spark does not double-count retried tasks.
    deduplicated_df = deduplicate_lines(lines, entity, precedence).observe(
        input_metrics, sum_or_zero(line_count).alias("rows_read")
    )
    stored_keys_df = read_stored_keys(store, lines, entity).withColumn(
        "_stored", lit(True)
    )
    if not fits_broadcast(stored_keys_df) and _fits_hash_tables(lines):
        # Make the batch the build side, so stored keys are streamed without sorting or buffering.
        deduplicated_df = deduplicated_df.hint("shuffle_hash")
    # Only unmatched rows are counted after the join, so duplicate stored keys are harmless.
    is_invalid = isnull(entity.key)
    is_new = ~is_invalid & isnull("_stored")
    observed_df = deduplicated_df.join(stored_keys_df, entity.key, "left").observe(
        outcome_metrics,
        sum_or_zero(when(is_invalid, line_count)).alias("rejected"),
        sum_or_zero(when(is_new, line_count - 1)).alias("repeated"),
        count_if(is_new).alias("inserted"),
    )
    new_rows_df = observed_df.filter(is_new).drop("_stored", "_lines")
    origins_df = checkpoint(new_rows_df) if keep_origins else None
    publish = store.prepare(
        entity, origins_df if keep_origins else new_rows_df, scratch
    )

    def finalise_load() -> LoadResult:
        already_stored = input_metrics.get["rows_read"] - sum(
            outcome_metrics.get.values()
        )
        status = LoadStatus(
            entity.folder,
            already_stored=already_stored,
            **input_metrics.get,
            **outcome_metrics.get,
        )
        return LoadResult(entity, status, publish(), origins_df)

    return finalise_load


def _fits_hash_tables(lines: DataFrame) -> bool:
    row_bytes = octet_length(concat_ws("", "file_name", "fields")) + _ROW_BYTES
    [total_bytes] = lines.filter("valid").agg(sum_or_zero(row_bytes)).first()
    return total_bytes <= _MAX_HASH_BYTES_PER_TASK * get_shuffle_partitions(lines)


def deduplicate_lines(
    lines: DataFrame, entity: Entity, precedence: DedupPrecedence
) -> DataFrame:
    """Return one typed row per key with its valid line count in ``_lines``, plus a null-key row
    that counts the invalid lines. Duplicates are pre-aggregated before the shuffle."""
    key, *values = typed_columns(entity)
    is_valid = col("valid")
    line_struct = when(
        is_valid, struct(*precedence.leading, *values, *precedence.trailing)
    )
    return (
        lines.select(when(is_valid, key).alias(entity.key), line_struct.alias("_line"))
        .groupBy(entity.key)
        .agg(F.min("_line").alias("_line"), count("*").alias("_lines"))
        .select(entity.key, "_line.*", "_lines")
    )


def read_stored_keys(store: Store, lines: DataFrame, entity: Entity) -> DataFrame:
    """Return the stored keys, or at least those present in ``lines``. A key may repeat a few times.

    A large table's keys are never shuffled: a small batch is broadcast to filter the scan, and a
    large batch is joined against the store's bucketed keys.
    """
    stored_keys_df = store.read(entity).select(entity.key)
    if fits_broadcast(stored_keys_df):
        return stored_keys_df.distinct()
    uploaded_keys_df = get_valid_rows(lines, entity).select(entity.key).distinct()
    if fits_broadcast(uploaded_keys_df):
        return stored_keys_df.join(
            broadcast(uploaded_keys_df), entity.key, "left_semi"
        ).distinct()
    return store.keys(entity)
