"""Rebuild a store so that it satisfies all declared primary and foreign key constraints.

Parent tables are processed before their children, so removals cascade fully in one pass. Violations
are detected on the key columns alone; being few, they are usually broadcast to join the full rows.
"""

from collections.abc import Callable, Iterator
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, monotonically_increasing_id, when

from tillbook.entities import ENTITIES, Entity
from tillbook.functions.aggregates import min_row
from tillbook.operators.frames import union_with_missing_columns, union_all
from tillbook.operators.joins import (
    KeySketch,
    fits_broadcast,
    estimate_input_bytes,
    lookup_join,
    get_shuffle_partitions,
)
from tillbook.plans.store_quality import foreign_key_orphans, check_primary_keys
from tillbook.session import run_concurrently
from tillbook.sources.scratch import Scratch
from tillbook.sources.store import Shop, Store

_ENTITIES_BY_TABLE = {entity.table: entity for entity in ENTITIES}
_VALID_REASON = "kept"
# Use a shuffle hash join up to this on-disk lookup size per task, to avoid sorting the full rows.
_MAX_HASH_BYTES_PER_TASK = 4 << 20


def enforce_key_constraints(
    source: Store, target: Store, quarantine_dir: str
) -> DataFrame:
    """Write each table's valid rows to a new store, and quarantine the rest with a ``reason``.

    The first matching reason is used: ``null_key``; ``repeated_key``, for all but a key's first
    row ordered by value, nulls last; ``orphan``; or ``parent_removed``. Returns the ``table_name``,
    ``row_key`` and ``reason`` of every removed row, after verifying the new store from its files.
    """
    if target.create_missing() != list(ENTITIES):
        raise FileExistsError(f"there is already a store at {target.root}")

    def read_quarantine(entity: Entity) -> DataFrame:
        reader = source.spark.read.schema(f"{entity.schema}, reason string")
        return reader.parquet(f"{quarantine_dir}/{entity.table}.parquet")

    def split_table(entity: Entity) -> None:
        with Scratch(source.spark, parent=target.root) as scratch:
            flagged_df = _with_rejection_reasons(
                entity, source, target, read_quarantine, scratch
            )
            path = scratch.path("judged")
            flagged_df.write.parquet(path, partitionBy="reason")
            target.adopt(entity, f"{path}/reason={_VALID_REASON}")
            rejected_df = source.spark.read.schema(flagged_df.schema).parquet(path)
            rejected_df.write.parquet(f"{quarantine_dir}/{entity.table}.parquet")

    for level in _group_by_dependency_level():
        run_concurrently(source.spark, split_table, level)
    _verify_key_constraints(Shop(target.read))
    return union_all(
        read_quarantine(entity).selectExpr(
            f"'{entity.table}' AS table_name",
            f"string({entity.key}) AS row_key",
            "reason",
        )
        for entity in ENTITIES
    )


def _group_by_dependency_level() -> Iterator[list[Entity]]:
    """Yield groups of entities in topological order, each referencing only earlier groups."""
    sorter = TopologicalSorter(
        {entity: _get_parent_entities(entity) for entity in ENTITIES}
    )
    sorter.prepare()
    while level := sorter.get_ready():
        yield list(level)
        sorter.done(*level)


def _get_parent_entities(entity: Entity) -> list[Entity]:
    return [_ENTITIES_BY_TABLE[field.parent] for field in entity.fields if field.parent]


def _with_rejection_reasons(
    entity: Entity,
    source: Store,
    target: Store,
    read_quarantine: Callable[[Entity], DataFrame],
    scratch: Scratch,
) -> DataFrame:
    key, source_df = entity.key, source.read(entity)
    sketch = KeySketch(
        source_df, (key, *(parent.key for parent in _get_parent_entities(entity)))
    )

    def join_flags(df: DataFrame, flags_df: DataFrame, join_key: str) -> DataFrame:
        lookup_df = scratch.stage(flags_df)
        max_bytes = _MAX_HASH_BYTES_PER_TASK * get_shuffle_partitions(df)
        if (
            not fits_broadcast(lookup_df)
            and estimate_input_bytes(lookup_df) <= max_bytes
        ):
            lookup_df = lookup_df.hint("shuffle_hash")
        return lookup_join(df, lookup_df, join_key, "left", source=sketch)

    counted_df = join_flags(
        source_df, source_df.groupBy(key).count().filter("count > 1"), key
    )
    # Materialise the row IDs so they distinguish identical rows even if a task is retried.
    row_no = monotonically_increasing_id().alias("row_no")
    duplicates_df = scratch.stage(
        counted_df.filter("count > 1").select(*entity.columns, row_no)
    )
    first_row_no = min_row(**{name: col(name) for name in duplicates_df.columns})[
        "row_no"
    ]
    ranked_df = join_flags(
        duplicates_df,
        duplicates_df.groupBy(key).agg(first_row_no.alias("first_row_no")),
        key,
    )
    flagged_df = union_with_missing_columns(
        [counted_df.filter("count IS NULL"), ranked_df]
    )
    violation_cols = []
    for parent in _get_parent_entities(entity):
        # A key missing from the new parent table existed in the source only if it was quarantined.
        quarantined_keys_df = (
            read_quarantine(parent)
            .select(parent.key, lit(True).alias("loaded"))
            .distinct()
        )
        violation_cols.append(f"{parent.key}_fault")
        violations_df = (
            source_df.select(parent.key)
            .distinct()
            .join(target.read(parent), parent.key, "left_anti")
            .join(quarantined_keys_df, parent.key, "left")
            .select(
                parent.key,
                when(col("loaded"), "parent_removed")
                .otherwise("orphan")
                .alias(violation_cols[-1]),
            )
        )
        flagged_df = join_flags(flagged_df, violations_df, parent.key)
    reason = (
        when(isnull(key), "null_key")
        .when(col("row_no") != col("first_row_no"), "repeated_key")
        .when(lit("orphan").isin([col(name) for name in violation_cols]), "orphan")
        .when(
            lit("parent_removed").isin([col(name) for name in violation_cols]),
            "parent_removed",
        )
        .otherwise(_VALID_REASON)
    )
    return flagged_df.select(*entity.columns, reason.alias("reason"))


def _verify_key_constraints(shop: Shop) -> None:
    violation_dfs = [
        check_primary_keys(shop)
        .filter("has_duplicates OR null_keys > 0")
        .select("table_name"),
        foreign_key_orphans(shop).filter("orphan_count > 0").select("child_table"),
    ]
    if invalid_tables := violation_dfs[0].union(violation_dfs[1]).collect():
        raise RuntimeError(
            f"keys still do not hold in {sorted({name for (name,) in invalid_tables})}"
        )
