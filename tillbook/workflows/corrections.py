"""Apply the corrections that an insert-only load drops, and maintain SCD Type 2 history.

Stored files are immutable, so corrected tables are written to a new store. Each has a history table
alongside it, with every version of every uploaded key and that version's validity interval.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    equal_null,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from tillbook.entities import UPDATABLE_ENTITIES, Entity
from tillbook.operators.frames import union_with_missing_columns, union_all
from tillbook.operators.line_checks import validate_lines, get_valid_rows
from tillbook.operators.loading import staged_lines
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.literal import create_dataframe
from tillbook.sources.store import Store

_VERSION_SCHEMA = (
    "version int, valid_from timestamp, valid_to timestamp, changed_columns string"
)


def apply_corrections(
    source: Store,
    lines_df: DataFrame,
    target: Store,
    entities: Sequence[Entity] = UPDATABLE_ENTITIES,
) -> None:
    """Write each entity's table, with the latest version per key, and its history to a new store.

    Any existing history in the source is extended, so reapplying the same lines is idempotent.
    """
    validated_df = validate_lines(lines_df, entities)
    with staged_lines(
        validated_df.filter("valid"), "uploaded_at", "line_no"
    ) as valid_df:

        def write_corrected_table(entity: Entity) -> None:
            stored_df = source.read(entity)
            uploaded_df = get_valid_rows(
                valid_df, entity, "uploaded_at", "file_name", "line_no"
            )
            versions_df = _build_versions(
                entity, stored_df, read_history(source, entity), uploaded_df
            )
            versions_df.write.parquet(_history_path(target, entity))
            current_df = (
                read_history(target, entity)
                .filter("valid_to IS NULL")
                .select(entity.columns)
            )
            target.append(
                entity,
                stored_df.join(current_df, entity.key, "left_anti").union(current_df),
            )

        run_concurrently(source.spark, write_corrected_table, entities)


def read_history(store: Store, entity: Entity) -> DataFrame:
    """Read an entity's version history, which is empty if the entity was never corrected."""
    path = _history_path(store, entity)
    schema = f"{entity.schema}, {_VERSION_SCHEMA}"
    if not files.exists(store.spark, path):
        return create_dataframe(store.spark, [], schema)
    return store.spark.read.schema(schema).parquet(path)


def list_versions(
    store: Store, entities: Sequence[Entity] = UPDATABLE_ENTITIES
) -> DataFrame:
    """Return the entities' version metadata, with rows identified by ``folder`` and ``row_key``."""
    return union_all(
        read_history(store, entity)
        .selectExpr(
            f"'{entity.folder}' AS folder", f"string({entity.key}) AS row_key", "*"
        )
        .drop(*entity.columns)
        for entity in entities
    )


def _history_path(store: Store, entity: Entity) -> str:
    return f"{store.base or store.root}/{entity.table}_history.parquet"


def _build_versions(
    entity: Entity, stored_df: DataFrame, history_df: DataFrame, uploaded_df: DataFrame
) -> DataFrame:
    """Build each key's versions in time order, stored row first, skipping no-op updates.

    Lines with the same key and timestamp are deduplicated to the last by file name and line number.
    This happens before the shuffle, so a key's window partition has at most one row per upload.
    """
    key, *value_columns = entity.columns
    originals_df = stored_df.join(uploaded_df.select(key).distinct(), key).join(
        history_df, key, "left_anti"
    )
    sortable_row = struct("file_name", "line_no", struct(*value_columns).alias("row"))
    deduplicated_df = (
        union_with_missing_columns(
            [
                originals_df,
                history_df,
                uploaded_df.withColumnRenamed("uploaded_at", "valid_from"),
            ]
        )
        .groupBy(key, "valid_from")
        .agg(F.max(sortable_row)["row"].alias("row"))
    )
    key_window = Window.partitionBy(key).orderBy("valid_from")
    changed_columns = [
        when(~equal_null(f"row.{name}", f"before.{name}"), name)
        for name in value_columns
    ]
    return (
        deduplicated_df.withColumn("before", lag("row").over(key_window))
        .filter(~equal_null("row", "before"))
        .select(
            key,
            "row.*",
            row_number().over(key_window).alias("version"),
            "valid_from",
            lead("valid_from").over(key_window).alias("valid_to"),
            when(isnotnull("before"), concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )
