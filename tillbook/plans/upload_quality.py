"""Data quality checks for uploads: column failures, date formats, duplicates and ignored updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    equal_null,
    greatest,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tillbook.entities import ENTITIES, Entity
from tillbook.functions import checks, conversion
from tillbook.functions.aggregates import sum_or_zero
from tillbook.functions.labels import first_match
from tillbook.operators import line_checks
from tillbook.operators.fields import align_fields, value_by_folder, field_text
from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup_join
from tillbook.operators.keys import count_distinct_keys
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import stage
from tillbook.sources.store import Shop


def count_invalid_lines(validated_lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``rows_read`` and ``invalid_rows`` per group, for batch or streaming input."""
    return validated_lines.groupBy(*keys).agg(
        count("*").alias("rows_read"), count_if(~col("valid")).alias("invalid_rows")
    )


def count_failures_by_column(
    validated_lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """For each declared column, count the lines that pass and those that fail, by failure reason."""
    reasons = (line_checks.MISSING, line_checks.MISTYPED, line_checks.BROKE_RULE)
    columns = [
        (entity.folder, column) for entity in entities for column in entity.columns
    ]
    declared_columns = create_dataframe(
        validated_lines.sparkSession, columns, "folder string, column_name string"
    )
    # Pre-aggregate: an entity has a bounded number of failure combinations, whatever the line count.
    failure_counts = validated_lines.groupBy("folder", "failures").count()
    reason = try_element_at(map_from_entries("failures"), "column_name")
    line_count = col("count")
    return (
        declared_columns.join(failure_counts, "folder", "left")
        .groupBy("folder", "column_name")
        .agg(
            sum_or_zero(line_count).alias("rows_read"),
            *(
                sum_or_zero(when(reason == name, line_count)).alias(name)
                for name in reasons
            ),
            sum_or_zero(when(reason.isNull(), line_count)).alias("passed"),
        )
    )


def audit_date_formats(
    lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count each date column's values by format. A value counts only toward its first match."""
    date_columns = {
        entity: [field.name for field in entity.fields if field.data_type == "date"]
        for entity in entities
    }
    dated_entities = [entity for entity in entities if date_columns[entity]]

    def build_date_array(entity: Entity) -> Column:
        structs = [
            struct(lit(name), field_text(entity, name)) for name in date_columns[entity]
        ]
        return array(*structs).cast("array<struct<column_name string, text string>>")

    date_values = align_fields(lines, dated_entities).select(
        "folder", inline(value_by_folder(dated_entities, build_date_array))
    )
    text, parsed_date = col("text"), col("day")
    day_first_matches = [
        conversion.matches_date_format(text, fmt)
        for fmt in conversion.DAY_FIRST_FORMATS
    ]
    conditions = {
        "null_values": text.isNull(),
        "real_days": parsed_date.isNotNull(),
        "shape_only": checks.has_iso_date_shape(text),
        "day_first": greatest(*day_first_matches),
        "other_values": lit(True),
    }
    columns = [
        (entity.folder, name)
        for entity in dated_entities
        for name in date_columns[entity]
    ]
    declared_columns = create_dataframe(
        lines.sparkSession, columns, "folder string, column_name string"
    )
    return (
        date_values.withColumn("day", conversion.parse(text, "date"))
        .withColumn(
            "kind",
            first_match((condition, kind) for kind, condition in conditions.items()),
        )
        .unionByName(declared_columns, allowMissingColumns=True)
        .groupBy("folder", "column_name")
        .agg(
            *(count_if(col("kind") == kind).alias(kind) for kind in conditions),
            F.min(parsed_date).alias("first_day"),
            F.max(parsed_date).alias("last_day"),
        )
    )


def check_duplicate_keys(
    lines: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Check each entity's lines for duplicate keys, comparing as strings and treating nulls as equal."""
    folders = create_dataframe(
        lines.sparkSession, [(e.folder,) for e in entities], "folder string"
    )
    keys = align_fields(lines, entities).select("folder", col("fields")[0].alias("key"))
    return count_distinct_keys(stage(keys), folders)


def find_resent_files(lines: DataFrame, min_overlap_ratio: float = 0.5) -> DataFrame:
    """Find files whose keys mostly duplicate those of one earlier file, ignoring non-key columns.

    Each key is attributed to the first file that contained it, which avoids pairwise comparisons.
    Of a file's ``key_count`` distinct keys, ``shared_keys`` first appeared in ``original_file``.
    """
    file_columns = ["folder", "file_name"]
    key = concat("folder", lit("/"), col("fields")[0]).alias("key")
    file_keys = stage(
        align_fields(lines, ENTITIES)
        .groupBy(*file_columns, key)
        .agg(F.min("uploaded_at").alias("uploaded_at"))
        .filter(isnotnull("key"))
    )
    first_file_by_key = file_keys.groupBy("key").agg(
        F.min(struct("uploaded_at", "file_name"))["file_name"].alias("original_file")
    )
    is_from_other_file = col("original_file") != col("file_name")
    overlap_sort_key = struct(-col("shared_keys"), "original_file", "shared_keys")
    return (
        lookup_join(file_keys, first_file_by_key, "key")
        .groupBy(*file_columns, "original_file")
        .agg(count("*").alias("shared_keys"))
        .groupBy(*file_columns)
        .agg(
            F.sum("shared_keys").alias("key_count"),
            F.min(when(is_from_other_file, overlap_sort_key)).alias("closest"),
        )
        .select(
            *file_columns, "key_count", "closest.original_file", "closest.shared_keys"
        )
        .filter(col("shared_keys") >= min_overlap_ratio * col("key_count"))
    )


def find_ignored_updates(
    lines: DataFrame, shop: Shop, entities: Sequence[Entity]
) -> DataFrame:
    """Find valid lines that differ from the stored row with the same key, which loads never update."""
    valid_lines = line_checks.validate_lines(lines, entities).filter("valid")
    staged_lines = stage(valid_lines.drop("header_text", "line_text"), "folder")

    def diff_against_stored(entity: Entity) -> DataFrame:
        key, *value_columns = entity.columns
        stored = shop.table(entity).select(key, struct(*value_columns).alias("stored"))
        uploaded = line_checks.get_valid_rows(
            staged_lines, entity, "folder", "file_name", "line_no"
        )
        changed_columns = [
            when(~equal_null(name, f"stored.{name}"), name) for name in value_columns
        ]
        return lookup_join(uploaded, stored, key).select(
            "folder",
            "file_name",
            "line_no",
            col(key).cast("string").alias("row_key"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
        )

    return union_all(map(diff_against_stored, entities)).filter(
        col("changed_columns") != ""
    )
