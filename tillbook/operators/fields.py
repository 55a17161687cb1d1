"""Parse uploaded CSV lines and map their fields to columns by header name.

Each line carries its own header, so files with different layouts can be read in a single scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    split,
)

from tillbook.entities import Entity
from tillbook.functions import csv_text
from tillbook.functions.caching import built_once
from tillbook.functions.labels import first_match
from tillbook.operators.frames import with_column_evaluated_once
from tillbook.sources.uploads import filter_csv_lines

# Limits for the broadcast header lookup. Headers that exceed them are parsed once per line.
MAX_SHARED_HEADERS = 2_000
MAX_SHARED_HEADER_BYTES = 2_000

FieldTransforms = tuple[Callable[[Column], Column], ...]


def value_by_folder(
    entities: Sequence[Entity], value_fn: Callable[[Entity], Column]
) -> Column:
    """Return ``value_fn(entity)`` for the entity matching each line's folder, or null if none does."""
    folder = col("folder")
    return first_match(
        (folder == entity.folder, value_fn(entity)) for entity in entities
    )


@built_once
def declared_columns(*entities: Entity) -> Column:
    """Return the array of declared column names for each line's entity, matched by folder."""
    return value_by_folder(
        entities, lambda entity: split(lit(",".join(entity.columns)), ",")
    )


@built_once
def names_in_header() -> Column:
    """Return the array of column names parsed from each line's header."""
    return csv_text.header_names(col("header_text"))


def with_header_column(
    lines: DataFrame, name: str, header_fn: Callable[[Column], Column]
) -> DataFrame:
    """Add a column derived only from the folder and the array of header names.

    Parsing a header costs more than parsing a line, and most lines share a few headers, so the
    column is computed once per distinct header.
    """
    header_expr = get(F.transform(array(names_in_header()), header_fn), 0)
    if lines.isStreaming:
        return lines.withColumn(name, header_expr)
    header_lookup_df = (
        lines.select("folder", "header_text")
        .filter(octet_length("header_text") <= MAX_SHARED_HEADER_BYTES)
        .distinct()
        .limit(MAX_SHARED_HEADERS)
        .withColumn(name, header_expr)
    )
    joined_df = lines.join(
        broadcast(header_lookup_df), ["folder", "header_text"], "left"
    )
    return joined_df.withColumn(name, coalesce(name, header_expr))


def extract_fields(
    lines: DataFrame,
    column_names: Column,
    width: int,
    reading: FieldTransforms = csv_text.TRIMMED,
) -> DataFrame:
    """Add ``fields``, each line's string values for an array of at most ``width`` column names.

    Fields are matched by the line's header, using the first occurrence of a duplicate name. Columns
    missing from the header or from a short line are null, and extra fields are dropped.
    """

    def get_field_indices(header_names: Column) -> Column:
        return F.transform(
            column_names,
            lambda name: array_position(header_names, name).cast("int") - 1,
        )

    df = with_header_column(lines, "_places", get_field_indices)
    for projection in _build_field_projections(width, reading):
        df = df.withColumns(projection)
    return with_column_evaluated_once(df, "fields", array(*projection)).select(
        *lines.columns, "fields"
    )


@built_once
def _build_field_projections(
    width: int, reading: FieldTransforms
) -> list[dict[str, Column]]:
    """Build the projections that split a line, select its fields and transform them.

    Plain columns support codegen and take half the time of a higher-order function on the array.
    """
    names = [f"_field_{index}" for index in range(width)]
    return [
        {"_written": csv_text.split_fields(col("line_text"))},
        {
            name: get("_written", get("_places", index))
            for index, name in enumerate(names)
        },
        *({name: transform(col(name)) for name in names} for transform in reading),
    ]


def align_fields(
    lines: DataFrame,
    entities: Sequence[Entity],
    reading: FieldTransforms = csv_text.TRIMMED,
) -> DataFrame:
    """Return the entities' ``.csv`` lines with ``fields`` ordered to match each table's schema."""
    width = max(len(entity.fields) for entity in entities)
    return extract_fields(
        filter_csv_lines(lines, entities), declared_columns(*entities), width, reading
    )


@built_once
def field_text(entity: Entity, column: str) -> Column:
    """Return one column's string value from the output of ``align_fields``."""
    return col("fields")[entity.columns.index(column)]


def text_columns(entity: Entity) -> list[Column]:
    """Return all the entity's columns as strings from the output of ``align_fields``."""
    return [field_text(entity, column).alias(column) for column in entity.columns]
