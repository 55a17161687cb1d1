"""Validate uploaded lines against their entity's data types, required columns and rules."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    size,
    when,
)

from tillbook.entities import ENTITIES, Entity, Field
from tillbook.functions import conversion
from tillbook.functions.caching import built_once
from tillbook.functions.labels import first_match
from tillbook.operators.fields import align_fields, value_by_folder, field_text
from tillbook.operators.frames import with_column_evaluated_once

# Validation failure reasons. At most one applies to each value.
MISSING = "missing"
MISTYPED = "mistyped"
BROKE_RULE = "broke_rule"


def validate_lines(
    lines: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse and validate the ``.csv`` lines in the entities' folders in a single scan.

    Dates are parsed as ``yyyy-MM-dd``, falling back to the first match in ``date_formats``.
    """
    aligned_df = align_fields(lines, entities)
    if date_formats:

        def to_iso_date(text: Column) -> Column:
            parsed_dates = [
                conversion.parse_date(text, fmt)
                for fmt in (conversion.ISO_DATE_FORMAT, *date_formats)
            ]
            return coalesce(coalesce(*parsed_dates).cast("string"), text)

        aligned_df = rewrite_dates(aligned_df, entities, to_iso_date)
    return validate_fields(aligned_df, entities)


def rewrite_dates(
    aligned_df: DataFrame,
    entities: Sequence[Entity],
    transform: Callable[[Column], Column],
) -> DataFrame:
    """Apply ``transform`` to the text of every date column in aligned lines, before validation."""

    def transform_fields(entity: Entity) -> Column:
        field_texts = [
            (field, field_text(entity, field.name)) for field in entity.fields
        ]
        return array(
            *(
                transform(text) if field.data_type == "date" else text
                for field, text in field_texts
            )
        )

    return with_column_evaluated_once(
        aligned_df,
        "fields",
        coalesce(value_by_folder(entities, transform_fields), "fields"),
    )


def validate_fields(aligned_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Add ``failures``, with a ``(column, reason)`` per invalid column, and a ``valid`` flag."""
    # A separate projection lets the checks use codegen; inside the generator they are interpreted.
    projected_df = aligned_df.withColumn("failures", _list_failures(*entities))
    validated_df = with_column_evaluated_once(projected_df, "failures", col("failures"))
    return validated_df.withColumn("valid", size("failures") == 0)


@built_once
def typed_value(entity: Entity, field: Field) -> Column:
    """Parse one column of aligned lines to its declared type, or null if missing or mistyped."""
    return conversion.parse(field_text(entity, field.name), field.data_type)


@built_once
def typed_columns(entity: Entity) -> tuple[Column, ...]:
    """Cast all columns to their declared types. Assumes the lines are valid."""
    return tuple(
        field_text(entity, field.name).try_cast(field.data_type).alias(field.name)
        for field in entity.fields
    )


def filter_entity_lines(validated_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the lines that belong to the entity."""
    return validated_df.filter(col("folder") == entity.folder)


def get_valid_rows(
    validated_df: DataFrame, entity: Entity, *metadata_columns: str
) -> DataFrame:
    """Return an entity's valid lines as typed rows, with ``metadata_columns`` first."""
    return (
        filter_entity_lines(validated_df, entity)
        .filter("valid")
        .select(*metadata_columns, *typed_columns(entity))
    )


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw text of each invalid line with its source location and failed columns."""
    return validated_df.filter(~col("valid")).select(
        "folder",
        "file_name",
        "line_no",
        "line_text",
        array_join("failures.column", ",").alias("failed_columns"),
        size("failures").alias("failure_count"),
    )


def normalise_dates(
    aligned_df: DataFrame, entity: Entity, column: str, formats: Sequence[str]
) -> DataFrame:
    """Normalise a date column in an entity's aligned lines to ``yyyy-MM-dd``, before validation.

    The first format that yields a valid date is used, and ``format_no`` is its index.
    Values that match no format are prefixed with ``?`` so that they fail as mistyped.
    """
    text = field_text(entity, column)
    parsed_dates = [conversion.parse_date(text, date_format) for date_format in formats]
    format_no = first_match(
        (parsed.isNotNull(), index) for index, parsed in enumerate(parsed_dates)
    )
    normalised = coalesce(
        coalesce(*parsed_dates).cast("string"), concat(lit("?"), text)
    )
    fields = [
        normalised if name == column else field_text(entity, name)
        for name in entity.columns
    ]
    return with_column_evaluated_once(
        aligned_df.withColumn("format_no", format_no), "fields", array(*fields)
    )


@built_once
def _list_failures(*entities: Entity) -> Column:
    """Return each line's failures. Building the array is slow, so valid lines short-circuit."""
    failures = array_compact(value_by_folder(entities, _field_failure_reasons))
    return when(value_by_folder(entities, _all_fields_valid), array()).otherwise(
        failures
    )


@built_once
def _all_fields_valid(entity: Entity) -> Column:
    return reduce(
        and_, (isnull(_failure_reason(entity, field)) for field in entity.fields)
    )


@built_once
def _field_failure_reasons(entity: Entity) -> Column:
    return array(*(_failure_reason(entity, field) for field in entity.fields))


@built_once
def _failure_reason(entity: Entity, field: Field) -> Column:
    """Return a ``(column, reason)`` struct if the field fails validation, otherwise null."""

    def build_failure(reason: str) -> Column:
        return expr(f"named_struct('column', '{field.name}', 'reason', '{reason}')")

    text = field_text(entity, field.name)
    failure = when(
        isnull(text), when(lit(entity.requires(field)), build_failure(MISSING))
    )
    if field.data_type != "string":
        failure = failure.when(
            isnull(typed_value(entity, field)), build_failure(MISTYPED)
        )
    if field.rule is not None:
        passes_rule = field.rule(text.try_cast(field.data_type))
        failure = failure.when(passes_rule, None).otherwise(build_failure(BROKE_RULE))
    return failure
