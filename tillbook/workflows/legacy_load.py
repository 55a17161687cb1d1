"""Reproduce the legacy loader's validation, bugs included, to compare stores during a migration.

The legacy loader differs from the standard one in these ways:

* One invalid line rejects its entity's whole upload.
* The promotion code and postcode regex checks have the pattern and value swapped.
* A discount passes only if it is outside the allowed range.
* Any non-missing review score passes.
* Shipments are gated on the seller checks, and their status is not validated.
* Orders load regardless of their checks; a date that is not a valid ``yyyy-MM-dd`` becomes null.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    lit,
    rlike,
    try_reflect,
    when,
)

from tillbook.entities import (
    ADDRESS,
    ENTITIES,
    ORDER,
    PROMOTION,
    REVIEW,
    SELLER,
    SHIPPING,
    Entity,
    Rule,
)
from tillbook.functions import checks
from tillbook.functions.conversion import parse
from tillbook.operators.fields import align_fields, value_by_folder
from tillbook.operators.frames import union_all
from tillbook.operators.line_checks import validate_fields, rewrite_dates, typed_value
from tillbook.operators.loading import (
    LoadResult,
    load_validated_lines,
    load_uploads,
    staged_lines,
)
from tillbook.session import run_concurrently
from tillbook.sources.literal import create_dataframe
from tillbook.sources.store import Store
from tillbook.workflows.gated_loads import UNGATED_ENTITIES


def _swapped_regex_rule(pattern: str) -> Rule:
    """Build a rule that searches ``pattern`` using the value as the regex; invalid regexes fail."""

    def rule(value: Column) -> Column:
        # rlike raises on a malformed regex, so try compiling each value first.
        compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), value)
        return checks.is_true(rlike(lit(pattern), when(value.isNotNull(), compiled)))

    return rule


# Legacy overrides of the standard validation rules.
_LEGACY_RULES: Mapping[tuple[Entity, str], Rule] = {
    (PROMOTION, "promotion_id"): _swapped_regex_rule(checks.PROMOTION_CODE_PATTERN),
    (PROMOTION, "promotion_price"): lambda price: price.isNotNull()
    & ~checks.is_discount(price),
    (ADDRESS, "postal_code"): _swapped_regex_rule(f"^{checks.POSTCODE_PATTERN}$"),
    (REVIEW, "review_score"): checks.is_known,
}

# For each gated folder, the entity whose lines must all pass before that folder is loaded.
_GATE_ENTITY_BY_FOLDER = {
    entity.folder: SELLER if entity == SHIPPING else entity
    for entity in ENTITIES
    if entity not in UNGATED_ENTITIES
}


def load_with_legacy_checks(
    store: Store, lines: DataFrame
) -> tuple[dict[str, int], list[LoadResult]]:
    """Run the legacy load. Returns the failed line count per folder, and the completed loads.

    Even when its folder passes the gate, a line still needs a key, correctly typed values and the
    non-nullable columns, because the table could not store it otherwise.
    """
    entities_without_rules = [_without_rules(entity) for entity in ENTITIES]
    gate_entities = [
        entity for entity in ENTITIES if entity in _GATE_ENTITY_BY_FOLDER.values()
    ]
    store.create_missing()
    aligned_df = rewrite_dates(
        align_fields(lines, entities_without_rules),
        [ORDER],
        lambda text: parse(text, "date").cast("string"),
    )
    with staged_lines(
        validate_fields(aligned_df, entities_without_rules)
    ) as validated_df:
        failed_df = validated_df.filter(
            ~value_by_folder(gate_entities, _passes_legacy_checks)
        )
        failure_counts = dict(failed_df.groupBy("folder").count().collect())
        entities_to_load = [
            entity
            for entity in entities_without_rules
            if _gate_folder(entity) not in failure_counts
        ]
        return failure_counts, load_validated_lines(
            store, validated_df, entities_to_load
        )


def compare_with_standard(
    legacy_store: Store, standard_store: Store, lines: DataFrame
) -> DataFrame:
    """Run the legacy and standard loaders on two identical stores, and compare them per folder.

    ``gate_failures`` counts the lines of ``gate_folder`` that fail the legacy checks. Inserted
    keys are counted as ``only_legacy``, ``only_standard``, ``same_rows`` or ``differing_rows``.
    """
    loaders = [
        partial(load_with_legacy_checks, legacy_store),
        partial(load_uploads, standard_store),
    ]
    (failure_counts, legacy_loads), standard_loads = run_concurrently(
        legacy_store.spark, lambda loader: loader(lines), loaders
    )
    added_dfs = [_serialise_added_rows(load, "legacy") for load in legacy_loads]
    added_dfs += [_serialise_added_rows(load, "standard") for load in standard_loads]
    legacy_row = col("legacy")
    standard_row = col("standard")
    diff_df = (
        union_all(added_dfs)
        .groupBy("folder", "key")
        .pivot("loader", ["legacy", "standard"])
        .agg(F.min("row"))
        .groupBy("folder")
        .agg(
            count(legacy_row).alias("legacy_inserted"),
            count(standard_row).alias("standard_inserted"),
            count_if(standard_row.isNull()).alias("only_legacy"),
            count_if(legacy_row.isNull()).alias("only_standard"),
            count_if(legacy_row == standard_row).alias("same_rows"),
            count_if(legacy_row != standard_row).alias("differing_rows"),
        )
    )
    gates = {entity.folder: _gate_folder(entity) for entity in ENTITIES}
    gate_status_df = create_dataframe(
        legacy_store.spark,
        [
            (folder, gate, failure_counts.get(gate, 0), gate not in failure_counts)
            for folder, gate in gates.items()
        ],
        "folder string, gate_folder string, gate_failures bigint, legacy_loaded boolean",
    )
    return gate_status_df.join(diff_df, "folder", "left").fillna(0)


def _gate_folder(entity: Entity) -> str | None:
    return (
        _GATE_ENTITY_BY_FOLDER[entity.folder].folder
        if entity.folder in _GATE_ENTITY_BY_FOLDER
        else None
    )


def _serialise_added_rows(load: LoadResult, loader_name: str) -> DataFrame:
    return load.added.selectExpr(
        f"'{load.entity.folder}' AS folder",
        f"'{loader_name}' AS loader",
        f"string({load.entity.key}) AS key",
        "to_json(struct(*)) AS row",
    )


def _without_rules(entity: Entity) -> Entity:
    return replace(
        entity, fields=tuple(replace(field, rule=None) for field in entity.fields)
    )


def _passes_legacy_checks(entity: Entity) -> Column:
    rule_results = [
        _LEGACY_RULES.get((entity, field.name), field.rule)(typed_value(entity, field))
        for field in entity.fields
        if field.rule
    ]
    return array_min(array(*rule_results))
