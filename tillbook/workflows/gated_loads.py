"""Strict load modes, in which one invalid line rejects its whole file or folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit

from tillbook.entities import BILLING, ENTITIES, ORDER, PROVIDE, Entity
from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup_join
from tillbook.operators.line_checks import validate_lines
from tillbook.operators.loading import load_validated_lines, staged_lines
from tillbook.plans.upload_quality import count_invalid_lines
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import stage
from tillbook.sources.store import Store

# Entities whose valid lines are loaded even if their uploads also contain invalid lines.
UNGATED_ENTITIES = (ORDER, PROVIDE, BILLING)


def load_all_or_nothing(
    store: Store,
    lines: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    ungated: Sequence[Entity] = UNGATED_ENTITIES,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load a gated entity only if all of its lines are valid, and return each entity's status."""
    with staged_lines(validate_lines(lines, entities, date_formats)) as validated_df:
        counts = {entity.folder: (0, 0) for entity in entities}
        for folder, *line_counts in count_invalid_lines(
            validated_df, "folder"
        ).collect():
            counts[folder] = line_counts
        entities_to_load = [
            e for e in entities if e in ungated or counts[e.folder][1] == 0
        ]
        store.create_missing(entities_to_load)
        loads = load_validated_lines(store, validated_df, entities_to_load)
    inserted = {load.entity.folder: load.status.inserted for load in loads}
    status_df = create_dataframe(
        store.spark,
        [
            (folder, *line_counts, inserted.get(folder))
            for folder, line_counts in counts.items()
        ],
        "folder string, rows_read bigint, invalid_rows bigint, inserted bigint",
    )
    return status_df.selectExpr(
        "folder",
        "rows_read",
        "invalid_rows",
        "invalid_rows = 0 AS all_valid",
        "invalid_rows < rows_read AS any_valid",
        "inserted IS NOT NULL AS loaded",
        "coalesce(inserted, 0) AS inserted",
    )


def load_clean_files(
    store: Store,
    lines: DataFrame,
    entities: Sequence[Entity] = ENTITIES,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load only the files in which every line is valid, and return each file's status."""
    file_keys = ["folder", "file_name"]
    path_col = concat_ws("/", *file_keys).alias("path")
    store.create_missing(entities)
    with staged_lines(validate_lines(lines, entities, date_formats)) as validated_df:
        status_df = stage(
            count_invalid_lines(validated_df, *file_keys).withColumn(
                "accepted", col("invalid_rows") == 0
            )
        )
        accepted_paths_df = status_df.filter("accepted").select(path_col)
        clean_df = lookup_join(
            validated_df.select("*", path_col), accepted_paths_df, "path"
        )
        loads = load_validated_lines(store, clean_df, entities, keep_origins=True)
    origins_df = union_all(
        load.origins.select(lit(load.entity.folder).alias("folder"), "file_name")
        for load in loads
    )
    inserted_counts_df = origins_df.groupBy(*file_keys).agg(
        count("*").alias("inserted")
    )
    return status_df.join(inserted_counts_df, file_keys, "left").fillna(0)
