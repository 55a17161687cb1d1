"""Streaming ingestion of uploads.

The stored keys are the only state, so no watermark is needed and duplicates are dropped however
late they arrive. Replaying a batch after a failure is idempotent, as its keys are already stored.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener

from tillbook.entities import ENTITIES, Entity
from tillbook.operators.line_checks import validate_lines, get_invalid_lines
from tillbook.operators.loading import (
    BY_ARRIVAL,
    load_validated_lines,
    load_uploads,
    staged_lines,
)
from tillbook.sources.batched import AppendTable
from tillbook.sources.landing import (
    notice_uploads,
    read_landing_zone,
    stream_upload_paths,
)
from tillbook.sources.scratch import Scratch
from tillbook.sources.store import Store

QUARANTINE_SCHEMA = (
    "folder string, file_name string, line_no bigint, line_text string, "
    "failed_columns string, failure_count int"
)


@dataclass(frozen=True)
class StreamLoader:
    """Loads streamed lines into a store and quarantines invalid ones if ``quarantine_dir`` is set.

    The quarantine table identifies batches by ID, so it is tied to a single stream checkpoint.
    """

    store: Store
    entities: Sequence[Entity] = ENTITIES
    quarantine_dir: str | None = None

    @property
    def quarantine(self) -> AppendTable:
        """The table of invalid lines."""
        return AppendTable(self.store.spark, self.quarantine_dir, QUARANTINE_SCHEMA)

    def from_lines(self, lines_df: DataFrame) -> DataStreamWriter:
        """Return a writer that loads a stream with the ``upload_lines`` schema."""
        self.store.create_missing(self.entities)
        return lines_df.writeStream.foreachBatch(self.load_batch)

    def from_landing_zone(
        self, upload_dir: str, **source_options: str
    ) -> DataStreamWriter:
        """Return a writer that loads new landing zone CSV files, regardless of name, age or header.

        Create a new writer each time the query starts, and do not override its query name.
        """
        spark = self.store.spark
        notice_dir = f"{self.store.root}/_hidden_uploads"
        rescan_uploads = partial(
            notice_uploads, spark, upload_dir, notice_dir, **source_options
        )

        def load_files(batch_df: DataFrame, batch_id: int) -> None:
            paths = [row.path for row in batch_df.collect()]
            with Scratch(spark) as scratch:
                self.load_batch(
                    read_landing_zone(spark, upload_dir, scratch, paths), batch_id
                )
            rescan_uploads()

        self.store.create_missing(self.entities)
        paths_df = stream_upload_paths(spark, upload_dir, notice_dir, **source_options)
        listener = _IdleListener(spark, rescan_uploads)
        spark.streams.addListener(listener)
        return paths_df.writeStream.queryName(listener.name).foreachBatch(load_files)

    def load_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        """Validate and load one micro-batch, keeping the earliest arrival for each key."""
        if self.quarantine_dir is None:
            load_uploads(self.store, lines_df, self.entities, BY_ARRIVAL)
            return
        text_if_invalid = when(~col("valid"), col("line_text"))
        validated_df = validate_lines(lines_df, self.entities).withColumn(
            "line_text", text_if_invalid
        )
        with staged_lines(
            validated_df, "uploaded_at", "line_no", "line_text", "failures"
        ) as staged_df:
            load_validated_lines(self.store, staged_df, self.entities, BY_ARRIVAL)
            self.quarantine.append(batch_id, get_invalid_lines(staged_df))


class _IdleListener(StreamingQueryListener):
    """Calls ``action`` on each idle event of the query named ``name``, until it terminates."""

    def __init__(self, spark: SparkSession, action: Callable[[], object]):
        self.name = f"uploads-{uuid.uuid4().hex}"
        self._streams = spark.streams
        self._action = action
        self._run = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        if event.runId == self._run:
            self._action()

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self._streams.removeListener(self)
