"""Parquet tables with idempotent writes, keyed by batch ID.

Each write attempt uses its own folder and is visible only once Spark adds a ``_SUCCESS`` marker,
so a batch can be replayed after a crash without duplicating rows.
"""

import uuid
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from tillbook.sources import files
from tillbook.sources.literal import create_dataframe, parse_schema
from tillbook.sources.scratch import Scratch

_BATCH, _SNAPSHOT = "batch", "snapshot"


@dataclass(frozen=True)
class _BatchTableBase:
    spark: SparkSession
    path: str
    schema: str

    def _finished(self, pattern: str = "*") -> dict[tuple[int, str], str]:
        """Return committed folders by (batch ID, kind). A snapshot sorts right after its batch."""
        committed = {}
        for marker in files.glob(self.spark, self.path, f"{pattern}/_SUCCESS"):
            kind, batch_id, _ = marker.split("/")[-2].split("-")
            committed[int(batch_id), kind] = marker.removesuffix("/_SUCCESS")
        return committed

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> str:
        folder = f"{self.path}/{kind}-{batch_id}-{uuid.uuid4().hex}"
        conformed = df.to(parse_schema(self.schema))
        writer = conformed.withColumn("_batch_id", lit(batch_id).cast("bigint")).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )
        return folder

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _batch_id bigint"
        if not folders:
            return create_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)


@dataclass(frozen=True)
class AppendTable(_BatchTableBase):
    """An append-only table."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append the rows, unless this batch is already committed."""
        if not self._finished(f"{_BATCH}-{batch_id}-*"):
            self._write(_BATCH, batch_id, df)

    def read(self, batch_ids: Container[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        committed = self._finished().items()
        folders = [
            folder
            for (n, _), folder in committed
            if batch_ids is None or n in batch_ids
        ]
        return self._read(folders).drop("_batch_id")


@dataclass(frozen=True)
class UpsertTable(_BatchTableBase):
    """A merge-on-read table with one row per key, where each batch replaces rows with matching keys.

    A batch writes only the rows it changes. After ``snapshot_every`` batches, the table is
    compacted into a full snapshot, which bounds the number of row versions a reader must merge.
    A writer deletes its own folders one snapshot after they are superseded, giving in-flight
    readers time to finish.
    """

    keys: tuple[str, ...]
    snapshot_every: int = 16
    # Folders created by this writer, with one list per snapshot and its subsequent batches.
    _generations: list[list[str]] = field(
        default_factory=lambda: [[]], repr=False, compare=False
    )

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert the rows, unless this batch was already applied. Batch IDs must increase."""
        self._apply(batch_id, lambda _: df)

    def merge(
        self,
        batch_id: int,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge the changes with the stored rows, unless this batch was already applied.

        ``combine`` receives the union of the changes and the stored rows with matching keys, and
        must reduce it to one row per key.
        """
        with Scratch(self.spark) as scratch:

            def merge_with_stored(folders: list[str]) -> DataFrame:
                # Stage the changes so they are computed once and can be broadcast if small.
                staged = scratch.stage(changes)
                versions = self._read(folders)
                join_condition = [
                    versions[key].eqNullSafe(staged[key]) for key in self.keys
                ]
                stored = self._latest(
                    versions.join(staged, join_condition, "left_semi")
                )
                return combine(stored.unionByName(staged, allowMissingColumns=True))

            self._apply(batch_id, merge_with_stored)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        folders = list(self._current().values())
        versions = self._read(folders)
        return (
            self._latest(versions) if len(folders) > 1 else versions.drop("_batch_id")
        )

    def _apply(
        self, batch_id: int, build_batch: Callable[[list[str]], DataFrame]
    ) -> None:
        current = self._current()
        if any(
            n == batch_id or kind == _SNAPSHOT and n > batch_id for n, kind in current
        ):
            return
        if any(n > batch_id for n, _ in current):
            raise ValueError(f"batch {batch_id} is older than the table at {self.path}")
        folders = list(current.values())
        folders.append(self._write(_BATCH, batch_id, build_batch(folders)))
        self._generations[-1].append(folders[-1])
        if len(folders) > self.snapshot_every:
            snapshot = self._latest(self._read(folders))
            self._generations.append([self._write(_SNAPSHOT, batch_id, snapshot)])
        if len(self._generations) > 2:
            for folder in self._generations.pop(0):
                file_system, hadoop_path = files.resolve_hadoop_path(self.spark, folder)
                file_system.delete(hadoop_path, True)

    def _latest(self, versions: DataFrame) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy(desc("_batch_id"))
        ranked = versions.withColumn("_age", row_number().over(window))
        return ranked.filter("_age = 1").drop("_batch_id", "_age")

    def _current(self) -> dict[tuple[int, str], str]:
        """Return the folders of the latest snapshot and all subsequent batches."""
        committed = self._finished()
        latest_snapshot = max(
            (entry for entry in committed if entry[1] == _SNAPSHOT), default=()
        )
        return {
            entry: folder
            for entry, folder in committed.items()
            if entry >= latest_snapshot
        }
