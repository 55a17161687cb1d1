"""Staging of intermediate results on shared storage, so they survive executor loss.

By default, data is written under the directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return f"{(parent or get_shared_folder(spark)).rstrip('/')}/tillbook-{label}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary directory, deleted when its ``with`` block ends or else on application exit."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._root = make_unique_path(spark, "scratch", parent)
        self._file_system, self._location = files.resolve_hadoop_path(spark, self._root)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside this directory."""
        return f"{self._root}/{name}"

    def stage(self, df: DataFrame, *partition_by: str, **options: str) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back.

        Downstream plans benefit from column pruning and from accurate size statistics for join
        planning. Row order is not preserved. ``options`` are passed to the ``DataFrameWriter``.
        """
        path = self.path(uuid.uuid4().hex)
        df.write.options(**options).parquet(
            path, partitionBy=list(partition_by) or None
        )
        return self._spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Stage a DataFrame until the application exits; see ``Scratch.stage``."""
    return Scratch(df.sparkSession).stage(df, *partition_by, **options)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint, preserving partitioning and order."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()
