"""CSV and Parquet exports with timestamped file names."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from itertools import chain, count
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructField

from tillbook.functions import csv_text
from tillbook.sources import files
from tillbook.sources.scratch import Scratch, make_unique_path

log = logging.getLogger(__name__)

# File name timestamps: reports use second precision, chart datasets use minute precision.
TIMESTAMP_FORMAT_SECONDS = "%Y-%m-%d_%H_%M_%S"
TIMESTAMP_FORMAT_MINUTES = "%Y-%m-%d_%H_%M"

# Each part file is read back as a single value, so this bounds memory use per read task.
_RECORDS_PER_PART = 1 << 17
_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\n]++)++)\n'


@dataclass(frozen=True)
class Export:
    """A completed export: its name in the output folder and its rows, read back lazily."""

    name: str
    read: Callable[[], DataFrame]

    @cached_property
    def rows(self) -> DataFrame:
        return self.read()


@dataclass(frozen=True)
class OutputFolder:
    """A run's output folder and the timestamp used in its file names.

    Existing files are never overwritten; a numeric suffix is added on a name collision.
    """

    root: str
    clock: datetime

    @classmethod
    def of(
        cls, spark: SparkSession, root: str | None, clock: datetime | None = None
    ) -> Self:
        """Create an instance, defaulting to a new path on shared storage and the current time."""
        return cls(root or make_unique_path(spark, "output"), clock or datetime.now())

    def write_csv(
        self,
        df: DataFrame,
        prefix: str,
        timestamp_format: str = TIMESTAMP_FORMAT_SECONDS,
        single_file: bool = False,
    ) -> Export:
        """Write the DataFrame to ``<prefix>_<time>.csv``, with a header.

        Numbers and the null marker ``NA`` are unquoted and all other values are quoted, so null,
        the empty string and the string "NA" remain distinguishable. By default, the export is a
        folder of part files written in parallel, and sort order is preserved when they are read in
        name order. Use ``single_file`` only for small outputs.
        """
        spark = df.sparkSession
        name = self._unused_name(spark, prefix, timestamp_format, ".csv")
        path = f"{self.root}/{name}"
        header = (
            ",".join('"' + column.replace('"', '""') + '"' for column in df.columns)
            + "\n"
        )
        renamed = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
        records = renamed.select(
            concat_ws(",", *map(_format_csv_field, renamed.schema)).alias("record")
        )
        if single_file:
            with Scratch(spark, parent=self.root) as scratch:
                records.write.text(scratch.path("parts"))
                part_files = files.glob(spark, scratch.path("parts"), "part-*")
                files.concatenate(spark, header, part_files, scratch.path("whole"))
                files.move(spark, scratch.path("whole"), path)
        else:
            _write_parts(records, header, path)
        log.info("wrote %s", path)
        typed_columns = [
            col("fields")[i].cast(field.dataType) for i, field in enumerate(df.schema)
        ]
        return Export(
            name,
            lambda: read_fields(spark, path).select(typed_columns).toDF(*df.columns),
        )

    def csv_path(
        self, prefix: str, timestamp_format: str = TIMESTAMP_FORMAT_SECONDS
    ) -> str:
        """Return the path of the first CSV export with this prefix and timestamp."""
        return f"{self.root}/{prefix}_{self.clock.strftime(timestamp_format)}.csv"

    def write_table(self, df: DataFrame, prefix: str, *partition_by: str) -> Export:
        """Write the DataFrame as the Parquet table ``<prefix>_<time>.parquet``."""
        name = self._unused_name(
            df.sparkSession, prefix, TIMESTAMP_FORMAT_SECONDS, ".parquet"
        )
        path = f"{self.root}/{name}"
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        log.info("wrote %s", path)
        return Export(
            name, lambda: df.sparkSession.read.schema(df.schema).parquet(path)
        )

    def _unused_name(
        self, spark: SparkSession, prefix: str, timestamp_format: str, suffix: str
    ) -> str:
        stem = f"{prefix}_{self.clock.strftime(timestamp_format)}"
        candidates = chain([stem + suffix], (f"{stem}-{n}{suffix}" for n in count(2)))
        return next(
            name
            for name in candidates
            if not files.exists(spark, f"{self.root}/{name}")
        )


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read each exported record's ``fields``, ``part`` file and 1-based position in it (``place``).

    Spark's CSV reader cannot distinguish a quoted NA from an unquoted one, so the part files are
    parsed with column expressions instead.
    """
    records = posexplode_outer(regexp_extract_all("value", lit(_RECORD_PATTERN)))
    fields = transform(
        csv_text.split_fields(col("record")),
        lambda field: csv_text.unquote(csv_text.null_if_marked(field)),
    )
    return (
        spark.read.text(files.escape(path), wholetext=True)
        .select(
            col("_metadata.file_name").alias("part"), records.alias("place", "record")
        )
        .filter("place > 0")
        .select("part", "place", fields.alias("fields"))
    )


def _format_csv_field(field: StructField) -> Column:
    text = col(field.name).cast("string")
    quote = lit('"')
    if not isinstance(field.dataType, NumericType):
        text = concat(quote, replace(text, quote, lit('""')), quote)
    return coalesce(text, lit(csv_text.NULL_MARKER))


def _write_parts(records: DataFrame, header: str, path: str) -> None:
    observation = Observation()
    is_first_in_part = monotonically_increasing_id() % _RECORDS_PER_PART == 0
    lines = records.select(concat_ws("", when(is_first_in_part, header), "record"))
    observed_lines = lines.observe(observation, F.count("*").alias("rows"))
    observed_lines.write.option("maxRecordsPerFile", _RECORDS_PER_PART).text(path)
    if not observation.get["rows"]:
        files.concatenate(records.sparkSession, header, [], f"{path}/part-header.txt")
