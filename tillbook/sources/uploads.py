"""The ``upload_lines`` table, which has one row per data line of each uploaded CSV file."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.entities import Entity

LINES_SCHEMA = (
    "folder string, file_name string, line_no bigint, uploaded_at timestamp, "
    "header_text string, line_text string"
)
CSV_SUFFIX = ".csv"


def upload_lines_path(data_dir: str) -> str:
    """Return the path of the ``upload_lines`` table in ``data_dir``."""
    return f"{data_dir}/upload_lines.parquet"


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending upload lines from ``data_dir``."""
    return spark.read.schema(LINES_SCHEMA).parquet(upload_lines_path(data_dir))


def read_branch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a branch office's uploads, which were copied in with their older ``modified_at``."""
    reader = spark.read.schema(f"{LINES_SCHEMA}, modified_at timestamp")
    return reader.parquet(f"{data_dir}/branch_lines.parquet")


def filter_csv_lines(
    lines_df: DataFrame, entities: Iterable[Entity] | None = None
) -> DataFrame:
    """Keep only lines from ``.csv`` files, optionally restricted to the given entities' folders.

    Files with any other suffix are incomplete uploads.
    """
    csv_lines_df = lines_df.filter(col("file_name").endswith(CSV_SUFFIX))
    if entities is None:
        return csv_lines_df
    return csv_lines_df.filter(
        col("folder").isin([entity.folder for entity in entities])
    )
