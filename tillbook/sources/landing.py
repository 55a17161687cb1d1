"""Readers for the landing zone, which has one folder of uploaded CSV files per entity.

An upload is ``<root>/<folder>/<name>.csv``. A large upload may be a directory of that name with
part files that each start with a header, which is how distributed tools write CSV.

Spark skips files whose names start with ``_`` or a dot. These hidden uploads are listed separately
and read through a Hadoop ViewFs mount that exposes them under an alias.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from pathlib import Path
from threading import Lock
from urllib.parse import quote_plus, unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    try_url_decode,
    url_decode,
    when,
)

from tillbook.sources import files
from tillbook.sources.literal import create_dataframe, parse_schema
from tillbook.sources.scratch import Scratch, stage
from tillbook.sources.uploads import CSV_SUFFIX, LINES_SCHEMA, filter_csv_lines

# Marks a name whose remainder is URL-encoded.
ENCODED_PREFIX = "encoded~"

_TEXT_SCHEMA = (
    "path string, split_start bigint, uploaded_at timestamp, line_text string"
)
_FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# A file stream ignores files much older than the newest one it has seen, as copied files often are.
_UNLIMITED_FILE_AGE = "100000d"
# For each name with glob metacharacters, a file stream lists its whole batch again and sends the
# listing to the driver. The first glob matches names that are safe to stream, the second the rest.
_PATTERN_MARKS = r"\*\?\[\]\{\}\\"
_LONGEST_NAME = 255
_PLAIN_NAME_GLOB = f"{{,[!{_PATTERN_MARKS}]}}" * _LONGEST_NAME
_SPECIAL_NAME_GLOB = f"{{*[{_PATTERN_MARKS}],{'?' * (_LONGEST_NAME + 1)}}}*"
_NOTIFICATION_LOCK = Lock()
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def scan_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Return the data lines of all uploads under ``root`` as ``upload_lines`` without ``line_no``.

    Only the headers are read eagerly. Data lines are read lazily and are not staged. A line that
    repeats its file's header, as happens when files are concatenated, is also treated as a header.
    """
    text_df = _read_text(spark, root)
    headers_df = (
        text_df.filter("split_start = 0")
        .withColumn("id", monotonically_increasing_id())
        .groupBy("path")
        .agg(min_by("line_text", "id").alias("header_text"))
        .withColumns(_upload_name_columns())
    )
    lines_df = text_df.join(stage(filter_csv_lines(headers_df)), "path")
    return lines_df.filter("line_text != header_text").drop("path", "split_start")


def read_landing_zone(
    spark: SparkSession,
    root: str,
    scratch: Scratch | None = None,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read all uploads under ``root``, or only ``paths``, into the ``upload_lines`` schema.

    The files are read once and staged eagerly, so later changes to them do not affect the result.
    Lines are numbered within each file split and then offset by the upload's preceding line count,
    so no file has to be shuffled into a single task.
    """
    scratch = scratch or Scratch(spark)
    split_keys = ["path", "split_start"]
    text_df = scratch.stage(
        _read_text(spark, root, paths).withColumn("id", monotonically_increasing_id())
    )
    file_window = Window.partitionBy("folder", "file_name", "path").orderBy(
        "split_start"
    )
    upload_window = Window.partitionBy("folder", "file_name").orderBy(*split_keys)
    header_count = (col("split_start") == 0).cast("int")
    first_id = col("first.id") + header_count
    line_count = col("rows") - header_count
    splits_df = (
        text_df.groupBy(*split_keys)
        .agg(F.min(struct("id", "line_text")).alias("first"), count("*").alias("rows"))
        .withColumns(_upload_name_columns())
        .withColumns(
            {
                "header_text": first("first.line_text").over(file_window),
                "first_id": first_id,
                "first_line_no": F.sum(line_count).over(upload_window) - line_count + 2,
            }
        )
    )
    return (
        text_df.join(
            scratch.stage(filter_csv_lines(splits_df).drop("first", "rows")), split_keys
        )
        .filter("id >= first_id")
        .withColumn("line_no", expr("id - first_id + first_line_no"))
        .select(parse_schema(LINES_SCHEMA).names)
    )


def stream_upload_paths(
    spark: SparkSession, root: str, notice_dir: str, **options: str
) -> DataFrame:
    """Stream the ``path`` of each new upload file, for use with ``read_landing_zone``.

    Uploads with hidden names or glob metacharacters arrive as notifications in ``notice_dir``,
    which must be retained as long as the stream's checkpoint. They are discovered now and on each
    call to ``notice_uploads``. File source ``options``, such as a limit on files per batch, must
    apply to all visible files, so if any are set, only hidden files arrive as notifications.
    """
    _check_names_are_visible(spark, root)
    _limit_listing_parallelism(spark)
    notice_dir = notice_uploads(spark, root, notice_dir, **options)
    options = options or {"pathGlobFilter": _PLAIN_NAME_GLOB}
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE, **options
    )
    visible_df = reader.load(files.escape(root), "binaryFile", _FILES_SCHEMA).select(
        "path"
    )
    notifications_df = spark.readStream.load(
        notice_dir, "parquet", "path string", maxFileAge=_UNLIMITED_FILE_AGE
    )
    return visible_df.filter(_is_upload_complete(col("path"))).union(notifications_df)


def notice_uploads(
    spark: SparkSession, root: str, notice_dir: str, **options: str
) -> str:
    """Write notifications for new uploads that the file stream skips and return their directory."""
    root_uri = files.qualified_uri(spark, root)
    notice_dir = f"{notice_dir}/{uuid.uuid5(uuid.NAMESPACE_URL, root_uri).hex}"
    files.make_folder(spark, notice_dir)
    skipped_paths = _list_hidden_uploads(spark, root)
    if not options:
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=_SPECIAL_NAME_GLOB
        )
        skipped_paths += map(unquote, reader.text(files.escape(root)).inputFiles())
    if skipped_paths:
        skipped_df = create_dataframe(spark, zip(skipped_paths), "path string").filter(
            _is_upload_complete(col("path"))
        )
        with _NOTIFICATION_LOCK:
            new_df = skipped_df.subtract(
                spark.read.schema("path string").parquet(notice_dir)
            )
            if not new_df.isEmpty():
                new_df.write.mode("append").parquet(notice_dir)
    return notice_dir


def _limit_listing_parallelism(spark: SparkSession) -> None:
    """List files with one task per core instead of per file, unless configured explicitly."""
    num_tasks = (
        spark.conf.get(_LISTING_PARALLELISM_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    spark.conf.set(_LISTING_PARALLELISM_SETTING, num_tasks)


def _list_hidden_uploads(spark: SparkSession, root: str) -> list[str]:
    return files.glob(spark, root, f"[!._]*/[._]*{CSV_SUFFIX}")


def _read_text(
    spark: SparkSession, root: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Read each line with its split offset and its URI-encoded ``path`` relative to ``root``."""
    _limit_listing_parallelism(spark)
    if paths is None:
        _check_names_are_visible(spark, root)
        visible_paths = [root]
        hidden_paths = _list_hidden_uploads(spark, root)
    else:
        hidden_paths = {
            path for path in paths if path.rpartition("/")[2].startswith((".", "_"))
        }
        visible_paths = set(paths) - hidden_paths

    def read_lines(input_paths: list[str], base_uri: str, **options: str) -> DataFrame:
        depth = sum(map(bool, base_uri.split("/")))
        path = col("_metadata.file_path")
        text_df = spark.read.options(
            recursiveFileLookup=True, lineSep="\n", **options
        ).text(input_paths)
        # Filtering on metadata prunes the file listing, so incomplete uploads are never opened.
        return text_df.filter(_is_upload_complete(path)).select(
            regexp_replace(path, f"^([^/]+/+){{{depth}}}", "").alias("path"),
            col("_metadata.file_block_start").alias("split_start"),
            col("_metadata.file_modification_time").alias("uploaded_at"),
            col("value").alias("line_text"),
        )

    dfs = [create_dataframe(spark, [], _TEXT_SCHEMA)]
    if visible_paths:
        dfs.append(
            read_lines(
                sorted(map(files.escape, visible_paths)),
                files.qualified_uri(spark, root),
            )
        )
    if hidden_paths:
        mount_table = f"uploads-{uuid.uuid4().hex}"
        links = {}
        for index, path in enumerate(hidden_paths):
            alias = "/".join(
                ENCODED_PREFIX + quote_plus(segment) for segment in path.split("/")[-2:]
            )
            links[f"/{index}/{alias}"] = files.qualified_uri(spark, path)
        mount_options = {
            f"fs.viewfs.mounttable.{mount_table}.link.{alias}": uri
            for alias, uri in links.items()
        }
        dfs.append(
            read_lines(
                [f"viewfs://{mount_table}{alias}" for alias in links],
                f"viewfs://{mount_table}/0",
                **mount_options,
            )
        )
    return reduce(DataFrame.union, dfs)


def _is_upload_complete(path: Column) -> Column:
    return path.endswith(CSV_SUFFIX) | path.contains(f"{CSV_SUFFIX}/")


def _check_names_are_visible(spark: SparkSession, root: str) -> None:
    if files.has_ascii_only_listing(spark, root):
        for path in Path(
            unquote(urlparse(files.qualified_uri(spark, root)).path)
        ).rglob("*"):
            if not path.name.isascii():
                raise OSError(f"Spark cannot see {path}; start it with a UTF-8 locale")


def _upload_name_columns() -> dict[str, Column]:
    """Return expressions that derive an upload's ``folder`` and ``file_name`` from ``path``."""

    def decode_segment(uri_segment: Column) -> Column:
        # A plus sign is literal in a URI path, but url_decode would turn it into a space.
        name = url_decode(replace(uri_segment, lit("+"), lit("%2B")))
        decoded = try_url_decode(substr(name, lit(len(ENCODED_PREFIX) + 1)))
        return coalesce(when(name.startswith(ENCODED_PREFIX), decoded), name)

    segments = split("path", "/")
    return {
        "folder": decode_segment(get(segments, 0)),
        "file_name": decode_segment(get(segments, 1)),
    }
