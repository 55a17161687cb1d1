"""A bucketed copy of a growing table's key column, so that a load shuffles only its own batch."""

import hashlib
import uuid
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillbook.sources import files


def read_bucketed_keys(keys: DataFrame, path: str) -> DataFrame:
    """Read a key column from its bucketed copy at ``path``. The result may contain duplicates.

    ``keys`` must be a plain scan of a single column. Source folders that have not been copied yet
    are appended first, so a crash at any point causes only duplicate keys. If a copied source
    folder has been removed or changed, the copy is stale and the scan's distinct values are
    returned instead.
    """
    spark, [key] = keys.sparkSession, keys.columns
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    data_path = f"{path}-{num_buckets}/keys"
    markers_path = f"{path}-{num_buckets}/copied"
    files_by_digest = _group_files_by_folder(keys)
    copied_digests = {
        marker.rpartition("/")[2] for marker in files.glob(spark, markers_path, "*")
    }
    if not files_by_digest or copied_digests - files_by_digest.keys():
        return keys.distinct()

    # Spark only tracks bucketing in its catalog. Dropping an external table keeps its files.
    table_name = f"tillbook_keys_{uuid.uuid4().hex}"
    new_digests = files_by_digest.keys() - copied_digests
    files.make_folder(spark, data_path)
    spark.sql(
        f"CREATE TABLE {table_name} ({keys.schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {{location}}",
        location=unquote(files.qualified_uri(spark, data_path)),
    )
    try:
        if new_digests:
            new_files = [
                files.escape(file)
                for digest in new_digests
                for file in files_by_digest[digest]
            ]
            new_keys = spark.read.schema(keys.schema).parquet(*new_files).distinct()
            new_keys.repartition(num_buckets, key).write.insertInto(table_name)
        for digest in new_digests:
            files.make_folder(spark, f"{markers_path}/{digest}")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _group_files_by_folder(df: DataFrame) -> dict[str, list[str]]:
    """Group the input files by folder, keyed by a SHA-256 digest of each folder's file names."""
    paths = sorted(map(unquote, df.inputFiles()))
    file_groups = [
        list(group) for _, group in groupby(paths, lambda path: path.rpartition("/")[0])
    ]
    listings = (
        "/".join(path.rpartition("/")[2] for path in group) for group in file_groups
    )
    return {
        hashlib.sha256(listing.encode()).hexdigest(): group
        for listing, group in zip(listings, file_groups)
    }
