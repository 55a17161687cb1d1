"""Helpers for the ``documents`` table: reading, word splitting, join keys and row replication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    explode,
    isnull,
    lit,
    replace,
    sequence,
    split,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_into_words(text: Column) -> Column:
    """Return the matches of ``WORD_PATTERN`` by splitting on spaces, which is much faster."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def document_key(*extra_cols: str) -> Column:
    """Build a join key named ``document`` that tolerates null and duplicate ids.

    Rows share a key only if they match on ``doc_id``, ``text`` and ``extra_cols``. Identical texts
    with different ids get different keys, so a large group of duplicates does not cause join skew.
    """
    content_hash = xxhash64("text", *extra_cols, *map(isnull, ("text", *extra_cols)))
    # Cast to the type the key has when read back from a table, so joins can reuse a shuffle on it.
    return (
        struct("doc_id", content_hash)
        .cast("struct<doc_id: long, content: long>")
        .alias("document")
    )


def replicate_documents(
    docs: DataFrame, key: Column, counts_df: DataFrame
) -> DataFrame:
    """Emit ``times`` copies of each ``document`` in ``counts_df``, with all columns of ``docs``.

    Input rows are first deduplicated by key, keeping an arbitrary row for each.
    """
    deduplicated_df = docs.select(key, struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return (
        deduplicated_df.join(counts_df.filter("times > 0"), "document")
        .select("row", explode(sequence(lit(1), "times")))
        .select("row.*")
    )
