"""Text quality statistics and boilerplate removal, using only native DataFrame operations.

A line shared by many distinct documents from one host is treated as boilerplate, such as a menu,
footer or notice. These lines are removed, and documents that are mostly boilerplate are rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.documents import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    split_into_words,
)
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import stage

SYMBOL_PATTERN = "[#*$%&|<>]"

_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    # Remove a line found in more than this many of a host's documents, regardless of host size.
    max_line_documents: int = 5
    # Short lines repeat by chance on large hosts, so they must also exceed this share of documents.
    max_line_share: float = 0.001
    # Flag a document as ``depleted`` if more than this share of its characters is removed.
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeated_percent: int = 50
    # Maximum length of a short line (a word or two). Whitespace is ignored and each number counts
    # as one character.
    short_line_chars: int = 10


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return one row per input row with quality statistics, ``clean_text`` and a ``kept`` flag.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
    duplicate an earlier line) and ``n_repeat_words`` (words in a repeated trigram) are computed on
    the full original text, regardless of length. ``base_failed`` flags texts that are too short or
    too repetitive. ``removed_lines``, ``removed_chars`` and ``depleted`` describe the boilerplate.

    Null text is treated as empty and fails. Null hosts and ids are treated as regular values.
    Identical texts, including duplicate rows, count as one document, so duplication alone does not
    create boilerplate. Empty input produces empty output. Texts are shuffled only if ``clean_text``
    is selected.
    """
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), col(host).alias("host")
    )
    texts = texts.select("*", document_key("host"))
    stats_df = _with_statistics(texts).join(
        _find_boilerplate(texts, limits), "document", "left"
    )

    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeated_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < limits.min_words) | too_repetitive
    too_much_boilerplate = zeroifnull("removed_chars") > limits.max_removed_share * col(
        "n_chars"
    )
    clean_lines = F.filter(
        _split_lines(), lambda line: ~array_contains("removed", _line_key(line))
    )
    clean_text = coalesce(
        when(isnotnull("removed"), array_join(clean_lines, "\n")), "text"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return stats_df.select(
        "doc_id",
        *(col(name).cast("bigint") for name in count_cols),
        base_failed.alias("base_failed"),
        (~base_failed & ~too_much_boilerplate).alias("kept"),
        *(zeroifnull(name).alias(name) for name in ("removed_lines", "removed_chars")),
        too_much_boilerplate.alias("depleted"),
        clean_text.alias("clean_text"),
    )


def _with_statistics(texts: DataFrame) -> DataFrame:
    # Compute each array in its own projection so it is evaluated once, not at every reference.
    tokenized_df = texts.withColumns(
        {
            "words": split_into_words(col("text")),
            "lines": F.filter(_split_lines(), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    repeated_word_positions = transform(
        "repeated", lambda pos: array(pos, pos + 1, pos + 2)
    )
    return _with_repeated_trigrams(tokenized_df).withColumns(
        {
            "n_chars": length("text"),
            "n_words": size("words").cast("bigint"),
            "word_chars": length(concat_ws("", "words")),
            "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "n_repeat_words": size(
                array_distinct(flatten(repeated_word_positions))
            ).cast("bigint"),
        }
    )


def _with_repeated_trigrams(tokenized_df: DataFrame) -> DataFrame:
    """Add a ``repeated`` column with the start positions of trigrams that repeat within the text.

    Sorting makes equal trigrams adjacent. For speed, all trigrams are first sorted as integers,
    with a hash in the high bits and the position in the low bits. The few that share a hash are
    then sorted as strings, so hash collisions do not affect the result.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [col("words")[i] for i in (pos, pos + 1, pos + 2)]

    def pack_trigram(_: Column, pos: Column) -> Column:
        return xxhash64(*trigram_at(pos)).bitwiseAND(~_POSITION_MASK) + pos

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(pos)).alias("phrase"), pos.alias("place")
        )

    start_words = F.slice("words", 1, greatest(size("words") - 2, lit(0)))
    hash_matches = _filter_adjacent_duplicates(
        col("hashed"), lambda packed: packed.bitwiseAND(~_POSITION_MASK)
    )
    exact_matches = _filter_adjacent_duplicates(
        col("alike"), lambda entry: entry["phrase"]
    )
    return (
        tokenized_df.withColumn(
            "hashed", sort_array(transform(start_words, pack_trigram))
        )
        .withColumn("alike", sort_array(transform(hash_matches, unpack_trigram)))
        .withColumn("repeated", transform(exact_matches, lambda entry: entry["place"]))
    )


def _filter_adjacent_duplicates(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    def matches_neighbour(entry: Column, i: Column) -> Column:
        prev_key, next_key = (key(get(entries, i + offset)) for offset in (-1, 1))
        return (key(entry) == prev_key) | (key(entry) == next_key)

    return F.filter(entries, matches_neighbour)


def _split_lines() -> Column:
    return split("text", "\n")


def _normalise_line(line: Column) -> Column:
    """Lowercase the line, remove whitespace and replace each run of digits with ``0``."""
    without_whitespace = regexp_replace(replace(lower(line), lit(" ")), r"\s+", "")
    return regexp_replace(without_whitespace, "[0-9]+", "0")


def _line_key(line: Column) -> Column:
    """Return a hash of the host and the normalised line."""
    return xxhash64("host", isnull("host"), _normalise_line(line))


def _find_boilerplate(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the ``removed`` line keys and line and character counts per affected ``document``."""
    lines = texts.select(
        "document", "host", posexplode(_split_lines()).alias("line_no", "line")
    )
    occurrences = stage(
        lines.filter(col("line").rlike(WORD_PATTERN)).select(
            "document",
            xxhash64("host", isnull("host")).alias("host"),
            "line_no",
            _line_key(col("line")).alias("line_key"),
            length("line").alias("chars"),
            (length(_normalise_line(col("line"))) <= limits.short_line_chars).alias(
                "short"
            ),
        )
    )
    distinct_text_count = count_distinct("document.content")
    host_counts = occurrences.groupBy("host").agg(distinct_text_count.alias("on_host"))
    line_counts = occurrences.groupBy("host", "line_key", "short").agg(
        distinct_text_count.alias("with_line")
    )
    line_counts = stage(
        line_counts.filter(col("with_line") > limits.max_line_documents)
    )
    boilerplate_lines = lookup_join(line_counts, host_counts, "host").filter(
        ~col("short") | (col("with_line") > limits.max_line_share * col("on_host"))
    )
    return (
        lookup_join(
            occurrences, stage(boilerplate_lines.select("line_key")), "line_key"
        )
        .distinct()
        .groupBy("document")
        .agg(
            collect_set("line_key").alias("removed"),
            count("*").alias("removed_lines"),
            F.sum("chars").alias("removed_chars"),
        )
    )
