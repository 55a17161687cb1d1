"""License detection with ordered signature rules, using only DataFrame operations.

Each rule's regex runs only on texts that contain its keyword. Only the matches are shuffled, and
window functions over each document's matches compute word offsets and resolve overlaps.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    flatten,
    from_json,
    inline_outer,
    isnotnull,
    lit,
    lower,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_like,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillbook.llm.documents import document_key, text_or_empty
from tillbook.llm.license_rules import (
    BASE_SIGNATURES,
    CONFIDENCE_BY_PRIORITY,
    SIGNATURES,
    Priority,
    Signature,
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ROW_KEY_COLUMNS = ["document", "row_no"]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``detections``, sorted by start, for each input row.

    A detection has ``start`` and ``end`` word offsets, a ``rule`` index, a ``label`` and a
    ``confidence``. It is ``suppressed`` if a higher-priority detection overlaps it or one of equal
    priority contains it. When span and priority are identical, the earlier rule takes precedence.

    Texts are never truncated, and null text is treated as empty. Null ids and duplicate rows are
    preserved. Empty input produces empty output.
    """
    rule_window = Window.partitionBy(*_ROW_KEY_COLUMNS, "rule").orderBy("match_no")
    matches_df = (
        _find_matches(docs, signatures)
        # Row numbers only distinguish duplicate rows. They are not part of the partition key, so a
        # task retry cannot lose rows.
        .repartition("document")
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("suppressed", _is_suppressed())
    )
    detection = struct("start", "end", "rule", "label", "confidence", "suppressed")
    return (
        matches_df.groupBy(*_ROW_KEY_COLUMNS, "n_words")
        .agg(
            sort_array(collect_list(when(isnotnull("rule"), detection))).alias(
                "detections"
            )
        )
        .select("document.doc_id", "n_words", "detections")
    )


def summarise_licenses(scan_df: DataFrame) -> DataFrame:
    """Summarise a scan run with the default signatures as base match offsets, labels and a score.

    ``labels`` combines the labels of base signature matches and all unsuppressed detections.
    ``score`` is the highest detection confidence, or 0 if there are no detections.
    """
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_SIGNATURES)
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])

    def join_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    return scan_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(concat(base_matches, unsuppressed)).alias("labels"),
        zeroifnull(array_max("detections.confidence")).alias("score"),
        join_labels(unsuppressed).alias("licenses"),
    )


def _find_matches(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return one row per match, with its ``length`` and ``gap`` from the rule's previous match.

    Both are measured in words. A document without matches gets one row with null match columns.
    """
    rules_by_keyword = _build_rules_by_keyword(signatures)
    keywords = array_intersect("words", map_keys(rules_by_keyword))
    candidate_rules = flatten(
        transform("keywords", lambda keyword: rules_by_keyword[keyword])
    )

    def count_words(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(" ")))

    def extract_matches(rule: Column) -> Column:
        matches = regexp_extract_all("spaced", rule["pattern"], 0)
        segments = arrays_zip(
            split("spaced", rule["pattern"]).alias("gap"), matches.alias("match")
        )
        return transform(
            F.filter(segments, lambda segment: isnotnull(segment["match"])),
            lambda segment, match_no: struct(
                *(
                    rule[name].alias(name)
                    for name in ("rule", "label", "priority", "confidence")
                ),
                match_no.alias("match_no"),
                count_words(segment["gap"]).alias("gap"),
                count_words(segment["match"]).alias("length"),
            ),
        )

    words = regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    matched_rules = F.filter(
        candidate_rules, lambda rule: regexp_like("spaced", rule["pattern"])
    )
    return (
        docs.select(
            document_key(),
            monotonically_increasing_id().alias("row_no"),
            words.alias("words"),
        )
        .select(
            *_ROW_KEY_COLUMNS,
            size("words").cast("bigint").alias("n_words"),
            keywords.alias("keywords"),
            # Prefix every word with a space so a segment's word count equals its space count.
            concat(lit(" "), concat_ws(" ", "words")).alias("spaced"),
        )
        .select(
            *_ROW_KEY_COLUMNS,
            "n_words",
            inline_outer(flatten(transform(matched_rules, extract_matches))),
        )
    )


def _build_rules_by_keyword(signatures: Sequence[Signature]) -> Column:
    rules = {}
    for rule_idx, signature in enumerate(signatures):
        rules.setdefault(signature.keyword, []).append(
            {
                "rule": rule_idx,
                "label": signature.label,
                "priority": signature.priority,
                "confidence": CONFIDENCE_BY_PRIORITY[signature.priority],
                "pattern": f" {signature.pattern}(?![^ ])",
            }
        )
    rule_schema = (
        "rule: int, label: string, priority: int, confidence: double, pattern: string"
    )
    return from_json(
        lit(json.dumps(rules)), f"map<string, array<struct<{rule_schema}>>>"
    )


def _is_suppressed() -> Column:
    """Flag suppressed matches using the max end of earlier matches and min start of later ones."""
    start = col("start")
    end = col("end")
    priority = col("priority")
    order_cols = [start, -end, -priority, col("rule")]
    window = Window.partitionBy(*_ROW_KEY_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = window.orderBy(*order_cols)
    following = window.orderBy(*map(desc, order_cols))
    suppressed = lit(False)
    for level in map(int, Priority):
        max_prev_end = F.max(when(priority == level, end)).over(preceding)
        min_next_start = F.min(when(priority == level, start)).over(following)
        suppressed |= (priority < level) & (
            (max_prev_end > start) | (min_next_start < end)
        )
        suppressed |= (priority == level) & (max_prev_end >= end)
    return coalesce(suppressed, lit(False))
