"""Tests for passage deduplication against a brute-force reference and handwritten cases."""

import random
import re
from itertools import groupby, pairwise

import pytest

from tests.llm.corpus import as_multiset, edge_case_docs, random_text, table
from tillbook.llm import jobs
from tillbook.llm.repeats import UNIT_DELIMITERS, remove_duplicate_passages


def reference_deduplicate(texts: dict[int, str]):
    """Remove runs of 20 or more words covered by previously seen sentences or 20-word windows."""
    first_seen = {}
    for doc_id, text in sorted(texts.items()):
        words = tuple(text.lower().split())
        word_offsets = [0, *(m.end() for m in re.finditer(r"\S+\s*", text))]
        sentence_offsets = {
            0,
            *(m.end() for m in re.finditer(UNIT_DELIMITERS["sentence"], text)),
            len(text),
        }
        sentences = pairwise(
            i for i, offset in enumerate(word_offsets) if offset in sentence_offsets
        )
        origins = [[] for _ in words]
        for a, b in sorted(
            {*sentences, *((a, a + 20) for a in range(len(words) - 19))}
        ):
            if words[a:b] in first_seen:
                for word_origins in origins[a:b]:
                    word_origins.append((-min(b - a, 20), first_seen[words[a:b]]))
            first_seen.setdefault(words[a:b], doc_id)
        runs = groupby(range(len(words)), lambda i: bool(origins[i]))
        spans = [
            (
                word_offsets[run[0]],
                word_offsets[run[-1] + 1],
                min(min(origins[i]) for i in run)[1],
            )
            for run in [list(run) for is_duplicate, run in runs if is_duplicate]
            if len(run) >= 20
        ]
        for start, end, _ in reversed(spans):
            text = text[:start] + text[end:]
        yield doc_id, text, tuple(spans)


def result_multiset(rows):
    return as_multiset(
        (row.doc_id, row.text, tuple(map(tuple, row.removed))) for row in rows
    )


@pytest.fixture(scope="module")
def cleaned(spark, corpus_dir):
    return jobs.remove_repeated_passages(spark, corpus_dir).collect()


def test_deduplication_matches_reference_on_corpus(cleaned, corpus_texts):
    assert any(row.n_removed for row in cleaned)
    assert result_multiset(cleaned) == as_multiset(reference_deduplicate(corpus_texts))


def test_duplicate_51_word_windows_are_fully_removed(cleaned, corpus_texts):
    removed_spans = {row.doc_id: row.removed for row in cleaned}
    seen = set()
    for doc_id, text in sorted(corpus_texts.items()):
        words = text.lower().split()
        word_matches = list(re.finditer(r"\S+", text))
        for i in range(len(words) - 50):
            window = " ".join(words[i : i + 51])
            if window in seen:
                start, end = word_matches[i].start(), word_matches[i + 50].end()
                assert any(a <= start and end <= b for a, b, _ in removed_spans[doc_id])
            seen.add(window)


def test_mid_sentence_passages_are_removed_at_exact_word_boundaries(spark):
    source_words = random_text(0, 400).replace(".", "").split()
    rows = [(0, " ".join(source_words))]
    expected = [(0, " ".join(source_words), ())]
    for i, size in enumerate([19, 20, 21, 35, 50, 51, 52, 120] * 4, 1):
        prefix = f"x{i} "
        passage = " ".join(source_words[3 * i :][:size]) + " "
        suffix = f"y{i}."
        rows.append((i, prefix + passage + suffix))
        deduplicated_row = (
            i,
            prefix + suffix,
            ((len(prefix), len(prefix + passage), 0),),
        )
        expected.append(deduplicated_row if size >= 20 else (*rows[-1], ()))
    assert result_multiset(
        remove_duplicate_passages(table(spark, rows)).collect()
    ) == as_multiset(expected)


def test_overlapping_and_self_overlapping_duplicates_match_reference(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "b", "c."], [30, 6, 1], k=150)) for _ in range(40)
    ]
    texts = dict(enumerate([*texts, "la " * 90, " \n" + "do re mi " * 30]))
    assert result_multiset(
        remove_duplicate_passages(table(spark, texts.items())).collect()
    ) == as_multiset(reference_deduplicate(texts))


def test_inline_passage_is_removed_at_original_text_offsets(spark):
    passage = random_text(0, 56) + " "
    prefix = "\U0001f600 " + random_text(1, 16) + " "
    suffix = random_text(2, 16)
    rows = [
        (9, prefix + passage.upper() + suffix),
        (3, f"Yes. {passage}"),
        (5, f"Yes. {random_text(3, 40)}"),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_passages(table(spark, rows)).collect()
    }
    assert rows_by_id[9].text == prefix + suffix
    assert rows_by_id[9].removed == [(len(prefix), len(prefix + passage), 3)]
    assert (rows_by_id[9].n_removed, rows_by_id[9].removed_chars) == (1, len(passage))
    assert [(i, rows_by_id[i].text) for i in (3, 5)] == rows[1:]


@pytest.mark.parametrize(
    ("unit", "left"), [("line", "new\n\n"), ("paragraph", "a b\nnew\n\n")]
)
def test_deduplicates_by_line_and_paragraph(spark, unit, left):
    docs = table(spark, [(1, "a b\nc d"), (2, "a b\nnew\n\nA  B\nc d")])
    result_df = remove_duplicate_passages(docs, unit, min_words=1).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == {1: "a b\nc d", 2: left}


def test_edge_cases_only_empty_duplicate_text_with_different_id(odd_docs):
    expected = [
        (doc.doc_id, "" if doc.doc_id == 10 else doc.text) for doc in edge_case_docs()
    ]
    assert as_multiset(
        remove_duplicate_passages(odd_docs).select("doc_id", "text")
    ) == as_multiset(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_passages(no_docs).collect() == []
