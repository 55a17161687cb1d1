"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import random
from string import ascii_letters

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import as_multiset, edge_case_docs, table
from tests.support import settings
from tillbook.llm import bpe, jobs
from tillbook.llm.bpe_words import SPLIT_PATTERN, pretokenize

EDGE_CASE_TEXTS = [
    "it's they'LL we've  'd ''s",
    "a  b   \n\n c \t",
    "<|endoftext|>",
    "x\x1c\x85\xa0 　​y ²½٣ é",
    "=" * 301 + " " * 200 + "ab" * 150,
    "".join(random.Random(0).choices("abcdefghij", k=400)),
    "".join(random.Random(0).choices(ascii_letters, k=100_000)),
    "\U0001f469‍\U0001f4bb 日本語のテキスト" * 5,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@hypothesis_settings(deadline=None, max_examples=500)
@given(st.lists(st.text("''  \n\xa0stlre1!é") | st.text()))
def test_pretokenize_matches_split_pattern(texts):
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    words, counts = pretokenize(texts)
    assert words.cast("string").to_pylist() == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


def test_corpus_encoding_matches_tiktoken(
    spark, corpus_dir, corpus_texts, expected_ids
):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    expected = [build_expected_row(*doc) for doc in corpus_texts.items()]
    assert as_multiset(jobs.tokenize_documents(spark, corpus_dir)) == as_multiset(
        expected
    )


def test_edge_case_texts_round_trip_under_cache_eviction(
    spark, vocabulary, expected_ids
):
    rows = [*edge_case_docs(), *enumerate(EDGE_CASE_TEXTS * 2, 100)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        encoded_df = bpe.encode(
            table(spark, rows, clashing=True), vocabulary, remembered_bytes=2000
        )
        actual = encoded_df.withColumn(
            "raw", vocabulary.decode(col("token_ids"))
        ).collect()
    assert as_multiset(
        (doc_id, tuple(ids), bytes(raw).decode()) for doc_id, ids, raw in actual
    ) == as_multiset(
        (doc_id, tuple(expected_ids(text)), text or "") for doc_id, text, *_ in rows
    )


def test_decode_preserves_invalid_utf8_bytes(spark, vocabulary):
    ids = lit([vocabulary.ranks[token] for token in (b"\xff", b" the", b"\xc3")])
    decoded_df = spark.range(1).select(
        vocabulary.decode(ids), vocabulary.decode(when(lit(False), ids))
    )
    assert tuple(decoded_df.first()) == (b"\xff the\xc3", None)


def test_empty_input_returns_no_rows(no_docs):
    byte_vocabulary = bpe.Vocabulary({bytes([value]): value for value in range(256)})
    assert bpe.encode(no_docs, byte_vocabulary).collect() == []


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
