"""Helpers for building small document DataFrames. All text is synthetic test data."""

import random
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

from tillbook.sources.literal import create_dataframe

# Names the operators use for intermediate and output columns, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """document row times words lines host size taken target fingerprint component_id score
verdict rejected spans removed start end rank digest token_ids kept count query_id
n_words""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def table(spark, rows, clashing: bool = False) -> DataFrame:
    schema = "doc_id bigint, text string, lang string, source string"
    docs = create_dataframe(spark, [Doc(*row) for row in rows], schema)
    docs = docs.withColumn("n_chars", length("text").cast("bigint")).coalesce(2)
    return (
        docs.withColumns(
            dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b"], lit("extra"))
        )
        if clashing
        else docs
    )


def random_text(seed: int, n_words: int, alphabet: str = "abdeghilmnorstu") -> str:
    """Generate ``n_words`` random words, grouped into eight-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


def edge_case_docs() -> list[Doc]:
    """Return documents with nulls in each column, blank and long text, and duplicates.

    The duplicates cover identical text, identical ids and fully identical rows.
    """
    return [
        Doc(1, None),
        Doc(2, ""),
        Doc(3, " \t\n\r\x0b\x0c"),
        Doc(4, random_text(4, 30_000)),
        Doc(5, random_text(5, 80), lang=None),
        Doc(6, random_text(6, 80), source=None),
        Doc(None, random_text(7, 80)),
        Doc(None, None, None, None),
        Doc(8, random_text(8, 80)),
        Doc(8, random_text(8, 80)),
        Doc(8, random_text(9, 80)),
        Doc(10, random_text(8, 80)),
        Doc(-11, "Ünïcode İstanbul 漢字 \U0001f600 a b \x00 end"),
        Doc(12, "z" * 20_000),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def as_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
