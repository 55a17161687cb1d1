"""Tests for license detection against a pairwise brute-force reference and well-known notices."""

import random
import re

from tests.llm.corpus import as_multiset, edge_case_docs, table
from tillbook.llm import jobs
from tillbook.llm.license_rules import SIGNATURES
from tillbook.llm.licenses import scan_licenses, summarise_licenses

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "the GNU Lesser General Public License v2.1": "lgpl-2.1",
    "the GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License, version 3": "agpl-3.0",
    "https://www.gnu.org/licenses/old-licenses/gpl-2.0.html": "gpl-2.0",
    "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial-NoDerivs": "cc-by-nc-nd",
    "Permission is hereby granted, free of charge,\nto any person obtaining a copy": "mit",
    "MIT License. Tous droits réservés.": "mit,proprietary",
    "BSD 3-Clause License, or the Mozilla Public License, v. 2.0": "bsd-3-clause,mpl-2.0",
    "Er fuhr mit dem Apache. Submit license forms to the general public.": "",
}


def tokenize(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_baseline_report(doc_id, text, *_):
    words = tokenize(text)
    matches = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def all_detections(text: str) -> list[tuple]:
    normalized = "".join(f" {word}" for word in tokenize(text))
    matches = [
        (
            *(normalized.count(" ", 0, offset) for offset in match.span()),
            rule_id,
            signature.priority,
        )
        for rule_id, signature in enumerate(SIGNATURES)
        for match in re.finditer(f" {signature.pattern}(?![^ ])", normalized)
    ]

    def suppresses(a, b) -> bool:
        contains = a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])
        return a[3] > b[3] and a[0] < b[1] and b[0] < a[1] or a[3] == b[3] and contains

    return sorted(
        (*match[:3], any(suppresses(other, match) for other in matches))
        for match in matches
    )


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate a random string that matches a signature's regex pattern."""

    def choose_alternative(match: re.Match) -> str:
        options = match[1].split("|") if match[1] else list(match[2].replace("-", ""))
        return rng.choice(options + [""] * bool(match[3]))

    text = re.sub(r"(?:(?!)()|\[(.*?)\])(\?)?", choose_alternative, pattern)
    text = re.sub(r"(?:\(\?:(.*?)\)|(?!)())(\?)?", choose_alternative, text)
    return re.sub(r"(.)\?", lambda match: rng.choice([match[1], ""]), text).replace(
        ".", "é"
    )


def test_baseline_phrases_match_reference_on_corpus(spark, corpus_dir, corpus_texts):
    actual = jobs.scan_for_licenses(spark, corpus_dir).collect()
    assert as_multiset(row[:6] for row in actual) == as_multiset(
        expected_baseline_report(*doc) for doc in corpus_texts.items()
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_baseline_phrases_match_reference_on_edge_cases(spark):
    texts = [
        "MIT_LICENSE mit license",
        "MİT license, émit license",
        "apache license " * 3000,
    ]
    rows = [
        *edge_case_docs(),
        *enumerate([*texts, *NOTICES], 100),
        (100, texts[0]),
        (None, texts[0]),
    ]
    actual = summarise_licenses(
        scan_licenses(table(spark, rows, clashing=True))
    ).collect()
    assert as_multiset(row[:6] for row in actual) == as_multiset(
        expected_baseline_report(*row) for row in rows
    )


def test_notices_resolve_to_most_specific_license(spark):
    summary_df = summarise_licenses(scan_licenses(table(spark, enumerate(NOTICES))))
    assert [row.licenses for row in sorted(summary_df.collect())] == list(
        NOTICES.values()
    )


def test_prefiltering_and_windowed_suppression_match_brute_force(spark):
    rng = random.Random(0)
    examples = [
        generate_matching_text(signature.pattern, rng) for signature in SIGNATURES * 4
    ]
    rng.shuffle(examples)
    texts = [" ".join(examples[i : i + 5]) for i in range(0, len(examples), 5)]
    scanned = sorted(scan_licenses(table(spark, enumerate(texts))).collect())
    actual = [
        [(*detection[:3], detection.suppressed) for detection in row.detections]
        for row in scanned
    ]
    assert actual == list(map(all_detections, texts))
    assert (
        len({detection[2] for detections in actual for detection in detections})
        == len(SIGNATURES)
        > 250
    )


def test_empty_input_returns_no_rows(no_docs):
    assert summarise_licenses(scan_licenses(no_docs)).collect() == []
