"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

import hashlib

import corpus_pipeline
from tests.llm.corpus import Doc, as_multiset, edge_case_docs, random_text, table
from tillbook.sources.scratch import stage


def collect_stage_outputs(spark, docs) -> list:
    outputs = [docs]
    for _, stage_fn in corpus_pipeline.STAGES:
        outputs.append(stage(stage_fn(spark, outputs[-1], "unused")))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return [output.collect() for output in outputs[1:]]


def test_each_stage_transforms_edge_case_rows(spark):
    # The password is synthetic test data.
    secret_doc = Doc(
        20, f"{random_text(20, 80)} password=hunter2hunter2", source="small"
    )
    docs = table(spark, [*edge_case_docs(), secret_doc], clashing=True)
    identified, deduplicated, redacted, mixed, encoded = collect_stage_outputs(
        spark, docs
    )

    def count_ids(rows):
        return as_multiset((row.doc_id,) for row in rows)

    assert count_ids(identified) == as_multiset(
        zip([4, 5, 6, None, 8, 8, 8, 10, -11, 12, 20])
    )
    assert (
        count_ids(deduplicated)
        == count_ids(redacted)
        == as_multiset(zip([4, 5, 6, None, 8, 8, -11, 12, 20]))
    )
    redacted_text = f"{random_text(20, 80)} [assign]"
    upsampled = [(row.text, row.n_chars) for row in mixed if row.doc_id == 20]
    assert upsampled == [(redacted_text, len(redacted_text))] * 3
    assert as_multiset(
        (row.doc_id, row.decoded_sha256) for row in encoded
    ) == as_multiset(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
