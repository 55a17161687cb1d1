"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema, including any extra columns, and every stage returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm import jobs, language, secrets, simhash
from tillbook.llm.documents import read_documents
from tillbook.sources.scratch import stage


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null, empty or letterless text.

    Duplicate rows and rows with a null ``lang`` or id are classified by their text as usual.
    """
    return language.drop_unidentified(docs, jobs.train_default_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the lowest id (nulls last)."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and update ``n_chars``. Keeps all rows, even nulls."""
    redacted_df = secrets.train_secret_scanner(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents until each source, including null, is near its target.

    Duplicate input rows count once, and documents with no words are dropped.
    """
    return jobs.build_default_mix(docs).documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Null text yields no tokens.
    """
    return jobs.build_token_report(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
