"""Job entry points that process a data directory's ``documents`` table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size

from tillbook.llm import (
    bpe,
    language,
    licenses,
    mixing,
    pii,
    quality,
    repeats,
    search,
    secrets,
    simhash,
)
from tillbook.llm.documents import read_documents
from tillbook.llm.spans import summarise_spans

SOURCE_WEIGHTS = (1, 2, 3)
QUERY_SAMPLE_INTERVAL = 100


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with a match count for each fixed rule."""
    docs = read_documents(spark, data_dir)
    return summarise_spans(secrets.train_secret_scanner(docs).scan(docs), secrets.RULES)


def scan_for_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with a match count for each fixed rule."""
    docs = read_documents(spark, data_dir)
    return summarise_spans(pii.train_pii_scanner(docs).scan(docs), pii.RULES)


def scan_for_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return licenses.summarise_licenses(
        licenses.scan_licenses(read_documents(spark, data_dir))
    )


def search_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, using every 100th document id as a query."""
    docs = read_documents(spark, data_dir)
    query_docs = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search.search(
        search.build_index(docs), query_docs.selectExpr("doc_id AS query_id", "text")
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    return build_token_report(read_documents(spark, data_dir)).drop("token_ids")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, share of source boilerplate and keep/drop decision."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).drop("clean_text")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document with source weights 1, 2, 3, 1, ..."""
    usage_df = build_default_mix(read_documents(spark, data_dir)).usage()
    return usage_df.select(
        "document.doc_id", "size", "source_size", "target", "taken", "source"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_documents(spark, data_dir)
    predictions_df = language.identify_languages(
        docs, train_default_language_model(docs)
    )
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), *predictions_df.columns[1:]
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document, and report the removed spans."""
    return repeats.remove_duplicate_passages(read_documents(spark, data_dir))


def train_default_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on the labelled documents that are not held out."""
    return language.train_language_model(docs.filter(~_is_held_out()))


def build_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix, cycling through ``SOURCE_WEIGHTS`` over the sources in order."""
    sizes = mixing.measure_document_sizes(docs)
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def build_token_report(docs: DataFrame) -> DataFrame:
    """Return each row's ``token_ids`` in the default vocabulary, with round-trip digests."""
    vocabulary = bpe.Vocabulary.load()
    token_ids = col("token_ids")
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", token_ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2(vocabulary.decode(token_ids), 256).alias("decoded_sha256"),
        token_ids,
    )


def _is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
