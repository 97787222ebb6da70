"""Predefined jobs that read ``documents.parquet`` and, where needed, ``labels`` and ``benchmark`` from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import personal_data
from keyloom.llm.decontamination import Search, find_leaks
from keyloom.llm.fingerprints import fingerprint_documents
from keyloom.llm.language_id import fit_language_model, identify_languages
from keyloom.llm.line_dedup import dedup_lines
from keyloom.llm.lm_scoring import fit_language_models, score_texts
from keyloom.llm.near_duplicates import find_near_duplicates
from keyloom.llm.packing import split_into_pieces, pack_pieces
from keyloom.llm.secret_scan import fit_secret_model, scan_secrets
from keyloom.llm.spans import span_audit_columns
from keyloom.llm.toxicity import fit_toxicity_model, score_toxicity
from keyloom.llm.training import in_fold
from keyloom.sources.tables import read_table
from keyloom.spec import TableSpec

DOCUMENTS, LABELS, BENCHMARK = map(TableSpec, ("documents", "labels", "benchmark"))
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def find_secrets(
    spark: SparkSession, data_dir: str, findings: str | None = None
) -> DataFrame:
    """Detect credentials in each document using fixed rules, plus a neural network if training data is given.

    ``findings`` is the path to a Parquet table of reviewed findings in the format ``fit_secret_model`` expects.
    """
    model = fit_secret_model(spark.read.parquet(findings)) if findings else None
    return scan_secrets(read_table(spark, data_dir, DOCUMENTS), model)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, training on 75% of the corpus and holding out the rest."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Cluster exact and near duplicates, label each cluster with its minimum ID, and flag that document as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, DOCUMENTS), shingle_words, threshold
    )


def audit_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data (PII) in each document, with counts and a digest of the unobfuscated spans."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, DOCUMENTS)
    )
    spans = F.col("spans")
    unobfuscated = F.filter(spans, lambda span: ~span.disguised)
    return detections.select(
        "doc_id", *span_audit_columns(spans, unobfuscated, personal_data.KINDS)
    )


def plan_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary_file: str | None = None,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a packed training sequence."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return pack_pieces(
        split_into_pieces(
            docs, capacity, END_OF_DOCUMENT, vocabulary_file, with_ids=False
        ),
        capacity,
    )


def fingerprint_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint of each document for similarity estimation."""
    return fingerprint_documents(read_table(spark, data_dir, DOCUMENTS))


def remove_repeated_lines(
    spark: SparkSession, data_dir: str, similarity: float = 0.8
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first occurrence."""
    return dedup_lines(read_table(spark, data_dir, DOCUMENTS), similarity)


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under byte- and word-level language models trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(10, 0)
    models = fit_language_models(docs.where(~held_out))
    return score_texts(docs, models).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(models.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
        "bits_per_byte",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or approximate match of a benchmark item, or a 13-word overlap with one."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    benchmark = read_table(spark, data_dir, BENCHMARK)
    return find_leaks(docs, benchmark, Search(passage_words=13))


def tag_toxic_spans(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity and tag toxic spans, training on labels from two thirds of the corpus."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(3, 1)
    labels = (
        read_table(spark, data_dir, LABELS).select("doc_id", "toxic").where(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


JOBS = {
    job.__name__: job
    for job in (
        find_secrets,
        predict_languages,
        group_near_duplicates,
        audit_personal_data,
        plan_sequences,
        fingerprint_texts,
        remove_repeated_lines,
        score_likelihood,
        find_benchmark_leaks,
        tag_toxic_spans,
    )
}
