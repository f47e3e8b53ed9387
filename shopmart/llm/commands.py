"""Cleaning steps for the command line. Each reads a Parquet corpus and returns a new corpus.

Steps can be chained in any order by passing the `--output` of one as the `documents` of the next.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from shopmart.llm.decontamination import WINDOW_WORDS, decontaminate
from shopmart.llm.fingerprints import with_fingerprint
from shopmart.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from shopmart.llm.personal_data import redact_personal_data
from shopmart.llm.piece_encoding import DROPOUT, decode, encode
from shopmart.llm.quality import (
    MAX_TRAINING_ROWS,
    THRESHOLD,
    QualityModel,
    fit_quality_model,
    keep_good_documents,
)
from shopmart.llm.secret_scan import redact_secrets


def fit_quality(
    spark: SparkSession, documents: str, labels: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Fit a quality classifier and return it as a single-row DataFrame for `keep_good`."""
    model = fit_quality_model(
        spark.read.parquet(documents), spark.read.parquet(labels), max_rows
    )
    return model.to_frame(spark)


def keep_good(
    spark: SparkSession, documents: str, model: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the documents that a saved quality classifier rejects."""
    classifier = QualityModel.from_frame(spark.read.parquet(model))
    return keep_good_documents(spark.read.parquet(documents), classifier, threshold)


def deduplicate(
    spark: SparkSession,
    documents: str,
    shingle_words: int = SimilarityConfig.shingle_words,
    threshold: float = SimilarityConfig.threshold,
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(documents), SimilarityConfig(shingle_words, threshold)
    )


def remove_benchmark(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop documents that contain a benchmark passage, or remove only the matching spans."""
    docs = spark.read.parquet(documents)
    benchmark_items = spark.read.parquet(benchmark)
    return decontaminate(docs, benchmark_items, remove, window_words)


def mask_secrets(spark: SparkSession, documents: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return redact_secrets(spark.read.parquet(documents))


def mask_personal_data(spark: SparkSession, documents: str) -> DataFrame:
    """Replace addresses, numbers and other personal identifiers (PII) with a placeholder."""
    return redact_personal_data(spark.read.parquet(documents))


def fingerprint(spark: SparkSession, documents: str) -> DataFrame:
    """Add a `fingerprint` column with a locality-sensitive hash of each document's text."""
    return with_fingerprint(spark.read.parquet(documents))


def encode_pieces(
    spark: SparkSession,
    documents: str,
    model_path: str | None = None,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Replace each text with its SentencePiece token ids."""
    return encode(spark.read.parquet(documents), model_path, dropout, seed).drop("text")


def decode_pieces(
    spark: SparkSession, documents: str, model_path: str | None = None
) -> DataFrame:
    """Replace SentencePiece token ids with the decoded text."""
    return decode(spark.read.parquet(documents), model_path).drop("piece_ids")


STEPS = (
    fit_quality,
    keep_good,
    deduplicate,
    remove_benchmark,
    mask_secrets,
    mask_personal_data,
    fingerprint,
    encode_pieces,
    decode_pieces,
)
