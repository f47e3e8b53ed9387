"""Predefined reports that run each operator with standard settings on a corpus directory.

The directory contains `documents.parquet` and, where needed, `benchmark.parquet` and
`labels.parquet`. Long values are reported as SHA-256 digests so runs can be compared row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.decontamination import find_contamination
from shopmart.llm.language_model import score_documents
from shopmart.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from shopmart.llm.personal_data import SEED_KINDS, find_personal_data
from shopmart.llm.piece_encoding import encode_verified
from shopmart.llm.quality import THRESHOLD, fit_quality_model, with_quality_score
from shopmart.llm.repeated_passages import remove_repeated_passages
from shopmart.llm.secret_scan import find_secrets
from shopmart.llm.support.spans import total_span_length
from shopmart.llm.token_counts import count_tokens

FOLDS = 5
QUALITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _in_fold(fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == fold


def training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the labels, excluding the fold held out to evaluate the quality classifier."""
    return read_corpus_table(spark, source, "labels").where(
        ~_in_fold(QUALITY_TEST_FOLD)
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _build_span_report(
    docs: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's span count per base kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    return docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col(spans_col)).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(read_corpus_table(spark, source), benchmark).select(
        "doc_id",
        "n_words",
        total_span_length(F.col("hits")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's near-duplicate group (two-word shingles) and whether it is kept."""
    return group_near_duplicates(
        read_corpus_table(spark, source), SimilarityConfig(shingle_words=2)
    )


def repeated_passage_removal(spark: SparkSession, source: str) -> DataFrame:
    """Report per document the bytes removed as 100-byte repeats, and a digest of the remainder."""
    return remove_repeated_passages(read_corpus_table(spark, source)).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's log10 probability under the unigram and trigram models."""
    scores = score_documents(
        read_corpus_table(spark, source), ~_in_fold(LANGUAGE_TEST_FOLD)
    )
    return scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality probability and whether it meets the threshold."""
    docs = read_corpus_table(spark, source)
    model = fit_quality_model(docs, training_labels(spark, source))
    return with_quality_score(docs, model).select(
        "doc_id",
        _in_fold(QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report the personal data (PII) spans in each document."""
    findings = find_personal_data(
        read_corpus_table(spark, source).select("doc_id", "text")
    )
    return _build_span_report(findings, "personal_data", SEED_KINDS)


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Report the credential spans in each document."""
    findings = find_secrets(read_corpus_table(spark, source).select("doc_id", "text"))
    return _build_span_report(findings, "secrets", ("assign", "access", "hex"))


def unigram_token_counts(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's token count under unigram segmentation."""
    docs = read_corpus_table(spark, source).select("doc_id", "text")
    return count_tokens(docs, model_path).drop("text")


def piece_round_trip(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's BPE-dropout pieces and whether they decode to the original text."""
    docs = read_corpus_table(spark, source).select("doc_id", "text")
    return encode_verified(docs, model_path).drop("text")


REPORTS = (
    benchmark_contamination,
    near_duplicate_groups,
    repeated_passage_removal,
    language_model_scores,
    quality_scores,
    personal_data_findings,
    secret_findings,
    unigram_token_counts,
    piece_round_trip,
)
