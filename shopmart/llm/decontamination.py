"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word windows (n-grams) are hashed and broadcast. A single scan hashes every window
of every document, probes that set and verifies each match by comparing words, so only matches and
one row per document are shuffled. A benchmark too large to broadcast falls back to a shuffle join.
Only built-in Spark functions are used.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.support.frames import (
    IDENTITY_COLUMNS,
    broadcast_if_small,
    build_identity_columns,
    temp_column_name,
    join_findings,
)
from shopmart.llm.support.spans import merge_spans, replace_runs
from shopmart.runtime.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 10

_ELEMENT_BYTES = 16
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _words(text: Column) -> Column:
    normalized = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _build_word_windows(df: DataFrame, window_words: int) -> DataFrame:
    """Explode `words` into sliding windows of size `length`. Shorter arrays yield one window."""
    start, length = F.col("start"), F.col("length")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    word_columns = [
        F.when(length > i, F.get("words", start + i)) for i in range(window_words)
    ]
    return (
        df.withColumn("start", F.explode_outer(starts))
        .withColumn("hash", F.xxhash64(*word_columns))
        .withColumn("window", F.slice("words", start + 1, length))
        .drop("words", "length")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the distinct windows with their hashes and item ids, and the window lengths found."""
    items = benchmark.select(
        "item_id", _words(F.col("text")).alias("words")
    ).withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    element_count = F.size("wanted") + F.size("item_ids")
    windows, metrics = materialize_with_metrics(
        _build_word_windows(items.where("length > 0"), window_words)
        .groupBy("hash", F.col("window").alias("wanted"))
        .agg(F.collect_set("item_id").alias("item_ids")),
        lengths=F.collect_set(F.size("wanted")),
        size=F.sum(
            F.octet_length(F.array_join("wanted", "")) + _ELEMENT_BYTES * element_count
        ),
    )
    lengths = sorted(metrics["lengths"]) or [window_words]
    return broadcast_if_small(windows, metrics["count"], metrics["size"]), lengths


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find where documents share `window_words` consecutive words with a benchmark item.

    Returns `doc_id`, `text_hash`, `n_words`, `hits` (maximal runs of matched words, as spans of
    word indices) and the sorted `item_ids` matched. A shorter item must match in full.

    Null or empty texts have no words, in either table. Duplicate rows produce one row; rows with
    the same id (including null) but different texts produce one each. An item with a null id is
    matched like any other but omitted from `item_ids`.
    Other columns are ignored. An empty corpus returns no rows; an empty benchmark matches nothing.
    """
    benchmark_windows, lengths = _build_benchmark_windows(benchmark, window_words)
    tokenized = (
        docs.select(*build_identity_columns(), _words(F.col("text")).alias("words"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("length", F.explode_outer(F.lit(lengths)))
    )
    joined = _build_word_windows(tokenized, window_words).join(
        benchmark_windows, "hash", "left"
    )
    is_match = F.col("window") == F.col("wanted")
    span = F.struct("start", (F.col("start") + F.size("wanted")).alias("end"))
    return (
        # Keep the first window so that documents without a match still produce a row.
        joined.where(F.col("wanted").isNotNull() | (F.col("start") == 0))
        .groupBy(*IDENTITY_COLUMNS, "n_words")
        .agg(
            F.collect_set(F.when(is_match, span)).alias("hits"),
            F.collect_set(F.when(is_match, F.col("item_ids"))).alias("item_ids"),
        )
        .withColumn("hits", merge_spans(F.col("hits")))
        .withColumn("item_ids", F.sort_array(F.array_distinct(F.flatten("item_ids"))))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop contaminated documents from the corpus, or remove only the matched words.

    A word is removed along with its trailing separators. All other rows and columns are preserved,
    including null texts and duplicate rows. Matching depends on a row's text, not its id.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    contaminated = materialize(
        find_contamination(docs, benchmark, window_words).where(F.size("hits") > 0)
    )
    hits_col = temp_column_name()
    annotated = join_findings(docs, contaminated, F.col("hits"), hits_col)
    if remove == "documents":
        return annotated.where(F.col(hits_col).isNull()).drop(hits_col)

    prefix = F.regexp_extract("text", f"^[{_SEPARATOR_RANGES}]*", 0)
    words = F.regexp_extract_all(
        "text", F.lit(f"[^{_SEPARATOR_RANGES}]+[{_SEPARATOR_RANGES}]*"), 0
    )
    cleaned = F.when(
        F.col(hits_col).isNotNull(),
        F.concat(prefix, replace_runs(words, F.col(hits_col), "")),
    )
    return annotated.withColumn("text", cleaned.otherwise(F.col("text"))).drop(hits_col)
