"""Tests for the backoff automaton against a Counter-based implementation of the model's formula."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopmart.llm.language_model import SMOOTHING, score_documents
from shopmart.llm.queries import language_model_scores
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    generate_prose,
    collect_sorted,
)

DOCUMENTS = [
    *((i, generate_prose(i % 25, 5 * i)) for i in range(40)),
    (40, generate_prose(40, 20_000)),
    (41, generate_prose(3, 30).upper()),
    (42, "ka " * 500),
    *EDGE_CASE_DOCUMENTS,
]


def reference_scores(documents, is_training, order):
    def extract_ngrams(text):
        tokens = (
            ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
        )
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    train_ngrams = [
        ngram
        for doc_id, text in documents
        if is_training(doc_id)
        for ngram in extract_ngrams(text)
    ]
    ngram_counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(order)
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(order)
    )
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / (
                len(train_ngrams) + 0.5 * (vocab_size + 1)
            )
        count = context_counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        prior_weight = SMOOTHING * count**0.75
        return (
            (ngram_counts[ngram] + prior_weight * backoff_prob) / (count + prior_weight)
            if count
            else backoff_prob
        )

    for doc_id, text in documents:
        doc_ngrams = extract_ngrams(text)
        num_in_vocab = sum(ngram[-1:] in ngram_counts for ngram in doc_ngrams)
        scores = (
            sum(math.log10(probability(ngram[-n:])) for ngram in doc_ngrams)
            for n in (1, order)
        )
        yield doc_id, is_training(doc_id), len(doc_ngrams), num_in_vocab, len(
            train_ngrams
        ), *scores


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        (3, {"waves": 2, "block_bytes": 3000, "shard_questions": 9000}),
        (1, {"waves": 1}),
        (4, {}),
    ],
)
def test_scores_match_reference_across_layouts(spark, order, layout):
    scored_df = score_documents(
        make_corpus(spark, DOCUMENTS), F.col("doc_id") % 3 != 0, order, **layout
    )
    expected = reference_scores(
        DOCUMENTS, lambda doc_id: bool(doc_id and doc_id % 3), order
    )
    for row, expected_row in zip(
        collect_sorted(scored_df, "*"), sorted(expected, key=repr), strict=True
    ):
        assert row[:5] == expected_row[:5]
        assert row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_documents(make_corpus(spark, [(1, "a b")]), F.lit(False), waves=1)
    assert scored_df.collect() == [(1, False, 3, 0, 0, 0.0, 0.0)]


def test_empty_corpus_has_no_scores(spark):
    assert score_documents(make_corpus(spark, []), F.lit(True), waves=1).collect() == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_shop):
    rows = language_model_scores(spark, sample_shop).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in rows
    )
    gains = [row.score - row.base_score for row in rows if row.held_out]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)


def test_blocks_and_counts_are_each_shuffled_once(spark):
    scored_df = score_documents(
        make_corpus(spark, DOCUMENTS[:40]), F.lit(True), waves=1, block_bytes=2000
    )
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and "SinglePartition" not in plan
