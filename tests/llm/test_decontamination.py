"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from shopmart.llm.decontamination import decontaminate, find_contamination
from shopmart.llm.queries import benchmark_contamination
from shopmart.llm.support import frames
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    as_arrow,
    assert_extras_untouched,
    assert_matches_plain_sql,
    make_corpus,
    sort_rows,
    generate_prose,
    collect_sorted,
    write_corpus,
)

QUESTION = "What is the sum of 2 and 3, and why is it not six?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (2, "Zürich Alps"),
    (3, "?!"),
    (4, None),
    (5, generate_prose(5, 30)),
]
DOCUMENTS = [
    (1, f"(Intro) {QUESTION.upper()} Outro."),
    (2, "what is the sum of 2 and 3 and"),
    (3, "zürich_alps, zÜrich alps and ZüRICH\nALPS"),
    (4, f"{generate_prose(1, 30_000)} {generate_prose(5, 12)}"),
    (5, "zürich"),
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(doc_id, text, items):
    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return doc_id, len(words), sorted(hit_positions), sorted(matched_item_ids - {None})


@pytest.fixture
def items(spark):
    return spark.createDataFrame(as_arrow(BENCHMARK_ITEMS, "item_id"))


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_hits_match_brute_force_search(spark, settings, monkeypatch, broadcast_bytes):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    documents = [*DOCUMENTS, *EDGE_CASE_DOCUMENTS]
    items = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], (None, "outro")]
    benchmark_df = make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")
    contamination_df = find_contamination(make_corpus(spark, documents), benchmark_df)
    actual = [
        (
            row.doc_id,
            row.n_words,
            [i for span in row.hits for i in range(*span)],
            row.item_ids,
        )
        for row in contamination_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        reference_contamination(*document, items) for document in set(documents)
    )
    plan = contamination_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == bool(broadcast_bytes)


def test_drops_contaminated_rows_regardless_of_id(spark, items):
    contaminated_docs = [
        (None, QUESTION),
        (9006, QUESTION),
        (7, QUESTION),
        (7, QUESTION),
    ]
    cleaned_df = decontaminate(
        make_corpus(spark, [*contaminated_docs, *EDGE_CASE_DOCUMENTS]), items
    )
    assert collect_sorted(cleaned_df, "doc_id", "text") == sort_rows(
        EDGE_CASE_DOCUMENTS
    )
    assert_extras_untouched(cleaned_df)


def test_spans_mode_removes_only_matched_words(spark, items):
    cleaned_df = decontaminate(
        make_corpus(spark, [*DOCUMENTS[:3], *EDGE_CASE_DOCUMENTS]), items, "spans"
    )
    expected = [
        (1, "(Intro) Outro."),
        DOCUMENTS[1],
        (3, "zÜrich alps and "),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert collect_sorted(cleaned_df, "doc_id", "text") == sort_rows(expected)


def test_handles_empty_corpus_or_benchmark(spark, items):
    assert find_contamination(make_corpus(spark, []), items).collect() == []
    assert decontaminate(make_corpus(spark, DOCUMENTS[:3]), items.limit(0)).count() == 3


def test_report_matches_plain_sql(spark, sample_shop, tmp_path):
    documents = as_arrow([*DOCUMENTS[:3], (8, None)])
    tables = {"documents": documents, "benchmark": as_arrow(BENCHMARK_ITEMS, "item_id")}
    for data_dir in (sample_shop, write_corpus(tmp_path, **tables)):
        assert_matches_plain_sql(spark, benchmark_contamination, data_dir)
