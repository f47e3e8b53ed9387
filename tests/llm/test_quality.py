"""Tests for the quality classifier: held-out accuracy, loss convergence and edge cases."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopmart.llm import quality
from shopmart.llm.quality import (
    fit_quality_model,
    keep_good_documents,
    with_quality_score,
)
from shopmart.llm.queries import quality_scores, training_labels
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extras_untouched,
    make_corpus,
    generate_prose,
    collect_sorted,
)


def generate_corrupted_text(seed):
    """Generate synthetic text deliberately corrupted with uppercase, symbols or repeated words."""
    words = generate_prose(seed, 40).split()
    corrupt_word = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w}$$$",
        lambda w: " ".join([w] * 6),
    ][seed % 3]
    return " ".join(map(corrupt_word, words))


DOCUMENTS = [
    (i, generate_corrupted_text(i) if i % 4 == 0 else generate_prose(i, 20 + i))
    for i in range(200)
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels_df(spark, [(i, int(i % 4 > 0)) for i in range(120)])
    return fit_quality_model(make_corpus(spark, DOCUMENTS), labels_df)


def test_filters_unseen_documents_by_quality(spark, model):
    long_docs = [
        (201, generate_prose(201, 150_000)),
        (204, generate_corrupted_text(204) * 3000),
    ]
    filtered_df = keep_good_documents(
        make_corpus(spark, [*DOCUMENTS[120:], *long_docs]), model
    )
    assert {i for (i,) in collect_sorted(filtered_df, "doc_id")} == {
        i for i in range(120, 202) if i % 4
    }
    assert_extras_untouched(filtered_df)


def test_model_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, model
):
    rows = [(i, int(i % 4 > 0)) for i in range(120)]
    labels_df = make_labels_df(
        spark, [*rows, *rows[:9], (0, 1), (130, None), (None, 0), (131, 7), (999, 0)]
    )
    docs_df = make_corpus(spark, [*DOCUMENTS * 2, *EDGE_CASE_DOCUMENTS]).coalesce(1)
    refitted_model = fit_quality_model(docs_df, labels_df)
    assert np.array_equal(refitted_model.weights, model.weights)


def test_score_depends_only_on_text(spark, model):
    rows = collect_sorted(
        with_quality_score(make_corpus(spark, EDGE_CASE_DOCUMENTS), model),
        "text",
        "score",
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert len({(text or "", score) for text, score in rows}) == len(
        {t or "" for t, _ in rows}
    )
    assert with_quality_score(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "low", "high"), [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.6, 1)]
)
def test_scores_with_empty_or_single_class_labels(spark, rows, low, high):
    docs_df = make_corpus(spark, DOCUMENTS[:5])
    scored_df = with_quality_score(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, rows))
    )
    assert all(low <= score <= high for (score,) in collect_sorted(scored_df, "score"))


def test_coordinate_descent_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-6)
    monkeypatch.setattr(quality, "_MAX_EPOCHS", 2000)
    rng = np.random.default_rng(0)
    feature_rows = [rng.choice(12, 4, replace=False) for _ in range(40)]
    labels = np.array([0 in row or rng.random() < 0.3 for row in feature_rows])
    fitted_model = quality._fit_svm(feature_rows, labels, cost=1.0)

    def compute_loss(params):
        candidate_model = quality.QualityModel(
            fitted_model.ratios, params[:12], params[12]
        )
        margins = candidate_model.margins(
            np.concatenate(feature_rows), [4] * 40
        ) * np.where(labels, 1, -1)
        return params @ params / 2 + np.maximum(1 - margins, 0).sum()

    fitted_params = np.append(fitted_model.weights[:12], fitted_model.bias)
    assert all(
        compute_loss(fitted_params + delta) > compute_loss(fitted_params) - 1e-4
        for delta in rng.normal(0, 0.02, (300, 13))
    )


def test_report_is_accurate_on_held_out_labels(spark, sample_shop):
    data_dir = str(Path(sample_shop).with_name("sf0.01"))
    labels_table = pq.read_table(f"{data_dir}/labels.parquet")
    labels = {row["doc_id"]: row["quality"] for row in labels_table.to_pylist()}
    held_out_ids = {doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0}
    training_ids = {row.doc_id for row in training_labels(spark, data_dir).collect()}
    assert training_ids == labels.keys() - held_out_ids
    rows = [
        row
        for row in quality_scores(spark, data_dir).collect()
        if row.doc_id in held_out_ids
    ]
    assert all(row.held_out for row in rows)
    assert sum(row.predicted == labels[row.doc_id] for row in rows) >= 0.97 * len(
        held_out_ids
    )
