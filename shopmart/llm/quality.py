"""Document quality classifier based on a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each passage is represented by binary features: hashed word n-grams and word-shape n-grams. Shapes
capture all-caps text, symbol noise and repeated words in any language. Each feature is scaled by
the log-count ratio of the two classes. A linear model with hinge loss is then fitted by dual
coordinate descent (Hsieh et al., 2008), and its margin is calibrated to a probability on held-out
rows.

A long text would activate nearly every feature by chance, so texts are split into equal-length
passages and the margin of a text is the mean of its passage margins.

Training runs on a single executor with a bounded sample. Scoring is a single scan with a
fixed-size model and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.llm.support.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    row_hashes,
)
from shopmart.llm.support.frames import broadcast_if_small
from shopmart.llm.support.texts import (
    TextBuffer,
    lower_ascii,
    sliced_udf,
    hash_spans,
    word_bounds,
)
from shopmart.operators.joins import distinct_keys, semi_join

MAX_TRAINING_ROWS = 10_000
THRESHOLD = 0.3
WORD_ORDER, SHAPE_ORDER = 2, 3
PASSAGE_WORDS = 500

# Hash bits per feature family. One extra bit distinguishes word n-grams from shape n-grams.
_HASH_BITS = 18
_FEATURES = 2 << _HASH_BITS
_MAX_EPOCHS, _TOLERANCE = 50, 0.05
_CALIBRATION_FOLDS = 3
_MODEL_COLUMNS = "ratios binary, weights binary, constants array<double>"

_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[0x80:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


def _hash_ngrams(
    tokens: np.ndarray, is_first: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each position, for n from 1 to `order`."""
    ngrams = np.zeros(len(tokens), np.uint64)
    for n in range(order):
        ngrams = row_hashes(
            np.where(is_first, np.uint64(n), np.roll(ngrams, 1)), tokens
        )
        yield ngrams


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's distinct feature ids, their counts, and the passage count per text.

    Every text has at least one passage, and every passage has at least its length feature.
    """
    texts = TextBuffer.of(column, b" ")
    starts, ends, word_counts = word_bounds(texts)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_ids = sizes_to_run_ids(passage_counts)
    lengths = (
        word_counts[text_ids] + concat_ranges(0, passage_counts)
    ) // passage_counts[text_ids]
    passage_ids = sizes_to_run_ids(lengths)
    is_first = np.diff(passage_ids, prepend=-1) > 0

    words = hash_spans(lower_ascii(texts.data), starts, ends - starts)
    shapes = ((words == np.roll(words, 1)) & ~is_first).astype(np.uint64)
    for positions in (starts, np.minimum(starts + 1, ends - 1), ends - 1, ends):
        shapes = shapes << 8 | _BYTE_SHAPES[texts.data[positions]]

    def encode(ids: np.ndarray, hashes: np.ndarray, family: int) -> np.ndarray:
        return (
            ids * _FEATURES
            + (family << _HASH_BITS)
            + (hashes >> (64 - _HASH_BITS)).view(int)
        )

    pairs = np.concatenate(
        [
            encode(np.arange(len(lengths)), mix64(np.log2(lengths + 1)), 1),
            *(
                encode(passage_ids, ngrams, 0)
                for ngrams in _hash_ngrams(words, is_first, WORD_ORDER)
            ),
            *(
                encode(passage_ids, ngrams, 1)
                for ngrams in _hash_ngrams(shapes, is_first, SHAPE_ORDER)
            ),
        ]
    )
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    sizes = np.diff(np.searchsorted(pairs, np.arange(len(lengths) + 1) * _FEATURES))
    return pairs & (_FEATURES - 1), sizes, passage_counts


def _extract_packed_features(column: pa.Array) -> pa.Array:
    features, sizes, passage_counts = _extract_features(column)
    packed = TextBuffer(
        features.astype(np.int32).view(np.uint8), sizes_to_offsets(sizes) * 4
    ).to_arrow()
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(passage_counts), pa.int32()), packed
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: per-feature log-count ratios and weights, plus Platt calibration."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> QualityModel:
        """Load a model serialized by `to_frame`. Raises ValueError if the rows are not a model."""
        rows = model_df.select("ratios", "weights", "constants").take(2)
        arrays = [
            np.frombuffer(packed, np.float32) for row in rows for packed in row[:2]
        ]
        if [len(array) for array in arrays] != [_FEATURES, _FEATURES]:
            raise ValueError(
                f"a quality model is one row with {_FEATURES} ratios and weights"
            )
        return cls(*arrays, *rows[0].constants)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a single 4 MB row for storage and reuse on other corpora."""
        return spark.createDataFrame([self.to_row()], _MODEL_COLUMNS)

    def to_row(self) -> dict:
        return {
            "ratios": self.ratios.tobytes(),
            "weights": self.weights.tobytes(),
            "constants": [self.bias, self.slope, self.intercept],
        }

    def margins(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        starts = sizes_to_offsets(sizes)[:-1]
        ratios = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.add.reduceat(ratios * ratios, starts) + 1)
        return (
            np.add.reduceat(ratios * self.weights[features], starts) / norms + self.bias
        )

    def probabilities(self, column: pa.Array) -> pa.Array:
        features, sizes, passage_counts = _extract_features(column)
        margins = (
            np.bincount(sizes_to_run_ids(passage_counts), self.margins(features, sizes))
            / passage_counts
        )
        return pa.array(_logistic(self.slope * margins + self.intercept))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        return sliced_udf(self.probabilities, "double")(text)


def _log_count_ratios(
    rows: Sequence[np.ndarray], is_positive: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each feature's frequency in positive versus negative rows.

    Smoothing is proportional to the class totals, so an unseen feature has a log ratio of 0.
    """
    counts = np.zeros((2, _FEATURES))
    for row, label in zip(rows, is_positive.tolist(), strict=True):
        counts[int(label), row] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freqs, positive_freqs = counts / totals + 2 / totals.sum()
    return np.log(positive_freqs / negative_freqs).astype(np.float32)


def _fit_svm(
    rows: Sequence[np.ndarray], is_positive: np.ndarray, cost: float
) -> QualityModel:
    """Minimize |w|^2 / 2 + cost * hinge loss by dual coordinate descent."""
    ratios = _log_count_ratios(rows, is_positive)
    vectors = [(scaled := ratios[row]) / np.sqrt(scaled @ scaled + 1) for row in rows]
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    signs = np.where(is_positive, 1, -1).tolist()
    duals = [0.0] * len(rows)
    weights = np.zeros(_FEATURES, np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(rows)).tolist():
            gradient = signs[i] * (float(weights.take(rows[i]) @ vectors[i]) + bias) - 1
            if (
                step := min(max(duals[i] - gradient / hessian_diag[i], 0), cost)
                - duals[i]
            ):
                duals[i] += step
                weights[rows[i]] += step * signs[i] * vectors[i]
                bias += step * signs[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE * cost:
            break
    return QualityModel(ratios, weights, bias)


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the logistic slope and intercept using Newton's method and Platt's soft targets."""
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([2.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = _logistic(inputs @ coefs)
        gradient = inputs.T @ (probs - targets) + coefs - prior
        coefs -= np.linalg.solve(
            inputs.T * (probs * (1 - probs)) @ inputs + np.eye(2), gradient
        )
    return coefs


def _fit_calibrated_model(
    texts: list[list[np.ndarray]], is_positive: np.ndarray, cost: float
) -> QualityModel:
    """Fit the model on all texts and calibrate it on out-of-fold margins."""

    def fit_subset(indices: Sequence[int]) -> QualityModel:
        labels = np.array([is_positive[i] for i in indices for _ in texts[i]], bool)
        return _fit_svm([row for i in indices for row in texts[i]], labels, cost)

    folds = np.arange(len(texts)) % _CALIBRATION_FOLDS
    margins = np.zeros(len(texts))
    for fold in np.unique(folds):
        model = fit_subset(np.flatnonzero(folds != fold))
        for i in np.flatnonzero(folds == fold):
            margins[i] = model.margins(
                np.concatenate(texts[i]), list(map(len, texts[i]))
            ).mean()
    model = fit_subset(range(len(texts)))
    slope, intercept = _fit_platt_scaling(margins, is_positive).tolist()
    return QualityModel(model.ratios, model.weights, model.bias, slope, intercept)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    cost: float = 1.0,
) -> QualityModel:
    """Train a classifier for `labels.quality` (1 good, 0 bad) on up to `max_rows` documents.

    The labeled documents with the lowest id hashes are sampled, so the model does not depend on
    partitioning. Features come from the text only. Null ids and labels other than 0 and 1 are
    ignored. Ids are deduplicated, keeping the lowest label. With no labeled documents, every text
    scores 0.5.
    """
    labels_by_doc = labels.where(F.col("quality").cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(
        (F.min(F.col("quality").cast("int")) == 1).alias("good")
    )
    matched_labels = semi_join(doc_labels, distinct_keys(docs.select("doc_id")))
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    features = sliced_udf(_extract_packed_features, "array<binary>")("text").alias(
        "features"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels, max_rows, 0), "doc_id")
        .select("doc_id", "good", features)
        .groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [row for batch in batches for row in batch.to_pylist()]
        sample.sort(key=lambda row: row["doc_id"])
        texts = [
            [np.frombuffer(packed, np.int32) for packed in row["features"]]
            for row in sample
        ]
        is_positive = np.array([row["good"] for row in sample], bool)
        yield pa.RecordBatch.from_pylist(
            [_fit_calibrated_model(texts, is_positive, cost).to_row()]
        )

    return QualityModel.from_frame(
        examples.repartition(1).mapInArrow(fit, _MODEL_COLUMNS)
    )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column computed from each row's full text, regardless of ids or duplicates.

    Null text is treated as empty, so its score depends on how texts without words were labeled.
    An existing `score` column is replaced and other columns are preserved. Empty input returns
    no rows.
    """
    return docs.withColumn("score", model.score("text"))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged."""
    return docs.where(model.score("text") >= threshold)
