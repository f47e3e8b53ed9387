"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Each context seen in training is a state and each n-gram an arc. A failure arc leads from a context
to the next shorter one and carries the backoff weight. A text is scored in one left-to-right pass
that tracks the state and sums the weights (Allauzen, Mohri and Roark, 2003).

The model keeps every training n-gram, so it is too large for one machine and is never collected.
Its counts are sharded, and each block of texts fetches only the states and arcs that it can reach
(as in Brants et al., 2007). N-grams are keyed by 63-bit hashes.

With training counts c, token count N, vocabulary size V, and h' as h without its first token:

    P(w)     = (c(w) + 0.5) / (N + 0.5 (V + 1))
    P(w | h) = (c(h w) + s(h) P(w | h')) / (c(h) + s(h)),    s(h) = smoothing * c(h) ** 0.75
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    factorize_rows,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    row_hashes,
)
from shopmart.llm.support.blocks import (
    BLOCK_BYTES,
    REQUESTS_PER_SHARD,
    LookupResponses,
    Block,
    ByRoute,
    StagedTable,
    build_count_lookup,
    split_into_blocks,
    pack,
    unpack,
)
from shopmart.llm.support.texts import hash_words

ORDER = 3
SMOOTHING = 20.0
# The number of distinct words after a context grows roughly as count ** power (Heaps' law).
SMOOTHING_POWER = 0.75

_BLOCK_COLUMNS = (
    "doc_ids array<long>, trains binary, lengths binary, vocabulary binary, labels binary,"
    " questions long, train_tokens long"
)
_SCORE_COLUMNS = (
    "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long,"
    " unigram_score double, score double"
)
_LANE_TOKENS = 48


def _tokenise_block(docs: pa.RecordBatch, order: int) -> Block:
    """Encode each text as block-local ids: `order - 1` start tokens, its words and an end token."""
    word_hashes, word_counts = hash_words(docs["text"])
    lengths = word_counts + order
    boundary_tokens = mix64(np.arange(order))
    symbols = boundary_tokens[np.minimum(concat_ranges(0, lengths), order - 1)]
    symbols[concat_ranges(sizes_to_offsets(lengths)[:-1] + order - 1, word_counts)] = (
        word_hashes
    )
    first_indices, labels = factorize_rows(symbols)
    is_training = docs["trains"].to_numpy(zero_copy_only=False)
    return {
        "doc_ids": docs["doc_id"].to_pylist(),
        "trains": pack(is_training),
        "lengths": pack(lengths),
        "vocabulary": symbols[first_indices].tobytes(),
        "labels": pack(labels.astype(np.uint32)),
        "questions": len(first_indices) + (order - 1) * len(symbols),
        "train_tokens": int((word_counts[is_training] + 1).sum()),
    }


class _NGrams:
    """The n-grams of a block. Row k of `keys` holds the (k + 1)-grams, indexed by end position."""

    def __init__(self, block: Block, order: int):
        self.trains = unpack(block["trains"], np.bool_)
        self.lengths = unpack(block["lengths"], np.int64)
        self.labels = unpack(block["labels"], np.uint32).astype(np.int64)
        positions = concat_ranges(0, self.lengths)
        self.is_token = positions >= order - 1
        self.fits = positions >= np.arange(order)[:, None]

        hashes = [np.frombuffer(block["vocabulary"], np.uint64)[self.labels]]
        for _ in range(1, order):
            hashes.append(row_hashes(np.roll(hashes[-1], 1), hashes[0]))
        # Only unigrams have odd keys, so the shards' `tally` equals the vocabulary size.
        self.keys = np.stack(hashes) << 1
        self.keys[0] |= self.is_token


def _get_ngram_occurrences(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    ngrams = _NGrams(block, order)
    is_training = np.broadcast_to(
        np.repeat(ngrams.trains, ngrams.lengths), ngrams.keys.shape
    )
    return ngrams.keys[ngrams.fits], is_training[ngrams.fits]


@dataclass(frozen=True)
class _Model:
    """Model parameters and corpus totals sent to each task. Counts are fetched separately."""

    order: int
    smoothing: float
    tokens: int
    types: int

    def unigram_probability(self, counts: np.ndarray | int) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.types + 1))


def _arc_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (states << 32 | labels).view(np.uint64) * GOLDEN_RATIO_64


class _Automaton:
    """The states and arcs reachable from a block. Each state's id is that of its n-gram."""

    def __init__(self, ngrams: _NGrams, answers_to: ByRoute, model: _Model):
        keys = ngrams.keys[ngrams.fits]
        first_indices, ngram_ids = factorize_rows(keys)
        counts = answers_to(keys[first_indices])
        self.order = model.order
        self.root = len(first_indices)
        self.token_counts = counts[ngram_ids[: len(ngrams.labels)]]

        # Row k holds the state of the k-gram ending at each position; row 0 is the root.
        states = np.full((model.order + 1, len(ngrams.labels)), self.root)
        states[1:][ngrams.fits] = ngram_ids
        seen = np.flatnonzero(counts)
        level, position = np.divmod(
            np.flatnonzero(ngrams.fits)[first_indices[seen]], len(ngrams.labels)
        )
        source = states[level, position - 1]
        backoff = states[level, position]

        pseudocounts = model.smoothing * counts**SMOOTHING_POWER
        probability = model.unigram_probability(counts)
        for level_mask in (level == k for k in range(1, model.order)):
            ngram = seen[level_mask]
            context = source[level_mask]
            smoothed_counts = (
                counts[ngram] + pseudocounts[context] * probability[backoff[level_mask]]
            )
            probability[ngram] = smoothed_counts / (
                counts[context] + pseudocounts[context]
            )

        self.arcs = pd.Index(_arc_keys(source, ngrams.labels[position]))
        self.arc_weights = np.append(np.log10(probability[seen]), 0)
        self.arc_targets = np.append(
            np.where(level < model.order - 1, seen, backoff), self.root
        )
        self.failure_targets = np.full(self.root + 1, self.root)
        self.failure_targets[seen] = backoff
        # A failure at the root means the word is out of vocabulary.
        self.failure_weights = np.full(
            self.root + 1, np.log10(model.unigram_probability(0))
        )
        self.failure_weights[seen] = np.log10(
            pseudocounts[seen] / (counts[seen] + pseudocounts[seen])
        )

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the weight contributed by each symbol, including failure arcs.

        The symbols are split into lanes that advance in lockstep. Each lane starts `order - 1`
        symbols early, which warms it up to the final state of the previous lane.
        """
        starts = np.arange(0, len(labels), _LANE_TOKENS)
        steps = range(1 - self.order, _LANE_TOKENS)
        states = np.full(len(starts), self.root)
        weights = np.zeros((len(steps), len(starts)))
        for step, step_weights in zip(steps, weights, strict=True):
            step_labels = labels.take(starts + step, mode="clip")
            lanes = np.arange(len(starts))
            while len(lanes):
                state = states[lanes]
                arc = self.arcs.get_indexer(_arc_keys(state, step_labels[lanes]))
                no_arc = arc < 0
                step_weights[lanes] += np.where(
                    no_arc, self.failure_weights[state], self.arc_weights[arc]
                )
                states[lanes] = np.where(
                    no_arc, self.failure_targets[state], self.arc_targets[arc]
                )
                lanes = lanes[no_arc & (state != self.root)]
        return weights[-_LANE_TOKENS:].T.ravel()[: len(labels)]


def _score_block(block: Block, answers_to: ByRoute, model: _Model) -> pa.Table:
    ngrams = _NGrams(block, model.order)
    automaton = _Automaton(ngrams, answers_to, model)
    counts = automaton.token_counts

    def sum_per_doc(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(
            np.where(ngrams.is_token, values, 0), sizes_to_offsets(ngrams.lengths)[:-1]
        )

    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "trained": ngrams.trains,
            "n_tokens": sum_per_doc(1),
            "n_known": sum_per_doc(counts > 0),
            "train_tokens": np.full(len(ngrams.lengths), model.tokens),
            "unigram_score": sum_per_doc(np.log10(model.unigram_probability(counts))),
            "score": sum_per_doc(automaton.traverse(ngrams.labels)),
        }
    )


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = ORDER,
    smoothing: float = SMOOTHING,
    waves: int = 4,
    block_bytes: int = BLOCK_BYTES,
    shard_questions: int = REQUESTS_PER_SHARD,
) -> DataFrame:
    """Train on the rows where `training` is true, and score the full text of every row.

    Texts are split on ASCII whitespace with A-Z lower-cased, and an end token is appended.
    Returns per row `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (N), and the log10 probabilities `unigram_score` and `score`. The last three
    parameters trade memory and disk for runtime and do not affect the results.

    A null or empty text has only the end token. Rows where `training` is null are not trained on.
    Ids may be null or duplicated, and duplicate rows each count. With no training rows, scores are
    0. Other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    is_training = training.eqNullSafe(True).alias("trains")
    texts = docs.select(F.col("doc_id").cast("long"), "text", is_training)
    blocks = StagedTable.of(
        split_into_blocks(
            texts, partial(_tokenise_block, order=order), _BLOCK_COLUMNS, block_bytes
        ),
        questions=F.sum("questions"),
        train_tokens=F.sum("train_tokens"),
    )
    lookup = build_count_lookup(partial(_get_ngram_occurrences, order=order), waves)
    counts = LookupResponses.to(lookup, blocks, shard_questions)
    model = _Model(order, smoothing, blocks.totals["train_tokens"], counts.tally)
    return counts.deliver(partial(_score_block, model=model), _SCORE_COLUMNS)
