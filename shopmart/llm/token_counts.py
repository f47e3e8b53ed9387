"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. A Viterbi pass then
keeps only the best score and its token count at each position, with no lattice or backpointers.
Texts are first split at boundaries that no piece can span, and the resulting units are deduplicated
within each batch. No shuffle is required.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopmart.llm.support.arrays import sizes_to_offsets
from shopmart.llm.support.pieces import (
    CODE_POINTS,
    UnitSplitter,
    Units,
    byte_ids,
    code_points,
    load_model,
    get_text_piece_ids,
)
from shopmart.llm.support.texts import TextBuffer, sliced_udf

_SLICE_BYTES = 4 * 2**20
_LANE_CHARACTERS = 64


class _Matcher:
    """An array-backed Aho-Corasick automaton whose states are piece prefixes, shortest first.

    A state's row of `outputs` holds the score of each piece that ends there, longest first, with
    negative infinity for lengths that have no matching piece.
    """

    def __init__(self, scores: Mapping[str, float]):
        prefixes = {
            piece[:length] for piece in scores for length in range(1, len(piece) + 1)
        }
        prefixes = sorted(sorted(prefixes), key=len)
        states = {prefix: state for state, prefix in enumerate(["", *prefixes])}
        arcs = [
            states[prefix[:-1]] * CODE_POINTS + ord(prefix[-1]) for prefix in prefixes
        ]
        self.arcs = pd.Index(arcs)
        self.failures = np.zeros(len(states), np.int64)
        self.outputs = np.full((len(states), len(prefixes[-1])), -np.inf, np.float32)
        # An unknown character is its own piece on every path, so its score has no effect.
        self.outputs[0, -1] = 0
        for state, prefix in enumerate(prefixes, start=1):
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            self.failures[state], self.outputs[state] = (
                states[suffix],
                self.outputs[states[suffix]],
            )
            self.outputs[state, -len(prefix)] = scores.get(prefix, -np.inf)

    def states_after(self, characters: np.ndarray) -> np.ndarray:
        """Return the automaton state after each character.

        The input is split into vectorised lanes. Each lane overlaps the previous one by enough to
        cover the longest piece, so its state is synchronised at the lane boundary.
        """
        starts = np.arange(0, len(characters), _LANE_CHARACTERS)
        steps = range(1 - self.outputs.shape[1], _LANE_CHARACTERS)
        history = np.zeros((len(steps), len(starts)), np.int64)
        states = np.zeros_like(starts)
        for step, next_states in zip(steps, history, strict=True):
            symbols = characters.take(starts + step, mode="clip")
            lanes = np.arange(len(starts))
            while len(lanes):
                targets = (
                    self.arcs.get_indexer(states * CODE_POINTS + symbols[lanes]) + 1
                )
                next_states[lanes] = targets
                unmatched = np.flatnonzero((targets == 0) & (states != 0))
                lanes = lanes[unmatched]
                states = self.failures[states[unmatched]]
            states = next_states
        return history[-_LANE_CHARACTERS:].T.ravel()[: len(characters)]


class _TokenCounter:
    """A callable that returns the token counts of a text column under a unigram vocabulary."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = get_text_piece_ids(model)
        self.known = np.zeros(CODE_POINTS, bool)
        self.known[[ord(piece) for piece in pieces if len(piece) == 1]] = True
        if not self.known[code_points("".join(pieces))].all():
            raise ValueError("every character of a piece has to be a piece itself")
        self.model = model
        self.spells_bytes = byte_ids(model) is not None
        self.cutter = UnitSplitter(pieces)
        self.matcher = _Matcher(
            {piece: model.get_score(i) for piece, i in pieces.items()}
        )

    def _viterbi(
        self, states: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the token counts of the units of the given `length` that begin at `starts`."""
        max_piece_length = min(self.matcher.outputs.shape[1], length)
        lanes = np.arange(len(starts))
        best = np.zeros((len(starts), length + 1))
        counts = np.zeros((len(starts), length + 1), np.int64)
        for end in range(1, length + 1):
            first = max(end - max_piece_length, 0)
            scores = self.matcher.outputs.take(states[starts + (end - 1)], axis=0)
            totals = best[:, first:end] + scores[:, first - end :]
            # argmax returns the first maximum, so ties go to the path with the longest last piece.
            argmax = totals.argmax(axis=1)
            best[:, end], counts[:, end] = (
                totals[lanes, argmax],
                counts[lanes, first + argmax] + 1,
            )
        return counts[:, -1]

    def _unit_counts(self, units: Units) -> np.ndarray:
        unit_bytes = TextBuffer(units.characters.view(np.uint8), units.offsets * 4)
        encoded = unit_bytes.to_arrow().dictionary_encode()
        distinct_units = TextBuffer.of(encoded.dictionary)
        states = self.matcher.states_after(distinct_units.data.view(np.uint32))
        starts = distinct_units.offsets[:-1] // 4
        lengths = distinct_units.sizes // 4
        counts = np.zeros(len(distinct_units), np.int64)
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            counts[indices] = self._viterbi(states, starts[indices], length)
        return counts[encoded.indices.to_numpy()]

    def _unknown_corrections(self, units: Units) -> np.ndarray:
        """Return per-text count adjustments for unknown characters, initially one token each."""
        indices = np.flatnonzero(~self.known[units.characters])
        if self.spells_bytes:
            deltas = np.searchsorted(
                [0x80, 0x800, 0x10000], units.characters[indices], "right"
            )
        else:
            adjacent = (np.diff(indices, prepend=-2) == 1) & ~np.isin(
                indices, units.text_offsets
            )
            deltas = -adjacent.astype(np.int64)
        return np.diff(
            sizes_to_offsets(deltas)[np.searchsorted(indices, units.text_offsets)]
        )

    def __call__(self, column: pa.Array) -> pa.Array:
        units = self.cutter.cut(
            [self.model.normalize(text or "") for text in column.to_pylist()]
        )
        token_offsets = sizes_to_offsets(self._unit_counts(units))
        counts = np.diff(
            token_offsets[np.searchsorted(units.offsets, units.text_offsets)]
        )
        return pa.array(counts + self._unknown_corrections(units))


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the number of tokens in the unigram segmentation of each full text.

    The normaliser, pieces and scores come from a SentencePiece model. Ties go to the path with the
    longer last piece. With byte fallback, an unknown character counts as one token per UTF-8 byte;
    otherwise consecutive unknown characters count as one token. A BPE model is also treated as a
    unigram vocabulary; for its actual BPE token count, use `encode` without dropout.

    Rows are counted independently, regardless of ids or duplicates. Null and empty texts have zero
    tokens. An existing `n_tokens` column is overwritten, other columns are preserved, and empty
    input produces empty output.
    """
    count_udf = sliced_udf(_TokenCounter(load_model(model_path)), "long", _SLICE_BYTES)
    return docs.withColumn("n_tokens", count_udf(F.make_valid_utf8("text")))
