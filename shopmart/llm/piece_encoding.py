"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

A text starts as single characters. A priority queue holds every adjacent pair that forms a piece,
ordered by best score and then leftmost position. The top pair is merged unless dropout skips it,
based on a hash of the seed, document, position and piece. Segmentations thus vary with the seed,
are deterministic across runs and partitionings, and always decode to the text. There is no shuffle.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from shopmart.llm.support.frames import temp_column_name
from shopmart.llm.support.pieces import (
    CODE_POINTS,
    SPACE_MARK,
    UnitSplitter,
    Units,
    byte_ids,
    load_model,
    get_text_piece_ids,
)
from shopmart.llm.support.texts import TextBuffer, sliced_udf

DROPOUT = 0.1

_SLICE_BYTES, _SLICE_PIECES = 2**19, 2**18

# Units up to these widths are merged in vectorised batches; longer ones use a heap.
_POSITION_BITS = 6
_WIDTHS = (4, 8, 16, 2**_POSITION_BITS)
_NO_ENTRY = np.iinfo(np.int32).max
_NO_PIECE, _UNKNOWN, _ABSORBED = -1, -2, -3

# Whitespace, compatibility forms and a decomposed accent, which most normalisers would alter.
_NORMALISER_PROBE = "a  ﬁＡ\té "


class _Vocabulary:
    """The vocabulary of a lossless model, with space markers replaced by literal spaces."""

    def __init__(self, model: SentencePieceProcessor):
        self.size = len(model)
        self.byte_ids = byte_ids(model)
        normalised = model.normalize(_NORMALISER_PROBE).replace(SPACE_MARK, " ")
        self.prefix = normalised.removesuffix(_NORMALISER_PROBE)
        if self.byte_ids is None or self.prefix not in ("", " "):
            raise ValueError(
                "lossless encoding needs byte fallback and the identity normaliser"
            )
        self.ids = {
            piece.replace(SPACE_MARK, " "): i
            for piece, i in get_text_piece_ids(model).items()
        }


class _Encoder:
    """Encodes a column of texts into piece ids, using a 64-bit key per text to seed dropout."""

    def __init__(self, model: SentencePieceProcessor, dropout: float):
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must lie between 0 and 1")
        vocabulary = _Vocabulary(model)
        ids = vocabulary.ids
        self.prefix = vocabulary.prefix
        self.byte_ids = vocabulary.byte_ids
        self.skip_below = np.uint64(dropout * 2**32)
        self.cutter = UnitSplitter(ids)

        char_to_id = {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        self.character_ids = np.full(CODE_POINTS, _UNKNOWN, np.int32)
        self.character_ids[list(char_to_id)] = list(char_to_id.values())

        merges = {
            (ids[piece[:split]] << 32) + ids[piece[split:]]: i
            for piece, i in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.pairs = pd.Index(list(merges))
        self.pair_pieces = np.array([*merges.values(), _NO_PIECE])
        scores = np.array(model.get_score(list(range(vocabulary.size))))
        ranks = np.unique(-scores, return_inverse=True)[1]
        self.priorities = np.append(ranks << _POSITION_BITS, _NO_ENTRY).astype(np.int32)

    def piece_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_pieces[self.pairs.get_indexer((left << 32) + right)]

    def _spelled(
        self, units: Units, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the final ids, with byte fallback for unknown characters, and per-text offsets."""
        positions = np.flatnonzero(symbols != _ABSORBED)
        remaining = symbols[positions]
        unknown_chars = units.characters[positions[remaining == _UNKNOWN]]
        sizes = np.ones(len(remaining), np.int64)
        sizes[remaining == _UNKNOWN] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(remaining.astype(np.int32), sizes)
        fallback_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == _UNKNOWN] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return (
            ids,
            sizes_to_offsets(sizes)[np.searchsorted(positions, units.text_offsets)],
        )

    def __call__(self, texts: pa.Array, keys: pa.Array) -> pa.Array:
        units = self.cutter.cut(
            [self.prefix + text if text else "" for text in texts.to_pylist()]
        )
        ids, offsets = self._spelled(
            units, _MergeState(self, units, keys.to_numpy()).run()
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )


class _MergeState:
    """A batch's symbols as a doubly linked list, each stored at its first character's position."""

    def __init__(self, encoder: _Encoder, units: Units, keys: np.ndarray):
        self.encoder, self.units = encoder, units
        n_chars = len(units.characters)
        # The extra slot is a sentinel with no piece; the symbols at both ends of a unit link to it.
        self.symbols = np.append(encoder.character_ids[units.characters], _ABSORBED)
        self.before = np.arange(-1, n_chars)
        self.after = np.arange(1, n_chars + 2)
        self.before[units.offsets] = self.after[units.offsets - 1] = n_chars
        self.merges = np.append(
            encoder.piece_of(self.symbols[:-1], self.symbols[1:]), _NO_PIECE
        )
        self.merges[units.offsets - 1] = _NO_PIECE
        base_keys = np.repeat(
            keys - units.text_offsets[:-1], np.diff(units.text_offsets)
        )
        self.place_keys = (base_keys + np.arange(n_chars)).view(
            np.uint64
        ) * GOLDEN_RATIO_64

    def run(self) -> np.ndarray:
        starts = self.units.offsets[:-1]
        widths = np.diff(self.units.offsets)
        for previous_width, width in zip((1, *_WIDTHS), _WIDTHS, strict=False):
            in_batch = (widths > previous_width) & (widths <= width)
            self._run_side_by_side(starts[in_batch], widths[in_batch], width)
        too_wide = widths > _WIDTHS[-1]
        self._run_on_heap(concat_ranges(starts[too_wide], widths[too_wide]))
        return self.symbols[:-1]

    def _skips(self, positions: np.ndarray) -> np.ndarray:
        hashes = mix64(
            self.place_keys[positions] + self.merges[positions].view(np.uint64)
        )
        return hashes >> 32 < self.encoder.skip_below

    def _merge(self, left):
        """Merge symbols with their successors; return the removed positions and new neighbours."""
        right = self.after[left]
        following = self.after[right]
        self.symbols[left], self.symbols[right] = self.merges[left], _ABSORBED
        self.after[left], self.before[following] = following, left
        return right, self.before[left], following

    def _run_side_by_side(
        self, starts: np.ndarray, widths: np.ndarray, max_width: int
    ) -> None:
        """Merge units in lockstep, one queue column each. Entries pack priority, then position."""
        n_units = len(starts)
        offsets = np.arange(max_width, dtype=np.int32)[:, None]
        initial_merges = self.merges[starts + np.minimum(offsets, widths - 1)]
        queue = self.encoder.priorities[initial_merges] | offsets
        entries = queue.reshape(-1)
        sentinel = len(self.symbols) - 1

        def enqueue(units: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            pieces = self.encoder.piece_of(self.symbols[left], self.symbols[right])
            offset = left - starts[units]
            self.merges[left] = pieces
            entries[offset * n_units + units] = self.encoder.priorities[pieces] | offset

        while len(units := np.flatnonzero((top := queue.min(axis=0)) != _NO_ENTRY)):
            offset = (top[units] & (2**_POSITION_BITS - 1)).astype(np.int64)
            entries[offset * n_units + units] = _NO_ENTRY
            left = starts[units] + offset
            accepted = np.flatnonzero(~self._skips(left))
            units, left = units[accepted], left[accepted]
            right, preceding, following = self._merge(left)
            entries[(right - starts[units]) * n_units + units] = _NO_ENTRY
            enqueue(units, left, following)
            with_predecessor = np.flatnonzero(preceding != sentinel)
            enqueue(
                units[with_predecessor],
                preceding[with_predecessor],
                left[with_predecessor],
            )

    def _run_on_heap(self, positions: np.ndarray) -> None:
        encoder = self.encoder
        positions = positions[self.merges[positions] != _NO_PIECE]
        columns = (
            encoder.priorities[self.merges[positions]],
            positions,
            self.merges[positions],
        )
        heap = sorted(zip(*(column.tolist() for column in columns), strict=True))
        while heap:
            _, position, piece = heapq.heappop(heap)
            if self.merges[position] != piece or self._skips([position])[0]:
                continue
            right, preceding, following = self._merge(position)
            self.merges[right] = _NO_PIECE
            for left, successor in ((int(preceding), position), (position, following)):
                pair = int((self.symbols[left] << 32) + self.symbols[successor])
                self.merges[left] = _NO_PIECE
                if pair in encoder.pairs:
                    self.merges[left] = merged_id = int(
                        encoder.pair_pieces[encoder.pairs.get_loc(pair)]
                    )
                    heapq.heappush(
                        heap, (int(encoder.priorities[merged_id]), left, merged_id)
                    )


class _Decoder:
    """Decodes a column of piece id lists into bytes."""

    def __init__(self, model: SentencePieceProcessor):
        vocabulary = _Vocabulary(model)
        id_to_bytes = {i: piece.encode() for piece, i in vocabulary.ids.items()}
        id_to_bytes |= {
            int(i): bytes([byte]) for byte, i in enumerate(vocabulary.byte_ids)
        }
        self.prefix = vocabulary.prefix
        self.pieces = TextBuffer.of(
            pa.array([id_to_bytes.get(i) for i in range(vocabulary.size + 1)])
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        empty_id = len(self.pieces) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        ids = np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        sizes = self.pieces.sizes[ids]
        list_offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data = self.pieces.data[concat_ranges(self.pieces.offsets[ids], sizes)]
        texts = TextBuffer(data, sizes_to_offsets(sizes)[list_offsets]).to_arrow()
        trimmed = pc.binary_replace_slice(texts, 0, len(self.prefix), "")
        texts = pc.if_else(pc.starts_with(texts, self.prefix), trimmed, texts)
        return pc.if_else(id_lists.is_valid(), texts, None)


def _text_and_key(seed: int) -> tuple[Column, Column]:
    key = F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("long"))
    return F.make_valid_utf8("text"), key


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Add `piece_ids` by encoding each full text with a SentencePiece BPE model.

    Each merge is skipped with probability `dropout`. At 0 the ids match the model's own output,
    except that a literal U+2581 is encoded as bytes so that it does not decode to a space. Use a
    different `seed` for each epoch.

    A null text gives null and an empty text an empty array. Rows with the same id and text get the
    same pieces; a null id is treated like any other id.
    Overwrites any existing `piece_ids` and preserves other columns. Empty input returns no rows.
    """
    encode_udf = sliced_udf(
        _Encoder(load_model(model_path), dropout), "array<int>", _SLICE_BYTES
    )
    return docs.withColumn("piece_ids", encode_udf(*_text_and_key(seed)))


def decode(
    encoded: DataFrame, model_path: str | None = None, name: str = "text"
) -> DataFrame:
    """Decode `piece_ids` into the text column `name`. A null array decodes to null.

    Control pieces, null ids and out-of-vocabulary ids are skipped. Byte pieces that are not valid
    UTF-8 decode to U+FFFD.
    """
    decode_udf = sliced_udf(_Decoder(load_model(model_path)), "binary", _SLICE_PIECES)
    return encoded.withColumn(
        name, F.make_valid_utf8(decode_udf("piece_ids").cast("string"))
    )


def encode_verified(
    docs: DataFrame,
    model_path: str | None = None,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Add `piece_ids` as `encode` does, plus `n_pieces` and a `lossless` round-trip flag.

    Encoding and decoding run in one Python worker, so the ids are sent to the JVM only once. A null
    text has 0 pieces and is lossless; only invalid UTF-8 fails the round trip.
    """
    model = load_model(model_path)
    encoder = _Encoder(model, dropout)
    decoder = _Decoder(model)

    def round_trip(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = encoder(texts, keys)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    round_trip_udf = sliced_udf(
        round_trip, "struct<ids: array<int>, decoded: binary>", _SLICE_BYTES
    )
    temp_column = temp_column_name()
    ids = F.col(temp_column)["ids"]
    decoded = F.col(temp_column)["decoded"]
    output_columns = {
        "piece_ids": ids,
        "n_pieces": F.coalesce(F.array_size(ids), F.lit(0)).cast("long"),
        "lossless": decoded.eqNullSafe(F.col("text").cast("binary")),
    }
    return (
        docs.withColumn(temp_column, round_trip_udf(*_text_and_key(seed)))
        .withColumns(output_columns)
        .drop(temp_column)
    )
