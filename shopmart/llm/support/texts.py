"""Process Arrow text columns as flat arrays, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmart.llm.support.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)

SLICE_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """The concatenated UTF-8 bytes of several texts, with offsets. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, suffix: bytes = b"") -> TextBuffer:
        """Build a buffer from a string or binary column, appending `suffix` to every text."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        suffix_scalar = pa.scalar(suffix, filled.type)
        separator = pa.scalar(b"", filled.type)
        _, raw_offsets, data = pc.binary_join_element_wise(
            filled, suffix_scalar, separator
        ).buffers()
        offsets = np.frombuffer(raw_offsets, np.int64, len(column) + 1)
        return cls(np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def iter_slices(column: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield slices of a text or list column with a total length of at most `max_size`.

    An oversized value gets a slice of its own.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_func(column).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(column):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, max_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF whose working memory scales with `max_size`, not Spark's batch size."""

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], max_size):
                yield func(*(column[row_slice] for column in columns))

    # The UDF is deterministic. The flag only stops Spark from inlining the call at every reference.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word, and the word count of each text."""
    texts = TextBuffer.of(column, b" ")
    starts, ends, counts = word_bounds(texts)
    return hash_spans(lower_ascii(texts.data), starts, ends - starts), counts


def word_bounds(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word starts, word ends and the word count per text.

    Every text must end in whitespace.
    """
    in_word = (texts.data != ord(" ")) & (
        texts.data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    return (
        bounds[0::2],
        bounds[1::2],
        np.diff(np.searchsorted(bounds[0::2], texts.offsets)),
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    is_upper = data - np.uint8(ord("A")) < 26
    return data + is_upper.view(np.uint8) * np.uint8(ord("a") - ord("A"))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    chunks = (sizes + 7) >> 3
    span_ids = sizes_to_run_ids(chunks)
    offsets = concat_ranges(0, chunks) << 3
    remaining = sizes[span_ids] - offsets
    values = (
        sliding_uint64(data)[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(values) + remaining.view(np.uint64)), sizes_to_offsets(chunks)[:-1]
    )
