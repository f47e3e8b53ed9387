"""Exact substring deduplication (Lee et al., 2022) by prefix doubling, keeping first occurrences.

Suffixes are first ranked by their leading bytes. Each later step pairs the rank at a position with
the rank at an increasing offset, shuffles equal pairs to the same shard, then sorts and re-ranks
them: by 25, then 50, then 100 bytes. A suffix is pruned as soon as it is unique, and iteration
stops when no candidates remain or the minimum length is reached.

Only equality matters, not lexicographic order, so a rank is the corpus position of the prefix's
first occurrence, stored as a backward distance. Ranking therefore needs no global numbering, and a
suffix is a duplicate if and only if its final distance is positive. A pair of equal distances needs
no sorting, because the first occurrences of its halves are adjacent. Ranks are derived from the
bytes, never from hashes.

Most suffixes are pruned before the first sort. Every substring of the minimum length selects an
anchor (minimizer) within itself, based only on its content. If the anchor is unique, so is the
substring.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.support.arrays import (
    GOLDEN_RATIO_64,
    factorize_rows,
    find_first_occurrences,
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
    Lookup,
    StagedTable,
    arrow_schema,
    build_count_lookup,
    split_into_blocks,
    iter_blocks,
    pack,
    assign_hash_partitions,
    unpack,
)
from shopmart.llm.support.texts import TextBuffer, sliding_uint64

MIN_LENGTH = 100

_MAX_PREFIX_BYTES = 32
_CHUNK_BYTES = 2**15
_UNIQUE = -1
# Route nearby positions to the same shard so their requests compress well. These set how many low
# rank bits, or how many prefix bytes, may differ between such positions.
_NEIGHBOUR_BITS, _NEIGHBOUR_BYTES = 3, 2

_TEXT_COLUMNS = (
    "doc_ids array<long>, sizes binary, text binary, run_sizes binary, anchors binary,"
    " questions long"
)
# `alive` marks candidate duplicate suffixes, or confirmed duplicates after the last step. Positions
# whose ranks the candidates require either have `distances` already or are marked `unsorted`. For
# each unsorted position, `twins` is the distance back, counted in unsorted positions, to the first
# equal key in the block. Only first occurrences are looked up: they are marked in `asked`, and
# `keys` and `waves` describe their requests.
_STEP_COLUMNS = (
    "block long, size long, alive binary, distances binary, unsorted binary, twins binary,"
    " asked binary, keys binary, waves binary, questions long"
)
_RESULT_COLUMNS = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def _pack_mask(mask: np.ndarray) -> bytes:
    return pack(np.packbits(mask))


def _unpack_mask(packed: bytes, size: int) -> np.ndarray:
    return np.unpackbits(unpack(packed, np.uint8), count=size).view(bool)


def _anchor_bytes(min_length: int) -> int:
    return min_length // 16 * 8


def _select_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the leftmost position with the minimum 8-byte hash in each sliding window."""
    words = sliding_uint64(np.pad(data, (0, window_size)))
    anchors = np.empty(len(data), np.int32)
    for start in range(0, len(data), _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, len(data))
        hashes = (words[start : stop + window_size - 1] * GOLDEN_RATIO_64 >> 48).astype(
            np.uint32
        )
        minima = hashes << 16 | np.arange(len(hashes), dtype=np.uint32)
        width = 1
        while width < window_size:
            shift = min(width, window_size - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        anchors[start:stop] = (minima & 0xFFFF) + start
    return anchors


def _build_text_block(docs: pa.RecordBatch, min_length: int) -> Block:
    """Pack texts and their run-length encoded anchors. The anchor is -1 too near a text's end.

    A separator byte follows each text so that halves from different texts are never adjacent.
    """
    texts = TextBuffer.of(docs["text"], bytes(1))
    anchors = _select_anchors(texts.data, min_length - _anchor_bytes(min_length) + 1)
    tail_sizes = np.minimum(texts.sizes, min_length)
    anchors[concat_ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = -1
    run_starts = np.flatnonzero(np.diff(anchors, prepend=np.int32(-2)) != 0)
    return {
        "doc_ids": docs["doc_id"].to_pylist(),
        "sizes": pack(texts.sizes),
        "text": pack(texts.data),
        "run_sizes": pack(np.diff(run_starts, append=len(anchors))),
        "anchors": pack(np.maximum(anchors[run_starts] - run_starts, -1)),
        "questions": len(run_starts),
    }


class _Anchors:
    """Anchor hashes for a text block, one per run that has an anchor."""

    def __init__(self, block: Block, min_length: int):
        self.text = unpack(block["text"], np.uint8)
        self.run_sizes = unpack(block["run_sizes"], np.int64)
        anchor_offsets = unpack(block["anchors"], np.int64)
        self.runs = np.flatnonzero(anchor_offsets >= 0)
        positions = (sizes_to_offsets(self.run_sizes)[:-1] + anchor_offsets)[self.runs]
        words = sliding_uint64(self.text)
        word_offsets = range(0, _anchor_bytes(min_length), 8)
        self.keys = row_hashes(*(words[positions + offset] for offset in word_offsets))


def _get_anchor_occurrences(
    block: Block, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = _Anchors(block, min_length).keys
    return keys, np.ones(len(keys))


def _iter_uint64_columns(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over byte rows as 64-bit columns. The last column may overlap the previous one."""
    last = rows.shape[1] - 8
    return (
        rows[:, i : i + 8].view(np.uint64)[:, 0] for i in (*range(0, last, 8), last)
    )


class _PrefixKey:
    """Sort key for the first step: the raw prefix bytes, stored in the block as its text."""

    def __init__(self, length: int, waves: int):
        self.length = length
        self.waves = waves
        self.dtype = np.dtype((np.uint8, length))

    def cut_from(self, text: np.ndarray, indices: np.ndarray) -> np.ndarray:
        prefixes = np.ndarray(
            len(text) - self.length + 1, f"V{self.length}", text, strides=1
        )
        return prefixes[indices].view(np.uint8).reshape(-1, self.length)

    def stored(
        self, block: Block, indices: np.ndarray, selector: np.ndarray | slice
    ) -> np.ndarray:
        return self.cut_from(unpack(block["keys"], np.uint8), indices)

    def columns(self, keys: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        return [column.copy() for column in _iter_uint64_columns(keys)]

    def routes(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Route by the minimum hash of slightly shorter substrings, often shared by neighbours."""
        width = self.length - _NEIGHBOUR_BYTES
        min_hashes = np.uint64(2**64 - 1)
        for start in range(_NEIGHBOUR_BYTES + 1):
            hashes = np.zeros(len(keys), np.uint64)
            for column in _iter_uint64_columns(keys[:, start : start + width]):
                hashes += column
                hashes *= GOLDEN_RATIO_64
            min_hashes = np.minimum(min_hashes, hashes)
        return mix64(min_hashes)


class _RankPairKey:
    """Sort key for later steps: a pair of ranks, stored as backward distances."""

    def __init__(self, waves: int):
        self.waves = waves
        self.dtype = np.dtype((np.int64, 2))

    def stored(
        self, block: Block, indices: np.ndarray, selector: np.ndarray | slice
    ) -> np.ndarray:
        return unpack(block["keys"], np.uint8).view(np.int64).reshape(-1, 2)[selector]

    def columns(self, keys: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        return [positions - keys[:, 0], positions - keys[:, 1]]

    def routes(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return row_hashes(
            *(ranks >> _NEIGHBOUR_BITS for ranks in self.columns(keys, positions))
        )


_SortKey = _PrefixKey | _RankPairKey


def _build_requests(
    block: Block, wave: int | None, key: _SortKey
) -> tuple[np.ndarray, ...]:
    """Return the routing hash, in-block index and key of each request in `wave` (None for all)."""
    waves = unpack(block["waves"], np.uint8)
    selector = slice(None) if wave is None else np.flatnonzero(waves == wave)
    indices = np.flatnonzero(_unpack_mask(block["asked"], block["size"]))[selector]
    keys = key.stored(block, indices, selector)
    return key.routes(keys, block["block"] + indices), indices, keys


def _build_rank_lookup(key: _SortKey) -> Lookup:
    """Build a lookup of each key's distance to its first occurrence (_UNIQUE if in one block)."""

    def rank(
        blocks: np.ndarray, indices: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, int]:
        positions = blocks + indices
        group = find_first_occurrences(*key.columns(keys, positions))
        ranks = positions.copy()
        np.minimum.at(ranks, group, positions)
        return (
            np.where(np.bincount(group)[group] > 1, positions - ranks[group], _UNIQUE),
            0,
        )

    fields = {"place": np.dtype(np.uint32), "key": key.dtype}
    return Lookup(fields, partial(_build_requests, key=key), rank, key.waves)


def _mark_required_positions(
    candidates: np.ndarray, offsets: Sequence[int]
) -> np.ndarray:
    """Mark the positions whose ranks the candidate suffixes need for pairing at `offsets`."""
    required = candidates.copy()
    for offset in offsets:
        required[offset:] |= required[:-offset].copy()
    return required


def _prepare_sort_block(
    block: int,
    candidates: np.ndarray,
    unsorted: np.ndarray,
    keys: np.ndarray,
    key: _SortKey,
) -> tuple[Block, np.ndarray]:
    """Return a partial step block for the unsorted positions, and the distinct keys to look up."""
    indices = np.flatnonzero(unsorted)
    first_indices = find_first_occurrences(*key.columns(keys, block + indices))
    duplicate_offsets = (np.arange(len(indices)) - first_indices).astype(np.uint32)
    distinct_rows = np.flatnonzero(duplicate_offsets == 0)
    requested = np.zeros_like(unsorted)
    indices = indices[distinct_rows]
    keys = keys.take(distinct_rows, axis=0)
    requested[indices] = True
    return {
        "block": block,
        "size": len(candidates),
        "alive": _pack_mask(candidates),
        "unsorted": _pack_mask(unsorted),
        "twins": pack(duplicate_offsets.view(np.uint8)),
        "asked": _pack_mask(requested),
        "waves": pack(
            assign_hash_partitions(key.routes(keys, block + indices), key.waves)
        ),
        "questions": len(distinct_rows),
    }, keys


def _run_first_step(
    block: Block, answers_to: ByRoute, key: _PrefixKey, offsets: Sequence[int]
) -> list[Block]:
    """Keep the suffixes whose anchor occurs more than once, along with the bytes they require."""
    anchors = _Anchors(block, key.length + sum(offsets))
    first_indices, codes = factorize_rows(anchors.keys)
    is_repeated = np.zeros(len(anchors.run_sizes), bool)
    is_repeated[anchors.runs] = answers_to(anchors.keys[first_indices])[codes] > 1
    if not is_repeated.any():
        return []
    candidates = np.repeat(is_repeated, anchors.run_sizes)
    required = _mark_required_positions(candidates, offsets)
    keys = key.cut_from(anchors.text, np.flatnonzero(required))
    step, _ = _prepare_sort_block(block["block"], candidates, required, keys, key)
    return [
        step | {"keys": pack(anchors.text * _mark_covered_bytes(required, key.length))}
    ]


def _compute_rank_distances(
    block: Block, required: np.ndarray, answers_to: ByRoute, key: _SortKey
) -> np.ndarray:
    """Return each position's distance to its new rank, or _UNIQUE if it has no duplicate."""
    distances = np.full(block["size"], _UNIQUE)
    if block["distances"]:
        distances[required] = unpack(block["distances"], np.uint8).view(np.int64)
    routes, request_indices, _ = _build_requests(block, None, key)
    distances[request_indices] = answers_to(routes)

    indices = np.flatnonzero(_unpack_mask(block["unsorted"], block["size"]))
    duplicate_offsets = unpack(block["twins"], np.uint8).view(np.uint32)
    repeats = np.flatnonzero(duplicate_offsets > 0)
    duplicates = indices[repeats]
    originals = indices[repeats - duplicate_offsets[repeats]]
    distances[originals] = original_distances = np.maximum(distances[originals], 0)
    distances[duplicates] = duplicates - originals + original_distances
    return distances


def _run_next_step(
    block: Block,
    answers_to: ByRoute,
    key: _SortKey,
    pairs: _RankPairKey,
    offsets: Sequence[int],
) -> list[Block]:
    """Apply the new ranks, prune suffixes that became unique and build rank pairs for the rest."""
    candidates = _unpack_mask(block["alive"], block["size"])
    distances = _compute_rank_distances(
        block, _mark_required_positions(candidates, offsets), answers_to, key
    )
    if not offsets:
        return [{"block": block["block"], "alive": _pack_mask(distances > 0)}]

    is_repeated = distances != _UNIQUE
    for offset in offsets:
        is_repeated[:-offset] &= is_repeated[offset:].copy()
    candidates = candidates & is_repeated
    if not candidates.any():
        return []
    required = _mark_required_positions(candidates, offsets[1:])
    offset = offsets[0]
    left = distances[required]
    right = distances[offset:][required[:-offset]]
    unsorted = np.zeros_like(required)
    unequal = left != right
    unsorted[required] = unequal
    keys = np.column_stack([left[unequal], right[unequal]])
    step, keys = _prepare_sort_block(block["block"], candidates, unsorted, keys, pairs)
    arrays = {"distances": left, "keys": keys.reshape(-1)}
    return [
        step | {name: pack(values.view(np.uint8)) for name, values in arrays.items()}
    ]


def _mark_covered_bytes(starts: np.ndarray, length: int) -> np.ndarray:
    """Mark the bytes covered by substrings of `length` that begin at the marked positions."""
    doublings = [2**bit for bit in range((length - 1).bit_length() - 1)]
    return _mark_required_positions(starts, [*doublings, length - 1 - sum(doublings)])


def _remove_repeats(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        text = unpack(block["text"], np.uint8)
        sizes = unpack(block["sizes"], np.int64)
        doc_offsets = sizes_to_offsets(sizes)
        drop_mask = np.zeros(len(text), bool)
        if block["alive"]:
            drop_mask = _mark_covered_bytes(
                _unpack_mask(block["alive"], len(text)), min_length
            )
        starts, ends = (
            np.flatnonzero(np.diff(drop_mask, prepend=False)).reshape(-1, 2).T
        )
        span_offsets = np.searchsorted(starts, doc_offsets)
        doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        drop_mask[doc_offsets[1:] - 1] = True
        deduplicated = TextBuffer(
            text[~drop_mask],
            sizes_to_offsets(sizes - 1) - sizes_to_offsets(ends - starts)[span_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "n_bytes": sizes - 1,
                "removed": pa.ListArray.from_arrays(
                    pa.array(span_offsets, pa.int32()), spans
                ),
                "kept": deduplicated.to_arrow(),
            }
        )


def _advance_blocks(
    blocks: StagedTable, lookup: Lookup, step_fn: Callable, shard_questions: int
) -> StagedTable:
    schema = arrow_schema(_STEP_COLUMNS)
    responses = LookupResponses.to(lookup, blocks, shard_questions)

    def apply_step(block: Block, answers_to: ByRoute) -> pa.Table:
        return pa.Table.from_pylist(step_fn(block, answers_to), schema)

    next_blocks = StagedTable.of(
        responses.deliver(apply_step, _STEP_COLUMNS), questions=F.sum("questions")
    )
    responses.remove()
    return next_blocks


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    waves: int = 6,
    block_bytes: int = BLOCK_BYTES // 2,
    shard_questions: int = REQUESTS_PER_SHARD,
) -> DataFrame:
    """Remove every substring of `min_length` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by document id, then by start position. Substrings never cross document
    boundaries, may overlap and are matched against the original input. Returns `doc_id`, `n_bytes`,
    the maximal `removed` spans and the `kept` bytes for each row. Removal may split a multi-byte
    character; use `make_valid_utf8` to convert back to text. The last three parameters trade memory
    and disk against runtime and do not affect the result.

    Null text is treated as empty. Rows with the same id are ordered by text and null ids sort last,
    so one of a set of duplicate rows counts as the first occurrence and the rest as repeats.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 16 <= min_length <= _CHUNK_BYTES or not 1 <= waves <= 255:
        raise ValueError(f"min_length must be 16 to {_CHUNK_BYTES}, and waves 1 to 255")
    lengths = [min_length]
    while lengths[0] > _MAX_PREFIX_BYTES:
        lengths.insert(0, (lengths[0] + 1) // 2)
    offsets = np.diff(lengths).tolist()
    # Rank pairs take less than a sixth of the space of prefix keys, so they need fewer waves.
    key = _PrefixKey(lengths[0], waves)
    pairs = _RankPairKey(math.ceil(waves / 6))

    id_order = F.asc_nulls_last("doc_id")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sorted_docs = docs.repartitionByRange(id_order).sortWithinPartitions(
        id_order, "text"
    )
    build_block = partial(_build_text_block, min_length=min_length)
    texts = StagedTable.of(
        split_into_blocks(sorted_docs, build_block, _TEXT_COLUMNS, block_bytes),
        questions=F.sum("questions"),
    )

    anchor_counts = build_count_lookup(
        partial(_get_anchor_occurrences, min_length=min_length), waves=1
    )
    first_step = partial(_run_first_step, key=key, offsets=offsets)
    suffixes = _advance_blocks(texts, anchor_counts, first_step, shard_questions)
    for i in range(len(lengths)):
        if not suffixes.totals["count"]:
            break
        previous = suffixes
        step_fn = partial(_run_next_step, key=key, pairs=pairs, offsets=offsets[i:])
        suffixes = _advance_blocks(
            previous, _build_rank_lookup(key), step_fn, shard_questions
        )
        key = pairs
        previous.folder.remove()

    marked_blocks = texts.rows.select("block", "doc_ids", "sizes", "text").join(
        suffixes.rows.select("block", "alive"), "block", "left"
    )
    return marked_blocks.mapInArrow(
        partial(_remove_repeats, min_length=min_length), _RESULT_COLUMNS
    )
