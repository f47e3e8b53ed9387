"""Locality-sensitive text fingerprints, based on TLSH (Oliver, Cheng and Chen, 2013).

Six triplets from each five-byte sliding window are hashed into buckets. A fingerprint consists of
a header with the text length and quartile ratios, followed by the quartile of each bucket's count.
Fingerprints can be compared without the original texts. No shuffle is required.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmart.llm.support.arrays import mix64
from shopmart.llm.support.texts import TextBuffer, sliding_uint64, sliced_udf

BUCKETS = 256
WINDOW_BYTES = 5
HEADER_BYTES = 3
DIGEST_BYTES = HEADER_BYTES + BUCKETS // 4
LENGTH_STEP = 1.25
RATIO_STEPS = 16

# Distance penalties for buckets that are 0, 1, 2 or 3 quartiles apart, and per step of difference
# in a header value, capped at the limit for each value. Unrelated buckets cost 1.6 on average.
QUARTILE_COSTS = np.array([0, 1, 2, 6], np.uint8)
HEADER_STEP_COST, HEADER_COST_LIMIT = 4, 48
MAX_DISTANCE = 2 * BUCKETS

_CHUNK_BYTES = 2**15
_PADDING = bytes(WINDOW_BYTES - 1)
_TRIPLET_MASKS = [
    np.uint64(sum(0xFF << 8 * byte_index for byte_index in (*pair, WINDOW_BYTES - 1)))
    for pair in combinations(range(WINDOW_BYTES - 1), 2)
]
_TRIPLET_MULTIPLIERS = mix64(np.arange(len(_TRIPLET_MASKS))) | np.uint64(1)
_CODE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)


def _compute_bucket_counts(padded: TextBuffer) -> np.ndarray:
    """Return one row of bucket counts per text. Padding stops windows from spanning two texts."""
    windows = sliding_uint64(
        np.concatenate([np.frombuffer(_PADDING, np.uint8), padded.data])
    )
    counts = np.zeros((len(padded), BUCKETS), np.int64)
    for start in range(0, len(padded.data), _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, len(padded.data))
        first_row, last_row = (
            np.searchsorted(padded.offsets, [start, stop - 1], "right") - 1
        )
        bytes_per_row = np.diff(
            padded.offsets[first_row : last_row + 2].clip(start, stop)
        )
        row_starts = np.repeat(np.arange(len(bytes_per_row)) * BUCKETS, bytes_per_row)
        chunk = windows[start:stop].copy()
        chunk_counts = counts[first_row : last_row + 1].reshape(-1)
        for mask, multiplier in zip(_TRIPLET_MASKS, _TRIPLET_MULTIPLIERS, strict=True):
            buckets = ((chunk & mask) * multiplier >> 56).view(np.int64)
            chunk_counts += np.bincount(
                row_starts + buckets, minlength=len(chunk_counts)
            )
    return counts


def _compute_digests(column: pa.Array) -> pa.Array:
    padded = TextBuffer.of(column, _PADDING)
    counts = _compute_bucket_counts(padded)
    quartiles = np.sort(counts)[
        :, [BUCKETS * quartile // 4 - 1 for quartile in (1, 2, 3)]
    ]
    codes = sum((counts > quartiles[:, [i]]).view(np.uint8) for i in range(3))
    digests = np.column_stack(
        [
            np.log1p(padded.sizes - len(_PADDING)) // np.log(LENGTH_STEP),
            quartiles[:, :2] * RATIO_STEPS // np.maximum(quartiles[:, 2:], 1),
            (codes.reshape(len(padded), -1, 4) << _CODE_SHIFTS).sum(axis=2),
        ]
    ).astype(np.uint8)
    hex_digits = np.frombuffer(digests.tobytes().hex().encode(), np.uint8)
    offsets = np.arange(len(padded) + 1) * 2 * DIGEST_BYTES
    return TextBuffer(hex_digits, offsets).to_arrow().cast(pa.string())


def _parse_fingerprints(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse fingerprints into a validity mask, headers and per-bucket quartile codes."""
    valid = pc.match_substring_regex(
        column, f"^[0-9a-f]{{{2 * DIGEST_BYTES}}}$"
    ).fill_null(False)
    hex_digits = (
        TextBuffer.of(pc.if_else(valid, column, "00" * DIGEST_BYTES))
        .data.tobytes()
        .decode()
    )
    digests = np.frombuffer(bytes.fromhex(hex_digits), np.uint8).reshape(
        -1, DIGEST_BYTES
    )
    codes = (digests[:, HEADER_BYTES:, None] >> _CODE_SHIFTS & 3).reshape(-1, BUCKETS)
    headers = digests[:, :HEADER_BYTES].astype(np.int64)
    return valid.to_numpy(zero_copy_only=False), headers, codes.view(np.int8)


def _compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    left_valid, left_headers, left_codes = _parse_fingerprints(left)
    right_valid, right_headers, right_codes = _parse_fingerprints(right)
    header_steps = abs(left_headers - right_headers)
    header_costs = np.minimum(header_steps * HEADER_STEP_COST, HEADER_COST_LIMIT)
    bucket_costs = QUARTILE_COSTS[abs(left_codes - right_codes)]
    distance = header_costs.sum(axis=1) + bucket_costs.sum(axis=1, dtype=np.int64)
    scores = 1 - np.minimum(distance, MAX_DISTANCE) / MAX_DISTANCE
    return pa.array(scores, mask=~(left_valid & right_valid))


def with_fingerprint(
    docs: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of each full text as a 134-character hex string.

    The fingerprint depends only on the text, so duplicate rows get the same value and ids may be
    null. Texts of any length are supported, and a null text is treated as empty. An existing
    column `name` is overwritten, other columns are preserved, and empty input returns no rows.
    """
    return docs.withColumn(name, sliced_udf(_compute_digests, "string")(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two fingerprints from 1 (equal) to 0 (at MAX_DISTANCE); null if either is invalid."""
    return F.arrow_udf(_compute_similarities, "double")(left, right)
