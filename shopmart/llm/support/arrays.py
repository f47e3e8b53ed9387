"""Hashing and grouping on numpy arrays, for use inside tasks."""

import numpy as np

# The multipliers of the SplitMix64 finaliser, and 2**64 over the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """One 64-bit hash of each row of some 64-bit columns, in which their order matters."""
    combined = columns[0].view(np.uint64)
    for column in columns[1:]:
        combined = combined * GOLDEN_RATIO_64
        combined ^= combined >> 32
        combined += column.view(np.uint64)
    return mix64(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some runs starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of some runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges with these starts and sizes, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_first_occurrences(*columns: np.ndarray) -> np.ndarray:
    """For each row of some 64-bit columns, the index of the first row that equals it.

    Rows are sorted by a hash whose low bits hold their index, which is several times faster than
    an indirect sort. The few that merely share a hash are sorted again, so the result is exact.
    """
    count = len(columns[0])
    if count == 0:
        return np.zeros(0, np.int64)
    index_mask = np.uint64((1 << count.bit_length()) - 1)
    tagged = row_hashes(*columns) & ~index_mask
    tagged |= np.arange(count, dtype=np.uint64)
    tagged.sort()
    order = (tagged & index_mask).view(np.int64)
    opens = np.flatnonzero(
        np.concatenate([[True], (tagged[1:] ^ tagged[:-1]) > index_mask])
    )
    first = np.empty(count, np.int64)
    first[order] = np.repeat(order[opens], np.diff(opens, append=count))

    unequal = np.flatnonzero(
        np.any([column != column[first] for column in columns], axis=0)
    )
    first[unequal] = unequal[
        find_first_occurrences(*(column[unequal] for column in columns))
    ]
    return first


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each distinct row's first occurrence, and for each row its number among them."""
    first = find_first_occurrences(*columns)
    is_first = first == np.arange(len(first))
    return np.flatnonzero(is_first), (np.cumsum(is_first) - 1)[first]
