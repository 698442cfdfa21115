"""Per-task suffix array construction by bucket-pointer refinement (Schürmann and Stoye).

Suffixes are first bucketed by their leading eight bytes, and each has a pointer that identifies
its bucket. A bucket is refined by sorting its suffixes on the pointers at an offset of eight bytes,
then breaking remaining ties at sixteen bytes, and so on. Pointers are updated in place, so a
bucket that references a fully sorted one is resolved in one pass, regardless of common prefix
length. Adjacent buckets are refined together in vectorized NumPy batches.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

GRAM_BYTES = 8

_WAVES = 24
_COMPARED_BYTES = 2**20


def leading_grams(data: np.ndarray) -> np.ndarray:
    """Encode each suffix's first eight bytes, zero-padded, as an order-preserving integer."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def build_suffix_array(data: np.ndarray, stride: int = 1) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, in lexicographic suffix order.

    Each symbol is ``stride`` bytes wide (a divisor of eight). Suffixes start at symbol boundaries.
    """
    grams = leading_grams(data)[::stride]
    n_suffixes = len(grams)
    step = GRAM_BYTES // stride
    suffix_array = np.argsort(grams).astype(np.int32)
    # A bucket's id is its start index. Negative sentinels past the end sort shorter suffixes first.
    pointers = np.empty(n_suffixes + step, np.int32)
    pointers[n_suffixes:] = ~np.arange(step)
    tied_indices = _split_buckets(
        np.arange(n_suffixes, dtype=np.int32),
        grams[suffix_array],
        suffix_array,
        pointers,
    )
    del grams

    buckets = pointers[suffix_array[tied_indices]]
    batch_starts = np.unique(
        np.searchsorted(buckets, buckets[:: len(tied_indices) // _WAVES + 1])
    )
    for start, stop in pairwise([*batch_starts, len(tied_indices)]):
        indices, offset = tied_indices[start:stop], step
        while len(indices):
            suffixes = suffix_array[indices]
            keys = (pointers[suffixes].astype(np.int64) << 32) + pointers[
                suffixes + offset
            ]
            sort_order = np.argsort(keys, kind="stable")
            suffix_array[indices] = suffixes = suffixes[sort_order]
            indices = _split_buckets(indices, keys[sort_order], suffixes, pointers)
            offset += step
    return suffix_array * stride


def _split_buckets(
    indices: np.ndarray, keys: np.ndarray, suffixes: np.ndarray, pointers: np.ndarray
) -> np.ndarray:
    """Assign a bucket to each run of equal sorted keys and return the indices still tied."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    pointers[suffixes] = np.maximum.accumulate(indices * is_boundary[:-1])
    return indices[~(is_boundary[:-1] & is_boundary[1:])]


def find_repeated_starts(
    strings: list[bytes], length: int, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Find all ``length``-byte substrings that occur more than once, within or across strings.

    Each symbol is ``stride`` bytes wide. Returns the string index and byte offset of each
    occurrence, in ascending order.
    """
    # A unique separator stops long ties at the end of each string without affecting the results.
    terminated = [
        string + b"\xff" + index.to_bytes(GRAM_BYTES - 1)
        for index, string in enumerate(strings)
    ]
    data = np.frombuffer(b"".join(terminated), np.uint8)
    string_offsets = np.cumsum([0, *map(len, terminated)])
    is_start = np.zeros(len(data), bool)
    for offset, string in zip(string_offsets.tolist(), strings):
        is_start[offset : offset + max(0, len(string) - length + 1)] = True

    # Suffixes with a common prefix are adjacent in the suffix array.
    suffix_array = build_suffix_array(data, stride)
    suffix_array = suffix_array[is_start[suffix_array]]
    is_repeated = np.zeros(len(data), bool)
    chunk_size = _COMPARED_BYTES // length + 1
    for start in range(0, len(suffix_array) - 1, chunk_size):
        chunk = suffix_array[start : start + chunk_size + 1]
        windows = sliding_window_view(data, length)[chunk]
        matches_next = (windows[1:] == windows[:-1]).all(axis=1)
        is_repeated[chunk[1:][matches_next]] = is_repeated[chunk[:-1][matches_next]] = (
            True
        )

    positions = np.flatnonzero(is_repeated)
    string_indices = np.searchsorted(string_offsets, positions, side="right") - 1
    return string_indices, positions - string_offsets[string_indices]
