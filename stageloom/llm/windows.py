"""Fixed-length sliding windows of bytes or words, for duplicate substring detection.

Both window types split a string into bucketed fragments and find duplicates among the fragments
in a set of buckets. All returned positions are byte offsets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from zlib import crc32

import numpy as np

from stageloom.llm.batches import mix64, iter_key_runs
from stageloom.llm.suffix_array import GRAM_BYTES, leading_grams, find_repeated_starts

_WINDOWS_PER_CHUNK = 2**16
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_WORD_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` consecutive bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 2 * GRAM_BYTES:
            raise ValueError(f"min_bytes must be at least {2 * GRAM_BYTES}")

    @property
    def least_bytes(self) -> int:
        return self.length

    @property
    def gram_sizes(self) -> list[int]:
        return _gram_sizes(GRAM_BYTES, self.length)

    def fragments(
        self, string: bytes, gram_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of fragment buckets, offsets, sizes and flags for possible self-repeats."""
        data = np.frombuffer(string, np.uint8)
        for start in range(0, len(data) - self.length + 1, _WINDOWS_PER_CHUNK):
            chunk = data[start : start + _WINDOWS_PER_CHUNK + self.length - 1]
            grams = leading_grams(chunk)[: len(chunk) - GRAM_BYTES + 1]
            buckets, offsets, sizes, may_repeat = _split_into_fragments(
                grams, GRAM_BYTES, self.length, gram_size
            )
            yield buckets, offsets + start, sizes, may_repeat

    def repeats(self, strings: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (string index, start, stop) for each run of repeated windows."""
        return _find_repeated_runs(strings, self.length, 1)


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of ``length`` consecutive words, ignoring differences in ASCII whitespace."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("min_words must be at least 1")

    @property
    def least_bytes(self) -> int:
        return 2 * self.length - 1

    @property
    def gram_sizes(self) -> list[int]:
        return _gram_sizes(1, self.length)

    def fragments(
        self, string: bytes, gram_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of fragment buckets, offsets, sizes and flags for possible self-repeats."""
        bounds = _word_bounds(string)
        for start in range(0, len(bounds) - self.length + 1, _WINDOWS_PER_CHUNK):
            starts, stops = bounds[
                start : start + _WINDOWS_PER_CHUNK + self.length - 1
            ].T
            word_hashes = np.fromiter(
                map(crc32, string[starts[0] : stops[-1]].split()), np.uint64
            )
            buckets, offsets, sizes, may_repeat = _split_into_fragments(
                word_hashes, 1, self.length, gram_size
            )
            yield buckets, starts[offsets], stops[offsets + sizes - 1] - starts[
                offsets
            ], may_repeat

    def repeats(self, strings: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (string index, start, stop) for each run of repeated windows.

        Words are dictionary-encoded rather than hashed, so matches are exact.
        """
        get_word_id = defaultdict(count().__next__).__getitem__
        encoded = [
            np.fromiter(map(get_word_id, string.split()), _WORD_ID_DTYPE).tobytes()
            for string in strings
        ]
        for string_index, start, stop in _find_repeated_runs(
            encoded, self.length, _WORD_ID_DTYPE.itemsize
        ):
            bounds = _word_bounds(strings[string_index])
            yield string_index, bounds[start, 0], bounds[stop - 1, 1]


Windows = ByteWindows | WordWindows


def _gram_sizes(min_size: int, length: int) -> list[int]:
    """Return the initial q-gram size, then the larger sizes used to repartition skewed buckets."""
    return sorted({max(min_size, length // 4), length - length // 16, length})


def _word_bounds(string: bytes) -> np.ndarray:
    """Return one row of (start, stop) byte offsets per word."""
    is_in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + string + b" ", np.uint8))
    return np.flatnonzero(is_in_word[1:] != is_in_word[:-1]).reshape(-1, 2)


def _split_into_fragments(
    grams: np.ndarray, width: int, length: int, gram_size: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive windows with the same minimizer (minimum q-gram hash) into fragments.

    ``grams`` holds one integer for every sequence of ``width`` bytes or words. The minimizer is the
    fragment's bucket. A fragment is flagged if its minimizer may occur twice in it, since it could
    then contain a self-repeat.
    """
    hashes = mix64(grams)
    for step in _doubling_steps(width, gram_size):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    minimizers, span = hashes, length - gram_size + 1
    for step in _doubling_steps(1, span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    offsets = np.flatnonzero(
        np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    )
    buckets = minimizers[offsets]
    sorted_hashes = np.sort(hashes[hashes <= buckets.max()])
    may_repeat = (
        np.searchsorted(sorted_hashes, buckets, "right")
        - np.searchsorted(sorted_hashes, buckets)
        > 1
    )
    n_windows = np.diff(offsets, append=len(minimizers))
    if n_windows.max() > span:
        # Periodic text maps to one bucket. Split long fragments to limit the suffix sort depth.
        run_offsets = offsets
        offsets = np.concatenate(
            [
                np.arange(start, start + n, span)
                for start, n in zip(run_offsets, n_windows)
            ]
        )
        may_repeat = may_repeat[np.searchsorted(run_offsets, offsets, "right") - 1]
        buckets, n_windows = minimizers[offsets], np.diff(
            offsets, append=len(minimizers)
        )
    return buckets.view(np.int64), offsets, n_windows + length - 1, may_repeat


def _doubling_steps(width: int, target: int) -> Iterator[int]:
    """Yield the shifts that grow a rolling aggregate from ``width`` to ``target`` positions."""
    while width < target:
        yield (step := min(width, target - width))
        width += step


def _find_repeated_runs(
    strings: list[bytes], length: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield runs of repeated windows, with positions measured in ``width``-byte symbols."""
    string_indices, starts = find_repeated_starts(strings, length * width, width)
    starts //= width
    for run_start, run_stop in iter_key_runs(
        string_indices, starts - np.arange(len(starts))
    ):
        yield string_indices[run_start], starts[run_start], starts[
            run_stop - 1
        ] + length
