"""Repetition quality rules based on the fraction of text in duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageloom.llm.batches import (
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    split_words,
    with_computed_columns,
)
from stageloom.llm.frames import unicode_text

# The characters counted as symbols.
SYMBOLS = b"#*$%&|<>"

_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy to pass the repetition filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated windows of ``repeat_window`` words. The coverage rules limit the fraction of word
    characters in repeated n-grams, for each length n, and in duplicate lines. N-gram coverage
    counts every occurrence, while line coverage excludes the first.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.60, 4: 0.50, 5: 0.40, 6: 0.36, 8: 0.32, 10: 0.30}
    )

    @property
    def lengths(self) -> list[int]:
        return sorted(self.max_ngram_coverage)


def evaluate_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add repetition metrics and rule results to each row, without a shuffle.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; the ratios are ``line_coverage`` and ``ngram_coverage_N``. ``failed_rules``
    lists the violated rules, ``base_failed`` is true if any base rule failed, and ``kept`` is true
    if all rules passed. Thresholds are inclusive. Null or empty text has all-zero metrics and fails
    the length rule. Rows are evaluated independently, so duplicate rows get identical results.
    """
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    limits = {"line_coverage": rules.max_line_coverage} | {
        f"ngram_coverage_{n}": rules.max_ngram_coverage[n] for n in rules.lengths
    }
    fields = [f"{name} bigint" for name in count_columns] + [
        f"{name} double" for name in limits
    ]
    compute_metrics = partial(_compute_metrics, rules)
    with_metrics = with_computed_columns(
        docs, unicode_text(text_column), compute_metrics, ", ".join(fields)
    )

    n_words = F.col("n_words")
    is_short = n_words < rules.min_words
    is_repetitive = F.col("n_repeat_words") * 100 > n_words * rules.max_repeat_percent
    violations: dict[str, Column] = {
        "min_words": is_short,
        "repeat_words": is_repetitive,
    }
    violations |= {name: F.col(name) > limit for name, limit in limits.items()}
    failed = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in violations.items()))
    )
    return with_metrics.withColumns(
        {
            "failed_rules": failed,
            "base_failed": is_short | is_repetitive,
            "kept": F.size(failed) == 0,
        }
    )


def _compute_metrics(
    rules: RepetitionRules, text_blocks: Iterator[pa.Array]
) -> Iterator[Sequence]:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    for texts in text_blocks:
        data, byte_offsets = to_bytes_and_offsets(texts)
        words, offsets = split_words(texts)
        word_lengths = pc.utf8_length(words).to_numpy()
        word_chars = _sum_by_text(word_lengths, offsets)
        masks = _repeated_ngram_masks(
            _assign_item_ids(words, offsets), {rules.repeat_window, *rules.lengths}
        )
        n_dup_lines, line_chars = _count_duplicate_lines(texts)
        ngram_chars = [
            _sum_by_text(word_lengths * masks[n], offsets) for n in rules.lengths
        ]
        yield (
            np.diff(offsets),
            word_chars,
            np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), byte_offsets)),
            n_dup_lines,
            _sum_by_text(masks[rules.repeat_window], offsets),
            *(
                dup_chars / np.maximum(word_chars, 1)
                for dup_chars in (line_chars, *ngram_chars)
            ),
        )


def _sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _assign_item_ids(items: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Assign the same id to equal items within a text. The upper 32 bits hold the text index."""
    text_ids = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    return text_ids << np.uint64(
        32
    ) | items.dictionary_encode().indices.to_numpy().astype(np.uint64)


def _repeated_ngram_masks(
    word_ids: np.ndarray, lengths: set[int]
) -> dict[int, np.ndarray]:
    """Return, for each n, a mask of the words in n-grams that repeat within the same text.

    Each n-gram's rolling hash extends that of the (n - 1)-gram at the same position. An n-gram can
    only repeat if its prefix does, so few candidate positions remain after the first iterations.
    """
    word_hashes = mix64(word_ids + np.uint64(1))
    text_ids = np.append((word_ids >> np.uint64(32)).astype(np.int64), -1)
    starts = np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    masks = {}
    for n in range(1, max(lengths) + 1):
        in_bounds = text_ids[starts + n - 1] == text_ids[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _ROLLING_HASH_BASE + word_hashes[starts + n - 1]
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_repeated = counts[inverse] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        if n in lengths:
            masks[n] = np.zeros(len(word_hashes), bool)
            for shift in range(n):
                masks[n][starts + shift] = True
    return masks


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, non-blank lines that repeat an earlier line, and their word characters."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.values
    offsets = lines_by_text.offsets.to_numpy()
    is_dup = np.ones(len(lines), bool)
    is_dup[np.unique(_assign_item_ids(lines, offsets), return_index=True)[1]] = False
    words, word_offsets = split_words(lines.filter(is_dup))
    dup_chars = np.zeros(len(lines), np.int64)
    dup_chars[is_dup] = _sum_by_text(pc.utf8_length(words).to_numpy(), word_offsets)
    return _sum_by_text(dup_chars > 0, offsets), _sum_by_text(dup_chars, offsets)
