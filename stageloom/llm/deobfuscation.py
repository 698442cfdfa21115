"""Restore words obfuscated by leetspeak, spacing or repeated letters.

The input text is modelled as the output of a noisy channel. Each observed character has a few
candidate decodings, each with a cost: keep it, substitute a letter, or delete it. The candidates
form a lattice, and the Viterbi algorithm finds the path with the lowest combined cost under the
channel and a character language model of the corpus. All costs are negative natural log
probabilities.

After an *anchor*, four consecutive letters with no adjacent repeats, all paths converge to one
state. The segments between anchors can therefore be decoded independently, with the same result as
a single lattice. A segment is skipped only if its cumulative costs prove that the literal path,
which leaves the text unchanged, is optimal.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.llm.batches import map_batches, lengths_to_offsets, with_computed_columns
from stageloom.llm.frames import unicode_text

# Maps each digit or symbol to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}

# Channel model: the costs of substituting or deleting an observed character.
_SUBSTITUTION_COST = 1.5
_SECOND_LETTER_COST = 4.0
_FURTHER_LETTER_COST = 0.5
_SPELLED_OUT_GAP_COST = 0.5
_INNER_PUNCTUATION_COST = 4.0
_INNER_SPACE_COST = 7.0

# A word can span a gap unless the gap is longer than this or ends with a line feed.
_MAX_GAP_LENGTH = 3

# Fall back to Viterbi decoding when a segment has too many active detours, or one whose cost is
# within rounding tolerance of the literal path. Start positions are batched to bound memory use.
_MAX_OPEN_DETOURS = 128
_ROUNDING = 0.01
_STARTS_AT_A_TIME = 2**14

# The model predicts a symbol from the previous four in the same word. Its vocabulary is an
# end-of-word marker, a to z, one symbol for all digits, and four buckets for other letters.
_ORDER, _SYMBOL_BITS = 5, 5
_N_SYMBOLS = 2**_SYMBOL_BITS
_END = 0
_DIGIT = 27
_OTHER_LETTERS = 28
_N_CONTEXTS = _N_SYMBOLS ** (_ORDER - 1)
_MIN_PROBABILITY = 1e-7

# A token consists of letters, digits and runs of up to three symbols. Longer runs are decorative.
_LEET_SYMBOL_PATTERN = (
    f"[{re.escape(''.join(char for char in LEETSPEAK if not char.isdigit()))}]"
)
_UNIT_PATTERN = re.compile(
    rf"((?:[^\W_]|(?<!{_LEET_SYMBOL_PATTERN}){_LEET_SYMBOL_PATTERN}{{1,3}}(?!{_LEET_SYMBOL_PATTERN}))++)"
)


class CharacterModel(NamedTuple):
    """Character n-gram model. ``rows`` maps each context to its row of next-symbol ``costs``."""

    rows: np.ndarray
    costs: np.ndarray

    def costs_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the cost of each symbol in a sequence left-padded with end-of-word markers."""
        return self.costs_after(_contexts(symbols), symbols)

    def costs_after(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return self.costs.take(self.rows.take(contexts) << _SYMBOL_BITS | symbols)


@cache
def _build_symbol_table() -> np.ndarray:
    """Map BMP code points to model symbols. The last entry covers all higher code points."""
    is_letter = [chr(code_point).isalpha() for code_point in range(2**16)]
    table = np.where(is_letter, _OTHER_LETTERS + np.arange(2**16) % 4, _END)
    table[ord("a") : ord("z") + 1] = range(1, 27)
    table[ord("0") : ord("9") + 1] = _DIGIT
    return table.astype(np.uint8)


@cache
def _build_alnum_table() -> np.ndarray:
    return np.strings.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


@cache
def _build_substitution_table() -> np.ndarray:
    """Map each code point to the symbols of the letters it can represent, padded with zeros."""
    table = np.zeros((2**16, max(map(len, LEETSPEAK.values()))), np.uint8)
    for char, letters in LEETSPEAK.items():
        table[ord(char), : len(letters)] = to_symbols(to_code_points(letters))
    return table


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Convert code points to model symbols. Anything but a letter or digit maps to zero."""
    return _build_symbol_table().take(code_points, mode="clip")


def _contexts(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol's context into an integer, with the latest symbol in the lowest bits."""
    contexts = np.zeros(len(symbols), np.int32)
    in_word = np.ones(len(symbols), bool)
    for lag in range(_ORDER - 1):
        prev_symbols = np.roll(symbols, lag + 1) * in_word
        contexts |= prev_symbols.astype(np.int32) << (lag * _SYMBOL_BITS)
        in_word = prev_symbols != _END
    return contexts


def _concat_with_padding(texts: Sequence[str]) -> tuple[str, np.ndarray]:
    """Return the joined texts and their start offsets, padded so no word or gap spans two texts."""
    padding = "\n" * (_MAX_GAP_LENGTH + 1)
    offsets = len(padding) + lengths_to_offsets(
        [len(text) + len(padding) for text in texts]
    )
    return padding.join(["", *texts, ""]), offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    ngrams = np.empty(0, np.int32)
    counts = np.empty(0, np.int64)
    for batch in batches:
        joined, _ = _concat_with_padding(
            [text.lower() for text in batch["text"].to_pylist()]
        )
        symbols = to_symbols(to_code_points(joined))
        batch_ngrams, batch_counts = np.unique(
            _contexts(symbols) << _SYMBOL_BITS | symbols, return_counts=True
        )
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, batch_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, batch_counts])).astype(
            np.int64
        )
    yield ngrams[ngrams > 0], counts[ngrams > 0]


def fit_character_model(docs: DataFrame, text_column: str = "text") -> CharacterModel:
    """Fit a character n-gram model on all texts, using Witten-Bell interpolation.

    The model takes about 10 MB, or 140 MB if every possible context occurs. An empty corpus gives
    a uniform distribution over symbols.
    """
    texts = docs.select(unicode_text(text_column).alias("text"))
    partial_counts = map_batches(texts, _count_ngrams, "gram int, n bigint")
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    contexts, symbols = np.divmod(totals["gram"].to_numpy(), _N_SYMBOLS)

    # An unseen context backs off to the row of its longest observed suffix.
    rows = np.zeros(1, np.int32)
    table = np.full((1, _N_SYMBOLS), 1 / _N_SYMBOLS, np.float32)
    for context_length in range(_ORDER):
        rows = np.resize(rows, _N_SYMBOLS**context_length)
        seen, inverse = np.unique(contexts % len(rows), return_inverse=True)
        counts = np.zeros((len(seen), _N_SYMBOLS))
        np.add.at(counts, (inverse, symbols), totals["n"].to_numpy())
        n_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
        probs = (counts + n_distinct * table[rows[seen]]) / (
            counts.sum(1, keepdims=True) + n_distinct
        )
        rows[seen] = len(table) + np.arange(len(seen))
        table = np.vstack([table, probs], dtype=np.float32)
    costs = -np.log(np.maximum(table, _MIN_PROBABILITY))
    # Repeated end-of-word markers between words have zero cost.
    costs[rows[_END], _END] = 0
    return CharacterModel(rows, costs)


def _build_lattice(stretch: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and channel costs for each character or gap in a segment."""
    parts = _UNIT_PATTERN.split(stretch)
    for index, part in enumerate(parts):
        if len(part) > 1 and part.isdigit():
            yield from ([(digit, 0.0)] for digit in part)
        elif index % 2:
            for char in part:
                substitutions = [
                    (letter, _SUBSTITUTION_COST) for letter in LEETSPEAK.get(char, "")
                ]
                deletions = [] if char.isalnum() else [("", _INNER_PUNCTUATION_COST)]
                yield [(char, 0.0), *substitutions, *deletions]
        elif part:
            cost = _INNER_SPACE_COST if " " in part else _INNER_PUNCTUATION_COST
            if [len(token) for token in parts[max(index - 1, 0) : index + 2 : 2]] == [
                1,
                1,
            ]:
                cost = _SPELLED_OUT_GAP_COST
            yield [(part, 0.0), ("", cost)]


def _viterbi(
    rows: memoryview, costs: memoryview, symbols: memoryview, stretch: str
) -> str:
    """Return the lowest-cost decoding of a whole-word segment, unchanged if it has no letters."""
    if not any(map(str.isalpha, stretch)):
        return stretch
    # A state is (model context, last decoded letter, whether that letter was repeated).
    # A path is a linked list of (previous path, emitted text) pairs.
    states: dict[tuple[int, str, bool], tuple[float, tuple]] = {
        (0, "", False): (0.0, ())
    }
    for candidates in _build_lattice(stretch):
        arcs = []
        for (context, last_letter, was_repeated), (path_cost, path) in states.items():
            for candidate, cost in candidates:
                if not candidate:
                    if context:
                        arcs.append(
                            (
                                (context, last_letter, was_repeated),
                                path_cost + cost,
                                path,
                            )
                        )
                    continue
                symbol = symbols[min(ord(candidate[0]), len(symbols) - 1)]
                next_context = (
                    (context << _SYMBOL_BITS | symbol) % _N_CONTEXTS if symbol else _END
                )
                state = (
                    next_context,
                    "" if symbol in (_END, _DIGIT) else candidate,
                    False,
                )
                arcs.append(
                    (
                        state,
                        path_cost + cost + costs[rows[context], symbol],
                        (path, candidate),
                    )
                )
                if candidate == last_letter:
                    repeat_cost = (
                        _FURTHER_LETTER_COST if was_repeated else _SECOND_LETTER_COST
                    )
                    arcs.append(
                        (
                            (context, last_letter, True),
                            path_cost + cost + repeat_cost,
                            path,
                        )
                    )
        states = {}
        for state, total_cost, path in arcs:
            if state not in states or total_cost < states[state][0]:
                states[state] = total_cost, path

    best_state = min(
        states, key=lambda state: states[state][0] + costs[rows[state[0]], _END]
    )
    path, pieces = states[best_state][1], []
    while path:
        path, piece = path
        pieces.append(piece)
    return "".join(reversed(pieces))


def _is_run_end(mask: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions that end a run of ``length`` consecutive true values."""
    return np.all([np.roll(mask, lag) for lag in range(length)], axis=0)


def _gap_costs(
    code_points: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the deletion cost of each gap between tokens, or infinity if no word can span it."""
    gap_starts = stops[:-1]
    gap_stops = starts[1:]
    is_single_char = stops - starts == 1
    gap_chars = [
        code_points[np.minimum(gap_starts + offset, gap_stops - 1)]
        for offset in range(_MAX_GAP_LENGTH)
    ]
    costs = np.where(
        np.equal(gap_chars, ord(" ")).any(axis=0),
        _INNER_SPACE_COST,
        _INNER_PUNCTUATION_COST,
    )
    costs[is_single_char[:-1] & is_single_char[1:]] = _SPELLED_OUT_GAP_COST
    costs[(gap_stops - gap_starts > _MAX_GAP_LENGTH) | (gap_chars[-1] == ord("\n"))] = (
        np.inf
    )
    return costs


class _AlternativePaths(NamedTuple):
    """Parallel arrays of each path's position, state and cost relative to the literal path."""

    at: np.ndarray
    context: np.ndarray
    was_repeated: np.ndarray
    extra: np.ndarray

    def pick(self, indices: np.ndarray) -> _AlternativePaths:
        return _AlternativePaths(*(values.take(indices) for values in self))

    def paying(self, costs: np.ndarray | float) -> _AlternativePaths:
        return self._replace(extra=self.extra + costs)

    def union(self, *others: _AlternativePaths) -> _AlternativePaths:
        return _AlternativePaths(*map(np.concatenate, zip(self, *others)))


class _LatticeSearch:
    """Vectorized search over all ``_build_lattice`` paths in the segments of a padded text.

    A detour is a subpath that diverges from the literal path and ends when their states match
    again. Every decoding is the literal path plus some detours, so it can cost less only if one of
    those detours does.
    """

    def __init__(self, model: CharacterModel, code_points: np.ndarray) -> None:
        is_alnum = _build_alnum_table().take(code_points)
        is_leet = (_build_substitution_table()[:, 0] > 0).take(code_points, mode="clip")
        ends_symbol_run = _is_run_end(is_leet & ~is_alnum, 4)
        is_decoration = np.any(
            [np.roll(ends_symbol_run, -offset) for offset in range(4)], axis=0
        )
        is_leet &= ~is_decoration
        in_token = is_alnum | is_leet
        boundaries = np.flatnonzero(in_token != np.roll(in_token, 1))
        starts, stops = boundaries[::2], boundaries[1::2]

        # As in the lattice, each token character and each whole gap occupies one position.
        self._places = offsets = np.flatnonzero(in_token | np.roll(in_token, 1))
        chars = code_points[offsets]
        is_gap = ~in_token[offsets]
        is_leet = is_leet[offsets]
        symbols = to_symbols(chars)
        gaps = is_gap.nonzero()[0]
        follows_gap = np.roll(is_gap, 1)
        is_letter = (symbols != _END) & (symbols != _DIGIT)

        # Multi-digit numbers are not treated as leetspeak.
        digits = np.flatnonzero(symbols == _DIGIT)
        token_ids = np.searchsorted(gaps, digits)
        n_digits = np.bincount(token_ids)[token_ids]
        is_leet[digits] = (n_digits == 1) | (
            n_digits < stops[token_ids] - starts[token_ids]
        )

        self._omissions = np.full(len(offsets), np.inf, np.float32)
        self._omissions[is_leet & (symbols == _END)] = _INNER_PUNCTUATION_COST
        self._omissions[gaps[:-1]] = _gap_costs(code_points, starts, stops)
        is_deletable = self._omissions < np.inf

        def get_previous(values: np.ndarray) -> np.ndarray:
            return np.where(follows_gap, np.roll(values, 2), np.roll(values, 1))

        is_repeat = is_letter & (chars == get_previous(chars))
        self._has_choice = (
            is_deletable | is_leet | is_repeat | is_letter & get_previous(is_leet)
        )
        self._ends_anchor = _is_run_end(is_letter, _ORDER - 1) & _is_run_end(
            ~is_repeat, _ORDER - 2
        )
        is_segment_end = self._ends_anchor | is_gap & ~is_deletable
        self._lasts = np.flatnonzero(is_segment_end)
        self._stretches = np.cumsum(is_segment_end, dtype=np.int32) - is_segment_end

        self._model = model
        self._symbols = symbols
        self._stand_ins = chars * is_leet
        self._contexts = _contexts(symbols)
        self._written = model.costs_after(self._contexts, symbols)
        self._summed = np.cumsum(self._written, dtype=float)

    def doubtful_stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans, including anchors, of segments whose literal path may be suboptimal."""
        needs_decoding = np.zeros(len(self._lasts), bool)
        branch_points = np.flatnonzero(self._has_choice)
        for offset in range(0, len(branch_points), _STARTS_AT_A_TIME):
            for segment_ids in self._unproven(
                branch_points[offset : offset + _STARTS_AT_A_TIME]
            ):
                needs_decoding[segment_ids] = True
        selected_ids = np.flatnonzero(needs_decoding)
        prev_ends = self._lasts[selected_ids - 1]
        ends = self._lasts[selected_ids]
        starts = self._places.take(prev_ends + 1, mode="wrap")
        stops = self._places[ends]
        return (
            starts - (_ORDER - 1) * self._ends_anchor[prev_ends],
            stops + self._ends_anchor[ends],
        )

    def _unproven(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ids of segments where a detour from ``positions`` may beat the literal path."""
        initial_paths = _AlternativePaths(
            positions,
            self._contexts[positions],
            np.zeros(len(positions), bool),
            -self._written[positions],
        )
        paths = self._other_readings(initial_paths)
        first_id = self._stretches[positions[0]]
        while len(paths.at):
            segment_ids = self._stretches[paths.at]
            has_rejoined = paths.context == self._contexts.take(
                paths.at + 1, mode="wrap"
            )
            has_rejoined &= ~paths.was_repeated
            # Costs are non-negative, so a detour can save at most its segment's remaining cost.
            remaining_cost = (
                self._summed[self._lasts[segment_ids]] - self._summed[paths.at]
            )
            is_active = ~has_rejoined & (paths.extra < remaining_cost + _ROUNDING)
            exceeds_limit = (
                np.bincount(segment_ids - first_id, is_active)[segment_ids - first_id]
                > _MAX_OPEN_DETOURS
            )
            yield segment_ids[exceeds_limit | has_rejoined & (paths.extra < _ROUNDING)]

            paths = paths._replace(at=paths.at + 1).pick(
                np.flatnonzero(is_active & ~exceeds_limit)
            )
            paths = paths.paying(-self._written[paths.at])
            branches = self._other_readings(
                paths.pick(np.flatnonzero(self._has_choice[paths.at]))
            )
            paths = self._read(paths, self._symbols[paths.at]).union(branches)

    def _read(self, paths: _AlternativePaths, symbols: np.ndarray) -> _AlternativePaths:
        next_contexts = (
            (paths.context << _SYMBOL_BITS | symbols) & (_N_CONTEXTS - 1)
        ) * (symbols != _END)
        extra_costs = paths.extra + self._model.costs_after(paths.context, symbols)
        return _AlternativePaths(
            paths.at, next_contexts, np.zeros(len(next_contexts), bool), extra_costs
        )

    def _other_readings(self, paths: _AlternativePaths) -> _AlternativePaths:
        """Expand each path with the deletions, substitutions and repeats at its position."""
        is_deletable = (self._omissions[paths.at] < np.inf) & (paths.context != _END)
        deleted = paths.paying(self._omissions[paths.at]).pick(
            np.flatnonzero(is_deletable)
        )

        leet_paths = paths.pick(np.flatnonzero(self._stand_ins[paths.at]))
        letters = _build_substitution_table()[self._stand_ins[leet_paths.at]]
        substituted = leet_paths.pick(letters.nonzero()[0]).paying(_SUBSTITUTION_COST)
        letters = letters[letters > 0]

        candidates = paths.union(substituted)
        symbols = np.concatenate([self._symbols[paths.at], letters])
        is_repeat = symbols == candidates.context & (_N_SYMBOLS - 1)
        repeated = candidates.pick(
            np.flatnonzero(is_repeat & (symbols != _END) & (symbols != _DIGIT))
        )
        costs = np.where(
            repeated.was_repeated, _FURTHER_LETTER_COST, _SECOND_LETTER_COST
        )
        repeated = repeated.paying(costs)._replace(
            was_repeated=np.ones(len(costs), bool)
        )
        return deleted.union(self._read(substituted, letters), repeated)


class Deobfuscator:
    """Decodes texts with a character model and caches the decoded segments."""

    def __init__(self, model: CharacterModel) -> None:
        self._model = model
        tables = model.rows.data, model.costs.data, _build_symbol_table().data
        self._decode = lru_cache(2**14)(partial(_viterbi, *tables))

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Lowercase the texts and restore their obfuscated words."""
        texts = [text.lower() for text in texts]
        joined, offsets = _concat_with_padding(texts)
        starts, stops = _LatticeSearch(
            self._model, to_code_points(joined)
        ).doubtful_stretches()
        text_ids = np.searchsorted(offsets, starts, side="right") - 1
        cursors = offsets.tolist()
        pieces = [[] for _ in texts]
        for text_id, start, stop in zip(
            text_ids.tolist(), starts.tolist(), stops.tolist()
        ):
            # Adjacent segments overlap at their anchor, so skip any prefix already emitted.
            decoded = self._decode(joined[start:stop])[
                max(cursors[text_id] - start, 0) :
            ]
            pieces[text_id] += joined[cursors[text_id] : start], decoded
            cursors[text_id] = stop
        return [
            "".join(text_pieces) + text[cursor - offset :]
            for text, text_pieces, cursor, offset in zip(
                texts, pieces, cursors, offsets.tolist()
            )
        ]


def _deobfuscate_blocks(
    model: Broadcast, text_blocks: Iterator[pa.Array]
) -> Iterator[Sequence]:
    deobfuscator = Deobfuscator(model.value)
    for texts in text_blocks:
        yield [deobfuscator.restore(texts.to_pylist())]


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, text_column: str = "text"
) -> DataFrame:
    """Add ``restored``, the lowercased decoded text, without a shuffle. Null text becomes empty."""
    compute = partial(
        _deobfuscate_blocks, docs.sparkSession.sparkContext.broadcast(model)
    )
    return with_computed_columns(
        docs, unicode_text(text_column), compute, "restored string"
    )
