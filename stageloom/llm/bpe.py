"""Byte-level BPE encoding and decoding in SQL, using one DuckDB connection per task.

Each word is represented as one row per token position. A recursive query joins these rows to the
merge table and merges each word's leftmost lowest-rank pair until no mergeable pairs remain. An
ordered aggregation decodes ids back to bytes. Token ids match those produced by tiktoken.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageloom.columns import column
from stageloom.llm.batches import (
    to_binary_array,
    blocks,
    to_bytes_and_offsets,
    lengths_to_offsets,
    with_computed_columns,
)
from stageloom.llm.frames import unicode_text
from stageloom.llm.tokens import (
    ID_LIST_TYPE,
    WordEncodingCache,
    concat_list_groups,
    to_id_lists,
    to_ids_and_offsets,
    pack_ids,
)

# GPT-2 style pre-tokenization pattern. Each match is a word that is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible first bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

# Each row holds a token spanning bytes [``first``, ``stop``) of its word, plus the next token.
# A merge keeps the right-hand row of the pair, so no iteration needs a window function.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, first, stop, token, following, is_final) AS (
    SELECT word, first, first + 1, token, following, false FROM symbols
    UNION ALL
    SELECT
        s.word,
        if(s.first = pair.middle, pair.first, s.first),
        s.stop,
        if(s.first = pair.middle, pair.rank, s.token),
        if(s.stop = pair.first, pair.rank, s.following),
        pair.rank IS NULL
    FROM state AS s
    LEFT JOIN (
        SELECT
            word,
            min((rank::BIGINT << 32) | (first::BIGINT << 16) | stop) AS best,
            (best >> 32)::INTEGER AS rank,
            ((best >> 16) & 65535)::INTEGER AS first,
            (best & 65535)::INTEGER AS middle
        FROM state JOIN merges USING (token, following)
        WHERE NOT is_final
        GROUP BY word
    ) AS pair ON s.word = pair.word
    WHERE NOT s.is_final AND s.first IS DISTINCT FROM pair.first
)
SELECT word, token FROM state WHERE is_final ORDER BY word, first
"""

DECODE_TOKENS_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS bytes
FROM positions JOIN vocabulary USING (token)
GROUP BY text
"""

# An n-byte word takes n iterations over n rows, so long words are encoded in overlapping windows.
_WINDOW, _WINDOW_STEP = 96, 64
_ROW_STEPS_PER_QUERY = 2**20
_TOKENS_PER_QUERY = 2**17
_BLOCK_BYTES = 2**21


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to merge rank. The rank is also the token id."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def tables(self) -> tuple[pa.Table, pa.Table]:
        """Build the token table and the merge table of all pairs that concatenate to a token."""
        ranks = self.ranks
        merges = [
            (ranks[token[:split_index]], ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return (
            pa.table(
                {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
            ),
            pa.table(dict(zip(("token", "following", "rank"), columns))),
        )


class Codec:
    """Per-task BPE encoder and decoder with its own DuckDB connection and encoding caches."""

    def __init__(self, tokens: pa.Table, merges: pa.Table) -> None:
        self._database = duckdb.connect(config={"threads": 1})
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(tokens).project("token, hex(bytes) AS hex").create(
            "vocabulary"
        )
        self._token_bytes = tokens["bytes"]
        self._token_ids = tokens["token"].to_numpy()
        single_bytes = pa.array([bytes([value]) for value in range(256)])
        self._byte_ids = self._token_ids[
            pc.index_in(single_bytes, self._token_bytes).to_numpy()
        ]
        self._token_sizes = np.full(self._token_ids.max() + 1, -1)
        self._token_sizes[self._token_ids] = pc.binary_length(
            self._token_bytes
        ).to_numpy()
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._chunk_memo = WordEncodingCache()
        self._word_memo = WordEncodingCache()

    def __enter__(self) -> Codec:
        return self

    def __exit__(self, *_: object) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        # A space not followed by whitespace always starts a match, so texts can be chunked there
        # and the regex only needs to run on uncached chunks.
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = np.isin(
            np.arange(256), list(_WHITESPACE_LEAD_BYTES), invert=True
        )[data[spaces + 1]]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunk_ids = self._chunk_memo.ids(
            to_binary_array(data, chunk_offsets), self._encode_chunks
        )
        return concat_list_groups(chunk_ids, np.searchsorted(chunk_offsets, offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each list of token ids to bytes."""
        if len(ids) and (
            ids.max() >= len(self._token_sizes) or self._token_sizes[ids].min() < 0
        ):
            raise ValueError("an id is not in the vocabulary")
        text_ids = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        positions = np.arange(len(ids), dtype=np.int32)
        table = pa.table(
            {"text": text_ids, "position": positions, "token": ids.astype(np.int32)}
        )
        parts: list[list[bytes]] = [[] for _ in offsets[1:]]
        for start in range(0, len(ids), _TOKENS_PER_QUERY):
            self._database.register("positions", table.slice(start, _TOKENS_PER_QUERY))
            for text_id, part in self._database.execute(DECODE_TOKENS_SQL).fetchall():
                parts[text_id].append(part)
        return [b"".join(text_parts) for text_parts in parts]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        matches = list(map(self._split, chunks.to_pylist()))
        words = pa.array(list(chain.from_iterable(matches)), pa.string())
        word_ids = self._word_memo.ids(words, self._encode_words)
        return concat_list_groups(word_ids, lengths_to_offsets(list(map(len, matches))))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. An in-vocabulary word maps to its token even if merges cannot reach it."""
        words = words.cast(pa.binary())
        vocab_indices = pc.index_in(words, self._token_bytes).fill_null(-1).to_numpy()
        is_long = pc.binary_length(words).to_numpy() > _WINDOW
        kinds = np.where(vocab_indices >= 0, 0, 1 + is_long)
        exact_match_ids = self._token_ids[vocab_indices[kinds == 0]]
        ids_by_kind = [
            to_id_lists(exact_match_ids, np.arange(len(exact_match_ids) + 1)),
            self._contract(words.filter(kinds == 1)),
            pa.array(
                map(self._contract_long, words.filter(kinds == 2).to_pylist()),
                ID_LIST_TYPE,
            ),
        ]
        return pa.concat_arrays(ids_by_kind).take(
            np.argsort(np.argsort(kinds, kind="stable"))
        )

    def _contract(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to short, non-empty words using the recursive query."""
        results = [pa.array([], ID_LIST_TYPE)]
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        steps_per_byte = max(1, (lengths**2).sum() // max(1, 2 * lengths.sum()))
        for block in blocks(words, _ROW_STEPS_PER_QUERY // steps_per_byte):
            data, offsets = to_bytes_and_offsets(block)
            word_indices = np.repeat(
                np.arange(len(block), dtype=np.int32), np.diff(offsets)
            )
            starts = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
            ids = self._byte_ids[data]
            next_ids = np.roll(ids, -1)
            next_ids[offsets[1:] - 1] = -1
            symbols = {
                "word": word_indices,
                "first": starts,
                "token": ids,
                "following": next_ids,
            }
            self._database.register("symbols", pa.table(symbols))
            merged = self._database.execute(MERGE_PAIRS_SQL).fetchnumpy()
            results.append(
                to_id_lists(
                    merged["token"], lengths_to_offsets(np.bincount(merged["word"]))
                )
            )
        return pa.concat_arrays(results)

    def _contract_long(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows and splice them at shared tokens.

        The result is exact: a token sequence is a word's encoding if every adjacent pair is the
        encoding of its own bytes, and every pair here comes from a single window. If windows share
        no token, as in a long run of one letter, the next is realigned to a known token boundary.
        """
        window_starts = range(0, len(word), _WINDOW_STEP)
        windows = list({word[start : start + _WINDOW] for start in window_starts})
        cache = dict(
            zip(windows, self._contract(pa.array(windows, pa.binary())).to_pylist())
        )
        tokens: list[int] = []
        offsets = [0]

        def try_splice(start: int, stop: int) -> bool:
            if (window := word[start:stop]) not in cache:
                cache[window] = self._contract(pa.array([window], pa.binary()))[
                    0
                ].as_py()
            new_offsets = list(
                accumulate(self._token_sizes[cache[window]].tolist(), initial=start)
            )
            for i, offset in enumerate(new_offsets[:-1]):
                splice_at = bisect_left(offsets, offset)
                if (
                    offset == 0
                    or offsets[splice_at : splice_at + 2] == new_offsets[i : i + 2]
                ):
                    tokens[splice_at:], offsets[splice_at:] = (
                        cache[window][i:],
                        new_offsets[i:],
                    )
                    return True
            return False

        for start in window_starts:
            if offsets[-1] >= min(start + _WINDOW, len(word)) or try_splice(
                start, start + _WINDOW
            ):
                continue
            lookback = 2
            while not try_splice(
                offsets[max(len(tokens) - lookback, 0)], offsets[-1] + _WINDOW_STEP
            ):
                lookback *= 2
        return tokens


def _encode(
    tables: Broadcast, is_packed: bool, decodes: bool, text_blocks: Iterator[pa.Array]
) -> Iterator[Sequence]:
    with Codec(*tables.value) as codec:
        for texts in text_blocks:
            id_lists = codec.encode(texts)
            ids, offsets = to_ids_and_offsets(id_lists)
            decoded = [codec.decode(ids, offsets)] if decodes else []
            yield np.diff(offsets), (
                pack_ids(ids, offsets) if is_packed else id_lists
            ), *decoded


def _decode(tables: Broadcast, id_blocks: Iterator[pa.Array]) -> Iterator[Sequence]:
    with Codec(*tables.value) as codec:
        for block in id_blocks:
            if pa.types.is_list(block.type):
                ids, offsets = to_ids_and_offsets(block)
                yield [codec.decode(ids.astype(np.uint32), offsets)]
            else:
                data, offsets = to_bytes_and_offsets(block)
                yield [codec.decode(data.view("<u4"), offsets // 4)]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    *,
    pack: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` columns without a shuffle. No special tokens are used.

    ``ids`` is an array or, with ``pack``, a binary value of little-endian unsigned 32-bit
    integers. With ``decode``, the same pass also decodes the ids into a binary ``decoded`` column.
    Null or empty text produces no ids. Each input row, including duplicates, yields one output row.
    """
    tables = docs.sparkSession.sparkContext.broadcast(vocabulary.tables())
    output_ddl = f"n_tokens bigint, ids {'binary' if pack else 'array<int>'}"
    output_ddl += ", decoded binary" if decode else ""
    compute = partial(_encode, tables, pack, decode)
    return with_computed_columns(
        docs, unicode_text(text_column), compute, output_ddl, _BLOCK_BYTES
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids (array or packed binary) into a binary ``decoded`` column.

    Null lists decode to empty bytes and null ids are skipped. Out-of-vocabulary ids raise an error.
    """
    tables = df.sparkSession.sparkContext.broadcast(vocabulary.tables())
    ids = column(ids_column)
    if df.select(ids).dtypes[0][1] == "binary":
        ids = F.coalesce(ids, F.lit(b""))
    else:
        ids = F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")
    return with_computed_columns(df, ids, partial(_decode, tables), "decoded binary")
