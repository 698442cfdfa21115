"""Shared tokenization utilities: a word encoding cache and token id packing."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stageloom.llm.batches import to_binary_array, lengths_to_offsets

ID_LIST_TYPE = pa.list_(pa.int32())


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def to_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def to_ids_and_offsets(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return id_lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(id_lists).to_numpy()
    )


def concat_list_groups(id_lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate consecutive ``id_lists`` into one list per group, split at ``group_offsets``."""
    ids, offsets = to_ids_and_offsets(id_lists)
    return to_id_lists(ids, offsets[group_offsets])


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of token ids into one binary value, as little-endian uint32."""
    return to_binary_array(ids.astype("<u4"), offsets * 4)


class WordEncodingCache:
    """Per-task cache of word encodings, effective because most words in a corpus are repeats.

    When the cache exceeds ``max_bytes``, the newest half is evicted, since frequent words tend to
    appear early.
    """

    def __init__(self, max_bytes: int = 2**24) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return each word's token ids, calling ``encode`` only on distinct uncached words."""
        # Build the hash table from the batch and probe it with cached words to keep it small.
        dict_array = words.cast(pa.string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        if len(uncached_words := dict_array.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._ids = pa.concat_arrays([self._ids, encode(uncached_words)])
            self._words = pa.concat_arrays([self._words, uncached_words])
        id_lists = self._ids.take(cache_indices).take(dict_array.indices)
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return id_lists
