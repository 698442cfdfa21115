"""Encoding texts with a tokenizer of the tokenizers library, inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stageloom.llm.batches import lengths_to_offsets, split_words
from stageloom.llm.tokens import (
    ID_LIST_TYPE,
    WordEncodingCache,
    concat_list_groups,
    to_id_lists,
)

_WORDS_PER_CALL = 128


@dataclass(frozen=True)
class Tokenization:
    """A file of the tokenizers library, and the id that ends each document.

    With ``by_word``, each distinct word is encoded once per task, which is several times faster.
    The ids are the same if the tokenizer splits at white space, drops it, and keeps letters apart
    from the punctuation that follows them.
    """

    path: str
    end_id: int
    by_word: bool = False


class TextEncoder:
    """Turns whole texts into lists of ids, without adding special tokens."""

    def __init__(self, definition: str, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for t, i in vocabulary.items() if t.endswith(self._suffix or ())]
        ] = True
        self._word_memo = WordEncodingCache()
        self._piece_memo = WordEncodingCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            words, offsets = split_words(texts)
            return concat_list_groups(
                self._word_memo.ids(words, self._encode_words), offsets
            )
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        apart = pc.replace_substring_regex(words, r"([a-zA-Z])([.,;:!?]+)$", r"\1 \2")
        pieces, offsets = split_words(apart)
        return concat_list_groups(
            self._piece_memo.ids(pieces, self._encode_pieces), offsets
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        order = np.argsort(pc.utf8_is_alpha(pieces).to_numpy(zero_copy_only=False))
        ordered = pieces.take(order).to_pylist()
        starts = range(0, len(ordered), _WORDS_PER_CALL)
        ids, lengths = zip(
            *(self._encode_some(ordered[i : i + _WORDS_PER_CALL]) for i in starts)
        )
        lists = to_id_lists(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )
        return lists.take(np.argsort(order))

    def _encode_some(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has."""
        if self._suffix and "".join(pieces).isalpha():
            # The library is twice as fast if it need not say which word a token came from.
            texts = [" ".join(pieces)]
            (encoding,) = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            if len(ends := np.flatnonzero(self._ends_word[ids])) == len(pieces):
                return ids, np.diff(ends, prepend=-1)
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        owners = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, np.int32), np.bincount(
            owners, minlength=len(pieces)
        )
