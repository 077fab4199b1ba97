"""Texts as dictionary-encoded words, so per-word work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerline.llm.support.arrays import RaggedArray

WORD_CACHE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Words:
    """The distinct words in a batch of texts, and each text as indices into that vocabulary."""

    vocabulary: pa.Array
    texts: RaggedArray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Words:
        """Build from one list of words per text, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        texts = RaggedArray.from_lengths(
            encoded.indices.to_numpy(), lists.value_lengths().to_numpy()
        )
        empty_idx = pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            texts if empty_idx < 0 else texts.where(texts.values != empty_idx),
        )

    @classmethod
    def at_white_space(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace: space, tab, line feed, VT, FF and carriage return."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def at_cuts(cls, utf8: RaggedArray, is_word_start: np.ndarray) -> Words:
        """Split texts before each byte flagged in ``is_word_start``, preserving all bytes."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[utf8.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = (
            RaggedArray(utf8.values, word_offsets)
            .to_bytes()
            .view(pa.string())
            .dictionary_encode()
        )
        texts = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(word_offsets, utf8.offsets)
        )
        return cls(encoded.dictionary, texts)

    def places_in(self, known_words: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return each vocabulary word's index in a longer list of unique words, or -1 if absent."""
        # Look up in this direction so that the hash table is built from the shorter list.
        vocab_idx = pc.index_in(known_words, self.vocabulary).fill_null(-1).to_numpy()
        indices = np.full(len(self.vocabulary), -1)
        matches = np.flatnonzero(vocab_idx >= 0)
        indices[vocab_idx[matches]] = matches
        return indices


class CachedWordEncoder:
    """Encodes words and caches the first ``WORD_CACHE_BYTES``, which cover the common ones."""

    def __init__(self, encode: Callable[[pa.Array], RaggedArray]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = RaggedArray.from_lengths(np.empty(0, np.int32), [])

    def encode(self, words: Words) -> RaggedArray:
        """Return the token ids of each text."""
        cache_idx = words.places_in(self._words)
        is_miss = cache_idx < 0
        new_words = words.vocabulary.filter(is_miss)
        cache_idx[is_miss] = len(self._words) + np.arange(len(new_words))
        ids = (
            self._ids.followed_by(self._encode(new_words))
            if len(new_words)
            else self._ids
        )
        if self._words.nbytes < WORD_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return words.texts.expand(ids.take(cache_idx))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
