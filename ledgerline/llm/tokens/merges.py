"""Vectorized byte-pair merging of many words, on one flat array of symbols."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from ledgerline.llm.support.arrays import RaggedArray, run_starts

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Sorted symbol pairs that merge into a piece, ending with a sentinel that matches nothing."""

    pairs: np.ndarray
    ranks: np.ndarray
    pieces: np.ndarray

    @classmethod
    def from_pieces(cls, vocab: Mapping[str, int], ranks: np.ndarray) -> MergeTable:
        """Build a table of all piece pairs that concatenate to a third, using that piece's rank."""
        merges = sorted(
            (vocab[piece[:split]], vocab[piece[split:]], piece_id)
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        return cls(
            pairs=np.append(encode_pairs(left, right), np.iinfo(np.int64).max),
            ranks=np.append(ranks[merged], NO_MERGE).astype(np.int32),
            pieces=np.append(merged, -1).astype(np.int32),
        )

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Merge each word's lowest-rank pair, leftmost on ties, until no mergeable pair remains.

        Each iteration processes all words at once, then drops finished words from the arrays.
        """
        sentinel = len(self.pairs) - 1
        result = np.full(len(words.values), -1, np.int32)
        symbols = words.values.astype(np.int32)
        word_ids = words.row_numbers().astype(np.int32)
        source_idx = np.arange(len(symbols), dtype=np.int32)
        entries = np.full(len(symbols), sentinel, np.int32)
        is_stale = np.ones(len(symbols), bool)
        while len(symbols):
            is_word_start = run_starts(word_ids)
            lookup_idx = np.flatnonzero(is_stale[:-1] & ~is_word_start[1:])
            entries[is_stale] = sentinel
            entries[lookup_idx] = self._find(
                symbols[lookup_idx], symbols[lookup_idx + 1]
            )

            starts = np.flatnonzero(is_word_start)
            ranks = self.ranks[entries]
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(word_ids)),
            )
            is_active = min_ranks < NO_MERGE
            result[source_idx[~is_active]] = symbols[~is_active]

            merge_idx = self._choose(
                np.flatnonzero((ranks == min_ranks) & is_active),
                symbols,
                word_ids,
                entries,
            )
            symbols[merge_idx] = self.pieces[entries[merge_idx]]
            is_active[merge_idx + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            source_idx = source_idx[active_idx]
            entries = entries[active_idx]
            is_stale = is_stale[active_idx]
        return words.with_values(result).where(result >= 0)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = encode_pairs(left, right)
        entries = np.searchsorted(self.pairs, pair_keys)
        return np.where(self.pairs[entries] == pair_keys, entries, len(self.pairs) - 1)

    def _choose(
        self,
        candidates: np.ndarray,
        symbols: np.ndarray,
        word_ids: np.ndarray,
        entries: np.ndarray,
    ) -> np.ndarray:
        """Select the lowest-rank pairs that sequential left-to-right merging would apply next.

        Merges cannot overlap. Each word stops after one that creates a pair of equal or lower rank.
        """
        indices = np.arange(len(candidates))
        merge_idx = candidates[
            (
                indices
                - np.maximum.accumulate(indices * run_starts(candidates - indices))
            )
            % 2
            == 0
        ]
        is_first = run_starts(word_ids[merge_idx])
        pieces = self.pieces[entries[merge_idx]]
        non_last = np.flatnonzero(~is_first[1:])
        positions = merge_idx[non_last]
        merged = pieces[non_last]
        left = np.where(
            merge_idx[non_last - 1] == positions - 2,
            pieces[non_last - 1],
            symbols[positions - 1],
        )
        new_pairs = [
            self._find(left, merged),
            self._find(merged, symbols[positions + 2]),
        ]
        stop_flags = np.zeros(len(merge_idx), np.int64)
        stop_flags[non_last + 1] = (
            self.ranks[np.stack(new_pairs)].min(axis=0)
            <= self.ranks[entries[positions]]
        )
        stop_counts = np.cumsum(stop_flags)
        return merge_idx[stop_counts == np.maximum.accumulate(stop_counts * is_first)]


def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack two integers below 2**31 into one int64 key that preserves the pair's sort order."""
    return left.astype(np.int64) << 32 | right
