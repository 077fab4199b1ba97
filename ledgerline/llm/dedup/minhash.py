"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.support.arrays import RaggedArray, concat_ranges, run_starts
from ledgerline.llm.support.words import Words, hash_strings, mix64

SEED = 41
SHINGLES_PER_CHUNK = 512
POSTERIOR_GRID_SIZE = 2000
# Signatures keep one byte of each MinHash value, so different values collide with this probability.
COLLISION_PROBABILITY = 1 / 256


@dataclass(frozen=True)
class MinHashConfig:
    """Texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    For a pair exactly at the threshold, banding and pruning each have a false negative rate of
    about ``miss``. The rate is far lower for more similar pairs, and there are no false positives.
    A signature has ``hashes`` values, which are compared ``batch`` at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss: float = 1e-6
    hashes: int = 256
    batch: int = 32

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (0 < self.threshold < 1 and 0 < self.miss < 1):
            raise ValueError(
                "A shingle needs a word; threshold and miss must lie between 0 and 1"
            )

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and the largest width that ``hashes`` and ``miss`` allow."""
        for width in range(min(self.hashes, 16), 0, -1):
            num_bands = math.ceil(
                math.log(self.miss) / math.log1p(-(self.threshold**width))
            )
            if num_bands * width <= self.hashes:
                return num_bands, width
        raise ValueError(
            f"{self.hashes} hashes are too few for this threshold and miss probability"
        )

    def least_agreements(self) -> dict[int, int]:
        """Map the number of hashes compared to the minimum matches needed to remain a candidate.

        With fewer matches, the posterior probability (under a uniform prior) that the similarity
        meets the threshold is below that checkpoint's share of ``miss``.
        """
        similarity = (np.arange(POSTERIOR_GRID_SIZE) + 0.5) / POSTERIOR_GRID_SIZE
        match_prob = similarity + (1 - similarity) * COLLISION_PROBABILITY
        checkpoints = range(self.batch, self.hashes + 1, self.batch)
        min_matches = {}
        for num_compared in checkpoints:
            match_counts = np.arange(num_compared + 1)[:, None]
            log_likelihood = match_counts * np.log(match_prob) + (
                num_compared - match_counts
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, similarity >= self.threshold].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches[num_compared] = int(
                np.argmax(tail_prob >= self.miss / len(checkpoints))
            )
        return min_matches


@dataclass(frozen=True)
class Sketches:
    """The sorted set of 64-bit shingle hashes, the signature and the LSH band keys of each text."""

    sets: RaggedArray
    signatures: np.ndarray
    bands: np.ndarray


class MinHasher:
    """Computes MinHash sketches and identifies near-duplicate texts."""

    def __init__(self, config: MinHashConfig) -> None:
        rng = np.random.default_rng(SEED)
        self._words = config.shingle_words
        self._ratio = Fraction(config.threshold).limit_denominator(10**6)
        self._least_agreements = config.least_agreements()
        self._permutations = (
            rng.integers(2**32, size=config.hashes, dtype=np.uint32) | 1
        )
        self._band_mix = rng.integers(2**64, size=config.banding(), dtype=np.uint64) | 1

    def sketch(self, texts: pa.Array) -> Sketches:
        """Compute the sketches of ``texts``, which must not contain nulls."""
        sets = shingle_sets(texts, self._words)
        minhashes = np.full((len(sets), len(self._permutations)), 2**32 - 1, np.uint32)
        for row_minhashes, row in zip(
            minhashes, sets.with_values(sets.values.astype(np.uint32) | 1)
        ):
            for start in range(0, len(row), SHINGLES_PER_CHUNK):
                permuted = (
                    row[start : start + SHINGLES_PER_CHUNK, None] * self._permutations
                )
                np.minimum(row_minhashes, permuted.min(axis=0), out=row_minhashes)
        banded = minhashes[:, : self._band_mix.size].reshape(-1, *self._band_mix.shape)
        return Sketches(
            sets,
            signatures=mix64(minhashes.astype(np.uint64)).astype(np.uint8),
            bands=(banded * self._band_mix).sum(axis=2).view(np.int64),
        )

    def linked(
        self, sketches: Sketches, query_index: int, indices: np.ndarray
    ) -> np.ndarray:
        """Return the ``indices`` that share a band with the query and pass pruning and verification."""
        candidates = indices[
            (sketches.bands[indices] == sketches.bands[query_index]).any(axis=1)
        ]
        remaining = self.prune(sketches.signatures, query_index, candidates)
        return (
            self._verify(sketches.sets, query_index, remaining)
            if len(remaining)
            else remaining
        )

    def prune(
        self, signatures: np.ndarray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Compare signatures in batches, dropping a candidate as soon as it has too few matches."""
        match_counts = np.zeros(len(candidates), np.int64)
        start = 0
        for end, min_matches in self._least_agreements.items():
            if not len(candidates):
                break
            match_counts += (
                signatures[candidates, start:end] == signatures[query_index, start:end]
            ).sum(axis=1)
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
            start = end
        return candidates

    def _verify(
        self, sets: RaggedArray, query_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        query_set = sets[query_index]
        other_sets = sets.take(candidates)
        in_query = (
            query_set.take(np.searchsorted(query_set, other_sets.values), mode="clip")
            == other_sets.values
        )
        overlaps = np.add.reduceat(in_query, other_sets.offsets[:-1], dtype=np.int64)
        union_sizes = len(query_set) + other_sets.lengths - overlaps
        return candidates[
            overlaps * self._ratio.denominator >= union_sizes * self._ratio.numerator
        ]


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct ``width``-word shingle hashes of each ASCII-lowercased text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.at_white_space(pc.ascii_lower(texts))
    padded = words.texts.with_values(hash_strings(words.vocabulary)[words.texts.values])
    for _ in range(width - 1):
        padded = padded.ending_in(0)
    counts = np.maximum(words.texts.lengths - width + 1, words.texts.lengths > 0)
    starts = concat_ranges(padded.offsets[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded.values[starts + offset])
    shingles = RaggedArray.from_lengths(hashes, counts)
    for row in shingles:
        row.sort()
    return shingles.where(run_starts(shingles.values, shingles.row_numbers()))
