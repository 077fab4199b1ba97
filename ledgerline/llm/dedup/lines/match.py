"""Line matching criteria and the overlap bounds derived from the Jaccard threshold."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

Numbers = TypeVar("Numbers", Column, np.ndarray)

LINE_KEYS = ["doc_id", "line_no"]
# Splitting on one character is three times as fast as on a regex class, and nearly always enough.
HAS_NON_SPACE_WHITESPACE = " OR ".join(
    f"contains(line, chr({code}))" for code in (9, 11, 12, 13)
)
RAW_TOKENS = rf"split(line, if({HAS_NON_SPACE_WHITESPACE}, '\\s', ' '))"
TOKENS = f"array_remove({RAW_TOKENS}, '')"


@dataclass(frozen=True)
class LineMatch:
    """Lines match if their token sets have a Jaccard similarity of at least ``threshold``.

    Tokens are split on ASCII whitespace and compared by 64-bit hash, without normalization. A line
    with fewer than ``min_tokens`` distinct tokens never matches. Token frequencies are counted over
    all documents in ``2**rarity_bits`` hash cells; more cells reduce work but never change results.
    """

    threshold: float = 0.8
    min_tokens: int = 1
    rarity_bits: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.min_tokens < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a line needs a token to match"
            )

    @property
    def cells(self) -> int:
        """The size of the token frequency table, which every task holds in memory."""
        return 1 << self.rarity_bits

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def enough_shared(self, overlap: Numbers, size_sum: Numbers) -> Numbers:
        """Check whether two lines with ``overlap`` tokens in common meet the threshold."""
        p, q = self.ratio
        return (p + q) * overlap >= p * size_sum

    def few_differing(self, difference_size: Numbers, size_sum: Numbers) -> Numbers:
        """Check whether two lines meet the threshold, given their symmetric difference size."""
        p, q = self.ratio
        return (p + q) * difference_size <= (q - p) * size_sum
