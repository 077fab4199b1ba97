"""Generate counterfactual sentences by swapping identity terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "american", "chinese", "european", "indian", "mexican"),
    ("immigrant", "refugee", "citizen"),
    ("immigrants", "refugees", "citizens"),
    ("blind", "deaf", "disabled", "autistic"),
    ("elderly", "young"),
)
SENTENCE = re.compile(r"[^.!?\n]+")


class IdentityTermSwapper:
    """Replaces each identity term with another from its category, chosen by the sentence hash."""

    def __init__(self, categories: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._others = {
            term.lower(): [other for other in category if other != term] or [term]
            for category in categories
            for term in category
        }
        terms_regex = (
            "|".join(map(re.escape, sorted(self._others, key=len, reverse=True)))
            or "(?!)"
        )
        self._pattern = re.compile(rf"\b(?:{terms_regex})\b")

    def twins(self, text: str) -> list[tuple[str, str]]:
        """Pair each distinct lowercased sentence containing an identity term with its counterfactual."""
        lowercased = text.lower()
        if not self._pattern.search(lowercased):
            return []
        sentences = dict.fromkeys(
            filter(self._pattern.search, SENTENCE.findall(lowercased))
        )
        return [(sentence, self._swapped(sentence)) for sentence in sentences]

    def _swapped(self, sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            replacements = self._others[match.group()]
            return replacements[sentence_hash % len(replacements)]

        return self._pattern.sub(replace_term, sentence)
