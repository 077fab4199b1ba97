"""Fast byte-level BPE encoding that produces the same token ids as the tokenizers library.

That library takes about a second per megabyte. This module splits texts at boundaries no token can
cross and encodes only uncached words: short Latin ones with tiktoken using the same vocabulary,
and all others with tokenizers itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from ledgerline.llm.support.arrays import RaggedArray
from ledgerline.llm.support.words import CachedWordEncoder, Words

# The byte-level BPE pre-tokenization pattern, plus the line feed used as a word separator.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\n"
# These characters have the same categories in every Unicode version that the libraries use.
LATIN_WORD = r"^ ?[\x{21}-\x{7E}\x{A1}-\x{24F}]{1,100}$"
# Bytes that map to themselves in a vocabulary file. The rest map to code points from U+0100 up.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The possible UTF-8 lead bytes of a whitespace character.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
SPACE, LINE_FEED = 0x20, 0x0A


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE vocabulary that can be serialized and sent to tasks."""

    definition: str
    ranks: dict[bytes, int]
    special: tuple[str, ...]
    size: int

    @classmethod
    def load(cls, path: str | Path) -> BytePairTokenizer:
        """Load a tokenizers JSON file. Raise ValueError unless it is a plain byte-level BPE."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE with its ids in merge order"
            )
        remapped_bytes = sorted(set(range(256)) - set(VISIBLE_BYTES))
        byte_decoder = {
            0x100 + position: byte for position, byte in enumerate(remapped_bytes)
        }
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        return cls(
            definition,
            ranks,
            tuple(special_tokens),
            1 + max([*ranks.values(), *special_tokens.values()]),
        )

    def encoder(self) -> Callable[[pa.Array], RaggedArray]:
        """Return a function that encodes non-null texts as token ids. Create it once per task."""
        word_encoder = self.word_memo()
        return lambda texts: word_encoder.encode(_pre_tokenize(texts))

    def word_memo(self) -> CachedWordEncoder:
        """Return a caching encoder for pre-tokenized texts. Create it once per task."""
        get_hf_tokenizer = cache(lambda: Tokenizer.from_str(self.definition))
        # Without a special token, tiktoken would search for the empty string at every byte.
        latin_encoding = tiktoken.Encoding(
            "latin",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={"\0": self.size},
        )

        def encode_latin(words: pa.Array) -> RaggedArray:
            lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""])
            ids = latin_encoding.encode_to_numpy(lines, disallowed_special=()).astype(
                np.int32
            )
            is_newline = ids == self.ranks[b"\n"]
            return RaggedArray(ids, np.append(0, np.flatnonzero(is_newline) + 1)).where(
                ~is_newline
            )

        def encode_fallback_word(word: str) -> list[int]:
            # Avoid loading the tokenizer (dozens of MB) for a single byte such as a line feed.
            if len(encoded := word.encode()) == 1 and word not in self.special:
                return [self.ranks[encoded]]
            return get_hf_tokenizer().encode(word, add_special_tokens=False).ids

        def encode_fallback(words: pa.Array) -> RaggedArray:
            ids = list(map(encode_fallback_word, words.to_pylist()))
            return RaggedArray.from_lists(pa.array(ids, pa.list_(pa.int32())))

        def encode_words(words: pa.Array) -> RaggedArray:
            is_latin = self._is_latin(words)
            ids = encode_latin(words.filter(is_latin)).followed_by(
                encode_fallback(words.filter(~is_latin))
            )
            return ids.take(
                np.where(
                    is_latin, np.cumsum(is_latin), is_latin.sum() + np.cumsum(~is_latin)
                )
                - 1
            )

        return CachedWordEncoder(encode_words)

    def _is_latin(self, words: pa.Array) -> np.ndarray:
        is_latin = pc.match_substring_regex(words, LATIN_WORD)
        for token in self.special:
            is_latin = pc.and_not(is_latin, pc.match_substring(words, token))
        return is_latin.to_numpy(zero_copy_only=False)


def _pre_tokenize(texts: pa.Array) -> Words:
    """Split before a space and around a line feed when a non-whitespace character follows."""
    utf8 = RaggedArray.from_bytes(texts)
    data = utf8.values
    separators = np.flatnonzero((data[:-1] == SPACE) | (data[:-1] == LINE_FEED))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[utf8.offsets] = True
    non_whitespace = ~np.isin(np.arange(256), WHITESPACE_LEAD_BYTES)
    separators = separators[
        non_whitespace[data[separators + 1]] & ~is_word_start[separators + 1]
    ]
    is_word_start[separators] = True
    is_word_start[separators[data[separators] == LINE_FEED] + 1] = True
    return Words.at_cuts(utf8, is_word_start[:-1])


def _is_plain_byte_level(config: dict) -> bool:
    """Check that words can be encoded independently, with token ids as merge ranks."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or model["type"] != "BPE"
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    consumes_whitespace = any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    is_plain_split = (
        pre_tokenizer.get("use_regex", True) and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_plain_split and merged_ids == sorted(merged_ids) and not consumes_whitespace
    )
