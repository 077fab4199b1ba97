"""SentencePiece-compatible BPE encoding and decoding on flat numpy arrays.

The sentencepiece library is only used to load the model file. Tasks encode each distinct word once
with vectorised merge steps, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.support.arrays import (
    RaggedArray,
    concat_ranges,
    run_starts,
    slice_bounds,
    rebatch_by_size,
)
from ledgerline.llm.support.documents import select_id_and_text
from ledgerline.llm.support.words import CachedWordEncoder, Words
from ledgerline.llm.tokens.merges import MergeTable, encode_pairs

SPACE_MARK = "▁"
# Any normalisation changes at least one of these: spaces, a tab, a ligature, an uppercase letter.
NORMALISATION_PROBE = " A  \tﬁ "
# Text after a run of spaces cannot affect the run's tokenization this many characters back.
LONG_RUN = 512
# surrogateescape maps invalid bytes to these code points; sentencepiece outputs U+FFFD instead.
INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_documents(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id`` and ``ids`` without BOS or EOS tokens.

    Null or empty text yields no ids. All rows are encoded, including duplicates and rows with a
    null id. Merges of equal rank are applied leftmost first.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedWordEncoder(model.encode_words)
        for batch in rebatch_by_size(batches):
            ids = encoder.encode(model.cut_into_words(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.to_lists()})

    return select_id_and_text(docs).mapInArrow(
        encode_partition, "doc_id bigint, ids array<int>"
    )


def decode_ids(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode token id arrays to text. Null gives an empty string; out-of-range ids raise."""

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        slices = slice_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), 2**19
        )
        return pa.concat_arrays(
            [model.decode(RaggedArray.from_lists(id_lists[s])) for s in slices]
        )

    return decode(ids)


class SentencePieceModel:
    """A BPE model with byte fallback whose only normalisation is adding a dummy prefix space.

    Other SentencePiece models raise ValueError.
    """

    def __init__(self, path: str | Path) -> None:
        processor = SentencePieceProcessor(model_file=str(path))
        piece_ids = range(processor.get_piece_size())
        pieces = [
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in piece_ids
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in piece_ids])
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            pieces[i]: i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        _require_supported(processor, vocab, scores)

        self._merges = MergeTable.from_pieces(
            vocab, np.unique(-scores, return_inverse=True)[1]
        )
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "i4"
        )
        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._letter_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())
        bigrams = {(vocab[a], vocab[b]) for piece in vocab for a, b in pairwise(piece)}
        self._neighbours = pa.array(encode_pairs(*np.array(sorted(bigrams)).T))
        self._run_step = len(
            pieces[self.encode_words(pa.array([" " * LONG_RUN])).values[0]]
        )

        piece_bytes = [
            b"" if processor.is_control(i) else pieces[i].encode() for i in piece_ids
        ]
        piece_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self._surfaces = RaggedArray.from_bytes(pa.array(piece_bytes))
        self._is_byte = np.isin(piece_ids, self._byte_ids)
        self._opens_word = np.array(
            [piece in vocab and piece[0] == " " for piece in pieces]
        )

    def cut_into_words(self, texts: pa.Array) -> Words:
        """Split texts into words with their leading spaces. No piece crosses a word boundary.

        Spaces tend to merge only one at a time. A long run of them always starts with the same
        piece, so that piece is split off up front as many times as possible.
        """
        unescaped = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(unescaped, 0, 0, " ")
        )
        utf8 = RaggedArray.from_bytes(prefixed)
        is_space = utf8.values == ord(" ")
        is_boundary = np.append(run_starts(is_space), True)
        is_boundary[utf8.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1][is_space[bounds[:-1]]]
        lengths = np.diff(bounds)[is_space[bounds[:-1]]]
        split_counts = 1 + np.maximum(lengths - LONG_RUN, 0) // self._run_step
        starts_word = np.zeros(len(is_space), bool)
        starts_word[
            np.repeat(starts, split_counts)
            + concat_ranges(0, split_counts) * self._run_step
        ] = True
        return Words.at_cuts(utf8, starts_word)

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode each word to token ids.

        Before merging, words are split between characters that are never adjacent in any piece.
        This keeps the number of merge steps low for scripts without spaces.
        """
        symbols = self._letters(words)
        pairs = pa.array(encode_pairs(symbols.values[:-1], symbols.values[1:]))
        is_boundary = np.ones(len(symbols.values) + 1, bool)
        is_boundary[1:-1] = ~pc.is_in(pairs, self._neighbours).to_numpy(
            zero_copy_only=False
        )
        is_boundary[symbols.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        merged = self._merges.merge(RaggedArray(symbols.values, bounds))
        return RaggedArray(
            merged.values, merged.offsets[np.searchsorted(bounds, symbols.offsets)]
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to text, stripping the prefix space added during encoding."""
        if np.any((ids.values < 0) | (ids.values >= len(self._surfaces))):
            raise ValueError(
                f"Piece ids must lie between 0 and {len(self._surfaces) - 1}"
            )
        piece_bytes = self._surfaces.take(ids.values)
        texts = RaggedArray(
            piece_bytes.values, piece_bytes.offsets[ids.offsets]
        ).to_bytes()
        visible_ids = ids.where(piece_bytes.lengths > 0)
        if len(visible_ids.values) == len(ids.values) and _is_utf8(texts):
            texts = texts.view(pa.string())
        else:
            texts = pa.array([self._decode_by_runs(row) for row in ids], pa.string())
        has_prefix = visible_ids.lengths > 0
        has_prefix[has_prefix] = self._opens_word[
            visible_ids.values[visible_ids.offsets[:-1][has_prefix]]
        ]
        return pc.if_else(has_prefix, pc.utf8_replace_slice(texts, 0, 1, ""), texts)

    def _letters(self, words: pa.Array) -> RaggedArray:
        """Map each character to a symbol id, or to one id per byte if it is out of vocabulary."""
        utf8 = RaggedArray.from_bytes(words)
        code_points = np.frombuffer(
            utf8.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        is_lead_byte = utf8.values & 0xC0 != 0x80
        char_ids = self._letter_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        symbols = np.where(char_ids < 0, self._byte_ids[utf8.values], char_ids)
        return utf8.with_values(symbols).where(is_lead_byte | (char_ids < 0))

    def _decode_by_runs(self, ids: np.ndarray) -> str:
        """Decode generated ids, whose runs of byte pieces may not be valid UTF-8."""
        runs = np.split(ids, np.flatnonzero(np.diff(self._is_byte[ids])) + 1)
        parts = (self._surfaces.take(run).values.tobytes() for run in runs)
        text = "".join(part.decode(errors="surrogateescape") for part in parts)
        return text.translate(INVALID_BYTE_REPLACEMENTS)


def _is_utf8(column: pa.Array) -> bool:
    try:
        column.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def _require_supported(
    processor: SentencePieceProcessor, vocab: dict[str, int], scores: np.ndarray
) -> None:
    normalised = processor.normalize(NORMALISATION_PROBE).replace(SPACE_MARK, " ")
    requirements = {
        "rank its pieces as BPE does": np.all(scores == np.round(scores)),
        "fall back to bytes": processor.is_byte(processor.piece_to_id("<0x00>")),
        "only put a space before a text": normalised == " " + NORMALISATION_PROBE,
        "have spaces only at the start of a piece": all(
            " " not in p.lstrip(" ") for p in vocab
        ),
        "know every letter of its pieces": set("".join(vocab)) <= vocab.keys(),
        "use all its pieces": not any(map(processor.is_unused, range(len(scores)))),
    }
    if unmet := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"The SentencePiece model must {', and '.join(unmet)}")
