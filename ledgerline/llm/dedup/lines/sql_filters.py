"""Candidate line generation using only Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerline.llm.dedup.lines.match import LINE_KEYS, RAW_TOKENS, LineMatch
from ledgerline.llm.dedup.lines.partners import self_semi_join
from ledgerline.llm.support.tables import Workspace

# A token's code is its frequency bin in the high bits, followed by this many bits of its hash.
HASH_BITS = 56
TOKEN_HASH = f"shiftrightunsigned(xxhash64(token), {64 - HASH_BITS})"
EMPTY_HASH = f"shiftrightunsigned(xxhash64(''), {64 - HASH_BITS})"
# Maps each bitmap width, in 64-bit words, to the token count that saturates the next narrower one.
# Each width divides the next.
WIDE_BITMAPS = {3: 88, 12: 280}


def sketches(texts: DataFrame, match: LineMatch, workspace: Workspace) -> DataFrame:
    """Compute each line's ``digest``, ``size`` in distinct tokens, ``prefix`` and bitmaps.

    The frequency table is consumed in a single projection, so it is never copied into a row.
    Exploding a one-element array stops Spark from recomputing the hashes for each use. Spark
    interprets lambdas, so each token passes through only three: for its hash, its code and its bit.
    """
    p, q = match.ratio
    lines = texts.selectExpr(
        "doc_id", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    # Spark uses primitive arrays when they have no nulls and are outside a lambda's arguments.
    hashes = f"array_distinct(transform({RAW_TOKENS}, token -> {TOKEN_HASH}))"
    codes = f"sort_array(transform(hashes, h -> coalesce(rarity[h & {match.cells - 1}L] | h, 0L)))"
    prefix = f"slice(codes, 1, int(size(codes) * {q - p}L div {q}) + 1)"
    encoded_lines = (
        lines.selectExpr(
            *LINE_KEYS,
            "unhex(left(sha2(line, 256), 32)) AS digest",
            f"array(array_remove({hashes}, {EMPTY_HASH})) AS once",
        )
        .selectExpr(*LINE_KEYS, "digest", "explode_outer(once) AS hashes")
        .where(f"size(hashes) >= {match.min_tokens}")
        .withColumn(
            "rarity",
            workspace.store(_build_token_frequency_table(lines, match)).scalar(),
        )
        .selectExpr(*LINE_KEYS, "digest", "hashes", f"{codes} AS codes")
    )
    return _with_widest_bitmap(encoded_lines).selectExpr(
        *LINE_KEYS,
        "digest",
        "bigint(size(codes)) AS size",
        f"transform({prefix}, code -> hash(code)) AS prefix",
        f"{_xor_fold('widest')} AS bitmap",
        *(f"{_wide_bitmap(words)} AS bitmap_{words}" for words in WIDE_BITMAPS),
    )


def suspects(line_sketches: DataFrame, match: LineMatch) -> DataFrame:
    """Return the prefix tokens each line shares with another line, if the pair passes all filters.

    Each token flips one bitmap bit, so the Hamming distance is a lower bound on differing tokens.
    ``reach`` is the largest line size that can be matched by the tokens from this position onward.
    """
    p, q = match.ratio
    bitmap_cols = ["bitmap", *(f"bitmap_{words}" for words in WIDE_BITMAPS)]
    exploded = line_sketches.selectExpr(
        *LINE_KEYS, "size", *bitmap_cols, "posexplode(prefix) AS (place, token)"
    )
    max_match_size = f"({q} * size - {p + q}L * place) div {p} AS reach"
    postings = exploded.selectExpr(
        *LINE_KEYS, "size", *bitmap_cols, "token", max_match_size
    )
    hamming_distances = [
        "bit_count(a.bitmap ^ b.bitmap)",
        *map(_hamming_distance, WIDE_BITMAPS),
    ]
    size_sum = expr("a.size + b.size")
    filters = [
        # Each size must be within the other's ``reach``. Most pairs fail here, so use one sign test.
        expr("((a.reach - b.size) | (b.reach - a.size)) >= 0"),
        *(
            match.few_differing(expr(f"bigint({distance})"), size_sum)
            for distance in hamming_distances
        ),
        expr("a.doc_id != b.doc_id OR a.line_no != b.line_no"),
    ]
    return self_semi_join(postings, "token", LINE_KEYS, reduce(and_, filters)).select(
        "token", *LINE_KEYS
    )


def _build_token_frequency_table(lines: DataFrame, match: LineMatch) -> DataFrame:
    """Build a single row whose ``rarity`` array holds a log-scale frequency bin per hash cell."""
    frequency_bins = (
        lines.selectExpr(f"explode({RAW_TOKENS}) AS token")
        .where("octet_length(token) > 0")
        .selectExpr(f"{TOKEN_HASH} & {match.cells - 1} AS cell")
        .groupBy("cell")
        .agg(expr("bigint(2 * log2(count(*))) AS class"))
    )
    all_cells = (
        lines.sparkSession.range(match.cells)
        .toDF("cell")
        .join(frequency_bins, "cell", "left")
    )
    entries = "sort_array(collect_list(cell << 8 | coalesce(class, 0)))"
    return all_cells.selectExpr(
        f"transform({entries}, entry -> entry << {HASH_BITS}) AS rarity"
    )


def _with_widest_bitmap(lines: DataFrame) -> DataFrame:
    """Add ``widest``, the words of each line's widest bitmap, which XOR-fold into narrower ones.

    Each word covers a hash range. Sorting the range boundaries together with the hashes makes each
    word's hashes contiguous.
    """

    def case_by_width(build_expr: Callable[[list[str]], str]) -> str:
        cases = [
            f"WHEN size(hashes) >= {min_tokens} THEN "
            + build_expr(
                [f"{(word << HASH_BITS) // words}L" for word in range(words + 1)]
            )
            for words, min_tokens in reversed(WIDE_BITMAPS.items())
        ]
        return f"CASE {' '.join(cases)} END"

    def build_bitmap_word(hashes: str) -> str:
        return f"aggregate({hashes}, 0L, (bits, h) -> bits ^ shiftleft(1L, hash(h)))"

    def locate_bounds(bounds: list[str]) -> str:
        return f"array({', '.join(f'int(array_position(ordered, {bound}))' for bound in bounds)})"

    sorted_hashes = case_by_width(
        lambda bounds: f"sort_array(concat(hashes, array({', '.join(bounds)})))"
    )
    hashes_in_range = (
        "slice(ordered, borders[w - 1] + 1, borders[w] - borders[w - 1] - 1)"
    )
    wide_bitmap = f"transform(sequence(1, size(borders) - 1), w -> {build_bitmap_word(hashes_in_range)})"
    return (
        lines.selectExpr("*", f"{sorted_hashes} AS ordered")
        .selectExpr("*", f"{case_by_width(locate_bounds)} AS borders")
        .selectExpr(
            "*",
            f"if(borders IS NULL, array({build_bitmap_word('hashes')}), {wide_bitmap}) AS widest",
        )
    )


def _xor_fold(words: str) -> str:
    return f"aggregate({words}, 0L, (bits, word) -> bits ^ word)"


def _wide_bitmap(words: int) -> str:
    slice_size = f"int(size(widest) div {words})"
    parts = [
        _xor_fold(f"slice(widest, {word} * {slice_size} + 1, {slice_size})")
        for word in range(words)
    ]
    return f"if(size(widest) >= {words}, array({', '.join(parts)}), NULL)"


def _hamming_distance(words: int) -> str:
    parts = [
        f"bit_count(a.bitmap_{words}[{w}] ^ b.bitmap_{words}[{w}])"
        for w in range(words)
    ]
    return f"coalesce({' + '.join(parts)}, 0)"
