"""Detect and mask credentials using only SQL expressions, without a shuffle.

Regex patterns detect secrets with a known format. Others are detected by entropy: a window slides
over each long run of a character class, and the run is flagged if any window reaches the entropy
threshold for a random key, unless the run matches the allow-list.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerline.functions.expressions import constant_array, double, let, struct, text

SPANS_DDL = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"
SCAN_BLOCK_SIZE = 256


@dataclass(frozen=True)
class Pattern:
    """Java regex rule for a known secret format. ``group`` is the secret and must end the match.

    Matches are leftmost and non-overlapping. Captures shorter than ``min_length`` are dropped.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of ``alphabet`` if any sliding ``window`` reaches ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Credential assignments, cloud access key ids and long hexadecimal strings.
PATTERNS = (
    Pattern(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)
# Each threshold is two to three standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=24, min_bits=3.55
    ),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.95
    ),
)
# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"(?i)example|sample|dummy|placeholder",
    r"(?i)abcdefghij|0123456789",  # sequential letters or digits
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(256|384|512)-",  # Subresource Integrity hashes
    r"^[A-Z]++$",  # all-caps words
    r"^([A-Z]?[a-z]{2,}+)++$",  # camelCase identifiers
    r"^[/_-]*+(([A-Z]?[a-z]++|[A-Z]++|[0-9]++)([/_-]++|$))++$",  # paths, slugs and numbers
)


@dataclass(frozen=True)
class Scanner:
    """Secret detection rules. The allow-list applies to entropy matches only, never to patterns.

    A pattern's span covers its capture group, the part to mask. With ``whole_matches`` it covers
    the full match, so an assignment's span starts at the credential name.
    """

    patterns: Sequence[Pattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, column: str) -> str:
        """Build SQL for the secret spans in a non-null column, sorted by start, then rule order."""
        span_exprs = [
            _pattern_spans(column, rule, rank, self.whole_matches)
            for rank, rule in enumerate(self.patterns)
        ]
        for rank, rule in enumerate(self.classes, len(span_exprs)):
            span_exprs.append(_entropy_spans(column, rule, rank, self.allow_list))
        return (
            f"sort_array(concat(CAST(array() AS {SPANS_DDL}), {', '.join(span_exprs)}))"
        )


def find_secrets(docs: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Scan each full text and return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``).

    Offsets are zero-based code points, with an exclusive end. Spans of different kinds may overlap;
    those with the same start follow the scanner's rule order. Null or empty text has no spans. All
    rows are scanned, including duplicates and rows with a null id.
    """
    output_span = struct(kind="span.kind", start="span.start", end="span.end")
    return docs.selectExpr("doc_id", "coalesce(text, '') AS text").selectExpr(
        "doc_id", f"transform({scanner.spans('text')}, span -> {output_span}) AS spans"
    )


def mask_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous range of ``text`` covered by secret spans with ``mask``.

    All rows and columns are kept. Text without secrets, including null or empty text, is unchanged.
    """
    masked = f"if(size(spans) = 0, row.text, {_mask_spans('row.text', 'spans', mask)})"
    result = (
        f"if(row.text IS NULL, NULL, {let('spans', scanner.spans('row.text'), masked)})"
    )
    rows = docs.select(F.struct("*").alias("row"))
    return rows.select(col("row").withField("text", expr(result)).alias("row")).select(
        "row.*"
    )


def peak_entropy(
    candidate: str, char_class: CharacterClass, enough: float = 8.0
) -> str:
    """Build SQL for the maximum sliding-window Shannon entropy, in bits, of a run of the alphabet.

    For window size w and character counts n, the entropy is log2(w) - sum(n log2(n)) / w. Each step
    updates only two terms of the sum, for the characters entering and leaving the window.
    The scan short-circuits once the entropy reaches ``enough`` bits, so long random runs are cheap.
    """
    window_size = char_class.window
    entropy_terms = constant_array(
        [n * math.log2(n) if n else 0.0 for n in range(window_size + 1)], "double"
    )
    codes = f"transform(split({candidate}, ''), c -> instr({text(char_class.alphabet)}, c) - 1)"

    def build_term_delta(code: str, count_delta: int) -> str:
        return f"{entropy_terms}[state.counts[{code}] + {count_delta}] - {entropy_terms}[state.counts[{code}]]"

    window_step = struct(
        enters="codes[i]", leaves=f"if(i < {window_size}, -1, codes[i - {window_size}])"
    )
    total = f"""state.total + if(move.enters = move.leaves, 0D,
        {build_term_delta("move.enters", 1)} + if(move.leaves < 0, 0D, {build_term_delta("move.leaves", -1)}))"""
    next_state = struct(
        counts="transform(state.counts, (n, k) -> n + int(k = move.enters) - int(k = move.leaves))",
        total="total",
        least=f"if(i < {window_size - 1}, state.least, least(state.least, total))",
    )
    initial_state = struct(
        counts=f"array_repeat(0, {len(char_class.alphabet)})",
        total="0D",
        least=double(window_size * math.log2(window_size)),
    )
    threshold_reached = (
        f"state.least <= {double(window_size * (math.log2(window_size) - enough))}"
    )
    max_entropy = f"""aggregate(sequence(0, size(codes) - 1), {initial_state},
        (state, i) -> if({threshold_reached}, state, {let("move", window_step, let("total", total, next_state))}),
        state -> {double(math.log2(window_size))} - state.least / {window_size})"""
    return let("codes", codes, max_entropy)


def _pattern_spans(column: str, rule: Pattern, rank: int, whole_match: bool) -> str:
    matches = _regex_matches(column, rule.regex, rule.group, whole_match)
    return _as_spans(
        f"filter({matches}, m -> length(m.value) >= {rule.min_length})", rule, rank
    )


def _entropy_spans(
    column: str, rule: CharacterClass, rank: int, allow_list: Sequence[str]
) -> str:
    candidates = _regex_matches(
        column, f"[{re.escape(rule.alphabet)}]{{{rule.window},}}", 0
    )
    predicates = [
        f"NOT regexp_like(m.value, {text(pattern)})" for pattern in allow_list
    ]
    entropy = peak_entropy("m.value", rule, enough=rule.min_bits)
    predicates.append(f"round({entropy}, 9) >= {double(rule.min_bits)}")
    return _as_spans(
        f"filter({candidates}, m -> {' AND '.join(predicates)})", rule, rank
    )


def _as_spans(matches: str, rule: Pattern | CharacterClass, rank: int) -> str:
    span = struct(start="m.start", rank=str(rank), end="m.end", kind=text(rule.kind))
    return f"transform({matches}, m -> {span})"


def _regex_matches(
    column: str, regex: str, group: int, whole_match: bool = False
) -> str:
    """Build SQL for each match's captured ``value`` and ``end`` (cumulative gap and match length).

    ``start`` is the offset of the capture group, or of the full match if ``whole_match`` is set.
    """
    pattern = text(regex)
    full_matches = f"regexp_extract_all({column}, {pattern}, 0)"
    gaps = f"slice(split({column}, {pattern}), 1, size(found))"
    segment_lengths = f"zip_with({gaps}, hits, (gap, hit) -> length(gap) + length(hit))"
    end_offsets = _prefix_scan(segment_lengths, "so_far + item")
    span_text = "hits[n]" if whole_match else "found[n]"
    match = struct(value="found[n]", start=f"e - length({span_text})", end="e")
    matches_with_offsets = let(
        "hits", full_matches, f"transform({end_offsets}, (e, n) -> {match})"
    )
    captures = f"regexp_extract_all({column}, {pattern}, {group})"
    return let(
        "found", captures, f"if(size(found) = 0, array(), {matches_with_offsets})"
    )


def _prefix_scan(values: str, merge_expr: str) -> str:
    """Build SQL for an inclusive prefix scan starting from 0. ``merge_expr`` must be associative.

    Appending to an array copies it, so the scan runs in blocks, each seeded with the result of the
    preceding blocks. This limits the cost for texts with many matches.
    """

    def build_scan(items: str, initial: str) -> str:
        appended = let(
            "so_far", "element_at(done, -1)", f"array_append(done, {merge_expr})"
        )
        return f"aggregate({items}, array({initial}), (done, item) -> {appended})"

    blocks = f"transform(sequence(1, size(xs), {SCAN_BLOCK_SIZE}), i -> slice(xs, i, {SCAN_BLOCK_SIZE}))"
    block_totals = f"transform(blocks, block -> aggregate(block, 0L, (so_far, item) -> {merge_expr}))"
    block_scan = f"slice({build_scan('block', 'starts[b]')}, 2, {SCAN_BLOCK_SIZE})"
    scanned = let(
        "starts",
        build_scan(block_totals, "0L"),
        f"flatten(transform(blocks, (block, b) -> {block_scan}))",
    )
    return let("xs", values, let("blocks", blocks, scanned))


def _mask_spans(column: str, spans: str, mask: str) -> str:
    """Build SQL that joins the text segments outside the sorted spans, separated by ``mask``."""
    gap = struct(start="if(i = 0, 0L, reach[i - 1])", end="begin", number="i")
    gaps = f"""filter(
        transform(array_append({spans}.start, bigint(size(letters))), (begin, i) -> {gap}),
        gap -> gap.end > gap.start OR gap.number IN (0, size({spans})))"""
    gap_text = (
        "array_join(slice(letters, int(gap.start) + 1, int(gap.end - gap.start)), '')"
    )
    masked = f"array_join(transform({gaps}, gap -> {gap_text}), {text(mask)})"
    running_max_end = _prefix_scan(f"{spans}.end", "greatest(so_far, item)")
    return let("letters", f"split({column}, '')", let("reach", running_max_end, masked))
