"""Tests for secret scanning against a pure-Python reference. All credentials here are fake."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from ledgerline.llm.filters.secrets import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    Scanner,
    find_secrets,
    mask_secrets,
    peak_entropy,
)
from ledgerline.llm.queries import secret_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    load_sample_texts,
)
from tests.support import column, get_physical_plan

# Fake keys for testing.
RANDOM_KEY = "q7Zp/2XvK9+mB4tLw8RcY1nHs5Jd0GfA"
HEX_KEY = "9f3c1e7a5b0d48c2a6e1f7b3d905c84e"
ACCESS_KEY = "AKIA" + "TESTTESTTESTTEST"

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_pattern_spans(text: str, whole: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, regex, group, min_length in SECRET_PATTERNS
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def max_window_entropy(text: str, width: int) -> float:
    window_counts = (
        Counter(text[start : start + width]).values()
        for start in range(len(text) - width + 1)
    )
    return max(
        -sum(n / width * math.log2(n / width) for n in counts)
        for counts in window_counts
    )


def find_entropy_spans(text: str) -> list[tuple]:
    return [
        (rule.kind, *match.span())
        for rule in CHARACTER_CLASSES
        for match in re.finditer(
            f"[{re.escape(rule.alphabet)}]{{{rule.window},}}", text
        )
        if max_window_entropy(match[0], rule.window) >= rule.min_bits - 1e-9
    ]


def scan_spans(spark, texts, scanner=Scanner()) -> list[list[tuple]]:
    spans_by_doc = column(
        find_secrets(documents(spark, enumerate(texts)), scanner), "spans", "doc_id"
    )
    return [[tuple(span) for span in spans] for spans in spans_by_doc]


def test_spans_match_reference_on_random_texts(spark):
    parts = ["token", "Api_Key", "PASSWD", "ſecret", *"=: \"'\n🙂é", "abc", "a" * 24]
    parts += [RANDOM_KEY, HEX_KEY, ACCESS_KEY, "AKIA7", "token=token ="]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "é token=abcdef " * 3000]
    expected = [
        sorted(
            find_pattern_spans(t or "") + find_entropy_spans(t or ""),
            key=lambda s: s[1],
        )
        for t in texts
    ]
    assert scan_spans(spark, texts, Scanner(allow_list=())) == expected


@pytest.mark.parametrize("rule", CHARACTER_CLASSES, ids=lambda rule: rule.kind)
def test_incremental_peak_entropy_matches_brute_force(spark, rule):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(rule.alphabet[: 1 + n], k=rule.window + n))
        for n in range(60)
    ]
    entropy_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id", f"{peak_entropy('text', rule)} AS bits"
    )
    expected = [max_window_entropy(text, rule.window) for text in texts]
    assert column(entropy_df, "bits", "doc_id") == pytest.approx(expected, abs=1e-9)


def test_detects_key_inside_low_entropy_padding(spark):
    assert scan_spans(spark, ["x" * 500 + RANDOM_KEY + "x" * 500]) == [
        [("entropy_base64", 0, 1032)]
    ]


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    benign_texts = [
        "3f2b8c1e-9d4a-47b6-a0e5-6c7d1f9e2b48",
        "org/projects/2021/quick-brown-fox_jumps/LAZY",
        "abcdefghijklmnopqrstuvwxyz",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert all(scan_spans(spark, benign_texts[1:], Scanner(allow_list=())))
    assert not any(scan_spans(spark, benign_texts))
    custom_scanner = Scanner(allow_list=(*ALLOW_LIST, HEX_KEY, re.escape(RANDOM_KEY)))
    assert scan_spans(spark, [HEX_KEY, RANDOM_KEY], custom_scanner) == [
        [("hex", 0, 32)],
        [],
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'🙂 token = "{HEX_KEY}" é': '🙂 token = "[SECRET]" é',
        f"{ACCESS_KEY} and {RANDOM_KEY}": "[SECRET] and [SECRET]",
        f"secret:x.{HEX_KEY}.y.{HEX_KEY}.z!": "secret:[SECRET]!",
        "é token=abcdef\n" * 3000: "é token=[SECRET]\n" * 3000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    input_rows, expected_rows = (
        [*enumerate(texts), *[(None, next(iter(texts)))] * 2]
        for texts in (cases, cases.values())
    )
    masked_df = mask_secrets(documents(spark, input_rows))
    assert masked_df.dtypes == documents(spark, []).dtypes
    assert collect_sorted_rows(masked_df) == collect_sorted_rows(
        documents(spark, expected_rows)
    )
    assert mask_secrets(documents(spark, [])).isEmpty()
    assert find_secrets(documents(spark, [])).isEmpty()


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    texts = [f"🙂 Token = 'abcdef' password=short secret:{ACCESS_KEY}", None]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = secret_spans(spark, str(tmp_path))
    expected_spans = "assign:2:17,assign:34:61,access:41:61"
    assert sorted(map(tuple, report.collect())) == [
        (0, 2, 1, 0, sha256(expected_spans.encode()).hexdigest(), expected_spans),
        (1, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_sample_data_is_scanned_without_python_udfs_or_shuffle(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    report = secret_spans(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))
    rows = report.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id], whole=True)
        expected_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(s[0] for s in spans)
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert set(expected_spans) <= set(row.spans.split(","))
