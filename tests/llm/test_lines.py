"""Tests for line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from ledgerline.llm.dedup.lines import arrow_filters, sql_filters
from ledgerline.llm.dedup.lines.match import LineMatch
from ledgerline.llm.dedup.lines.removal import (
    line_removal_report,
    remove_lines,
    find_duplicate_lines,
)
from ledgerline.llm.queries import texts_without_repeated_lines
from ledgerline.llm.support.tables import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    collect_sorted_rows,
    load_sample_texts,
)
from tests.support import get_physical_plan


@pytest.fixture(params=[sql_filters, arrow_filters], ids=["sql", "arrow"])
def filters(request):
    return request.param


def brute_force_duplicate_lines(
    texts: dict[int, str], threshold: str = "0.8"
) -> dict[int, list[int]]:
    (p, q), seen_token_sets, removed = Fraction(threshold).as_integer_ratio(), set(), {}
    for doc_id, text in sorted(texts.items()):
        for line_number, line in enumerate((text or "").split("\n")):
            if tokens := frozenset(re.findall(r"[^ \t-\r]+", line)):
                if any(
                    (p + q) * len(tokens & seen) >= p * (len(tokens) + len(seen))
                    for seen in seen_token_sets
                ):
                    removed.setdefault(doc_id, []).append(line_number)
                seen_token_sets.add(tokens)
    return removed


def make_test_corpus() -> dict[int, str]:
    """Build documents from lines of varied length, with variants above and below the threshold.

    One line has many variants and another has many exact duplicates, to simulate skew.
    """
    rng, lines = random.Random(5), []
    for seed, length in enumerate(
        [1, 2, 4, 5, 9, 10, 20, 45, 110, 130, 600, 700, 3000] * 2
    ):
        words = generate_words(length, seed)
        for variant in range(100 if seed == 6 else 6):
            mutated = replace_random_words(
                words, rng.randint(0, 1 + length // 8), variant
            )
            lines.append(" ".join(mutated[rng.randint(0, length // 10) :]))
    lines += ["the same line"] * 80
    rng.shuffle(lines)
    return dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    "\n".join(lines[start : start + 4])
                    for start in range(0, len(lines), 4)
                ),
            ],
            -3,
        )
    )


@pytest.mark.parametrize(
    "session, threshold", [("spark", "0.8"), ("huge", "0.8"), ("spark", "0.55")]
)
def test_filters_match_brute_force(request, filters, session, threshold):
    texts = make_test_corpus()
    docs = documents(request.getfixturevalue(session), texts.items())
    duplicates_df = find_duplicate_lines(
        docs, LineMatch(float(threshold), rarity_bits=8), filters
    )
    assert dict(duplicates_df.collect()) == brute_force_duplicate_lines(
        texts, threshold
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    cases = [
        (1, "a b c d e\n\nkeep me\na b c d", "a b c d e\n\nkeep me"),
        (2, "a b c\n\ne\td c b a a\r", "a b c\n"),
        (4, "A B C D E", "A B C D E"),
        (5, None, None),
        (6, "", ""),
        (None, "keep me", "keep me"),
        *[(7, "twice\nkeep me", "twice")] * 2,
    ]
    docs = documents(spark, [(3, "me keep\n "), *(row[:2] for row in cases)])
    deduped_df = remove_lines(
        docs, find_duplicate_lines(docs, LineMatch(rarity_bits=4))
    )
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        documents(spark, [row[::2] for row in cases])
    )


def test_lines_below_min_tokens_are_kept(spark, filters):
    docs = documents(spark, [(1, "}\nx = 1\n}\nx = 1"), (2, None)])
    report = line_removal_report(
        docs, find_duplicate_lines(docs, LineMatch(min_tokens=2), filters)
    )
    assert collect_sorted_rows(report) == [(1, "}\nx = 1\n}", 1, [3]), (2, None, 0, [])]


def test_empty_input_returns_no_rows(spark, filters):
    docs = documents(spark, [])
    duplicates_df = find_duplicate_lines(docs, LineMatch(rarity_bits=4), filters)
    assert remove_lines(docs, duplicates_df).collect() == []


def test_sample_data_matches_brute_force(spark, data_root):
    texts = load_sample_texts(data_root / "sf0.001")
    removed = brute_force_duplicate_lines(texts)
    rows = texts_without_repeated_lines(spark, str(data_root / "sf0.001")).collect()
    assert {row.doc_id: row.text for row in rows} == {
        doc_id: "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if n not in removed.get(doc_id, [])
        )
        for doc_id, text in texts.items()
    }
    assert sum(row.n_removed for row in rows) == sum(map(len, removed.values())) > 0


def test_query_deduplicates_without_map_in_arrow(spark, tmp_path, monkeypatch):
    docs = documents(spark, [(1, "a b c d e"), (2, "new\na b c d")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        type(docs), "mapInArrow", lambda *_: pytest.fail("Python in a task")
    )
    report = texts_without_repeated_lines(spark, str(tmp_path))
    assert collect_sorted_rows(report) == [(1, "a b c d e", 0, []), (2, "new", 1, [1])]


def test_token_hash_and_bit_are_computed_once_for_all_bitmaps(spark):
    with Workspace(spark) as workspace:
        docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        plan = get_physical_plan(
            sql_filters.sketches(docs, LineMatch(rarity_bits=4), workspace)
        )
    assert plan.count("xxhash64(") == 1
    # Short and long lines use separate branches; only one runs for each line.
    assert plan.count("shiftleft(") == 2


def test_lines_match_across_bitmap_widths(spark):
    texts = {}
    for seed, num_tokens in enumerate(sql_filters.WIDE_BITMAPS.values()):
        words = [f"w{seed}_{n}" for n in range(num_tokens // 5 * 5 + 5)]
        min_overlap = len(words) * 4 // 5
        texts[seed] = "\n".join(
            map("  ".join, [words, words[:min_overlap], words[-min_overlap + 1 :]])
        )
    duplicates_df = find_duplicate_lines(
        documents(spark, texts.items()), LineMatch(rarity_bits=8)
    )
    assert (
        dict(duplicates_df.collect())
        == brute_force_duplicate_lines(texts)
        == {0: [1], 1: [1]}
    )
