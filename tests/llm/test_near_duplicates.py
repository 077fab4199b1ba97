"""Tests for near-duplicate detection against brute-force Jaccard similarity of shingle sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.dedup.components import connected_components
from ledgerline.llm.dedup.minhash import MinHasher, MinHashConfig
from ledgerline.llm.dedup.near import drop_near_duplicates, find_near_duplicates
from ledgerline.llm.queries import near_duplicate_components
from ledgerline.llm.support.tables import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    generate_words,
    collect_sorted_rows,
    load_sample_texts,
)
from tests.support import create_dataframe


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    texts: dict[int, str], width: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    return sort_rows(
        (i, len(shingles[i]), root, i == root)
        for i, root in find_connected_components(shingles, edges).items()
    )


def make_test_corpus() -> dict[int, str]:
    """Build a large cluster spanning the threshold, a long chain, duplicates and edge cases."""
    base = generate_words(200, 1)
    chain = generate_words(400, 2)
    long_text = generate_text(30_000, 3)
    texts = [
        " ".join(replace_random_words(base, seed % 9, seed)) for seed in range(120)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "Ä b",
        "ä B",
        *["a hot text"] * 60,
        long_text,
        long_text + " more",
    ]
    random.Random(6).shuffle(texts)
    return dict(enumerate(texts, -5))


def test_components_match_brute_force(any_size):
    texts = make_test_corpus()
    components_df = find_near_duplicates(documents(any_size, texts.items()))
    assert collect_sorted_rows(components_df) == brute_force_near_duplicates(
        texts, 5, 80
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    components_df = near_duplicate_components(spark, sample_dir)
    assert collect_sorted_rows(components_df) == brute_force_near_duplicates(
        load_sample_texts(sample_dir), 3, 85
    )


def test_keeps_one_row_per_component_with_all_columns(spark):
    expected_rows = [
        (1, "a b c d e"),
        (3, "a b c"),
        (4, None),
        (5, None),
        (6, ""),
        (7, "z"),
        (8, "twice"),
    ]
    expected_rows += [(None, "a b c d e")] * 2
    docs = documents(spark, [*expected_rows, (2, "A b c d"), (7, "y"), (8, "twice")])
    deduped_df = drop_near_duplicates(docs, MinHashConfig(shingle_words=1))
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_pruning_respects_false_negative_rate_and_drops_dissimilar_pairs():
    hasher = MinHasher(MinHashConfig(shingle_words=1, miss=0.05))
    retained_counts = {80: 0, 60: 0}
    for overlap in retained_counts:
        for trial in range(300):
            words = [f"{trial}-{n}" for n in range(100)]
            sketches = hasher.sketch(
                pa.array([" ".join(words), " ".join(words[:overlap])])
            )
            retained_counts[overlap] += len(
                hasher.prune(sketches.signatures, 0, np.array([1]))
            )
    assert retained_counts[80] >= 0.93 * 300 and retained_counts[60] == 0


def test_lsh_banding_respects_false_negative_rate():
    bands, rows_per_band = MinHashConfig(threshold=0.85).banding()
    assert (1 - 0.85**rows_per_band) ** bands <= 1e-6 and bands * rows_per_band <= 256
    with pytest.raises(ValueError, match="too few"):
        MinHashConfig(threshold=0.01).banding()


def test_connected_components_resolves_long_chains_and_hubs_to_roots(spark):
    nodes = list(range(900))
    random.Random(7).shuffle(nodes)
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *((nodes[400], node) for node in nodes[401:800]),
    ]
    edges_df = create_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, parent bigint"
    )
    with Workspace(spark) as workspace:
        actual = dict(connected_components(edges_df, workspace).collect())
    assert actual == {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }
