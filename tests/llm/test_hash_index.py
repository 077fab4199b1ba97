"""Tests that the hash index groups exact duplicates regardless of key collisions or index growth."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ledgerline.llm.dedup.hash_index import (
    KEY_BITS,
    BucketDirectory,
    HashIndex,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.support import create_session

TEXTS = [
    *EDGE_CASE_TEXTS,
    "One",
    "one ",
    generate_text(30_000, 3),
    *(f"text {n % 70}" for n in range(150)),
]
ROWS = [
    *enumerate([*TEXTS, *["hot"] * 100]),
    (None, "hot"),
    (None, "no id"),
    *[(900, "twice")] * 2,
]


def expected_duplicate_groups(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    canonical_ids = {
        text: max((i for i in ids if i is not None), default=None)
        for text, ids in ids_by_text.items()
    }
    return sort_rows(
        (
            doc_id,
            canonical_ids[text],
            len(ids),
            doc_id == canonical_ids[text],
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("key_bits", [KEY_BITS, 6])
def test_hash_collisions_do_not_group_different_texts(any_size, tmp_path, key_bits):
    index = HashIndex(any_size, str(tmp_path), bucket_bytes=400, key_bits=key_bits)
    assert collect_sorted_rows(
        find_exact_duplicates(documents(any_size, ROWS), index)
    ) == expected_duplicate_groups(ROWS)


def test_collision_chain_can_span_multiple_arrow_batches(spark, tmp_path):
    session = create_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    index = HashIndex(session, str(tmp_path), key_bits=1).add(documents(session, ROWS))
    assert index.entries().selectExpr("min(chain_length)").first()[0] > 20
    assert collect_sorted_rows(
        index.groups_of(documents(session, ROWS))
    ) == expected_duplicate_groups(ROWS)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_directory_doubling_splits_only_overflowing_bucket():
    keys = np.array([0b000, 0b001, 0b010, 0b100]) << (KEY_BITS - 3)
    directory = BucketDirectory().split(
        keys, np.array([5, 5, 1, 1]), capacity=6, deepest=3
    )
    assert directory.slots.tolist() == [
        0b1000,
        0b1001,
        0b101,
        0b101,
        0b11,
        0b11,
        0b11,
        0b11,
    ]
    assert (
        BucketDirectory.of(np.unique(directory.slots)).slots.tolist()
        == directory.slots.tolist()
    )


def test_adding_to_saved_index_rewrites_only_changed_buckets(spark, tmp_path):
    initial_rows = [(n, f"text {n}") for n in range(200)]
    small_batch = [(500, "text 7")]
    large_batch = [(1000 + n, f"text {n}") for n in range(150, 700)]
    HashIndex(spark, str(tmp_path), bucket_bytes=1000).add(
        documents(spark, initial_rows)
    ).save("monday")
    initial_index = HashIndex.open(spark, str(tmp_path), "monday")
    updated_index = initial_index.add(documents(spark, small_batch))
    assert (
        len(set(updated_index.paths.values()) - set(initial_index.paths.values())) == 1
    )
    final_index = updated_index.add(documents(spark, large_batch))
    assert final_index.directory.depth > initial_index.directory.depth
    all_rows = initial_rows + small_batch + large_batch
    assert collect_sorted_rows(
        final_index.groups_of(documents(spark, all_rows))
    ) == expected_duplicate_groups(all_rows)
    assert collect_sorted_rows(
        initial_index.groups_of(documents(spark, initial_rows))
    ) == expected_duplicate_groups(initial_rows)
