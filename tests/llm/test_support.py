"""Tests for scratch tables, Arrow rebatching and serialization of code for executors."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle

from ledgerline.llm.dedup.minhash import MinHasher, MinHashConfig
from ledgerline.llm.support.arrays import rebatch_by_size, rebatch_by_group
from ledgerline.llm.support.documents import BATCH_SETTING, configure_arrow_batch_size
from ledgerline.llm.support.tables import Workspace, materialize
from ledgerline.sources.scratch import get_scratch_dir
from tests.support import create_session


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark) as workspace:
        temp_df = workspace.store(spark.range(3))
        result_df = materialize(temp_df)
        files = [Path(urlparse(df.inputFiles()[0]).path) for df in (temp_df, result_df)]
    assert all(
        file.is_relative_to(urlparse(get_scratch_dir(spark)).path) for file in files
    )
    assert [file.exists() for file in files] == [False, True] and result_df.count() == 3


def test_rebatch_by_group_merges_groups_spanning_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 4], [4])]
    groups = [
        batch["key"][group].to_pylist()
        for batch, bounds in rebatch_by_group(batches, ["key"])
        for group in bounds
    ]
    assert groups == [[1], [2, 2, 2], [3], [4, 4]]


def test_rebatch_by_size_does_not_split_long_text():
    batch = pa.record_batch({"text": ["ab", "", "c" * 50, "de", "fgh"]})
    parts = [part["text"].to_pylist() for part in rebatch_by_size([batch], limit=10)]
    assert parts == [["ab", "", "c" * 50], ["de", "fgh"]]


def test_explicit_arrow_batch_size_is_not_overridden(spark):
    session = create_session(spark, {BATCH_SETTING: 1000})
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_SETTING) == "1000"


def test_pickled_objects_work_without_package_installed(tokenizer):
    script = """
import pickle, sys, pyarrow
sys.modules["ledgerline"] = None
tokenizer, hasher = pickle.load(sys.stdin.buffer)
texts = pyarrow.array(["some words"])
assert len(tokenizer.encoder()(texts)) == len(hasher.sketch(texts).sets) == 1
"""
    payload = cloudpickle.dumps((tokenizer, MinHasher(MinHashConfig())))
    subprocess.run(
        [sys.executable, "-c", script], input=payload, check=True, timeout=120
    )
