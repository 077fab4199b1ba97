"""Test the on-disk storage format of datasets."""

from __future__ import annotations

import pyarrow.parquet as pq

from ledgerline import Catalog
from tests.support import assert_same_rows, generate_transactions


def test_saved_and_upserted_transactions_use_zstd_compression(spark, tmp_path):
    catalog = Catalog.for_extract(spark, tmp_path, tmp_path)
    transactions_df = generate_transactions(spark, 10, 50)
    catalog.save("prep_transactions", transactions_df)
    catalog.revised("stored_transactions").write(transactions_df, 0)
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
    for dataset in ("prep_transactions", "stored_transactions"):
        assert_same_rows(catalog.load(dataset), transactions_df)
