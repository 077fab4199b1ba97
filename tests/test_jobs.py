"""End-to-end tests for jobs run through the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerline import Catalog, cli
from ledgerline.jobs import features
from ledgerline.plans.directory import discover_plans
from ledgerline.sources.schemas import ID, SchemaError
from tests.support import assert_same_rows, run_sql, write_extract

TABLE_REGISTRY = Path(__file__).parent.parent / "conf" / "tables.yml"


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs the CLI with the test Spark session."""
    monkeypatch.setattr(cli, "get_session", lambda master, config: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_batch_fails_before_writing_on_invalid_raw_schema(command, tmp_path):
    data_dir = write_extract(tmp_path / "raw")
    pq.write_table(pa.table({ID: [1]}), f"{data_dir}/loan_offers.parquet")
    with pytest.raises(SchemaError, match="'loans'"):
        command("run", "batch", "--data", data_dir, "--output", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_validation_quarantines_full_records(command, tmp_path):
    offers = [(None, None, "TakeUp", 5.0), (1, None, "Declined", 6.0)]
    data_dir = write_extract(tmp_path / "raw", loan_offers=offers)
    command("run", "validate", "--data", data_dir, "--output", tmp_path / "out")
    (row,) = pq.read_table(tmp_path / "out" / "quarantine").to_pylist()
    assert (row["table_name"], row["reason"]) == ("loan_offers", "null_customer_id")
    assert tuple(json.loads(row["record"]).values()) == offers[0]


def test_stream_output_matches_saved_report(command, spark, awkward_dir, tmp_path):
    command("stream", "offers", "--data", awkward_dir, "--output", tmp_path)
    command(
        "report", "offer_features", "--data", awkward_dir, "--save", tmp_path / "report"
    )
    live_features = Catalog.for_extract(spark, awkward_dir, tmp_path).load(
        "live_offer_features"
    )
    assert_same_rows(live_features, pq.read_table(tmp_path / "report"))


def test_report_prints_to_stdout(command, awkward_dir, capsys):
    command("report", "transaction_date_range", "--data", awkward_dir)
    max_date_sql = (
        f"SELECT max(txn_date) FROM account_transactions WHERE {ID} IS NOT NULL"
    )
    assert str(run_sql(awkward_dir, max_date_sql)[0][0]) in capsys.readouterr().out


def test_list_prints_all_jobs_streams_and_plans(command, capsys):
    command("list")
    listed_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert listed_names == [*cli.JOBS, *cli.STREAMS, *discover_plans()]
