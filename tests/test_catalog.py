"""Tests for the dataset catalog, schema validation on load and the shared scratch directory."""

from __future__ import annotations

from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerline import Catalog, Parameters
from ledgerline.jobs.features import consolidate_extract
from ledgerline.jobs.preparation import RAW_TABLES, prepare
from ledgerline.plans.batch.queries import catalog_roundtrip
from ledgerline.sources.catalog import DEFAULT_REGISTRY_PATH
from ledgerline.sources.schemas import (
    CUSTOMERS_SCHEMA,
    TRANSACTIONS_SCHEMA,
    SchemaError,
    conform_to_schema,
)
from ledgerline.sources.scratch import CHECKPOINT_SETTING, get_scratch_dir
from tests.support import (
    assert_same_rows,
    column,
    create_dataframe,
    run_sql,
    create_session,
)

CONF = Path(__file__).parent.parent / "conf"


def entry(**fields) -> dict:
    return {
        "type": "test",
        "filepath": None,
        "table": None,
        "format": "parquet",
        **fields,
    }


@pytest.mark.parametrize(
    "fields, complaint",
    [
        (
            {"type": "raw", "table": "t", "format": "parquet"},
            r"missing fields \['filepath'\]",
        ),
        (entry(table="t", colour="red"), r"unknown fields \['colour'\]"),
        (entry(), "needs a table or a filepath"),
    ],
)
def test_invalid_entry_is_rejected(spark, fields, complaint):
    with pytest.raises(ValueError, match=complaint):
        Catalog(spark, {"numbers": fields})


def test_unknown_dataset_or_missing_variable_raises(spark):
    with pytest.raises(KeyError, match="Unknown dataset 'letters'"):
        Catalog(spark, {"numbers": entry(table="t")}).load("letters")
    with pytest.raises(ValueError, match="needs a value for {output}"):
        Catalog.from_yaml(spark, DEFAULT_REGISTRY_PATH, data="raw")


def test_table_takes_precedence_over_filepath(spark, tmp_path):
    dataset_entry = entry(
        table="winning_numbers", filepath=str(tmp_path / "numbers"), format="orc"
    )
    catalog = Catalog(spark, {"numbers": dataset_entry})
    catalog.save("numbers", spark.range(1))
    catalog.save_folder("numbers", spark.range(5, 6))
    assert column(catalog.load("numbers"), "id") == [0]
    assert column(catalog.load_folder("numbers"), "id") == [5]


@pytest.mark.parametrize("route", ["table", "filepath"])
def test_save_overwrites_data_and_schema(spark, awkward_dir, tmp_path, route):
    location = {"table": "replaced_offers", "filepath": str(tmp_path / "offers")}[route]
    catalog = Catalog(spark, {"offers": entry(**{route: location})})
    offers = Catalog.for_extract(spark, awkward_dir).load("loans")
    for df in (spark.range(3), offers, offers):
        catalog.save("offers", df)
    assert_same_rows(catalog.load("offers"), offers)


@pytest.mark.parametrize("name", ["loans", "live_scores"])
def test_save_and_load_use_entry_regardless_of_dataset_name(spark, tmp_path, name):
    for dataset_entry in (
        entry(table=f"any_{name}"),
        entry(filepath=str(tmp_path / name), format="orc"),
    ):
        catalog = Catalog(spark, {name: dataset_entry})
        catalog.save(name, spark.range(3, 4))
        assert column(catalog.load(name), "id") == [3]


def test_revisioned_and_plain_datasets_reject_unsupported_operations(spark, tmp_path):
    catalog = Catalog.for_extract(spark, str(tmp_path))
    with pytest.raises(ValueError, match="only takes revisions"):
        catalog.save("live_scores", spark.range(1))
    with pytest.raises(ValueError, match="must be a Parquet folder"):
        catalog.revised("features")


def test_wider_types_are_opt_in_and_cleaning_preserves_extra_columns(spark, tmp_path):
    session = create_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    catalog = Catalog.for_extract(session, str(tmp_path))
    evening_utc = datetime(2022, 8, 20, 23, 30, tzinfo=timezone.utc)
    sources = {
        "customer": (
            [(1, "F", 2**40, None, "own")],
            "ID long, GENDER string, AGE long, INCOME double, bracket string",
        ),
        "loans": (
            [(1, evening_utc, "TakeUp", 9.0)],
            "ID int, DATE timestamp, OUTCOME string, AMOUNT double",
        ),
        "transactions": (
            [
                (1, evening_utc, 5.0, None, 8, "second"),
                *[(1, None, 7.0, 10.0, 3, None)] * 2,
            ],
            "ID long, DATE timestamp, AMOUNT double, BALANCE double, NO long, `a note.` string",
        ),
    }
    for name, (rows, ddl) in sources.items():
        catalog.save(name, create_dataframe(session, rows, ddl))
    with pytest.raises(SchemaError, match="AGE is bigint, not int"):
        prepare(catalog, Parameters(order_column="NO"))

    parameters = Parameters(order_column="NO", accept_wider_types=True)
    consolidated = consolidate_extract(
        catalog, ["days_since_last_offer"], parameters
    ).toArrow()
    first, second = consolidated.sort_by("NO").to_pylist()
    assert (first["booked_at"], first["a note."], first["balance"]) == (
        None,
        None,
        10.0,
    )
    assert (second["booked_at"], second["a note."], second["balance"]) == (
        evening_utc,
        "second",
        15.0,
    )
    assert second["txn_date"] == evening_utc.date() and second["features"] == {
        "days_since_last_offer": 10
    }
    assert list(second["owner"].values()) == [1, "F", 2.0**40, 5.0, "own"]


def test_table_save_overwrites_files_left_by_interrupted_run(spark):
    spark.range(9).write.parquet(
        f"{spark.catalog.getDatabase('default').locationUri}/stopped"
    )
    catalog = Catalog(spark, {"numbers": entry(table="stopped")})
    catalog.save("numbers", spark.range(2))
    assert catalog.load("numbers").count() == 2


def test_catalog_roundtrip_report(spark, awkward_dir):
    def compute_counts(select_body: str) -> tuple:
        table, distinct = (
            run_sql(awkward_dir, f"SELECT {modifier} {select_body}")
            for modifier in ("", "DISTINCT")
        )
        return table.num_rows, distinct.num_rows, table.num_columns

    expected = {
        ("loans", "replaced", *compute_counts("* EXCLUDE (outcome) FROM loan_offers"))
    }
    for table, dataset in RAW_TABLES.items():
        expected |= {
            (dataset, target, *compute_counts(f"* FROM {table}"))
            for target in ("table", "folder")
        }
    databases = spark.catalog.listDatabases()
    assert sorted(
        map(tuple, catalog_roundtrip(spark, awkward_dir).collect())
    ) == sorted(expected)
    assert spark.catalog.listDatabases() == databases


def test_source_system_column_names_are_accepted(spark):
    ddl = "NOTE string, __index_level_0__ long, ID long, DATE date, AMOUNT double, BALANCE double"
    df = create_dataframe(spark, [("rent", 7, 1, date(2022, 5, 1), 2.0, 3.0)], ddl)
    conformed_df = conform_to_schema(df, TRANSACTIONS_SCHEMA, "transactions")
    assert conformed_df.drop("NOTE").schema == TRANSACTIONS_SCHEMA
    assert tuple(conformed_df.first()) == (1, date(2022, 5, 1), 2.0, 3.0, 7, "rent")


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    df = create_dataframe(spark, [], "customer_id bigint, gender string, age string")
    with pytest.raises(
        SchemaError, match="age is string, not int; column income is missing"
    ):
        conform_to_schema(df, CUSTOMERS_SCHEMA, "customer")


def test_parameters_yaml_matches_defaults_and_supports_overrides(tmp_path):
    assert Parameters.from_yaml(CONF / "parameters.yml") == Parameters()
    override_path = tmp_path / "own.yml"
    override_path.write_text('reference_date: "2023-01-31"')
    assert Parameters.from_yaml(override_path) == Parameters(
        reference_date=date(2023, 1, 31)
    )


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
    for directory in ("hdfs:///shared", "hdfs:///shared", "/moved"):
        stub_session = SimpleNamespace(
            sparkContext=context, conf={CHECKPOINT_SETTING: directory}
        )
        assert get_scratch_dir(stub_session) == directory
    assert checkpoint_dirs == [None, "hdfs:///shared", "/moved"]
