"""Run the batch jobs, merges, streams and reports from a shell."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from ledgerline.jobs import features, modelling, preparation, updates
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.plans.directory import discover_plans
from ledgerline.session import get_session
from ledgerline.sources.catalog import DEFAULT_REGISTRY_PATH, Catalog
from ledgerline.streaming import aggregates, ingest, scores
from ledgerline.streaming.runner import TriggerConfig

JOBS = {
    "validate": preparation.validate,
    "prepare": preparation.prepare,
    "prepare-by-histogram": preparation.prepare_by_histogram,
    "features": features.build_features,
    "wide-features": features.build_wide_features,
    "offer-day-features": features.store_offer_day_features,
    "batch": features.run_batch,
    "train": modelling.train_logistic,
    "score": modelling.score_customers,
    "classify": modelling.classify_customers,
    "target": modelling.choose_targets,
}
STREAMS = {
    "ingest": ingest.ingest_transactions,
    "balances": ingest.track_balances,
    "offers": aggregates.track_offers,
    "months": aggregates.track_months,
    "incomes": aggregates.track_incomes,
    "windows": aggregates.track_windows,
    "scores": scores.track_scores,
}
STREAMS_WITH_PARAMETERS = ("balances", "offers", "scores")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerline").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    session_parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    dataset_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    dataset_parser.add_argument(
        "--registry", default=DEFAULT_REGISTRY_PATH, help="the dataset registry file"
    )
    dataset_parser.add_argument(
        "--data", help="the folder that {data} stands for in the registry"
    )
    dataset_parser.add_argument(
        "--output", help="the folder that {output} stands for in the registry"
    )
    dataset_parser.add_argument(
        "--parameters",
        type=Parameters.from_yaml,
        default=DEFAULTS,
        help="a parameter file",
    )

    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    list_parser = subparsers.add_parser(
        "list", help="describe the jobs, streams and reports"
    )
    list_parser.set_defaults(command=_list_commands)

    run_parser = subparsers.add_parser(
        "run", parents=[dataset_parser], help="run batch jobs, one after another"
    )
    run_parser.add_argument("jobs", nargs="+", choices=JOBS)
    run_parser.set_defaults(command=_run_jobs)

    merge_parser = subparsers.add_parser(
        "merge", parents=[dataset_parser], help="merge an extract"
    )
    merge_parser.add_argument(
        "extract", type=int, help="0 for the full tables, then 1, 2 and so on"
    )
    merge_parser.set_defaults(command=_merge)

    stream_parser = subparsers.add_parser(
        "stream", parents=[dataset_parser], help="start or resume a stream"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; by default, catch up and stop"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="by default, all that have arrived"
    )
    stream_parser.set_defaults(command=_run_stream)

    report_parser = subparsers.add_parser(
        "report", parents=[session_parser], help="run a report on raw files"
    )
    report_parser.add_argument(
        "report", choices=discover_plans(), metavar="REPORT", help="see `list`"
    )
    report_parser.add_argument("--data", required=True, help="the folder of raw files")
    report_parser.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )
    report_parser.add_argument(
        "--rows", type=int, default=50, help="the rows to print without --save"
    )
    report_parser.set_defaults(command=_run_report)
    return parser


def _parse_key_value(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{argument}' is not of the form KEY=VALUE")
    return key, value


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return get_session(arguments.master, dict(arguments.conf))


def _load_catalog(arguments: argparse.Namespace) -> Catalog:
    paths = {"data": arguments.data, "output": arguments.output}
    path_overrides = {name: path for name, path in paths.items() if path}
    return Catalog.from_yaml(
        _create_session(arguments), arguments.registry, **path_overrides
    )


def _list_commands(_: argparse.Namespace) -> None:
    sections: Mapping[str, Mapping[str, Callable]] = {
        "Jobs": JOBS,
        "Streams": STREAMS,
        "Reports": discover_plans(),
    }
    for heading, functions in sections.items():
        print(f"{heading}:")
        for name, function in functions.items():
            print(f"  {name:<31}{inspect.getdoc(function).splitlines()[0]}")


def _run_jobs(arguments: argparse.Namespace) -> None:
    catalog = _load_catalog(arguments)
    for job in arguments.jobs:
        JOBS[job](catalog, arguments.parameters)


def _merge(arguments: argparse.Namespace) -> None:
    updates.merge_extract(
        _load_catalog(arguments), arguments.extract, arguments.parameters
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    options = {"pace": TriggerConfig(arguments.interval, arguments.files_per_batch)}
    if arguments.stream in STREAMS_WITH_PARAMETERS:
        options["parameters"] = arguments.parameters
    STREAMS[arguments.stream](_load_catalog(arguments), **options).awaitTermination()


def _run_report(arguments: argparse.Namespace) -> None:
    result = discover_plans()[arguments.report](
        _create_session(arguments), arguments.data
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows)
