"""The command line: list the jobs, run one, or poll live endpoints into a warehouse."""

import argparse
import inspect
import logging
import time
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import count, islice

from pyspark.sql import SparkSession

from ratehouse.functions.times import utc_now
from ratehouse.layers.etl import Etl, KeyedEtl, PositionalEtl
from ratehouse.operators.cleaning import add_load_timestamp
from ratehouse.plans.catalog import all_jobs
from ratehouse.session import build_session
from ratehouse.sources import http
from ratehouse.sources.jdbc import SETTINGS_PREFIX, Database

_TRANSPORTS = {"live": http.http_get, "recorded": http.play_back}
_PARSERS: dict[object, Callable[[str], object]] = {
    bool: {"true": True, "false": False}.__getitem__,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    http.Transport: _TRANSPORTS.__getitem__,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratehouse").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    return _run(spark, options) if options.command == "run" else _poll(spark, options)


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = all_jobs()[options.job]
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {"load_at": utc_now()} if "load_at" in parameters else {}
    for name, text in options.parameters:
        if name not in parameters:
            raise SystemExit(
                f"{options.job} takes {', '.join(parameters) or 'no parameters'}"
            )
        try:
            job_kwargs[name] = _parse_argument(text, parameters[name].annotation)
        except (KeyError, ValueError):
            raise SystemExit(f"{text!r} is not a valid value for {name}") from None
    result = job(spark, options.data_dir, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()
    return 0


def _poll(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.export and not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        raise SystemExit(f"--export needs the setting {SETTINGS_PREFIX}url")
    etl = (PositionalEtl if options.positional else KeyedEtl)(spark, options.root)
    exit_code, start_time = 0, time.monotonic()
    for run_index in islice(count(), options.runs if options.every else 1):
        time.sleep(max(start_time + run_index * options.every - time.monotonic(), 0))
        run_at = options.at if options.at and not run_index else utc_now()
        exit_code |= _poll_once(spark, etl, run_at, options)
    return exit_code


def _poll_once(
    spark: SparkSession, etl: Etl, run_at: datetime, options: argparse.Namespace
) -> int:
    run = add_load_timestamp(spark.range(1, numPartitions=1), "run_at", run_at)
    requests = http.build_run_requests(run, options.base_url, dict(options.endpoints))
    cancelled_merges = etl.poll(
        requests, run_at, http.http_get, timeout=options.timeout, tasks=1
    )
    if options.export:
        etl.export(Database.of(spark))

    failed_responses = (
        etl.quarantined(run_at).where("pos IS NULL").select("feed", "reason").collect()
    )
    for feed, reason in failed_responses:
        print(f"{feed}: no usable response ({reason})")
    for feed, reasons in cancelled_merges.items():
        print(f"{feed}: merge cancelled ({', '.join(reasons)})")
    print(f"run {run_at.isoformat()} finished")
    return 1 if failed_responses or cancelled_merges else 0


def _parse_argument(text: str, annotation: object) -> object:
    if isinstance(annotation, types.UnionType):
        return _parse_argument(text, typing.get_args(annotation)[0])
    if typing.get_origin(annotation) is tuple:
        return tuple(
            _parse_argument(part, typing.get_args(annotation)[0])
            for part in text.split(",")
        )
    return _PARSERS.get(annotation, str)(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    session_parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser = argparse.ArgumentParser(prog="ratehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every job")

    run_parser = subparsers.add_parser(
        "run", parents=[session_parser], help="run one job on a folder of tables"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "parameters", type=_parse_key_value, nargs="*", metavar="NAME=VALUE"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )

    poll_parser = subparsers.add_parser(
        "poll", parents=[session_parser], help="poll endpoints and load the quotes"
    )
    poll_parser.add_argument("root", help="the folder of the lake and warehouse")
    poll_parser.add_argument("base_url")
    poll_parser.add_argument(
        "endpoints", type=_parse_key_value, nargs="+", metavar="FEED=PATH"
    )
    poll_parser.add_argument(
        "--at", type=datetime.fromisoformat, help="the time of a run to resume"
    )
    poll_parser.add_argument(
        "--every", type=float, default=0.0, help="seconds from one run to the next"
    )
    poll_parser.add_argument(
        "--runs", type=int, help="with --every, stop after so many runs"
    )
    poll_parser.add_argument(
        "--timeout", type=float, default=30.0, help="seconds to wait for a host"
    )
    poll_parser.add_argument(
        "--positional", action="store_true", help="key by position, not by series"
    )
    poll_parser.add_argument(
        "--export", action="store_true", help="mirror the tables over JDBC"
    )
    return parser
