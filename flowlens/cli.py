"""Command-line interface: ``flowlens list`` and ``flowlens run JOB DATA_DIR [name=value ...]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from flowlens.catalog import JOB_MODULES, Job, all_jobs
from flowlens.session import build_session
from flowlens.sources.csv_files import csv_sink
from flowlens.sources.parquet_files import parquet_sink


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> None:
    """List the jobs in ``modules``, or run one and show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = all_jobs(modules)
    if args.command == "list":
        print("\n".join(map(_describe, jobs.values())))
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'flowlens list'")
    job, options = jobs[args.job], dict(args.options)
    if unknown_options := sorted(set(options) - set(_get_default_options(job))):
        parser.error(
            f"{args.job} has no option {', '.join(unknown_options)}\n{_describe(job)}"
        )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flowlens").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data_dir, **options)
    if args.csv:
        csv_sink(result_df, args.csv)
    elif args.parquet:
        parquet_sink(result_df, args.parquet)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flowlens", description="Visitor-flow and tourism-economy jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs with their options")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="name=value",
        help="such as year=2022",
    )
    run_parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    output_group = run_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="save the result as CSV instead of showing it"
    )
    output_group.add_argument(
        "--parquet",
        metavar="FOLDER",
        help="save the result as Parquet instead of showing it",
    )
    return parser


def _option(text: str) -> tuple[str, Any]:
    """Parse a ``name=value`` argument, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_default_options(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _describe(job: Job) -> str:
    options = "".join(
        f" {name}={json.dumps(default)}"
        for name, default in _get_default_options(job).items()
    )
    return f"{job.__name__}{options}\n    {inspect.getdoc(job).splitlines()[0]}"
