"""Command-line interface for running a single job on a data directory."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
import warnings
from collections.abc import Sequence
from types import ModuleType
from typing import Any

from loadlens import jobs as telemetry_jobs
from loadlens.session import build_session, overriding
from loadlens.sources.readers import CHECK_PARQUET_SETTING
from loadlens.sources.reports import write_report
from loadlens.sources.unreadable import UnreadableRecords


def main(argv: Sequence[str] | None = None, jobs: ModuleType = telemetry_jobs) -> None:
    """Run the requested job from the ``jobs`` module and print the first rows of its result."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    job_kwargs = dict(args.set)
    signature = inspect.signature(job)
    writes_output = "output_dir" in signature.parameters
    if writes_output:
        if args.output is None:
            parser.error(f"{args.job} writes files and needs --output")
        job_kwargs["output_dir"] = args.output
    try:
        signature.bind(None, args.data_dir, **job_kwargs)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    spark = build_session(f"loadlens {args.job}")
    conf_overrides = (
        {CHECK_PARQUET_SETTING: "true"} if args.check_parquet or args.strict else {}
    )
    with warnings.catch_warnings(), overriding(spark, conf_overrides):
        warnings.simplefilter("error" if args.strict else "always", UnreadableRecords)
        result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output is not None and not writes_output:
        result_df = write_report(result_df, f"{args.output}/{args.job}")
    result_df.show(args.show, truncate=60)


def _build_parser(jobs: ModuleType) -> argparse.ArgumentParser:
    all_jobs = (getattr(jobs, name) for name in jobs.__all__)
    summaries = (f"  {job.__name__}: {job.__doc__.splitlines()[0]}" for job in all_jobs)
    parser = argparse.ArgumentParser(
        prog=jobs.__package__,
        description=sys.modules[jobs.__package__].__doc__.splitlines()[0],
        epilog="jobs:\n" + "\n".join(summaries).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs.__all__, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument("--output", help="the folder to write to")
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--check-parquet",
        action="store_true",
        help="set aside Parquet rows that lack a required value",
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop at unreadable lines or rows"
    )
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword argument of the job; VALUE is JSON or plain text",
    )
    return parser


def _option(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
