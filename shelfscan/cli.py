"""Command-line interface: ``shelfscan JOB --input DIR --output DIR [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfscan.errors import MappingError, RequestError
from shelfscan.jobs import (
    field_queries,
    lookups,
    quality,
    raw_requests,
    reads,
    requests,
    schemas,
    searches,
    statistics,
    streams,
    text_searches,
    writes,
)
from shelfscan.session import build_session
from shelfscan.sources.versions import VersionedTable

MODULES = (
    lookups,
    searches,
    text_searches,
    field_queries,
    requests,
    raw_requests,
    reads,
    writes,
    schemas,
    statistics,
    quality,
    streams,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and publish its output as the ``result`` table in the output directory."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    try:
        options = dict(_parse_option(option, job_params) for option in args.set)
    except ValueError as error:
        parser.error(str(error))
    if "output_dir" in job_params:
        options["output_dir"] = args.output

    spark = build_session(args.master)
    try:
        result_df = job(spark, args.input, **options)
    except (RequestError, MappingError, FileNotFoundError) as error:
        parser.exit(1, f"{args.job}: {error}\n")
    print(
        VersionedTable(spark, f"{args.output}/result")
        .add_next(result_df, args.job)
        .path
    )


def _build_parser() -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "shelfscan",
        epilog=f"jobs:\n{job_help}".replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--input", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for the published tables"
    )
    parser.add_argument("--master", help="Spark master, unless started by spark-submit")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter; JSON unless it is text",
    )
    return parser


def _parse_option(
    option: str, job_params: dict[str, inspect.Parameter]
) -> tuple[str, object]:
    name, _, value = option.partition("=")
    allowed_names = [
        param
        for param in job_params
        if param not in ("spark", "data_dir", "output_dir")
    ]
    if name not in allowed_names:
        raise ValueError(
            f"unknown parameter {name}; this job takes: {', '.join(allowed_names) or 'none'}"
        )
    return name, value if job_params[name].annotation == "str" else json.loads(value)
