"""Run a job from the command line: ``python -m notchwork JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any, get_type_hints

from notchwork.news.topic_requests import Completer, HttpCompleter
from notchwork.plans.catalog import JOBS
from notchwork.session import build_session


def build_job_arguments(
    target: Callable, settings: Mapping[str, Any]
) -> dict[str, Any]:
    """Convert settings to job keyword arguments, parsing nested TOML tables into their annotated dataclasses."""
    hints = get_type_hints(target)
    if unknown_keys := sorted(set(settings) - set(hints)):
        raise ValueError(f"{target.__name__} has no setting {', '.join(unknown_keys)}")
    kwargs = dict(settings)
    for name, value in settings.items():
        expected_type = HttpCompleter if hints[name] == Completer else hints[name]
        if dataclasses.is_dataclass(expected_type):
            kwargs[name] = expected_type(**build_job_arguments(expected_type, value))
    return kwargs


def _build_parser(
    jobs: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog=program,
        description="Run a job on Spark.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the input tables"
    )
    parser.add_argument(
        "--settings", type=Path, help="a TOML file with further arguments of the job"
    )
    parser.add_argument("--output", help="the folder for what the job itself writes")
    parser.add_argument(
        "--result",
        help="a new Parquet folder for the returned rows; else the first are shown",
    )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "notchwork",
) -> None:
    parser = _build_parser(jobs, program)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        settings = tomllib.loads(args.settings.read_text()) if args.settings else {}
        job_kwargs = build_job_arguments(
            job, settings | ({"output": args.output} if args.output else {})
        )
        inspect.signature(job).bind(None, args.data_dir, **job_kwargs)
    except (OSError, TypeError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("notchwork").setLevel(logging.INFO)
    result_df = job(build_session(), args.data_dir, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)
