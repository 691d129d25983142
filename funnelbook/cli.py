"""Command-line interface for running a single job."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc, signature

from funnelbook.config import Config, read_config
from funnelbook.jobs import JOBS
from funnelbook.rules import DEFAULT_RULES
from funnelbook.session import build_session
from funnelbook.sources.inputs import get_input_paths
from funnelbook.sources.schemas import SchemaError
from funnelbook.streaming import Pace


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="funnelbook", description="Run a sales-funnel or ledger job on Spark."
    )
    add = parser.add_argument
    add(
        "job",
        nargs="?",
        choices=JOBS,
        metavar="JOB",
        help="the job to run; without one, all jobs are listed",
    )
    add(
        "--source",
        metavar="FOLDER",
        help="folder that holds the inputs as NAME.parquet",
    )
    add(
        "--config",
        metavar="FILE",
        help="TOML file with business rules and with tables that lie elsewhere",
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        metavar="DATE",
        help="the day to report on (default: today)",
    )
    add(
        "--output",
        metavar="FOLDER",
        help="where a job that keeps tables keeps them; use it again to resume",
    )
    add(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another job parameter",
    )
    add(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="streams: take at most this many files at a time",
    )
    add(
        "--interval",
        metavar="TIME",
        help="streams: keep running and look for new files this often",
    )
    add(
        "--save",
        metavar="PATH",
        help="write the result to this new path instead of printing its first rows",
    )
    add(
        "--format",
        default="parquet",
        help="data source for --save (default: %(default)s)",
    )
    add(
        "--rows",
        type=int,
        default=20,
        metavar="N",
        help="how many rows to print (default: %(default)s)",
    )
    return parser


def _resolve_job_parameters(
    job: Callable, args: argparse.Namespace, config: Config
) -> dict[str, object]:
    accepted_names = list(signature(job).parameters)[2:]
    as_of = args.as_of or date.today()
    default_params = {"rules": config.rules, "as_of": as_of, "dates": [as_of]}
    explicit_params = dict(args.set)
    if args.as_of and "dates" not in accepted_names:
        explicit_params["as_of"] = as_of
    if args.output:
        explicit_params["output"] = args.output
    if args.files_per_batch or args.interval:
        explicit_params["pace"] = Pace(args.files_per_batch, args.interval)
    if unsupported_names := [
        name for name in explicit_params if name not in accepted_names
    ]:
        accepted_text = ", ".join(accepted_names) or "no parameters"
        raise ValueError(
            f"{args.job} does not take {' or '.join(unsupported_names)}; it takes {accepted_text}"
        )
    return {
        name: value for name, value in default_params.items() if name in accepted_names
    } | explicit_params


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in JOBS.items():
            print(f"{name:<30} {getdoc(job).splitlines()[0]}")
        return

    job = JOBS[args.job]
    try:
        config = read_config(args.config) if args.config else Config(DEFAULT_RULES, {})
        job_params = _resolve_job_parameters(job, args, config)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    source = (get_input_paths(args.source) if args.source else {}) | config.tables
    if not source:
        parser.error("name the inputs with --source, or as tables in --config")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("funnelbook").setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"funnelbook {args.job}"), source, **job_params)
    except SchemaError as error:
        parser.exit(1, f"funnelbook: {error}\n")
    if args.save:
        result_df.write.format(args.format).option("header", "true").save(args.save)
    else:
        result_df.show(args.rows, truncate=40)
