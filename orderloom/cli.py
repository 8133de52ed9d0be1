"""Command-line interface: `orderloom <job> --data <folder> --out <folder>`, plus job-specific options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from types import UnionType
from typing import Literal, get_args, get_origin

from orderloom.business import DEFAULT_RUN_DATE
from orderloom.jobs import JOBS, Job
from orderloom.session import build_session
from orderloom.sinks.tables import save_table
from orderloom.stages import stage


def _get_argparse_kwargs(annotation: object) -> dict:
    """Return the `add_argument` kwargs for a parameter with this type annotation."""
    if get_origin(annotation) is UnionType:
        return _get_argparse_kwargs(get_args(annotation)[0])
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    value_type = (get_args(annotation) or [annotation])[0]
    kwargs = {"type": date.fromisoformat if value_type is date else value_type}
    return kwargs | {"nargs": "*"} if get_origin(annotation) is Sequence else kwargs


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_option_default(option: inspect.Parameter) -> object:
    """Return the CLI default, overriding the library's so scheduled jobs report on today and replay no past runs."""
    if option.default is DEFAULT_RUN_DATE:
        return date.today()
    return () if option.name == "earlier_runs" else option.default


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Run one of the order jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the landed tables"
        )
        subparser.add_argument(
            "--out", required=True, help="the folder that the job writes to"
        )
        subparser.add_argument(
            "--master", help="a Spark master, unless spark-submit provides one"
        )
        for option in _get_job_options(job):
            optional_kwargs = {
                "default": _get_option_default(option),
                "help": "default: %(default)s",
            }
            kwargs = (
                {"required": True}
                if option.default is option.empty
                else optional_kwargs
            )
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                **kwargs,
                **_get_argparse_kwargs(option.annotation),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and preview its result. If the job takes no `out_dir`, save the result to `<out>/<job>`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)

    job = JOBS[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    spark = build_session(args.master)
    with stage(args.job):
        if "out_dir" in inspect.signature(job).parameters:
            result_df = job(spark, args.data, args.out, **options)
        else:
            result_df = save_table(job(spark, args.data, **options), args.out, args.job)
    result_df.show()
