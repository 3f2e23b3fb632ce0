"""CLI entry point: ``python -m bulkframe list`` and ``python -m bulkframe run JOB INPUT``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from bulkframe.registry import MODULES, discover_jobs
from bulkframe.session import build_session
from bulkframe.sources.folders import temporary_steps
from bulkframe.sources.workspace import Workspace


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """List the available jobs, or run one and write its output to the ``result`` report."""
    jobs = discover_jobs(modules)
    options = vars(_build_parser(jobs).parse_args(argv))
    if options.pop("command") == "list":
        for name, job in jobs.items():
            print(f"{name:32}{_get_job_summary(job)}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("bulkframe").setLevel(logging.INFO)
    job = jobs[options.pop("job")]
    spark = build_session(options.pop("master"))
    workspace = Workspace(spark, options.pop("out"))
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = workspace.root
    with temporary_steps():
        result_df = workspace.report(
            "result", job(spark, options.pop("input"), **options)
        )
    result_df.show()


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bulkframe", description="Bulk loads and bulk lookups."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_parser = job_subparsers.add_parser(name, description=_get_job_summary(job))
        job_parser.add_argument("input", help="the folder of the input")
        job_parser.add_argument(
            "--out", help="the folder for tables, reports and files"
        )
        job_parser.add_argument("--master", help="where Spark runs, such as local[8]")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "out_dir":
                _add_option(job_parser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=default is parameter.empty,
        default=argparse.SUPPRESS,
        type=int if isinstance(default, int) else str,
        nargs="*" if isinstance(default, tuple) else None,
    )


if __name__ == "__main__":
    main()
