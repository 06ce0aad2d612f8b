"""Command-line interface: ``python -m hopweave JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from hopweave.jobs.catalog import JOBS, STATEFUL_JOBS, Job
from hopweave.plans.scratch import scratch_scope
from hopweave.session import build_session
from hopweave.sources.store import VersionedTable


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword arguments as options."""
    parser = argparse.ArgumentParser(prog="hopweave", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--output-dir",
            required=name in STATEFUL_JOBS,
            help="where to keep the result and whatever else the job writes",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            default = option.default
            if isinstance(default, bool):
                subparser.add_argument(flag, action="store_true")
            elif default is None:
                subparser.add_argument(
                    flag,
                    metavar="PATH",
                    help="what to read instead of the job's usual input",
                )
            else:
                subparser.add_argument(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job named in ``argv``, write its result if an output directory is set, and show the first rows."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hopweave").setLevel(logging.INFO)

    job = jobs[args.job]
    parameter_names = list(inspect.signature(job).parameters)[1:]
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    with scratch_scope():
        result = job(spark, **{name: getattr(args, name) for name in parameter_names})
        if args.output_dir is not None:
            result = VersionedTable(spark, f"{args.output_dir}/result").write(result)
        result.show(truncate=80)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir", "output_dir")
    ]
