"""Run a job on a directory of tables, or list the available jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from askframe.jobs import Job, discover_jobs
from askframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(prog="askframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(
                name, help=description.partition("\n")[0], description=description
            ),
            job,
        )

    arguments = vars(parser.parse_args(argv))
    job = jobs[arguments.pop("job")]
    output = arguments.pop("output")
    logging.basicConfig()
    logging.getLogger("askframe").setLevel(logging.INFO)
    result = job(build_session(), **arguments)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter that can be parsed from text, inferring its type from the default."""
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its first rows are shown",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "target":
            parser.add_argument(
                flag,
                help="the warehouse folder for the tables written; without it they are not kept",
            )
        elif isinstance(default, date):
            parser.add_argument(
                flag,
                default=default,
                type=type(default).fromisoformat,
                help="default: %(default)s",
            )
        elif isinstance(default, (str, int, float, Decimal)):
            parser.add_argument(
                flag, default=default, type=type(default), help="default: %(default)s"
            )
        elif isinstance(default, tuple) and isinstance(default[0], (str, int)):
            parser.add_argument(
                flag,
                default=default,
                type=type(default[0]),
                nargs="+",
                help="default: %(default)s",
            )


if __name__ == "__main__":
    main()
