"""Command-line interface: `panelspark <job> <data_dir> [options]`."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from panelspark.jobs import (
    dashboard,
    epidemic,
    ingestion,
    models,
    policy,
    quality,
    revisions,
    streams,
    vaccination,
    warehouse,
)
from panelspark.session import build_session
from panelspark.sources.files import write_csv, write_documents
from panelspark.sources.target import save

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    warehouse,
    ingestion,
    dashboard,
    quality,
    epidemic,
    policy,
    vaccination,
    revisions,
    streams,
    models,
)
_WRITERS = {"parquet": save, "csv": write_csv, "json": write_documents}
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    datetime.date: {"type": datetime.date.fromisoformat},
    datetime.datetime: {"type": datetime.datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}
_OPTION_HELP = {
    "data_dir": "the folder that holds the input tables",
    "target": "the folder that holds the outputs",
    "loaded": "the target of an earlier refresh, whose tables are read instead of being built again",
    "compat": "label values below the first class the way older reports do",
    "first_half": "the number of the semester from January to June, 1 or 2; default: %(default)s",
    "population": "the feed that population comes from: population_data or indicator_values",
    "period": "the time that one stored partition covers: week, month, quarter or year",
    "moment": "a time in UTC, such as 2021-06-01T12:00",
    "sql": "the query",
    "url": "the JDBC address of the database",
}


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one of the built-in jobs."""
    run_command(
        "panelspark",
        "Run one job over a folder of epidemic feeds.",
        get_all_jobs(),
        arguments,
    )


def run_command(
    program: str,
    description: str,
    jobs: Mapping[str, Job],
    arguments: Sequence[str] | None = None,
) -> None:
    """Parse the arguments, run the selected job, and write or show its result."""
    options = vars(_build_parser(program, description, jobs).parse_args(arguments))
    name = options.pop("job")
    output = options.pop("output")
    file_format = options.pop("format")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    result = jobs[name](build_session(f"panelspark {name}"), **options)
    if output:
        _WRITERS[file_format](result, f"{output.rstrip('/')}/{name}")
    else:
        result.show(truncate=False)


def _build_parser(
    program: str, description: str, jobs: Mapping[str, Job]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        _session, dir_parameter, *parameters = inspect.signature(
            job
        ).parameters.values()
        subparser.add_argument(
            dir_parameter.name, help=_OPTION_HELP[dir_parameter.name]
        )
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=_OPTION_HELP.get(parameter.name, "default: %(default)s"),
                **_OPTION_TYPES.get(parameter.annotation, {}),
            )
        subparser.add_argument(
            "--output",
            help="write the result to <output>/<job> instead of showing its first rows",
        )
        subparser.add_argument(
            "--format",
            choices=list(_WRITERS),
            default="parquet",
            help="the format of --output",
        )
    return parser
