"""Command-line interface: ``python -m tillworth JOB --input SOURCE --output FOLDER``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from enum import Enum
from types import ModuleType

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tillworth.operators.history import ShortLogError
from tillworth.operators.logistic import SingleClassError, UnfinishedFitError
from tillworth.plans import (
    changes,
    churn,
    diagnostics,
    exports,
    forecasts,
    gaps,
    history,
    lifetimes,
    profile,
    publishing,
    refresh,
    requests,
    restartable,
    retention,
    samples,
    segments,
    valuation,
    value_reports,
)
from tillworth.plans.inputs import ChangedLogError
from tillworth.session import build_session
from tillworth.sources.output import Output
from tillworth.sources.tables import DamagedLogError, MissingColumnsError
from tillworth.streaming import feed, ingest, sales

JOB_MODULES = (
    valuation,
    restartable,
    publishing,
    profile,
    exports,
    history,
    lifetimes,
    gaps,
    samples,
    churn,
    diagnostics,
    requests,
    value_reports,
    retention,
    segments,
    forecasts,
    refresh,
    changes,
    ingest,
    sales,
    feed,
)

# User-actionable errors, reported without a stack trace.
REPORTED_ERRORS = (
    ChangedLogError,
    DamagedLogError,
    FileExistsError,
    FileNotFoundError,
    MissingColumnsError,
    PySparkException,
    ShortLogError,
    SingleClassError,
    UnfinishedFitError,
)

OPTION_HELP = {
    "model": "file of a saved churn model; the standard coefficients if left out",
    "every": "keep running, with a batch at this interval, such as '5 minutes'; otherwise catch up and end",
    "grain": "length of a purchase period",
    "rules": "definition of churn and value",
    "size": "number of customers, records or thresholds to report",
    "since": "first day, as YYYY-MM-DD, on which a month may start",
    "horizon": "months to look ahead",
    "horizon_weeks": "weeks to look ahead",
    "as_of": "also store the totals as they were reported after this day, as YYYY-MM-DD",
    "folds": "number of folds of customers",
    "clusters": "number of clusters",
    "resamples": "number of bootstrap resamples",
    "highest_limit": "largest churn limit to try, in months",
    "min_per_label": "fewest churned, and fewest retained, periods that get a model",
    "regular_months": "recent months with an amount from which a customer's usual month is a trimmed mean",
    "opening_weeks": "opening weeks of the log whose new customers count as having joined before it",
    "baseline_months": "earlier months that a month is compared with",
    "months_per_commit": "most monthly snapshots to commit at once",
    "files_per_batch": "most files to commit at once",
    "n_deliveries": "number of spans of sending time that are committed one by one",
}


@dataclass(frozen=True)
class Program:
    """A CLI program that exposes the jobs in ``modules`` as subcommands."""

    name: str
    purpose: str
    modules: Sequence[ModuleType]
    option_help: Mapping[str, str]


RETAIL = Program(
    "tillworth", "Customer churn and lifetime value on Spark.", JOB_MODULES, OPTION_HELP
)


def jobs(program: Program = RETAIL) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function that takes ``(spark, source)`` and returns a DataFrame."""
    return {
        name: member
        for module in program.modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def build_parser(program: Program = RETAIL) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program.name, description=program.purpose)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs(program).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="data folder, input files, or table:NAME"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="result rows to print (default: 10)"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if is_dataclass(parameter.default):
                for setting, help_text in _get_field_help(parameter.default).items():
                    _add_option(
                        subparser,
                        setting,
                        getattr(parameter.default, setting),
                        help_text,
                    )
            elif parameter.name != "output":
                _add_option(
                    subparser,
                    parameter.name,
                    parameter.default,
                    program.option_help.get(parameter.name, ""),
                )
    return parser


def main(argv: Sequence[str] | None = None, program: Program = RETAIL) -> int:
    """Run one job. If the job does not write its own output, save its result as a table named after the job."""
    parser = build_parser(program)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    source = options.pop("input")
    n_preview_rows = options.pop("show")
    job = jobs(program)[name]
    parameters = inspect.signature(job).parameters
    for parameter in parameters.values():
        if is_dataclass(parameter.default):
            overrides = {
                setting: options.pop(setting)
                for setting in _get_field_help(parameter.default)
            }
            try:
                options[parameter.name] = replace(parameter.default, **overrides)
            except (TypeError, ValueError) as error:
                parser.error(str(error))
    spark = build_session(f"{program.name} {name}")
    try:
        if "output" in parameters:
            result = job(spark, source, **options)
        else:
            output = Output(spark, options.pop("output"))
            result = output.write(name, job(spark, source, **options))
    except REPORTED_ERRORS as error:
        print(f"{program.name} {name}: {error}", file=sys.stderr)
        return 1
    if n_preview_rows:
        result.show(n_preview_rows)
    return 0


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return (
        takes_source
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def _get_field_help(settings: object) -> dict[str, str]:
    return {
        field.name: field.metadata["meaning"]
        for field in fields(settings)
        if "meaning" in field.metadata
    }


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: object, help_text: str
) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_with_default = f"{help_text} (default: %(default)s)"
    if default is None:
        parser.add_argument(flag, help=help_text)
    elif isinstance(default, Enum):
        choices = "|".join(member.value for member in type(default))
        parser.add_argument(
            flag,
            type=type(default),
            default=default.value,
            metavar=choices,
            help=help_with_default,
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=json.loads,
            default=json.dumps(default),
            metavar="JSON",
            help=help_with_default,
        )
    else:
        parse = default.fromisoformat if isinstance(default, date) else type(default)
        parser.add_argument(flag, type=parse, default=default, help=help_with_default)
