"""Command-line interface that exposes each job as a subcommand and its keyword arguments as options."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from enum import Enum
from importlib import import_module
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from heatledger.operators.parameters import ParameterError
from heatledger.plans.folders.run import ReportFolderError
from heatledger.session import build_session

JOB_PACKAGES = (
    "heatledger.plans",
    "heatledger.models",
    "heatledger.sources",
    "heatledger.streaming",
)


def discover_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Callable]:
    """Return the jobs in ``packages``, keyed by name.

    A job is a public function that returns a DataFrame or StreamingQuery. It takes ``spark`` and usually ``source``;
    all other parameters are keyword-only.
    """
    jobs = {}
    for package in packages:
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        ):
            jobs.update(inspect.getmembers(import_module(module.name), _is_job))
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    spec = inspect.getfullargspec(member)
    has_job_return_type = spec.annotations.get("return") in (DataFrame, StreamingQuery)
    return has_job_return_type and spec.args in (["spark"], ["spark", "source"])


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="heatledger", description="Grade thermal inspections and issue protocols."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
        if job.__annotations__["return"] is DataFrame:
            subparser.add_argument(
                "--save",
                help="write the result to this new Parquet folder instead of showing it",
            )
    return parser


def _get_parameters(func: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(func).parameters.values()
        if param.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for param in _get_parameters(func):
        param_type = param.annotation
        if is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        settings = _get_option_settings(
            get_args(param_type)[0] if isinstance(param_type, UnionType) else param_type
        )
        if param.default is param.empty:
            settings["required"] = True
        else:
            settings.update(default=param.default, help="default: %(default)s")
        parser.add_argument("--" + param.name.replace("_", "-"), **settings)


def _get_option_settings(kind: type) -> dict:
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if kind in (date, datetime):
        return {"type": kind.fromisoformat}
    if get_origin(kind) is Mapping:
        return {"action": _NamedValues, "nargs": "*", "metavar": "NAME=VALUE"}
    if get_origin(kind) is Sequence:
        return {**_get_option_settings(get_args(kind)[0]), "nargs": "+"}
    if issubclass(kind, Enum):
        return {"type": kind, "choices": list(kind)}
    return {"type": kind}


class _NamedValues(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _build_arguments(func: Callable, args: argparse.Namespace) -> dict:
    kwargs = {}
    for param in _get_parameters(func):
        param_type = param.annotation
        value = (
            param_type(**_build_arguments(param_type, args))
            if is_dataclass(param_type)
            else getattr(args, param.name)
        )
        kwargs[param.name] = value
    return kwargs


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run one job. Await termination of a streaming query; save a DataFrame or show its first rows."""
    jobs = discover_jobs(packages)
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        result = job(
            build_session(f"heatledger {args.job}"), **_build_arguments(job, args)
        )
    except (ParameterError, ReportFolderError) as error:
        parser.exit(2, f"heatledger: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show()
