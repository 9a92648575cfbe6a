"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pkgutil import walk_packages
from typing import Literal, get_args, get_origin

from foreshock import plans, streaming
from foreshock.plans.health.scorecard import is_unhealthy
from foreshock.plans.quality.gates import ValidationFailed
from foreshock.session import build_session
from foreshock.sources.guard import MissingColumns
from foreshock.sources.landing import TableSource

log = logging.getLogger(__name__)

_PARSERS = {
    str: str,
    str | None: str,
    TableSource: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def discover_jobs() -> Iterator[Callable]:
    """Yield the public functions in the job packages that take ``spark`` followed by an input or output directory."""
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and leading_params in (
                    ["spark", "input_dir"],
                    ["spark", "output_dir"],
                ):
                    yield function


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the option for a job parameter. Types that cannot be parsed from text, such as ensembles, keep their defaults."""
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    default = {"run_date": now.date(), "checked_at": now}.get(
        parameter.name, parameter.default
    )
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    optional_kwargs = {"default": default, "help": "default: %(default)s"}
    option_kwargs = (
        {"required": True} if default is parameter.empty else optional_kwargs
    )
    if annotation is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **option_kwargs
        )
    elif get_origin(annotation) is Literal:
        subparser.add_argument(flag, choices=get_args(annotation), **option_kwargs)
    elif parameter.name == "text_models":
        subparser.add_argument(
            flag,
            nargs="+",
            default=(),
            metavar="FOLDER",
            help="ONNX sentiment classifiers to try",
        )
    elif annotation == Sequence[int]:
        subparser.add_argument(flag, nargs="+", type=int, **option_kwargs)
    elif annotation in _PARSERS:
        subparser.add_argument(flag, type=_PARSERS[annotation], **option_kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foreshock", description="Early warning of mass layoffs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in discover_jobs():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show or save its result. Return exit status 1 if an enforced data quality check fails."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foreshock").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (ValidationFailed, MissingColumns) as error:
        log.error("%s", error)
        return 1
    if result is None:
        return 0
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)
    return int(is_unhealthy(result))
