"""Run any of the library's queries or jobs from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cartlore.session import build_session
from cartlore.sources.formats import FORMATS, export

RETAIL_PACKAGES = (
    "cartlore.analytics",
    "cartlore.models",
    "cartlore.plans",
    "cartlore.quality",
    "cartlore.streaming",
)

_QUERY_SUFFIX = "_query"

# argparse settings for the optional parameters of the ``*_query`` functions.
_OPTIONS = {
    "output_dir": {
        "required": True,
        "help": "folder for the job's tables; give it again to resume",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "day up to which recency is counted (default: %(default)s)",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "earlier day to compare with (default: %(default)s)",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first day that the model may not see (default: %(default)s)",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look for new files at an interval such as '5 minutes'",
    },
    "months": {"nargs": "+", "metavar": "YYYY-MM", "help": "rewrite only these months"},
    "period": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "first and last day to report on",
    },
    "segment": {"help": "customer segment to report on (default: %(default)s)"},
    "category": {"help": "product category to report on (default: %(default)s)"},
}


def find_queries(
    packages: Sequence[str] = RETAIL_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Discover all ``<name>_query`` functions in the packages, keyed by ``<name>``."""
    modules = (
        importlib.import_module(info.name)
        for package in packages
        for info in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        )
        if not info.name.endswith("__main__")
    )
    return {
        name.removesuffix(_QUERY_SUFFIX): function
        for module in modules
        for name, function in vars(module).items()
        if name.endswith(_QUERY_SUFFIX)
    }


def build_parser(packages: Sequence[str] = RETAIL_PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and a flag for each of its optional parameters."""
    parser = argparse.ArgumentParser(prog="cartlore", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in find_queries(packages).items():
        description = inspect.getdoc(query).replace("``", "")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(query=query)
        command.add_argument(
            "data_dir", help="folder holding the input tables as <name>.<format>"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder instead of showing it",
        )
        command.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="format in which to save the result",
        )
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                flag, default=parameter.default, **_OPTIONS[parameter.name]
            )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = RETAIL_PACKAGES
) -> None:
    """Run the selected query, and save its result or show the first rows."""
    options = vars(build_parser(packages).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartlore").setLevel(logging.INFO)
    query = options.pop("query")
    output_path = options.pop("save")
    file_format = options.pop("format")
    result = query(build_session(options.pop("local")), **options)
    if output_path:
        export(result, output_path, file_format)
    else:
        result.show(truncate=40)
