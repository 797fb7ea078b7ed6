"""Command-line interface: `python -m touchline <query> <data_dir> [options]`."""

import argparse
import dataclasses
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from touchline.models.forest import ForestSettings
from touchline.queries.registry import QUERIES
from touchline.session import build_session

# Parsers for the query parameters exposed as CLI options, keyed by type annotation.
_OPTION_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    datetime.date: datetime.date.fromisoformat,
    Sequence[int]: lambda text: [int(number) for number in text.split(",")],
    Sequence[str]: lambda text: text.split(","),
}
_FOREST_DEFAULTS = dataclasses.asdict(ForestSettings())


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] = QUERIES
) -> None:
    """Run the selected query and either show its first rows or write the full result as Parquet."""
    options = vars(_build_parser(queries).parse_args(argv))
    query_name, master, spark_conf, result_path, num_rows = map(
        options.pop, ("query", "master", "conf", "result", "show")
    )
    if forest_options := {
        name: options.pop(name) for name in _FOREST_DEFAULTS if name in options
    }:
        options["settings"] = ForestSettings(**forest_options)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    result_df = queries[query_name](build_session(master, dict(spark_conf)), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(num_rows, truncate=40)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser(queries: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Run a query on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=query.__doc__)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, as key=value",
        )
        subparser.add_argument(
            "--result", help="a new folder to write the returned rows to, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many rows to print without --result",
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            if parameter.annotation is ForestSettings:
                for field, default in _FOREST_DEFAULTS.items():
                    _add_option(subparser, field, int, default)
            elif parameter.annotation in _OPTION_PARSERS:
                _add_option(
                    subparser,
                    parameter.name,
                    _OPTION_PARSERS[parameter.annotation],
                    parameter.default,
                )
    return parser


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    parse_value: Callable[[str], object],
    default: object,
) -> None:
    default_label = (
        "scratch space, removed on exit" if name == "output_dir" else default
    )
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=parse_value,
        default=default,
        help=f"default: {default_label}",
    )
