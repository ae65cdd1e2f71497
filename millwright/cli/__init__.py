"""Run the jobs and queries from a shell or a scheduler.

--source is a data folder with one <name>.parquet per input table, or the JDBC URL of a database, and --target is a
warehouse. If an optional --source is omitted, the sensor log and master data are read from the warehouse.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from millwright.cli import reading, writing
from millwright.cli.options import ARGUMENTS, Command, Run


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millwright", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = [
        obj
        for module in (reading, writing)
        for obj in vars(module).values()
        if isinstance(obj, Command)
    ]
    for handler, usage in commands:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        for token in usage:
            required_kwargs = {"required": True} if token.startswith("--") else {}
            subparser.add_argument(
                token.strip("[]"), **ARGUMENTS[token.strip("[]")], **required_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    result = options.command(Run(options))
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        (result.orderBy("place") if "place" in result.columns else result).show(
            50, truncate=60
        )
    elif isinstance(result, Row):
        print("\n".join(f"{name}: {value}" for name, value in result.asDict().items()))
    elif result is not None:
        print(result)
