"""Build, maintain, check and query a trip warehouse."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from meterhouse.cli import asking, checking, loading, predicting
from meterhouse.cli.options import Option
from meterhouse.errors import MeterhouseError
from meterhouse.session import build_session

_COMMON_OPTIONS = (
    Option("--warehouse", "folder of the warehouse", required=True),
    Option(
        "--conf", "a Spark setting", metavar="KEY=VALUE", action="append", default=[]
    ),
)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="meterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (loading, checking, asking, predicting):
        for handler, options in module.command.registered.items():
            name = handler.__name__.replace("_", "-")
            subparser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            subparser.set_defaults(run=handler)
            for option in (*_COMMON_OPTIONS, *options):
                subparser.add_argument(option.flag, **option.settings)
    return parser
