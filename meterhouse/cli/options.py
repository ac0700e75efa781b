"""Command registration, shared CLI options and output handling."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from meterhouse.sources.parquet import write_parquet

MAX_PRINTED_ROWS = 200


class Option:
    """A command-line argument definition for `ArgumentParser.add_argument`."""

    def __init__(self, flag: str, help_text: str, **settings):
        self.flag = flag
        self.settings = {"help": help_text, **settings}


class CommandRegistry:
    """A decorator that registers command handlers, each called with the warehouse and options."""

    def __init__(self):
        self.registered: dict[Callable, tuple[Option, ...]] = {}

    def __call__(self, *options: Option) -> Callable[[Callable], Callable]:
        def register(handler: Callable) -> Callable:
            self.registered[handler] = options
            return handler

        return register


def date_option(flag: str, help_text: str, default: date | None = None) -> Option:
    """Create a YYYY-MM-DD date option, which is required unless it has a default."""
    return Option(
        flag, help_text, type=date.fromisoformat, default=default, required=not default
    )


LANDING = Option("--landing", "folder of monthly trip files", required=True)
MONTH = Option("--month", "file month as YYYY-MM", required=True)
ZONES = Option("--zones", "zone lookup CSV", required=True)
OUTPUT = Option(
    "--to", f"new Parquet folder for all rows, instead of printing {MAX_PRINTED_ROWS}"
)


def output(df: DataFrame, folder: str | None = None) -> None:
    """Write all rows to `folder` as Parquet, or print the first rows if no folder is given."""
    if folder:
        write_parquet(df, folder)
    else:
        df.show(MAX_PRINTED_ROWS, truncate=False)
