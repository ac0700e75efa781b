"""Helpers for month labels such as `2024-01`, which identify a row's source file."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, lit, lpad, regexp_extract, when

from meterhouse.errors import InvalidMonth

_MONTH_LABEL_PATTERN = "[0-9]{4}-[0-9]{2}"
_CALENDAR_MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


def month_in_name(file_name: str) -> str:
    """Return the first month label in a file name, or '' if there is none."""
    match = re.search(_MONTH_LABEL_PATTERN, file_name)
    return match.group() if match else ""


def is_valid_month(label: str) -> bool:
    """Return whether the label is a valid calendar month (`2024-13` and '' are not)."""
    return re.fullmatch(_CALENDAR_MONTH_PATTERN, label) is not None


def validate_month(label: str) -> None:
    """Raise `InvalidMonth` unless the label is a valid YYYY-MM month."""
    if not is_valid_month(label):
        raise InvalidMonth(f"{label!r} is not a month of the form YYYY-MM")


def extract_month(file_name: Column) -> Column:
    """Extract the month label from a column of file names, like `month_in_name`."""
    return regexp_extract(file_name, _MONTH_LABEL_PATTERN, 0)


def month_number(label: Column) -> Column:
    """Convert a label to a sequential month index, or null if the label is invalid."""
    year = label.substr(1, 4).cast("int")
    month = label.substr(6, 2).cast("int")
    return when(label.rlike(f"^{_CALENDAR_MONTH_PATTERN}$"), year * 12 + month - 1)


def date_to_month_number(date_col: Column) -> Column:
    """Convert a date to the month index used by `month_number`."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(month_index: Column) -> Column:
    """Format a month index as YYYY-MM. Inverse of `month_number`."""
    year = floor(month_index / 12).cast("string")
    month = (month_index % 12 + 1).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))


def date_to_month_label(date_col: Column) -> Column:
    """Format a date or wall-clock timestamp as YYYY-MM."""
    return date_col.cast("date").cast("string").substr(1, 7)
