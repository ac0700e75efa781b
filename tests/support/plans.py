"""Helpers for inspecting the physical plans of DataFrames that have not been executed yet."""

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def count_shuffles(df: DataFrame) -> int:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return len(re.findall(r"Exchange (hash|range)partitioning", plan.getvalue()))


def count_python_operators(df: DataFrame) -> int:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return len(re.findall(r"EvalPython|MapInArrow|MapInPandas", plan.getvalue()))
