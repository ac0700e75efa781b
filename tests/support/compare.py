"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

ARCHIVE_TABLES = (
    "trip_feed",
    "trip_feed_legacy",
    "trip_redelivery",
    "zone_lookup",
    "zone_lookup_next",
    "zone_csv_lines",
    "payment_codes",
    "vendor_codes",
)

# Rounded ratios of floating-point sums. At a rounding tie, summation order decides the last digit.
ROUNDED_RATIOS = (
    "avg_fare_per_mile",
    "tip_rate_when_tipped_pct",
    "blended_tip_rate_pct",
)

# Small differences of large floating-point sums, which lose precision to cancellation.
DIFFERENCES = ("volume_effect", "price_effect", "mix_effect")


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the archive tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in ARCHIVE_TABLES:
            connection.from_arrow(
                pq.read_table(Path(data_dir, f"{table}.parquet"))
            ).create(table)
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = _as_arrow(result)
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, tolerating floating-point summation error."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_same_value, actual.column_names, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _sort_rows(rows) -> list[tuple]:
    def value_sort_key(value) -> tuple:
        return (2, 0) if value is None else (1, 0) if value != value else (0, value)

    def row_sort_key(row: Sequence) -> list:
        return [value_sort_key(value) for value in row]

    return sorted(rows, key=row_sort_key)


def _same_value(column: str, got, wanted) -> bool:
    if not (isinstance(got, float) and isinstance(wanted, float)):
        return got == wanted
    if math.isnan(got) or math.isnan(wanted):
        return math.isnan(got) and math.isnan(wanted)
    tolerance = (
        0.01 if column in ROUNDED_RATIOS else 1e-6 if column in DIFFERENCES else 0
    )
    return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9 + tolerance)
