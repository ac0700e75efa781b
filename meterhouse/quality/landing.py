"""Row-level reconciliation of the raw table against the source files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from meterhouse.errors import CheckFailure
from meterhouse.operators.comparing import unmatched_rows
from meterhouse.operators.frames import roll_up_sums, union_all
from meterhouse.sources.scratch import materialize
from meterhouse.sources.trip_files import list_trip_files, read_trip_files
from meterhouse.warehouse.store import Warehouse
from meterhouse.warehouse.tables import RAW

_COUNTS = ("file_rows", "stored_rows", "missing_rows", "surplus_rows")


def audit_landing(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Return file, stored, missing and surplus row counts with a `status` per source month.

    The status is 'not_loaded' if raw has no rows, 'no_file' if the files have none, 'stale' if any
    row or its duplicate count differs, and 'ok' otherwise. The audit is read-only.
    """
    spark, month_col = warehouse.spark, "source_month"
    source = read_trip_files(spark, list_trip_files(spark, landing_dir))
    raw = warehouse.read(RAW)
    partial_counts = [
        source.groupBy(month_col).agg(count("*").alias("file_rows")),
        raw.groupBy(month_col).agg(count("*").alias("stored_rows")),
        unmatched_rows(source, raw, month_col).toDF(
            month_col, "missing_rows", "surplus_rows"
        ),
    ]
    status = (
        when(col("stored_rows") == 0, "not_loaded")
        .when(col("file_rows") == 0, "no_file")
        .when(col("missing_rows") + col("surplus_rows") > 0, "stale")
        .otherwise("ok")
    )
    return (
        roll_up_sums(union_all(partial_counts), [month_col], _COUNTS)
        .fillna(0)
        .withColumn("status", status)
    )


def enforce_landing(
    warehouse: Warehouse,
    landing_dir: str,
    show: Callable[[DataFrame], None] | None = None,
) -> None:
    """Pass the audit report to `show`, then raise CheckFailure listing any months not 'ok'."""
    report = materialize(audit_landing(warehouse, landing_dir), "landing-audit")
    if show:
        show(report)
    if mismatches := sorted(
        report.filter("status != 'ok'").select("source_month", "status").collect()
    ):
        months = ", ".join(
            f"{month or 'no month'} ({status})" for month, status in mismatches
        )
        raise CheckFailure(f"the raw table does not match the files: {months}")
