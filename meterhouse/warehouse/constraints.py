"""Primary key and not-null constraints, which Parquet does not enforce by itself."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if

from meterhouse.errors import ConstraintViolation
from meterhouse.operators.frames import union_all
from meterhouse.warehouse.tables import Table


def constraint_report(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count `violations` per `table_name` and `rule`. Empty tables are omitted."""
    duplicate_count = F.count("key") - count_distinct("key")
    return (
        union_all(
            [_explode_constraint_checks(table, df) for table, df in tables.items()]
        )
        .groupBy("table_name", "rule")
        .agg((count_if("missing") + duplicate_count).alias("violations"))
    )


def enforce_constraints(tables: Mapping[Table, DataFrame]) -> None:
    """Raise ConstraintViolation listing every violated constraint, if there are any."""
    if message := describe_violations(constraint_report(tables)):
        raise ConstraintViolation(message)


def describe_violations(report_df: DataFrame) -> str:
    """Return a one-line summary of the violations, or an empty string if there are none."""
    violations = report_df.filter("violations > 0").collect()
    return "; ".join(
        f"{name}: {count} row(s) break '{rule}'" for name, rule, count in violations
    )


def _explode_constraint_checks(table: Table, df: DataFrame) -> DataFrame:
    """Emit one row per input row and `rule`, with a uniqueness `key` or a `missing` null flag."""
    key = table.primary_key
    checks = [f"'{key} is unique', string({key}), false"]
    checks += [
        f"'{name} is not null', NULL, isnull({name})" for name in (key, *table.not_null)
    ]
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(checks)}, {', '.join(checks)}) AS (rule, key, missing)",
    )
