"""Cross-table consistency checks that complement the quality gates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from meterhouse.errors import CheckFailure
from meterhouse.model.dimensions import read_dimensions
from meterhouse.model.trips import filter_resolvable, to_fact
from meterhouse.operators.comparing import unmatched_rows
from meterhouse.operators.frames import union_all
from meterhouse.operators.joins import look_up
from meterhouse.warehouse.constraints import constraint_report, describe_violations
from meterhouse.warehouse.store import Snapshot
from meterhouse.warehouse.tables import FACT, QUARANTINE, SILVER, Table


def integrity_report(snapshot: Snapshot) -> DataFrame:
    """Return one row per `table_name` and `rule`, with the failing row count in `violations`.

    Checks the dimension constraints, the dropoff zone foreign key (which no gate covers), that the
    fact table matches silver (a merge by key breaks this), and that no quarantined rows are ready
    to be replayed.
    """
    dimensions = read_dimensions(snapshot)
    fact = snapshot.read(FACT)
    dropoff_orphans = look_up(
        fact, dimensions.zone_as("dropoff"), "dropoff_zone_key", "left_anti"
    )
    resolvable = filter_resolvable(snapshot.read(QUARANTINE), dimensions)
    silver_diff = unmatched_rows(fact, to_fact(snapshot.read(SILVER)), "source_month")
    diff_count_expr = "zeroifnull(sum(only_left + only_right))"

    def count_violations(
        table: Table, rule: str, df: DataFrame, count_expr: str = "count(*)"
    ) -> DataFrame:
        return df.agg(lit(table.name), lit(rule), expr(count_expr)).toDF(
            "table_name", "rule", "violations"
        )

    return union_all(
        [
            constraint_report(dimensions.by_table()),
            count_violations(FACT, "dropoff_zone_key is in dim_zone", dropoff_orphans),
            count_violations(
                FACT, "rows are those of silver_trips", silver_diff, diff_count_expr
            ),
            count_violations(QUARANTINE, "rows do not resolve", resolvable),
        ]
    )


def enforce_integrity(snapshot: Snapshot) -> None:
    """Raise CheckFailure listing every violated rule in `integrity_report`."""
    if error_message := describe_violations(integrity_report(snapshot)):
        raise CheckFailure(error_message)
