"""Deduplicate rows across micro-batches, using state that never expires."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from meterhouse.functions.months import date_to_month_label
from meterhouse.functions.wallclock import isin_dates
from meterhouse.operators.shares import join_repartitioned, estimate_partition_count
from meterhouse.warehouse.store import Change, Snapshot
from meterhouse.warehouse.tables import Table


class DedupStateStore:
    """A stream's deduplication state: one row per `key`, partitioned by pickup month."""

    def __init__(self, name: str, key: Sequence[str], columns: Mapping[str, str]):
        self.key = list(key)
        self.table = Table(
            name,
            {**columns, "pickup_date": "date", "pickup_month": "string"},
            partition_by="pickup_month",
        )

    def on(self, snapshot: Snapshot, dates: Sequence[date]) -> DataFrame:
        """Read the state for the given pickup dates, pruning the other months' partitions."""
        return snapshot.read(self.table, months_of(dates)).filter(
            isin_dates("pickup_date", dates)
        )

    def record(
        self,
        change: Change,
        df: DataFrame,
        dates: Sequence[date],
        raw_df: DataFrame | None = None,
    ) -> DataFrame:
        """Append the rows whose keys are not yet in the state, and return them.

        `df` must have unique keys and pickup dates within `dates`. Pass its source as `raw_df` to
        estimate the partition count without computing `df` twice.
        """
        new_df = df
        if change.parts(self.table, months_of(dates)):
            seen_df = self.on(change, dates).select(*self.key, lit(True).alias("_seen"))
            n_partitions = estimate_partition_count(
                df if raw_df is None else raw_df, seen_df
            )
            new_df = join_repartitioned(
                df, seen_df, self.key, n_partitions, "left"
            ).filter(isnull("_seen"))
        return change.append(
            self.table,
            new_df.withColumn("pickup_month", date_to_month_label(col("pickup_date"))),
        )


def months_of(dates: Iterable[date]) -> set[str]:
    return {f"{day:%Y-%m}" for day in dates}
