"""Range joins, as-of joins and neighbour counts over time that avoid a cross join per key.

Times must be non-negative integers. They are grouped into bins, and rows near a boundary are
replicated to the adjacent bin, so that even a heavily skewed key splits into many small,
independent partitions. Times and bins come first in key lists, because Spark sorts fastest
when the leading column has high cardinality.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterhouse.functions.wallclock import integer_divide
from meterhouse.operators.frames import union_all

# Bin width as a multiple of the tolerance. Wider bins replicate fewer rows but hold more each.
_BIN_SIZE_FACTOR = 6


def count_neighbours(
    df: DataFrame, keys: Sequence[str], ts_col: str, tolerance: int
) -> DataFrame:
    """Count the `rows` per key and timestamp, and each row's `neighbours` within `tolerance`.

    The count is the difference of two running totals, so its cost does not grow with density.
    """
    counts = df.groupBy(*keys, ts_col).agg(count("*").alias("rows"))
    ts = col(ts_col)
    window = Window.partitionBy("_block", *keys).orderBy(ts_col)

    def count_up_to(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum("rows").over(frame), lit(0))

    return (
        counts.withColumn(
            "_block", _explode_time_bins(ts - tolerance, ts + tolerance, tolerance)
        )
        .withColumn(
            "neighbours", count_up_to(tolerance) - count_up_to(-tolerance - 1) - 1
        )
        .filter(col("_block") == _time_bin(ts, tolerance))
        .drop("_block")
    )


def join_asof_forward(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value: str,
    tolerance: int,
) -> DataFrame:
    """Forward as-of join each probe to the first event with its key, 0 to `tolerance` later.

    Adds the event's `value` (the lowest if timestamps tie) and the time `gap` to it. Both are
    null if no event matches. Requires a single shuffle.
    """
    ts = col(ts_col)
    combined = union_all(
        [
            probes.withColumn("_block", _time_bin(ts, tolerance)),
            events.select(
                *keys,
                ts_col,
                value,
                _explode_time_bins(ts - tolerance, ts, tolerance).alias("_block"),
            ).withColumn("_event", lit(True)),
        ]
    )
    forward_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(ts.desc(), desc_nulls_last(value))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidates = combined.withColumns(
        {
            "_next": last(value, ignorenulls=True).over(forward_window),
            "gap": F.min(when(isnotnull(value), ts)).over(forward_window) - ts,
        }
    )
    is_match = reduce(and_, map(isnotnull, keys), col("gap") <= tolerance)
    return candidates.filter(isnull("_event")).select(
        *probes.columns,
        when(is_match, col("_next")).alias(value),
        when(is_match, col("gap")).alias("gap"),
    )


def find_pairs_within_tolerance(
    df: DataFrame, keys: Sequence[str], ts_cols: Sequence[str], tolerance: int
) -> DataFrame:
    """Find pairs of distinct rows with null-safe equal keys and all `ts_cols` within `tolerance`.

    The earlier row keeps its column names and the other's are prefixed with `other_`. Only rows in
    the same or adjacent bins of every time column are compared, so cost scales with output size.
    """

    def build_join_key(bins: Iterable[Column | str]) -> Column:
        return xxhash64(*keys, *bins).alias("_cell")

    left = df
    for ts_col in ts_cols:
        lookback = 0 if ts_col == ts_cols[0] else tolerance
        bins = _explode_time_bins(
            col(ts_col) - lookback, col(ts_col) + tolerance, tolerance
        )
        left = left.withColumn(f"_block_{ts_col}", bins)
    left = left.select(
        build_join_key(f"_block_{ts_col}" for ts_col in ts_cols), *df.columns
    )
    right = df.select(
        build_join_key(_time_bin(col(ts_col), tolerance) for ts_col in ts_cols),
        *(col(name).alias(f"other_{name}") for name in df.columns),
    )
    order_by = [
        *ts_cols,
        *(name for name in df.columns if name not in (*keys, *ts_cols)),
    ]
    conditions = [
        struct(*order_by)
        < struct(*(col(f"other_{name}").alias(name) for name in order_by)),
        *(equal_null(key, f"other_{key}") for key in keys),
        *(
            F.abs(col(ts_col) - col(f"other_{ts_col}")) <= tolerance
            for ts_col in ts_cols
        ),
    ]
    return (
        left.join(right.hint("merge"), "_cell")
        .filter(reduce(and_, conditions))
        .drop("_cell")
    )


def match_events_to_last_probe(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value: str,
    tolerance: int,
) -> DataFrame:
    """Return each event's `value` and, as `claimant`, the `value` of its latest matching probe.

    Probes match as in `join_asof_forward`, with timestamp ties broken by the lowest value. The
    selected probe sorts immediately before the event, so a single shuffle is enough.
    """
    ts = col(ts_col)
    is_probe = col("_probe").isNotNull()
    cols = (*keys, ts_col, value)
    combined = union_all(
        [events.select(*cols), probes.select(*cols, expr("true AS _probe"))]
    )
    # Replicate events across bin boundaries too, since the replicated probes may match them.
    combined = combined.withColumn(
        "_block", _explode_time_bins(ts, ts + tolerance, tolerance)
    )
    window = Window.partitionBy("_block", *keys).orderBy(
        ts_col, when(is_probe, col(value)).desc_nulls_last(), value
    )
    gap = ts - lag(when(is_probe, ts)).over(window)
    is_match = reduce(and_, map(isnotnull, keys), gap <= tolerance)
    return (
        # Repartition first to keep the derived sort columns out of the shuffle.
        combined.repartition("_block", *keys)
        .withColumn("claimant", when(is_match, lag(value).over(window)))
        .filter(~is_probe & (col("_block") == _time_bin(ts, tolerance)))
        .select(value, "claimant")
    )


def _time_bin(ts: Column, tolerance: int) -> Column:
    return integer_divide(ts, max(1, tolerance * _BIN_SIZE_FACTOR))


def _explode_time_bins(start: Column, end: Column, tolerance: int) -> Column:
    return explode(sequence(_time_bin(start, tolerance), _time_bin(end, tolerance)))
