"""Registry of audits and analyses that depend only on warehouse tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from meterhouse.analytics import demand, fleet, revenue, routes
from meterhouse.learning import faults, profiles
from meterhouse.model.dimensions import Dimensions, read_dimensions
from meterhouse.network import balancing, communities, pagerank, travel_times
from meterhouse.quality import (
    billing,
    deliveries,
    differences,
    drift,
    funnel,
    lookups,
    timeliness,
)
from meterhouse.quality.gates import gate_report
from meterhouse.reports import star
from meterhouse.sketches import feed, sampling
from meterhouse.warehouse.store import Snapshot
from meterhouse.warehouse.tables import FACT, QUARANTINE, RAW, SILVER

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "gate-report": gate_report,
    "cleaning-funnel": funnel.monthly_funnel,
    "rule-counts": funnel.rule_counts,
    "repeated-trips": funnel.repeated_trips,
    "column-profile": deliveries.column_profile,
    "month-volumes": timeliness.month_volumes,
    "day-coverage": timeliness.day_coverage,
    "late-arrivals": timeliness.arrival_matrix,
    "rebuild-differences": differences.rebuild_differences,
    "code-coverage": lookups.code_coverage,
    "quarantine-causes": lookups.quarantine_causes,
    "reversals": billing.match_reversals,
    "net-revenue": billing.net_revenue,
    "near-duplicates": billing.near_duplicates,
    "unusual-fares": billing.unusual_fares,
    "tip-capture": billing.tip_capture,
    "monthly-drift": drift.monthly_drift,
    "demand-drops": drift.demand_drops,
    "calendar-series": star.calendar_series,
    "report-reconciliation": star.reconcile_reports,
    "revenue-rollup": revenue.rollup_by_place,
    "revenue-bridge": revenue.bridge_months,
    "highest-charges": revenue.highest_charges,
    "borough-flows": routes.borough_flows,
    "route-percentiles": routes.route_percentiles,
    "rank-movement": routes.rank_movement,
    "weekly-rhythm": demand.weekly_rhythm,
    "net-flow": demand.hourly_net_flow,
    "sharing-potential": demand.sharing_potential,
    "peak-load": fleet.daily_peak_load,
    "next-pickups": fleet.next_pickups,
    "cab-runs": fleet.cab_runs,
    "hub-scores": pagerank.hub_scores,
    "travel-times": travel_times.travel_time_table,
    "service-areas": communities.service_areas,
    "balanced-matrix": balancing.balanced_matrix,
    "distinct-counts": feed.distinct_estimates,
    "raw-quantiles": feed.measure_quantiles,
    "heavy-pairs": feed.heavy_pairs,
    "sample": sampling.stratified_sample,
    "zone-types": profiles.cluster_zones,
    "meter-faults": faults.fault_scores,
}

# Maps each analysis parameter name to the table passed for it.
TABLES = {
    "raw": RAW,
    "silver": SILVER,
    "quarantine": QUARANTINE,
    "fact": FACT,
    "sketches": feed.MONTH_SKETCHES,
}


def required_inputs(name: str) -> list[str]:
    """Return an analysis's required parameter names, each a key of `TABLES` or 'dimensions'."""
    parameters = inspect.signature(ANALYSES[name]).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def run_analysis(snapshot: Snapshot, name: str) -> DataFrame:
    """Run an analysis with its default thresholds, resolving input tables by parameter name."""

    def read_input(parameter: str) -> DataFrame | Dimensions:
        if parameter == "dimensions":
            return read_dimensions(snapshot)
        snapshot.require(TABLES[parameter])
        return snapshot.read(TABLES[parameter])

    return ANALYSES[name](*map(read_input, required_inputs(name)))
