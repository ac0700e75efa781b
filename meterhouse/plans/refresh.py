"""Full refresh: load monthly files and a zone lookup, run quality gates and publish reports.

Each stage commits its tables together with its completion status, so an interrupted refresh can
resume from the stored tables. Reports are pinned to the previous build until the last stage.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from meterhouse.errors import MissingInput, StageFailure
from meterhouse.model import dimensions as dims
from meterhouse.plans.steps import loading, write_fact, write_raw, write_silver
from meterhouse.quality.gates import enforce_gates, enforce_lineage
from meterhouse.reports.views import pin_views, publish_views, unpin_views
from meterhouse.sources.trip_files import read_trip_files, require_trip_files
from meterhouse.sources.zone_csv import read_zone_csv
from meterhouse.warehouse.store import Change, Snapshot, Warehouse
from meterhouse.warehouse.tables import FACT, RAW, SILVER

log = logging.getLogger(__name__)

_FINISHED_STAGES_KEY = "finished_stages"


@dataclass(frozen=True)
class Inputs:
    """Input paths and date range for a refresh. Paths are required only for stages that run."""

    landing: str | None = None
    zone_csv: str | None = None
    payment_codes: str | None = None
    vendor_codes: str | None = None
    first_day: date = dims.FIRST_DAY
    last_day: date = dims.LAST_DAY


def _raw_stage(change: Change, inputs: Inputs) -> None:
    files = require_trip_files(change.spark, inputs.landing)
    write_raw(change, read_trip_files(change.spark, files))


def _dimensions_stage(change: Change, inputs: Inputs) -> None:
    if not inputs.zone_csv:
        raise MissingInput("no zone lookup was given")
    spark = change.spark
    dimensions = dims.Dimensions(
        read_zone_csv(spark, inputs.zone_csv),
        dims.build_date_dimension(spark, inputs.first_day, inputs.last_day),
        dims.load_payment_types(spark, inputs.payment_codes),
        dims.load_vendors(spark, inputs.vendor_codes),
    )
    dims.write_dimensions(change, dimensions)


def _silver_stage(change: Change, _: Inputs) -> None:
    change.require(RAW)
    write_silver(change)


def _fact_stage(change: Change, _: Inputs) -> None:
    change.require(SILVER)
    write_fact(change)


def _gates_stage(change: Change, _: Inputs) -> None:
    change.require(FACT)
    enforce_gates(change.read(RAW), change.read(FACT), dims.read_dimensions(change))


def _reports_stage(change: Change, _: Inputs) -> None:
    if "gates" in unfinished_stages(change):
        raise MissingInput(
            "the tables have not passed the gates since they were last built"
        )
    unpin_views(change)


_STAGES: dict[str, Callable[[Change, Inputs], None]] = {
    "raw": _raw_stage,
    "dimensions": _dimensions_stage,
    "silver": _silver_stage,
    "fact": _fact_stage,
    "gates": _gates_stage,
    "reports": _reports_stage,
}

STAGES = tuple(_STAGES)


def refresh(
    warehouse: Warehouse, inputs: Inputs, stages: Sequence[str] = STAGES
) -> None:
    """Run the given stages (all by default) in order. Raises StageFailure on the first failure."""
    for stage in sorted(stages, key=STAGES.index):
        try:
            with loading(warehouse) as change:
                _STAGES[stage](change, inputs)
                _record_finished(change, stage)
        except Exception as cause:
            raise StageFailure(stage, cause) from cause
        log.info("stage %s finished", stage)
    if "reports" in stages:
        publish_views(warehouse)


def resume(
    warehouse: Warehouse, inputs: Inputs = Inputs(), start: str | None = None
) -> None:
    """Resume a refresh from the `start` stage, which defaults to the first unfinished stage."""
    start = start or next(iter(unfinished_stages(warehouse.snapshot())), STAGES[-1])
    refresh(warehouse, inputs, STAGES[STAGES.index(start) :])


def unfinished_stages(snapshot: Snapshot) -> list[str]:
    """Return the stages that the latest refresh has not finished, in execution order."""
    return [
        stage
        for stage in STAGES
        if stage not in snapshot.notes.get(_FINISHED_STAGES_KEY, [])
    ]


def land_files(warehouse: Warehouse, landing: str) -> None:
    """Run only the raw stage, then fail with a row count if any rows lack a source month."""
    refresh(warehouse, Inputs(landing), ["raw"])
    enforce_lineage(warehouse.read(RAW))


def _record_finished(change: Change, stage: str) -> None:
    """Mark a stage finished. If it wrote tables, invalidate downstream stages and pin the views."""
    finished = set(change.notes.get(_FINISHED_STAGES_KEY, []))
    if change.tables != change.base.tables:
        finished.intersection_update(STAGES[: STAGES.index(stage)])
        pin_views(change)
    change.notes[_FINISHED_STAGES_KEY] = sorted({*finished, stage}, key=STAGES.index)
