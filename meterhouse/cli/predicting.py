"""Commands for model training, scoring and forecasting on the published fact table."""

from datetime import date

from meterhouse.cli.options import OUTPUT, CommandRegistry, Option, date_option, output
from meterhouse.learning.features import split_by_date
from meterhouse.learning.forecast import forecast_pickups
from meterhouse.learning.regression import DURATION, FARE, RouteRegression
from meterhouse.learning.tipping import TipModel, with_tipped
from meterhouse.model.dimensions import read_dimensions
from meterhouse.reports.views import published_snapshot
from meterhouse.warehouse.store import Warehouse
from meterhouse.warehouse.tables import FACT

_REGRESSIONS = {"fare": FARE, "duration": DURATION}
_KIND = Option("kind", "what the model predicts", choices=[*_REGRESSIONS, "tip"])
_MODEL = Option("--model", "folder of the model", required=True)

command = CommandRegistry()


@command(_KIND, _MODEL, date_option("--before", "learn from trips before this day"))
def train(warehouse: Warehouse, kind: str, model: str, before: date) -> None:
    """Train a fare, duration or tip model and save it to a new folder."""
    snapshot = published_snapshot(warehouse)
    training_trips, _ = split_by_date(snapshot.read(FACT), before)
    if kind in _REGRESSIONS:
        RouteRegression.fit(_REGRESSIONS[kind], training_trips).save(model)
    else:
        TipModel.fit(with_tipped(training_trips, read_dimensions(snapshot))).save(model)


@command(_KIND, _MODEL, date_option("--since", "score trips from this day on"), OUTPUT)
def score(
    warehouse: Warehouse, kind: str, model: str, since: date, to: str | None
) -> None:
    """Score fact rows with a saved model, adding a `prediction` column."""
    _, scoring_trips = split_by_date(published_snapshot(warehouse).read(FACT), since)
    if kind in _REGRESSIONS:
        fitted_model = RouteRegression.load(warehouse.spark, _REGRESSIONS[kind], model)
    else:
        fitted_model = TipModel.load(warehouse.spark, model)
    output(fitted_model.predict(scoring_trips, "prediction"), to)


@command(
    date_option("--last-known-day", "learn from trips up to this day"),
    Option("--days", "how far to look ahead (14)", type=int, default=14),
    OUTPUT,
)
def forecast(
    warehouse: Warehouse, last_known_day: date, days: int, to: str | None
) -> None:
    """Forecast daily pickups per zone."""
    snapshot = published_snapshot(warehouse)
    output(
        forecast_pickups(
            snapshot.read(FACT), read_dimensions(snapshot), last_known_day, days
        ),
        to,
    )
