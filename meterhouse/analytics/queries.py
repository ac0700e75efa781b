"""Revenue, route, demand and fleet queries over an archive's initial batch."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.analytics import demand, fleet, revenue, routes
from meterhouse.model.layers import Layers


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, revenue and miles by source month, borough and zone, with all subtotals."""
    layers = Layers(spark, data_dir)
    return revenue.rollup_by_place(layers.fact, layers.dimensions)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each borough's month-over-month revenue change into volume, price and mix."""
    layers = Layers(spark, data_dir)
    return revenue.bridge_months(layers.fact, layers.dimensions)


def top_trips_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five trips by total amount per pickup zone and source month."""
    return revenue.highest_charges(Layers(spark, data_dir).fact)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly origin-destination matrix between boroughs."""
    layers = Layers(spark, data_dir)
    return routes.borough_flows(layers.fact, layers.dimensions)


def od_travel_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duration, distance and fare percentiles for each zone pair."""
    return routes.route_percentiles(Layers(spark, data_dir).fact)


def od_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranks of each month's ten busiest zone pairs with the previous month."""
    layers = Layers(spark, data_dir)
    return routes.rank_movement(layers.fact, layers.dimensions)


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and peak pickups per borough for each hour of the week."""
    layers = Layers(spark, data_dir)
    return demand.weekly_rhythm(layers.slim_fact, layers.dimensions)


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly dropoffs minus pickups per zone, with a daily running total."""
    return demand.hourly_net_flow(Layers(spark, data_dir).slim_silver)


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips on the same route that start within five minutes of each other."""
    return demand.sharing_potential(Layers(spark, data_dir).slim_silver)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day."""
    return fleet.daily_peak_load(Layers(spark, data_dir).slim_silver)


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time from each dropoff to the next pickup in the same zone."""
    return fleet.next_pickups(Layers(spark, data_dir).slim_silver)


def trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chains of consecutive trips that one cab could have driven."""
    return fleet.cab_runs(Layers(spark, data_dir).slim_silver)
