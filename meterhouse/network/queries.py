"""Graph analyses over an archive's first delivery."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.model.layers import Layers
from meterhouse.network.balancing import balanced_matrix
from meterhouse.network.communities import service_areas
from meterhouse.network.pagerank import hub_scores
from meterhouse.network.travel_times import travel_time_table


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the trip flow graph."""
    return hub_scores(Layers(spark, data_dir).slim_fact)


def zone_shortest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times between zones, using legs with enough observed trips."""
    layers = Layers(spark, data_dir)
    return travel_time_table(layers.fact, layers.dimensions)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones that are densely connected by trips."""
    layers = Layers(spark, data_dir)
    return service_areas(layers.slim_fact, layers.dimensions)


def od_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the historical origin-destination matrix to the latest month's zone totals."""
    return balanced_matrix(Layers(spark, data_dir).fact)
