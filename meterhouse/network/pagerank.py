"""Identify hub zones using PageRank with trip counts as edge weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from meterhouse.errors import NotConverged
from meterhouse.functions.measures import sum_if, sum_if_or_zero
from meterhouse.network.flows import zone_flows, zone_traffic
from meterhouse.sources.scratch import materialize

# Number of iterations in one query plan before scores are materialized and checked for convergence.
ITERATIONS_PER_BATCH = 8
MAX_BATCHES = 100


def hub_scores(
    fact: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each zone's traffic and PageRank `score`, with an L1 error below `tolerance`.

    Dangling nodes (zones with no outbound trips) distribute their score uniformly. This only adds
    to the teleport term, which scales the fixed point without changing its proportions. The term
    is therefore held constant within a batch of iterations, and scores are normalized afterwards.
    """
    flows = zone_flows(fact)
    zones = materialize(zone_traffic(flows), "zones")
    edges = materialize(_build_transitions(flows, zones), "transitions")
    zone_count = max(1, zones.count())
    scores = zones.withColumn("score", lit(1 / zone_count))
    dangling_mass = 0.0
    for _ in range(MAX_BATCHES):
        teleport = (1 - damping + damping * dangling_mass) / zone_count
        for _ in range(ITERATIONS_PER_BATCH):
            scores = _update_scores(scores, edges, teleport, damping)
        scores = materialize(zones.join(scores, "zone_key"), "scores")
        total, dangling_mass, l1_delta = scores.agg(
            coalesce(F.sum("score"), lit(1.0)),
            sum_if_or_zero(col("out_trips") == 0, "score"),
            zeroifnull(F.sum(F.abs(col("score") - col("previous")))),
        ).first()
        scores = scores.withColumn("score", col("score") / total).drop("previous")
        dangling_mass /= total
        if 2 * l1_delta / total * damping / (1 - damping) < tolerance:
            return scores
    raise NotConverged(f"PageRank still moves by {l1_delta:g} per step")


def _build_transitions(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute transition probabilities (`share`). Zero-weight self-loops retain every zone."""
    origins = zones.withColumnRenamed("zone_key", "origin")
    out_edges = (
        flows.filter("origin <> destination")
        .join(origins, "origin")
        .selectExpr("origin AS zone_key", "destination", "trips / out_trips AS share")
    )
    return out_edges.union(
        zones.selectExpr("zone_key", "zone_key AS destination", "0D AS share")
    )


def _update_scores(
    scores: DataFrame, edges: DataFrame, teleport: float, damping: float
) -> DataFrame:
    contributions = F.sum(col("score") * col("share"))
    return (
        scores.join(edges, "zone_key")
        .groupBy("destination")
        .agg(
            (contributions * damping + teleport).alias("score"),
            sum_if(col("zone_key") == col("destination"), "score").alias("previous"),
        )
        .withColumnRenamed("destination", "zone_key")
    )
