"""Group zones into service areas using modularity-based community detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from meterhouse.functions.measures import sum_if
from meterhouse.model.dimensions import Dimensions
from meterhouse.network.flows import zone_flows
from meterhouse.operators.frames import roll_up_sums, union_all
from meterhouse.session import run_concurrently
from meterhouse.sources.scratch import materialize


def service_areas(
    fact: DataFrame, dimensions: Dimensions, min_gain: float = 0.001
) -> DataFrame:
    """Cluster zones until no single-zone move or merge raises modularity by more than `min_gain`.

    The greedy search starts from singleton communities and accepts only improvements. If it scores
    below the borough or single-community baseline, it restarts from that baseline. Each
    `community` is labelled with its lowest zone key.
    """
    edges = materialize(_to_undirected_edges(zone_flows(fact)), "edges")
    zones = edges.groupBy("zone_key").agg(F.sum("trips").alias("linked_trips"))
    total_degree = float(edges.agg(F.sum("trips")).first()[0] or 1)
    boroughs = dimensions.zone.selectExpr(
        "location_id AS zone_key", "borough AS community"
    )

    def evaluate(assignment: DataFrame) -> _CommunityAssignment:
        return _CommunityAssignment(assignment, edges, total_degree)

    def optimize(current: _CommunityAssignment) -> _CommunityAssignment:
        while current.best_gain > min_gain:
            candidate = (
                evaluate(current.bold_step()) if current.is_worth_a_bold_step else None
            )
            accepted = (
                candidate
                and candidate.modularity >= current.modularity + current.best_gain
            )
            current = candidate if accepted else evaluate(current.safe_step())
        return current

    best, by_borough = run_concurrently(
        fact.sparkSession,
        lambda: optimize(evaluate(zones.withColumn("community", col("zone_key")))),
        lambda: evaluate(zones.join(boroughs, "zone_key")),
    )
    if best.modularity < by_borough.modularity:
        best = optimize(by_borough)
    if best.modularity < 0:
        best = evaluate(zones.withColumn("community", lit(0)))
    return best.members.withColumn("modularity", lit(max(best.modularity, 0.0)))


class _CommunityAssignment:
    """A zone-to-community assignment with its modularity and candidate moves and merges."""

    def __init__(self, assignment: DataFrame, edges: DataFrame, total_degree: float):
        self._ties = materialize(_ties(assignment, edges, total_degree), "communities")
        is_member = col("community") == col("target")
        self.members = self._ties.filter(is_member).select(
            "zone_key", "linked_trips", "community"
        )

        others_size = col("target_size") - when(is_member, col("zone_size")).otherwise(
            0
        )
        self._moves = (
            self._ties.withColumn(
                "pull", 2 * (col("tie") - col("zone_size") * others_size)
            )
            .groupBy(*self.members.columns)
            .agg(
                (F.max("pull") - sum_if(is_member, "pull")).alias("gain"),
                max_by("target", struct("pull", "target")).alias("target"),
            )
        )
        self._merges = (
            self._ties.filter("community > target")
            .groupBy("community", "target")
            .agg(expr("2 * (sum(tie) - max(own_size * target_size))").alias("gain"))
        )
        metrics = union_all(
            [
                self._ties.filter(is_member).selectExpr(
                    "tie - zone_size * target_size AS part"
                ),
                self._moves.select("gain", struct("gain", "zone_key").alias("move")),
                self._merges.selectExpr("gain AS merge_gain"),
            ]
        )
        summary = metrics.agg(
            zeroifnull(F.sum("part")).alias("modularity"),
            zeroifnull(F.sum("gain")).alias("all_moves_gain"),
            zeroifnull(F.max("gain")).alias("move_gain"),
            zeroifnull(F.max("merge_gain")).alias("merge_gain"),
            F.max("move")["zone_key"].alias("mover"),
        ).first()
        self.modularity = summary.modularity
        self.best_gain = max(summary.move_gain, summary.merge_gain)
        self.is_worth_a_bold_step = summary.all_moves_gain > self.best_gain
        self._best_mover = (
            summary.mover if summary.move_gain > summary.merge_gain else None
        )

    def bold_step(self) -> DataFrame:
        """Apply all positive-gain moves at once. The moves can conflict, but usually do not."""
        return self._after_moving(col("gain") > 0)

    def safe_step(self) -> DataFrame:
        """Apply the best move or the best merges, guaranteeing a gain of at least `best_gain`."""
        if self._best_mover is not None:
            return self._after_moving(col("zone_key") == self._best_mover)
        # Merge only mutual best matches, so that the merges are independent of each other.
        candidates = self._merges.filter("gain > 0").select(
            explode(array("community", "target")).alias("chooser"),
            struct("gain", "community", "target").alias("merge"),
        )
        mutual_matches = (
            candidates.groupBy("chooser")
            .agg(F.max("merge").alias("merge"))
            .groupBy("merge.community", "merge.target")
            .count()
            .filter("count = 2")
        )
        return self.members.join(mutual_matches, "community", "left").select(
            "zone_key",
            "linked_trips",
            coalesce("target", "community").alias("community"),
        )

    def _after_moving(self, should_move: Column) -> DataFrame:
        community = when(should_move, col("target")).otherwise(col("community"))
        return self._moves.select(
            "zone_key", "linked_trips", community.alias("community")
        )


def _to_undirected_edges(flows: DataFrame) -> DataFrame:
    """Emit edges in both directions. Zero-weight self-loops link zones to their own community."""
    symmetric_edges = flows.filter("origin <> destination").selectExpr("""stack(4,
            origin, destination, trips, destination, origin, trips,
            origin, origin, 0L, destination, destination, 0L
        ) AS (zone_key, neighbour, trips)""")
    return roll_up_sums(symmetric_edges, ["zone_key", "neighbour"], ["trips"])


def _ties(assignment: DataFrame, edges: DataFrame, total_degree: float) -> DataFrame:
    """Compute zone-to-community edge weights (`tie`) and degrees, normalized by `total_degree`."""
    community_window = Window.partitionBy("community")
    zones = assignment.select(
        "zone_key",
        "linked_trips",
        (col("linked_trips") / total_degree).alias("zone_size"),
        (F.sum("linked_trips").over(community_window) / total_degree).alias("own_size"),
        F.min("zone_key").over(community_window).alias("community"),
    )
    neighbours = zones.selectExpr(
        "zone_key AS neighbour", "community AS target", "own_size AS target_size"
    )
    return (
        edges.join(neighbours, "neighbour")
        .groupBy("zone_key", "target", "target_size")
        .agg((F.sum("trips") / total_degree).alias("tie"))
        .join(zones, "zone_key")
    )
