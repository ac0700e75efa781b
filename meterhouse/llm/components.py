"""Distributed connected components for graphs that need not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from meterhouse.llm.tables import scratch_table, skew_safe_join, working_tables


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Roots themselves get no row. In each iteration, a node takes its smallest neighbour as its
    parent. The parent edge is then shortcut to the grandparent, and every other edge is rewired to
    the parents of its endpoints (Liu and Tarjan, 2019). Path lengths halve each time, until every
    component is a star.
    """
    high = greatest("a", "b").alias("high")
    low = least("a", "b").alias("low")
    with working_tables(input_edges.sparkSession, "components") as checkpoint:
        edges = input_edges.filter("a != b").select(high, low).distinct()
        edges = checkpoint(edges.withColumn("moved", lit(True)))
        while not edges.filter("moved").isEmpty():
            parents = checkpoint(
                edges.groupBy("high").agg(F.min("low").alias("parent"))
            )
            joined = skew_safe_join(edges, parents, ["high"], col("low"))
            joined = skew_safe_join(
                joined, parents.toDF("low", "above"), ["low"], col("high"), "left"
            )
            is_parent_edge = col("low") == col("parent")
            rewired = joined.select(
                when(is_parent_edge, col("high")).otherwise(col("parent")).alias("a"),
                coalesce("above", "low").alias("b"),
                (~is_parent_edge | isnotnull("above")).alias("moved"),
            )
            deduped = (
                rewired.filter("a != b")
                .groupBy(high, low)
                .agg(F.max("moved").alias("moved"))
            )
            edges = checkpoint(deduped)
        return scratch_table(
            edges.selectExpr("high AS node", "low AS root"), "components"
        )
