"""List ranking: find each node's position in a set of linked lists."""

from pyspark.sql import DataFrame

from meterhouse.operators.frames import union_all
from meterhouse.sources.scratch import materialize


def find_chain_heads(links: DataFrame) -> DataFrame:
    """Return the chain `head` and the `distance` to it for each `node` with a `predecessor`.

    Links must not branch or form cycles. Uses pointer jumping, so a chain of n nodes takes log2(n)
    iterations and is never collected into one task. A node that has reached its head is `carried`
    into later iterations only while another node points to it.
    The first iteration scans `links` three times, so it should be materialized.
    """
    columns = ("node", "head", "distance", "settled", "carried")
    pointers = links.selectExpr("node", "predecessor", "1L", "false", "false").toDF(
        *columns
    )
    resolved = []
    while not (pending := pointers.filter("NOT settled")).isEmpty():
        resolved.append(pointers.filter("settled"))
        next_hops = pointers.selectExpr(
            "node AS head",
            "head AS next_head",
            "distance AS further",
            "settled AS arrives",
        )
        node_sql = "node, ifnull(next_head, head), distance + ifnull(further, 0)"
        target_sql = "IF(arrives, head, NULL), next_head, further"
        stack_sql = f"stack(2, {node_sql}, arrives IS NOT FALSE, false, {target_sql}, true, true)"
        updated = (
            pending.join(next_hops, "head", "left").selectExpr(stack_sql).toDF(*columns)
        )
        pointers = materialize(updated.filter("node IS NOT NULL"), "chains")
    return (
        union_all([*resolved, pointers])
        .filter("NOT carried")
        .drop("settled", "carried")
    )
