"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches: (node, component).

    Each round merges every node into the first of its neighbours or itself
    and keeps only the links between merged nodes, so the graph shrinks until
    no link is left. Rounds take turns at ordering nodes by number, which
    collapses stars at once, and by a hash that changes each time, which
    halves long chains. Only small aggregates are kept per node, so a node
    with very many links needs no special care. Links with a null end are
    ignored.
    """
    there = links.where("a != b").select("a", "b")
    back = there.select(F.col("b").alias("a"), F.col("a").alias("b"))
    edges = stored(there.union(back).distinct(), "links")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def order(column, turn=turn):
            return F.col(column) if turn % 2 else F.xxhash64(column, F.lit(turn))

        first = F.min_by("b", order("b"))
        merged = edges.groupBy("a").agg(first.alias("b"))
        merged = stored(
            merged.select(F.col("a").alias("old"), F.when(order("a") < order("b"), F.col("a")).otherwise(F.col("b")).alias("new")),
            "merged-nodes",
        )
        labels = stored(
            labels.join(merged, labels.component == merged.old, "left").select(
                "node", F.coalesce("new", "component").alias("component")
            ),
            "node-labels",
        )
        ends = merged.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        edges = stored(
            edges.join(merged.withColumnRenamed("old", "a"), "a")
            .join(ends, "b")
            .where("new != new_b")
            .select(F.col("new").alias("a"), F.col("new_b").alias("b"))
            .distinct(),
            "links",
        )
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
