"""Connected components of graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.session import settled


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each vertex of an undirected graph.

    ``edges`` has two BIGINT columns, the ends of each edge; order, repeats,
    loops and NULL ends do not matter.  Output: id, component_id, one row per
    vertex that has an edge to another vertex.

    Randomised contraction: every round ranks the vertices in a new random
    order, merges each vertex into its first neighbour and keeps the distinct
    edges between merged vertices.  At least a quarter of the vertices is
    expected to go each round whatever the graph's shape, so a long chain takes
    as few rounds as a star, and a hub's edges collapse instead of being
    joined again.  The loop ends when no edge is left.  Rounds are
    written to the shared checkpoint folder, which cuts lineage and
    outlives executors.
    """
    a, b = edges.columns[:2]
    links = settled(_both_ways(edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))), "links")
    merges: list[DataFrame] = []
    while not links.isEmpty():
        first = F.least(F.min(_rank("dst", len(merges))), _rank("src", len(merges)))
        merge = links.groupBy("src").agg(first.alias("first")).select("src", F.col("first.id").alias("into"))
        merge = settled(merge, "merges")
        merges.append(merge)
        ends = links.join(merge.withColumnRenamed("into", "a"), "src").select("a", "dst")
        ends = ends.join(merge.select(F.col("src").alias("dst"), F.col("into").alias("b")), "dst")
        links = settled(_both_ways(ends.select(F.col("a").alias("src"), F.col("b").alias("dst"))), "links")
    if not merges:
        return links.select(F.col("src").alias("id"), F.col("dst").alias("component_id"))
    labels = merges[0].select(F.col("src").alias("id"), F.col("into").alias("at"))
    for merge in merges[1:]:
        step = merge.select(F.col("src").alias("at"), "into")
        labels = labels.join(step, "at", "left").select("id", F.coalesce("into", "at").alias("at"))
    labels = settled(labels, "labels")
    smallest = labels.groupBy("at").agg(F.min("id").alias("component_id"))
    return labels.join(smallest, "at").select("id", "component_id")


def _rank(column: str, turn: int):
    """A vertex's place in the random order of one round."""
    return F.struct(F.xxhash64(column, F.lit(turn)).alias("place"), F.col(column).alias("id"))


def _both_ways(edges: DataFrame) -> DataFrame:
    """Distinct edges in both directions, without loops."""
    once = (
        edges.where("src != dst")
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )
    return once.selectExpr("inline(array(struct(a AS src, b AS dst), struct(b AS src, a AS dst)))")
