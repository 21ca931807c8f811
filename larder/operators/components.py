"""Connected components of a large, possibly skewed graph, as Spark joins.

Records are linked through shared attribute values (a page url, an image).
Linking every pair of records that share a value would be quadratic in the
size of a popular value, so ``star_edges`` links each record only to the
smallest record id holding that value: as many edges as records.

``component_labels`` contracts the graph.  In every round each node points to
the neighbour that comes first, pointers are followed one step further, and
edges become edges between the nodes that are pointed to.  The first round goes
by the nodes' own order, which finishes stars around a smallest node at once.
Later rounds draw a new order each: that shrinks any graph, long chains
included, by a constant factor, so the rounds grow with the logarithm of the
longest chain and need no limit.  Every round's pointers are checkpointed, which
keeps the lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import materialise


def star_edges(df: DataFrame, node: str, attribute: str) -> DataFrame:
    """Edges (src, dst) linking each node to the smallest node sharing a
    non-NULL ``attribute`` value with it."""
    pairs = df.where(F.col(attribute).isNotNull()).select(node, attribute).distinct()
    hubs = pairs.groupBy(attribute).agg(F.min(node).alias("__hub"))
    edges = pairs.join(hubs, attribute).where(F.col(node) != F.col("__hub"))
    return edges.select(F.col(node).alias("src"), F.col("__hub").alias("dst"))


def component_labels(edges: DataFrame) -> DataFrame:
    """Every node of the undirected ``edges`` (src, dst) as ``node``, with the
    smallest node of its component as ``component``."""
    left = materialise(_links(edges))
    labels = None
    round_number = 0
    while not left.isEmpty():
        parents = materialise(_parents(left, round_number))
        left = materialise(
            _links(
                left.join(parents.toDF("src", "new_src"), "src")
                .join(parents.toDF("dst", "new_dst"), "dst")
                .select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
            )
        )
        if labels is None:
            labels = parents.toDF("node", "root")
        else:
            moved = labels.join(parents.toDF("root", "new_root"), "root", "left")
            labels = materialise(moved.select("node", F.coalesce("new_root", "root").alias("root")))
        round_number += 1
    if labels is None:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")


def _links(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, the smaller one first."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _parents(links: DataFrame, round_number: int) -> DataFrame:
    """Each node and the node it points to: (node, parent)."""

    def place(node: str):
        drawn = [F.xxhash64(F.lit(round_number), F.col(node))] if round_number else []
        return F.struct(*drawn, F.col(node))

    both_ways = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    best = both_ways.groupBy(F.col("src").alias("node")).agg(F.min_by("dst", place("dst")).alias("other"))
    first = best.select("node", F.when(place("other") < place("node"), F.col("other")).otherwise(F.col("node")).alias("parent"))
    further = first.toDF("parent", "grand")
    return first.join(further, "parent").select("node", F.col("grand").alias("parent"))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node of ``nodes`` (column ``node``) with the smallest node of
    its component under the undirected ``edges`` (src, dst), itself if it has no
    edge.  Output columns: ``node`` and ``component``."""
    labels = component_labels(edges).withColumnRenamed("node", node)
    return nodes.select(node).distinct().join(labels, node, "left").select(
        node, F.coalesce("component", node).alias("component")
    )
