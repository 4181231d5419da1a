"""Connected components of a graph, given as links between node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.session import checkpoint_dir


def _stars(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``links`` (``node, other``) with each ``node``'s smallest neighbour, itself included.

    The minimum is combined before the shuffle, and adaptive execution can split the join
    for a node with very many links.
    """
    least = nodes.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``node, other``, both bigint).

    The component is the smallest node id that can be reached. Each round links all larger
    neighbours of a node to its smallest one, then all smaller neighbours; chains halve in
    length each time, so the number of rounds grows with the logarithm of the longest one.
    Links are checkpointed every round: a lost executor never sends the work back further.
    Links with a NULL end and links of a node to itself join nothing, but a node that has
    only the latter is its own component.
    """
    checkpoint_dir(links.sparkSession)
    given = links.select("node", "other").where("node IS NOT NULL AND other IS NOT NULL")
    edges = given.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges = edges.distinct().checkpoint()
    alone = edges.where("node = other").select("node", F.col("node").alias("component"))
    edges, before = edges.where("node > other"), None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_stars(both, both).where("other > node AND other > least")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smaller = _stars(larger, larger)
        edges = (smaller.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .unionByName(smaller.select("node", F.col("least").alias("other"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # Every node now links straight to the smallest of its component, and to nothing else.
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component"))
    found = edges.select("node", F.col("other").alias("component")).unionByName(roots).unionByName(alone)
    return found.groupBy("node").agg(F.min("component").alias("component"))
