"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
few group-bys and joins over the edge list, so no node's neighbourhood is
ever collected in one place: a hub with millions of links costs one partial
minimum per task. The rounds converge in O(log^2 n) steps to a forest of
stars, each centred on the smallest node of its component.

Every round's edges are written to a folder under the session's checkpoint
directory and read back, which cuts the lineage; a lost executor then
recomputes at most one round.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import scratch_dir

U, V = "u", "v"


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(U, V).unionByName(edges.select(F.col(V).alias(U), F.col(U).alias(V)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour-or-self."""
    adj = _both_ways(edges)
    smallest = adj.groupBy(U).agg(F.min(V).alias("mv")).select(U, F.least("mv", U).alias("m"))
    return (
        adj.where(F.col(V) > F.col(U))
        .join(smallest, U)
        .select(F.col(V).alias(U), F.col("m").alias(V))
        .where(F.col(U) != F.col(V))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    adj = _both_ways(edges).where(F.col(V) < F.col(U))
    smallest = adj.groupBy(U).agg(F.min(V).alias("m"))
    joined = adj.join(smallest, U)
    neighbours = joined.select(F.col(V).alias(U), F.col("m").alias(V))
    centres = smallest.select(U, F.col("m").alias(V))
    return neighbours.unionByName(centres).where(F.col(U) != F.col(V)).distinct()


def _materialise(df: DataFrame, folder: str, step: int) -> DataFrame:
    path = os.path.join(folder, f"round-{step:04d}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Equality of two duplicate-free edge sets: equal sizes, all shared.

    The sizes come from the stored files' metadata; the join runs only when
    they agree, which in practice is the final round.
    """
    n = a.count()
    return n == b.count() and a.join(b, [U, V]).count() == n


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges`` (columns ``src``, ``dst``).

    ``component`` is the smallest node id of the node's component. Self-loops
    add nodes but no links.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "components")
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    links = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.greatest("src", "dst").alias(U), F.least("src", "dst").alias(V))
        .distinct()
    )
    current = _materialise(links, folder, 0)
    for step in count(1):
        after_large = _large_star(current)
        after_small = _materialise(_small_star(after_large), folder, step)
        if _same(after_small, current):
            current = after_small
            break
        current = after_small
    # At convergence every edge links a node to its component's smallest node.
    centre = current.groupBy(U).agg(F.min(V).alias("component"))
    return (
        nodes.join(centre, nodes["node"] == centre[U], "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def with_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size``: the number of nodes sharing the component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")
