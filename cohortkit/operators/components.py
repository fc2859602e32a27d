"""Connected components of a large undirected graph, as DataFrame rounds.

The graph is an edge DataFrame of `bigint` node pairs. Components are found by
alternating the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014):

* large-star: every node u links its larger neighbours to m(u), the least of
  u and its neighbours;
* small-star: every node u links itself and its smaller neighbours to the
  least of them.

Both keep the components and shrink their diameter, so the edge set becomes a
forest of stars, each centred on its component's least node, in O(log n)
rounds. Each round is two grouped minimums and two joins on the node key.
A node with a huge number of neighbours is only ever aggregated (partial
aggregation before the shuffle) or joined to a one-row-per-node side; no
neighbour list is ever gathered. That side is checkpointed before the join:
adaptive execution splits a skewed partition only when both inputs of a join
come straight from a shuffle, which an aggregate does not. The edge set is checkpointed after each step, since the next step
reads it twice (an aggregate and a join); the lineage stays one step long and
a lost executor recomputes at most one step. The convergence test is one
aggregate over the checkpointed edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.stores import materialize

LO, HI = "lo", "hi"


def _normalized(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct undirected edges as (lo, hi) with lo < hi; self-loops dropped."""
    return (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
            .select(F.least(a, b).alias(LO), F.greatest(a, b).alias(HI))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col(LO).alias("u"), F.col(HI).alias("v")).unionByName(
        edges.select(F.col(HI).alias("u"), F.col(LO).alias("v")))
    least = materialize(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")))
    larger = both.where(F.col("v") > F.col("u"))
    return larger.join(least, "u").select(F.col("m").alias(LO), F.col("v").alias(HI)).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = materialize(edges.groupBy(HI).agg(F.min(LO).alias("m")))
    joined = edges.join(least, HI)
    others = joined.where(F.col(LO) != F.col("m")).select(F.col("m").alias(LO), F.col(LO).alias(HI))
    centre = least.select(F.col("m").alias(LO), F.col(HI))
    return others.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no node is both a centre and a leaf and every leaf has one centre (one aggregate job)."""
    ends = edges.select(F.col(LO).alias("n"), F.lit(1).alias("centre"), F.lit(0).alias("leaf")).unionByName(
        edges.select(F.col(HI).alias("n"), F.lit(0).alias("centre"), F.lit(1).alias("leaf")))
    per_node = ends.groupBy("n").agg(F.max("centre").alias("centre"), F.sum("leaf").alias("leaf"))
    return per_node.where(((F.col("centre") == 1) & (F.col("leaf") > 0)) | (F.col("leaf") > 1)).isEmpty()


def connected_components(nodes: DataFrame, node: str, edges: DataFrame, a: str, b: str,
                         component: str = "ComponentId", max_rounds: int = 200) -> DataFrame:
    """One row per distinct node of `nodes` (and of `edges`): the node and the least node of its component.

    `max_rounds` only guards against a non-terminating loop on malformed
    input; reaching it raises instead of returning a partial answer.
    """
    current = materialize(_normalized(edges, a, b))
    for _ in range(max_rounds):
        current = materialize(_small_star(materialize(_large_star(current))))
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    leaves = current.select(F.col(HI).alias(node), F.col(LO).alias(component))
    every = (nodes.select(F.col(node))
             .unionByName(current.select(F.col(LO).alias(node)))
             .unionByName(current.select(F.col(HI).alias(node)))
             .where(F.col(node).isNotNull())
             .distinct())
    return every.join(leaves, node, "left").select(node, F.coalesce(F.col(component), F.col(node)).alias(component))
