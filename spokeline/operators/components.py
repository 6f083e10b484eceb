"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from spokeline.sources.outputs import discard, stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Chains halve
    in each round, so the number of rounds grows with the logarithm of the
    longest chain.  Minima are pre-aggregated before the shuffle.  Each round
    joins the links to a stored table of one row per node; as that is not
    grouped in the same step, Spark can split the links of a hot node.  Links with a null end and links of a node to itself tie
    nothing together; a node that has only such links is not returned.
    """
    links = links.where(F.col(a) != F.col(b))
    edges = stored(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "components")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        roots = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "components")
        out = (both.where("other > node").join(roots, "node")
               .select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct())
        smallest = out.groupBy("hi").agg(F.min("lo").alias("root"))
        tied = out.join(smallest, "hi").where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        spent, edges = edges, stored(tied.union(smallest).distinct(), "components")
        discard(spent, roots)
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for two rounds only if their links are the same."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")),
                    F.sum(F.xxhash64("lo", "hi").cast("decimal(20,0)"))).first()
    return tuple(row)
