"""Connected components of a graph given as an edge table.

Each round points every node at the smallest neighbour it knows, first
upwards (larger neighbours take the minimum) and then downwards (a node
hands its smaller neighbours on to the minimum), until every component is a
star around its smallest member. The number of rounds grows with the
logarithm of the longest chain. Minima come from partial aggregates and go
back by joins with one row per node on one side, so a node with very many
neighbours neither gathers them in one task nor produces pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.sources.interim import materialize


def _lift(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's minimum."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return (both.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _lower(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    passed = (edges.join(least, "high").where("low > least")
              .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return passed.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node that an edge joins to another node;
    ``component`` is the smallest node reachable. Self-loops and edges with
    a null end are ignored, and an empty edge table gives an empty result."""
    current = materialize(
        edges.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct(), "components")
    state = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))"),
                           F.expr("bit_xor(xxhash64(low, high))")).first()
        if seen == state or seen[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = seen
        current = materialize(_lower(_lift(current)), "components")
