"""Connected components of a graph given by its edges, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonstrata.llm.tables import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two long columns); a component is named by its least node.

    Distributed union-find: every node hands its larger neighbours, then its
    smaller ones, to the least neighbour it knows, until each component is a star.
    Minima combine before the shuffle and hubs are joined, so a large component
    never meets in one task.  Loops and repeated edges do no harm.
    """
    a, b = edges.columns
    stars = stored(_oriented(edges.select(F.col(a).alias("node"), F.col(b).alias("to"))), "components")
    state = _state(stars)
    while True:
        stars, old = stored(_smaller_to_least(_larger_to_least(stars)), "components"), stars
        discard(old)
        state, before = _state(stars), state
        if state == before:
            break
    roots = stars.select("to").distinct().select("to", F.col("to").alias("component"))
    return stars.select("node", F.col("to").alias("component")).unionByName(roots.withColumnRenamed("to", "node"))


def _oriented(edges: DataFrame) -> DataFrame:
    pair = edges.where("node != to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
    return pair.distinct()


def _state(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())


def _larger_to_least(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    moved = both.join(least, "node").where("to > node")
    return _oriented(moved.select(F.col("to").alias("node"), F.least("least", "node").alias("to")))


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = edges.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return _oriented(moved.unionByName(least.select("node", F.col("least").alias("to"))))
