"""Connected components of a graph that is too large for one machine.

Alternating star operations (Kiveris et al., "Connected Components in MapReduce and Beyond"):
each round hangs every node's larger, then its smaller neighbours onto the smallest one nearby,
until all that is left are stars around each component's smallest node.  Every step is an
aggregate with partial sums and a join that adaptive execution can split, so a node with very
many neighbours is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinelytics.session import materialize


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct edges, written down, and a summary that changes when they do."""
    seen = Observation()
    summary = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("hi", "lo")).alias("digest")]
    table = materialize(edges.distinct().observe(seen, *summary), "edges")
    return table, (seen.get.get("n"), seen.get.get("digest"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("least").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), "least")
    return moved.unionByName(least).withColumnRenamed("least", "lo")


def connected_components(links: DataFrame) -> DataFrame:
    """For pairs of linked nodes (two columns of one type), each node's smallest reachable node.

    Returns ``node`` and ``component`` for every node but the smallest of each component.  Links
    with a null end and links of a node to itself are ignored.
    """
    a, b = links.columns
    edges, before = _stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    )
    while before[0]:
        edges, after = _stored(_small_star(_large_star(edges).distinct()))
        if after == before:
            break
        before = after
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
