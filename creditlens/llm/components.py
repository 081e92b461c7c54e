"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component_id`` for every node of the links ``a, b``; the id is the smallest node reachable.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows. What is
    left are stars around the smallest nodes. Each step aggregates before it
    shuffles, and no node's neighbours are gathered in one place. Links with a
    null end and links of a node with itself are ignored.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = stored(links.distinct(), "links")
    before = _fingerprint(links)
    while before[0]:
        both = links.select(F.col("high").alias("n"), F.col("low").alias("m")).union(links.select("low", "high"))
        least = both.groupBy("n").agg(F.least(F.min("m"), F.col("n")).alias("least"))
        tied = both.where("m > n").join(least, "n").select(F.col("m").alias("n"), F.col("least").alias("m")).distinct()
        least = tied.groupBy("n").agg(F.min("m").alias("least"))
        near = tied.join(least, "n")
        tied = near.select(F.col("n").alias("high"), F.col("least").alias("low")).union(
            near.where("m <> least").select("m", "least")
        )
        links = stored(tied.distinct(), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component_id")).union(
        links.select("low", "low").distinct()
    )
