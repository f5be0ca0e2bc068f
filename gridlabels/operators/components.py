"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlabels.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, from edges ``a``, ``b``.

    Nodes without an edge, and smallest nodes themselves, have no row.  Each pass hangs
    neighbours on the smallest one they share (first the larger, then the smaller ones),
    which needs about log(nodes) passes and never gathers a node's neighbours.
    """
    links = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = (both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .where("a <> b").distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = checkpointed(moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
