"""How far a collection pass has come: targets, utilities that answered, utilities that are whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlabels.operators.common import broadcast_dimension
from gridlabels.operators.feeds import features, tiles
from gridlabels.operators.feeds.routing import known_entries, route_feeds

UNIT = ["pass_id", "utility_id"]


def whole_units(routed: DataFrame) -> DataFrame:
    """Units (pass, utility) that have nothing outstanding.

    A tile feed is whole when its walk has seeds and every tile it opened has landed, a feature
    feed when its page chain is closed, a county feed when its list has arrived.
    """
    seeded = tiles.seed_tiles(routed).select(*UNIT).distinct()
    frontier = tiles.tile_frontier(tiles.tile_walk(routed)).select(*UNIT).distinct()
    paged = features.page_chain(routed).where(F.col("read") & ~F.col("open")).select(*UNIT)
    listed = routed.where((F.col("platform") == "countyjson") & (F.col("kind") == "feed") & (F.col("http_status") == 200)).select(*UNIT)
    return seeded.join(frontier, UNIT, "left_anti").unionByName(paged).unionByName(listed).distinct()


def pass_progress(payloads: DataFrame, targets: DataFrame, registry: DataFrame) -> DataFrame:
    """Per pass of ``payloads`` or ``targets``: ``n_targets``, ``n_landed`` and ``n_whole``.

    Targets whose utility is disabled, unknown or of an unknown platform don't count, and
    neither do responses of utilities that are no target.
    """
    known = broadcast_dimension(known_entries(registry).select("utility_id"))
    goals = targets.select(*UNIT).distinct().join(known, "utility_id", "left_semi").withColumn("goal", F.lit(1))
    landed = payloads.select(*UNIT).distinct().withColumn("landed", F.lit(1))
    whole = whole_units(route_feeds(payloads, registry)).withColumn("whole", F.lit(1))
    counted = goals.join(landed, UNIT, "left").join(whole, UNIT, "left").groupBy("pass_id").agg(
        F.count("goal").alias("n_targets"), F.count("landed").alias("n_landed"), F.count("whole").alias("n_whole"))
    passes = payloads.select("pass_id").unionByName(targets.select("pass_id")).distinct()
    return passes.join(counted, "pass_id", "left").na.fill(0, ["n_targets", "n_landed", "n_whole"])
