"""Which failing feeds to repair first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.functions.text import platform_key
from gridlabels.operators.triage import classify_pages


def plan_feed_repairs(log: DataFrame, registry: DataFrame, probes: DataFrame) -> DataFrame:
    """Enabled utilities with a failed collection, in order of urgency (``pos``).

    Feeds that still fail come first, then those with most customers.  ``moved`` tells that
    the utility's outage map now runs on another known vendor platform.  ``registry``
    carries ``source_order``; its last enabled entry of a utility counts.
    """
    health = log.groupBy("utility_id").agg(
        F.count_distinct(F.when(F.col("status") == "fail", F.col("pass_id"))).alias("n_fails"),
        F.count_if(F.col("status") == "fail").alias("_rows"),
        F.max(F.when(F.col("status") == "fail", F.col("pass_ts"))).alias("last_fail"),
        F.max(F.when(F.col("status") == "ok", F.col("pass_ts"))).alias("last_ok")).where("_rows > 0")
    entries = (registry.where("enabled").groupBy("utility_id")
               .agg(F.max_by(F.struct("customers_served", "platform", F.col("_outage_map_url").alias("url")), "source_order").alias("e"))
               .select("utility_id", "e.customers_served", platform_key("e.platform").alias("platform"), "e.url"))
    pages = classify_pages(probes).groupBy("url").agg(F.min("platform").alias("page_platform"))
    still = F.col("last_ok").isNull() | F.coalesce(F.col("last_ok") < F.col("last_fail"), F.lit(False))
    moved = F.coalesce(F.col("page_platform").isin("kubra", "arcgis"), F.lit(False)) & ~F.col("page_platform").eqNullSafe(F.col("platform"))
    urgency = Window.orderBy(F.desc("still_failing"), F.desc_nulls_last("customers_served"), "utility_id")
    return (health.join(entries, "utility_id").join(pages, "url", "left")
            .withColumn("still_failing", still).withColumn("moved", moved)
            .select(F.row_number().over(urgency).cast("int").alias("pos"), "utility_id", "customers_served", "n_fails",
                    "last_fail", "last_ok", "still_failing", "platform", "page_platform", "moved"))
