"""Utility roster and registry upkeep: ranking, starter entries, edits, summaries.

The roster and registry are hand-maintained dimensions (a few hundred to about
a thousand utilities); they do not grow with collected data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.functions.text import platform_key

NO_RANK = 9999
# Config stubs of new starter entries.
KUBRA_STUB = {"min_zoom": 1, "max_zoom": 14}
ARCGIS_STUB = {"customers_field": "CustomersAffected", "where": "1=1"}

ROSTER_COLUMNS = ["utility_id", "utility_name", "parent", "states", "customers_k",
                  "platform_guess", "outage_map_url"]


def roster_order() -> list:
    """Customers descending, then name by code point, then id."""
    return [F.desc("customers_k"), F.asc("utility_name"), F.asc("utility_id")]


def rank_roster(roster: DataFrame) -> DataFrame:
    """``new_rank``: 1-based position by customers, ties broken by name; stored rank ignored."""
    w = Window.orderBy(*roster_order())
    return roster.select(F.row_number().over(w).cast("int").alias("new_rank"), *ROSTER_COLUMNS)


def roster_to_registry(ranked: DataFrame) -> DataFrame:
    """Disabled starter registry entries with a platform config stub."""
    kind = F.when(F.col("platform_guess") == "kubra", "kubra").otherwise("arcgis")
    is_kubra = kind == "kubra"
    config = F.struct(
        F.when(is_kubra, F.lit(KUBRA_STUB["min_zoom"])).alias("min_zoom"),
        F.when(is_kubra, F.lit(KUBRA_STUB["max_zoom"])).alias("max_zoom"),
        F.when(is_kubra, F.array().cast("array<string>")).alias("seed_quadkeys"),
        F.lit(None).cast("string").alias("metadata_url"),
        F.lit(None).cast("string").alias("tile_url_template"),
        F.lit(None).cast("string").alias("service_url"),
        F.when(~is_kubra, F.lit(ARCGIS_STUB["customers_field"])).alias("customers_field"),
        F.when(~is_kubra, F.lit(ARCGIS_STUB["where"])).alias("where"))
    return ranked.select(
        "utility_id", "utility_name", F.col("platform_guess").alias("platform"),
        F.split(F.col("states"), ",", -1).alias("states"),
        (F.col("customers_k") * 1000).cast("bigint").alias("customers_served"),
        F.lit(False).alias("enabled"),
        F.col("new_rank").cast("int").alias("_priority_rank"),
        F.col("outage_map_url").alias("_outage_map_url"),
        kind.alias("config_kind"), config.alias("config"))


def upsert_registry(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Replace every entry of an edited utility by its latest whole edit.

    ``registry`` and ``edits`` carry ``source_order``; edits are ordered by
    edited_at, then file order, and only the last edit of an id is kept.
    """
    latest = Window.partitionBy("utility_id").orderBy(F.desc("edited_at"), F.desc("source_order"))
    newest = (edits.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
              .drop("_n", "edited_at"))
    kept = registry.join(newest.select("utility_id"), "utility_id", "left_anti")
    return kept.unionByName(newest.select(*kept.columns))


def merge_starter(registry: DataFrame, starter: DataFrame) -> DataFrame:
    """All registry entries, and starter entries of utilities that the registry lacks, with their ``origin``.

    In registry entries, only missing customers, ranks and map addresses are filled, from the
    starter entry of the same utility with the lowest rank.
    """
    filled = ["customers_served", "_priority_rank", "_outage_map_url"]
    found = F.min_by(F.struct(*filled), F.coalesce("_priority_rank", F.lit(2**31 - 1))).alias("found")
    merged = registry.join(starter.groupBy("utility_id").agg(found), "utility_id", "left")
    merged = merged.withColumns({c: F.coalesce(c, f"found.{c}") for c in filled}).drop("found").withColumn("origin", F.lit("registry"))
    return merged.unionByName(starter.join(registry, "utility_id", "left_anti").withColumn("origin", F.lit("starter")))


def priority_order() -> list:
    return [F.coalesce(F.col("_priority_rank"), F.lit(NO_RANK)), F.col("source_order")]


def top_priority(registry: DataFrame, limit: int = 0) -> DataFrame:
    """The first ``limit`` entries by priority rank (absent = 9999), stable in file order."""
    ranked = registry.withColumn("pos", F.row_number().over(Window.orderBy(*priority_order()))
                                 .cast("int"))
    if limit:
        ranked = ranked.where(F.col("pos") <= limit)
    return ranked.select("pos", "utility_id", "utility_name", "_priority_rank", "enabled")


def registry_summary(registry: DataFrame) -> DataFrame:
    """Entries, enabled entries and customers per platform key, plus a '*' total row."""
    keyed = registry.withColumn("platform_key", platform_key("platform"))
    agg = keyed.rollup("platform_key").agg(
        F.grouping("platform_key").alias("_total"),
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.coalesce(F.col("enabled"), F.lit(False))).alias("n_enabled"),
        F.sum("customers_served").alias("customers"))
    return agg.select(F.when(F.col("_total") == 1, F.lit("*")).otherwise(F.col("platform_key"))
                      .alias("platform_key"), "n_entries", "n_enabled", "customers")
