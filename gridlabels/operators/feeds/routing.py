"""Attaching each landed response to its utility's platform and configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.functions.text import platform_key
from gridlabels.operators.common import broadcast_dimension

PLATFORMS = ("kubra", "arcgis", "countyjson")
# Configuration defaults applied when a registry key is null.
DEFAULT_MAX_ZOOM = 14
DEFAULT_SEEDS = ["0", "1", "2", "3"]
DEFAULT_CUSTOMERS_FIELD = {"arcgis": "CustomersAffected", "countyjson": "Customers Out"}
DEFAULT_ID_FIELD = "OBJECTID"
DEFAULT_WHERE = "1=1"
DEFAULT_RECORDS_KEY = "outages"
DEFAULT_COUNTY_FIELD = "County Name"

ROUTED_COLUMNS = ["platform", "max_zoom", "seed_quadkeys", "customers_field", "area_field",
                  "id_field", "records_key", "county_field", "state"]
REQUIRED_KEYS = {"kubra": ("metadata_url", "tile_url_template"), "arcgis": ("service_url",),
                 "countyjson": ("feed_url", "state")}


def cfg(key: str):
    """A key of the registry's config struct."""
    return F.col(f"config.{key}")


def enabled_entries(registry: DataFrame) -> DataFrame:
    """Enabled entries, the last one in file order per utility, with resolved config.

    ``registry`` carries ``source_order``.  Adds ``platform`` (white space
    removed, lower case), the defaulted config keys and ``config_ok`` (the
    platform's required keys are present).
    """
    enabled = registry.where(F.coalesce(F.col("enabled"), F.lit(False)))
    last = Window.partitionBy("utility_id").orderBy(F.desc("source_order"))
    entries = (enabled.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1)
               .withColumn("platform", platform_key("platform")))
    seeds = cfg("seed_quadkeys")
    customers_default = F.when(F.col("platform") == "arcgis", DEFAULT_CUSTOMERS_FIELD["arcgis"]) \
        .when(F.col("platform") == "countyjson", DEFAULT_CUSTOMERS_FIELD["countyjson"])
    config_ok = F.lit(False)
    for platform, keys in REQUIRED_KEYS.items():
        present = F.lit(True)
        for k in keys:
            present = present & cfg(k).isNotNull()
        config_ok = F.when(F.col("platform") == platform, present).otherwise(config_ok)
    return entries.select(
        "utility_id", "platform",
        F.coalesce(cfg("max_zoom"), F.lit(DEFAULT_MAX_ZOOM)).cast("int").alias("max_zoom"),
        F.when(seeds.isNull() | (F.size(seeds) == 0),
               F.array(*[F.lit(s) for s in DEFAULT_SEEDS])).otherwise(seeds).alias("seed_quadkeys"),
        F.coalesce(cfg("customers_field"), customers_default).alias("customers_field"),
        cfg("area_field").alias("area_field"),
        F.coalesce(cfg("id_field"), F.lit(DEFAULT_ID_FIELD)).alias("id_field"),
        F.coalesce(cfg("records_key"), F.lit(DEFAULT_RECORDS_KEY)).alias("records_key"),
        F.coalesce(cfg("county_field"), F.lit(DEFAULT_COUNTY_FIELD)).alias("county_field"),
        cfg("state").alias("state"),
        config_ok.alias("config_ok"))


def known_entries(registry: DataFrame, extra_platforms: tuple[str, ...] = ()) -> DataFrame:
    entries = enabled_entries(registry).where(F.col("platform").isin(*PLATFORMS, *extra_platforms))
    if extra_platforms:
        entries = entries.withColumn(
            "config_ok", F.col("config_ok") | F.col("platform").isin(*extra_platforms))
    return entries


def route_feeds(payloads: DataFrame, registry: DataFrame,
                extra_platforms: tuple[str, ...] = ()) -> DataFrame:
    """Landed responses with their utility's platform and config; others dropped.

    The registry is a utility dimension; it is broadcast after a size check so
    the response table is never shuffled for this join.
    """
    entries = broadcast_dimension(known_entries(registry, extra_platforms))
    return payloads.join(entries, "utility_id", "inner")
