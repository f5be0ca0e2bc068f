"""One collection pass from landed responses: records of all platforms and the outcome log.

Any fatal problem discards the whole unit (pass, utility): missing required
config, no metadata directory, an open page chain, an unreadable county feed,
a malformed item or an infinite count.  A failed tile is only skipped.
Records of failed units are removed with an anti-join; the log has one row
per unit of an enabled utility that landed responses: ok, fail (with reason)
or skip (platform the collector does not know).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlabels.operators.feeds import countyfeed, features, tiles
from gridlabels.operators.feeds.routing import PLATFORMS, enabled_entries, route_feeds
from gridlabels.operators.common import broadcast_dimension
from gridlabels.session import checkpointed
from gridlabels.sources.snapshots import STAMP_FORMAT

UNIT = ["pass_id", "utility_id"]
RECORD_COLUMNS = ["pass_id", "utility_id", "observed_at", "customers_out", "latitude",
                  "longitude", "area_name", "source_platform", "raw_id"]
LOG_COLUMNS = ["pass_id", "pass_ts", "utility_id", "status", "n_records", "reason"]

# From the routed responses of a platform to its records and to the units that failed.
FeedFunction = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def assemble(payloads: DataFrame, registry: DataFrame, county_index: DataFrame,
             feeds: dict[str, FeedFunction] | None = None) -> tuple[DataFrame, DataFrame]:
    """(records, log) of the passes in ``payloads``.

    ``payloads`` and ``registry`` carry ``source_order``.  ``feeds`` maps an
    extra platform name to a function that takes its routed responses and returns
    records (the nine record columns) and errors (pass_id, utility_id, reason), so a
    new vendor plugs in without changes here.  A unit with an error gives no records.
    """
    feeds = feeds or {}
    routed = route_feeds(payloads, registry, extra_platforms=tuple(feeds))

    # The walk, the records and the errors all read the tile items; take the bodies apart once.
    items = checkpointed(tiles.landed_items(routed))
    kept = checkpointed(tiles.kept_tile_items(items, tiles.tile_walk(routed, items)))
    chain = features.page_chain(routed)
    read = features.read_features(routed, chain)
    resolved = countyfeed.resolve(countyfeed.feed_rows(routed), county_index)

    parts = [tiles.tile_records(kept), features.feature_records(read),
             countyfeed.county_feed_records(resolved)]
    added = [feed(routed.where(F.col("platform") == name)) for name, feed in feeds.items()]
    parts += [records for records, _ in added]
    records = parts[0].select(*RECORD_COLUMNS)
    for p in parts[1:]:
        records = records.unionByName(p.select(*RECORD_COLUMNS))

    errors = (tiles.tile_unit_errors(kept)
              .unionByName(features.feature_unit_errors(read, chain))
              .unionByName(countyfeed.feed_unit_errors(routed)))
    for _, failures in added:
        errors = errors.unionByName(failures.select(*UNIT, "reason"))
    present = routed.groupBy(*UNIT).agg(
        F.first("platform").alias("platform"), F.first("config_ok").alias("config_ok"),
        F.count_if(F.col("kind") == "metadata").alias("_meta"),
        F.count_if(F.col("kind") == "page").alias("_pages"),
        F.count_if(F.col("kind") == "feed").alias("_feeds"))
    seeded = tiles.seed_tiles(routed).select(*UNIT).distinct().withColumn("_seeded", F.lit(True))
    units = (present.join(seeded, UNIT, "left")
             .join(errors.groupBy(*UNIT).agg(F.min("reason").alias("_err")), UNIT, "left"))
    kind = F.col("platform")
    reason = (F.when(~F.col("config_ok") & kind.isin(*PLATFORMS), "missing_config")
              .when((kind == "kubra") & (F.col("_meta") == 0), "no_metadata")
              .when((kind == "kubra") & F.col("_seeded").isNull(), "no_directory")
              .when((kind == "arcgis") & (F.col("_pages") == 0), "no_pages")
              .when((kind == "countyjson") & (F.col("_feeds") == 0), "no_feed")
              .otherwise(F.col("_err")))
    # the records and the log both need the units; few of them fail, so the records stay where they are
    units = checkpointed(units.withColumn("reason", reason))
    failed = units.where(F.col("reason").isNotNull()).select(*UNIT)
    good = records.join(broadcast_dimension(failed), UNIT, "left_anti")
    counts = good.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("_n"))
    pass_ts = F.try_to_timestamp(F.col("pass_id"), F.lit(STAMP_FORMAT))
    log = (units.join(counts, UNIT, "left").select(
        "pass_id", pass_ts.alias("pass_ts"), "utility_id",
        F.when(F.col("reason").isNull(), "ok").otherwise("fail").alias("status"),
        F.when(F.col("reason").isNull(), F.coalesce("_n", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("n_records"),
        "reason"))
    skipped = skipped_units(payloads, registry, tuple(feeds))
    return good, log.unionByName(skipped)


def skipped_units(payloads: DataFrame, registry: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Units of enabled utilities whose platform the collector does not know."""
    unknown = (enabled_entries(registry).where(~F.col("platform").isin(*PLATFORMS, *extra))
               .select("utility_id"))
    units = payloads.join(broadcast_dimension(unknown), "utility_id", "left_semi") \
        .select(*UNIT).distinct()
    return units.select(
        "pass_id", F.try_to_timestamp(F.col("pass_id"), F.lit(STAMP_FORMAT)).alias("pass_ts"),
        "utility_id", F.lit("skip").alias("status"), F.lit(0).cast("bigint").alias("n_records"),
        F.lit("unknown_platform").alias("reason"))


def silent_units(targets: DataFrame, payloads: DataFrame, registry: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Log rows of enabled utilities that a pass set out to collect and that landed nothing."""
    entries = enabled_entries(registry).select("utility_id", F.col("platform").isin(*PLATFORMS, *extra).alias("known"))
    units = (targets.select(*UNIT).distinct().join(payloads.select(*UNIT).distinct(), UNIT, "left_anti")
             .join(broadcast_dimension(entries), "utility_id"))
    known = F.coalesce("known", F.lit(False))
    return units.select(
        "pass_id", F.try_to_timestamp(F.col("pass_id"), F.lit(STAMP_FORMAT)).alias("pass_ts"), "utility_id",
        F.when(known, "fail").otherwise("skip").alias("status"), F.lit(0).cast("bigint").alias("n_records"),
        F.when(known, "no_response").otherwise("unknown_platform").alias("reason"))
