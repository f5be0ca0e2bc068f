"""Jobs over landed outage-map responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlabels.functions import jsonvalues as J
from gridlabels.operators.feeds import assemble as A
from gridlabels.operators.feeds import countyfeed, features, routing, tiles
from gridlabels.operators.labels import county_hour_labels
from gridlabels.operators.placement import place_records
from gridlabels.operators.registry import upsert_registry
from gridlabels.session import checkpointed, run_folder
from gridlabels.sources import snapshots
from gridlabels.sources.counties import read_counties
from gridlabels.sources.tables import load, load_in_file_order

UNIT = ["pass_id", "utility_id"]


def payloads_of(spark: SparkSession, root: str) -> DataFrame:
    return load_in_file_order(spark, root, "map_payloads")


def registry_of(spark: SparkSession, root: str) -> DataFrame:
    return load_in_file_order(spark, root, "utility_registry")


def routed_of(spark: SparkSession, root: str) -> DataFrame:
    return routing.route_feeds(payloads_of(spark, root), registry_of(spark, root))


def county_index_of(spark: SparkSession, root: str) -> DataFrame:
    return countyfeed.build_county_index(read_counties(load(spark, root, "county_shapes")))


def route_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses with their utility's platform and defaulted configuration."""
    cols = ["pass_id", "utility_id", "observed_at", "kind", "quadkey", "page_offset",
            "http_status", "body"] + routing.ROUTED_COLUMNS
    return routed_of(spark, root).select(*cols)


def seed_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Per tile-platform unit, the data directory and the seed tiles."""
    return tiles.seed_tiles(routed_of(spark, root)).select(*UNIT, "directory", "quadkey")


def explode_tile_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of every readable tile response, with the cluster mark."""
    return tiles.explode_tile_items(payloads_of(spark, root))


def descend_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Tiles the walk from each unit's seeds reads."""
    return tiles.tile_walk(routed_of(spark, root))


def tile_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Tiles the walk opened that were never landed."""
    return tiles.tile_frontier(tiles.tile_walk(routed_of(spark, root)))


def decode_geometries(spark: SparkSession, root: str) -> DataFrame:
    """Vertices of every encoded-polyline item geometry."""
    items = tiles.explode_items(tiles.all_tiles(payloads_of(spark, root)))
    return tiles.decode_geometries(items)


def normalize_tile_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outage records from the items the tile walk keeps."""
    routed = routed_of(spark, root)
    items = checkpointed(tiles.landed_items(routed))
    return tiles.tile_records(tiles.kept_tile_items(items, tiles.tile_walk(routed, items)))


def select_feature_pages(spark: SparkSession, root: str) -> DataFrame:
    """Feature pages the paging chain reads, with open-chain flags."""
    return features.select_feature_pages(features.page_chain(routed_of(spark, root)))


def normalize_feature_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outage records from features of closed page chains."""
    routed = routed_of(spark, root)
    return features.feature_records(features.read_features(routed, features.page_chain(routed)))


def resolved_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return countyfeed.resolve(countyfeed.feed_rows(routed_of(spark, root)),
                              county_index_of(spark, root))


def normalize_county_feed(spark: SparkSession, root: str) -> DataFrame:
    """Outage records from county-list feeds, carrying the resolved county code."""
    return countyfeed.county_feed_records(resolved_feed_rows(spark, root))


def resolve_county_names(spark: SparkSession, root: str) -> DataFrame:
    """County names of county-list feeds resolved to county codes."""
    return resolved_feed_rows(spark, root).select(*UNIT, "name", "state", "state_fp", "fips")


def unresolved_county_names(spark: SparkSession, root: str) -> DataFrame:
    """Per feed unit, the county rows that did not resolve."""
    return countyfeed.unresolved_county_names(resolved_feed_rows(spark, root))


def build_county_index(spark: SparkSession, root: str) -> DataFrame:
    """(state, normalised county name) to county code."""
    return county_index_of(spark, root).select("state_fp", "name_key", "fips", "n_candidates")


def county_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """County names that normalise to one key within a state."""
    return countyfeed.county_name_collisions(read_counties(load(spark, root, "county_shapes")))


def payload_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pass, utility and kind: arrived, failed and unreadable responses."""
    p = load(spark, root, "map_payloads")
    ok = F.col("http_status") == 200
    return p.groupBy(*UNIT, "kind").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("n_error"),
        F.count_if(ok & J.parse("body").isNull()).alias("n_unreadable"),
        F.count_distinct("quadkey").alias("n_distinct_tiles"),
        F.max("page_offset").cast("int").alias("max_offset"))


def assembled(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return A.assemble(payloads_of(spark, root), registry_of(spark, root),
                      county_index_of(spark, root))


def assemble_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All platforms' records of every pass, without the records of failed units."""
    records, _ = assembled(spark, root)
    return records


def collection_log(spark: SparkSession, root: str) -> DataFrame:
    """The per-pass, per-utility outcome log, with the utilities that landed nothing."""
    _, log = assembled(spark, root)
    return log.unionByName(silent_of(spark, root))


def silent_of(spark: SparkSession, root: str) -> DataFrame:
    return A.silent_units(load(spark, root, "pass_targets"), payloads_of(spark, root), registry_of(spark, root))


def ingest_landed_passes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Assemble every landed pass and store records by pass, the log and the pass list.

    Returns the stored log read back.  Rewriting a pass replaces it.
    """
    out = out or run_folder(spark, "ingest")
    records, log = assembled(spark, root)
    store_pass(records, log.unionByName(silent_of(spark, root)), out)
    return spark.read.parquet(f"{out}/log").select(*A.LOG_COLUMNS)


def store_pass(records: DataFrame, log: DataFrame, out: str) -> None:
    """Write records and passes to the snapshot store and the log (idempotent per pass)."""
    records, log = records.persist(), log.persist()
    passes = log.groupBy("pass_id").agg(F.max("pass_ts").alias("pass_ts"))
    write_id = snapshots.write_snapshot(records, passes, f"{out}/snapshots", together=True)
    store_log(log, write_id, out)
    records.unpersist()
    log.unpersist()


def store_log(log: DataFrame, write_id: str, out: str) -> None:
    """Replace the log rows of the passes in ``log``; those of other passes stay.

    ``log`` has one folder a day.  Days that change are made anew from all that was ever
    written for them, so a write that breaks off is made good by repeating it.
    """
    written, spark = f"{out}/log_writes", log.sparkSession
    dated = log.withColumn("write_id", F.lit(write_id)).withColumn("pass_date", snapshots.pass_date())
    dated.hint("rebalance", "pass_date").write.mode("append").partitionBy("pass_date").parquet(written)
    dates = [r.pass_date for r in dated.select("pass_date").distinct().collect()]
    if dates:
        days = spark.read.schema(dated.schema).option("basePath", written).parquet(*[f"{written}/pass_date={d}" for d in dates])
        last = F.max("write_id").over(Window.partitionBy("pass_id"))
        (days.withColumn("last", last).where("write_id = last").drop("write_id", "last").hint("rebalance", "pass_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pass_date").parquet(f"{out}/log"))


def backfill_registry_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply registry edits to landed history and show which county-hour labels change.

    Records are stored by utility.  Only the responses of edited utilities are read again,
    with their new settings, and replace the stored records of those utilities.
    """
    store = f"{out or run_folder(spark, 'backfill')}/records"
    payloads, registry = payloads_of(spark, root), registry_of(spark, root)
    edits = load_in_file_order(spark, root, "registry_edits")
    counties, index = read_counties(load(spark, root, "county_shapes")), county_index_of(spark, root)

    def stored_labels(name: str) -> DataFrame:
        labels = county_hour_labels(place_records(snapshots.read_by_utility(spark, store), counties))
        return labels.select("fips", "time_block", F.col("customers_out").alias(name))

    snapshots.write_by_utility(A.assemble(payloads, registry, index)[0], store)
    before = checkpointed(stored_labels("customers_before"))
    edited = edits.select("utility_id").distinct()
    again = payloads.join(F.broadcast(edited), "utility_id", "left_semi")
    snapshots.write_by_utility(A.assemble(again, upsert_registry(registry, edits), index)[0], store, replaced=edited)
    return (before.join(stored_labels("customers_after"), ["fips", "time_block"], "full")
            .withColumn("changed", ~F.col("customers_before").eqNullSafe(F.col("customers_after"))))
