"""Jobs over the registry, roster and probed outage-map pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlabels.operators import registry as RG
from gridlabels.operators import repairs
from gridlabels.operators import triage as T
from gridlabels.session import checkpointed, run_folder
from gridlabels.sources import export
from gridlabels.sources.registry import REGISTRY_COLUMNS
from gridlabels.sources.registry import read_registry as _read_registry
from gridlabels.sources.registry import read_registry_json
from gridlabels.sources.tables import load, load_in_file_order


def registry_of(spark: SparkSession, root: str) -> DataFrame:
    return load_in_file_order(spark, root, "utility_registry")


def worklist(spark: SparkSession, root: str, limit: int = 0) -> DataFrame:
    return T.triage_worklist(registry_of(spark, root), load(spark, root, "map_probes"), limit)


def classify_pages(spark: SparkSession, root: str) -> DataFrame:
    """Vendor platform and confidence guessed from each probed page."""
    return T.classify_pages(load(spark, root, "map_probes"))


def harvest_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Candidate data-endpoint URLs found in each probed page."""
    return T.harvest_endpoints(load(spark, root, "map_probes"))


def triage_outage_urls(spark: SparkSession, root: str, limit: int = 0,
                       out: str | None = None) -> DataFrame:
    """The probe-based worklist; also written as a rank-ordered CSV.

    Checked, alive and dead totals and counts per platform go to ``<out>_report``.
    """
    wl = worklist(spark, root, limit)
    out = (out or run_folder(spark, "worklist")).rstrip("/")
    export.export_csv(wl.select("pos", *T.WORKLIST_COLUMNS), out, ["pos"])
    export.export_csv(T.triage_summary(wl), f"{out}_report", ["platform_guess"])
    return wl.select(*T.WORKLIST_COLUMNS)


def triage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Checked, alive and dead totals and platform guesses among live URLs."""
    return T.triage_summary(worklist(spark, root))


def triage_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The worklist split into live-kubra, live-arcgis, live-unknown and dead buckets."""
    return T.triage_buckets(worklist(spark, root))


def rank_roster(spark: SparkSession, root: str) -> DataFrame:
    """Roster utilities ranked by customers, ties by name."""
    return RG.rank_roster(load(spark, root, "utility_roster"))


def top_priority(spark: SparkSession, root: str, limit: int = 0) -> DataFrame:
    """The first N registry entries by priority rank."""
    return RG.top_priority(registry_of(spark, root), limit)


def registry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Entries, enabled entries and customers, overall and per platform."""
    return RG.registry_summary(load(spark, root, "utility_registry"))


def read_registry(spark: SparkSession, root: str, enabled_only: bool = True) -> DataFrame:
    """Enabled registry entries, as loaded before a collection pass."""
    return _read_registry(load(spark, root, "utility_registry"), enabled_only).select(*REGISTRY_COLUMNS)


def upsert_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry after merging the latest whole edit of every edited utility."""
    merged = RG.upsert_registry(registry_of(spark, root),
                                load_in_file_order(spark, root, "registry_edits"))
    return merged.select(*REGISTRY_COLUMNS)


def export_roster_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the ranked roster as a header CSV and return the file read back as text."""
    out = out or run_folder(spark, "roster_csv")
    ranked = RG.rank_roster(load(spark, root, "utility_roster"))
    export.export_csv(ranked.select(F.col("new_rank").alias("rank"), *RG.ROSTER_COLUMNS), out,
                      ["rank"])
    back = export.read_csv_text(spark, out)
    return back.select("line_no", "rank", *RG.ROSTER_COLUMNS)


def build_starter_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rank the roster into disabled starter registry entries.

    Writes the ranked roster as CSV, the entries as a JSON array, and entries and
    customers per platform as a CSV report, all under ``out``.
    """
    out = out or run_folder(spark, "starter")
    ranked = RG.rank_roster(load(spark, root, "utility_roster"))
    export.export_csv(ranked, f"{out}/roster_csv", ["new_rank"])
    entries = RG.roster_to_registry(ranked)
    export.export_json_array(entries.drop("config_kind"), f"{out}/registry_json", ["_priority_rank"])
    export.export_csv(RG.registry_summary(entries), f"{out}/report_csv", ["platform_key"])
    return entries.select("utility_id", "utility_name", "platform", "states", "customers_served",
                          "enabled", "_priority_rank", "_outage_map_url", "config_kind")


def merge_registry_files(spark: SparkSession, registry: str, starter: str, out: str) -> DataFrame:
    """Merge a starter file into the hand-edited registry file and write the result as a JSON array to ``out``.

    Entries keep the order of their files, those of the registry first.
    """
    position = F.monotonically_increasing_id()
    read = [checkpointed(read_registry_json(spark, path).withColumn("position", position)) for path in (registry, starter)]
    merged = checkpointed(RG.merge_starter(*read))
    export.export_json_array(merged, out, ["origin", "position"], left_out=("origin", "position"))
    return merged.select("utility_id", "utility_name", "platform", "states", "customers_served", "enabled", "_priority_rank", "_outage_map_url", "origin")


def plan_feed_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Utilities whose collection has failed, most urgent first, and whether their map has moved."""
    return repairs.plan_feed_repairs(load(spark, root, "collect_log"), registry_of(spark, root),
                                     load(spark, root, "map_probes"))
