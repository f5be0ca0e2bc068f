"""Placement and labelling jobs over the stored outage records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlabels.operators import customerhours
from gridlabels.operators import labels as L
from gridlabels.operators import placement as P
from gridlabels.session import run_folder
from gridlabels.sources import labelstore, peakstore, snapshots
from gridlabels.sources.counties import read_counties
from gridlabels.sources.tables import load, load_in_file_order

PLACED_COLUMNS = P.RECORD_COLUMNS + ["fips"]


def records_of(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "outage_records")


def counties_of(spark: SparkSession, root: str) -> DataFrame:
    return read_counties(load(spark, root, "county_shapes"))


def records_within(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Records, optionally limited to an observation window."""
    records = records_of(spark, root)
    if start is None and end is None:
        return records
    return records.where(snapshots.observed_within("observed_at", start, end))


def placed_records(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Records placed in counties, optionally limited to an observation window."""
    return P.place_records(records_within(spark, root, start, end), counties_of(spark, root))


def labels(spark: SparkSession, root: str, threshold: int = L.DEFAULT_THRESHOLD,
           start=None, end=None, peak: str = "record") -> DataFrame:
    return L.county_hour_labels(placed_records(spark, root, start, end), threshold, peak)


# ---- queries -----------------------------------------------------------------

def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All stored outage records as one typed table, repeats kept."""
    return snapshots.read_snapshots(records_of(spark, root))


def filter_window(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Records observed within optional inclusive UTC bounds."""
    return snapshots.filter_window(records_of(spark, root), start, end)


def read_counties_job(spark: SparkSession, root: str) -> DataFrame:
    """The county dimension as multipolygons with padded codes."""
    return counties_of(spark, root)


def place_by_fips(spark: SparkSession, root: str) -> DataFrame:
    """Records that carry a county code, placed in that county."""
    return P.place_by_fips(records_of(spark, root)).select(*PLACED_COLUMNS)


def place_by_point(spark: SparkSession, root: str) -> DataFrame:
    """Located records placed in every county strictly containing their point."""
    return P.place_by_point(records_of(spark, root), counties_of(spark, root)).select(*PLACED_COLUMNS)


def place_records(spark: SparkSession, root: str) -> DataFrame:
    """Every placeable record with its county, by code where given, else by point."""
    return P.place_records(records_of(spark, root), counties_of(spark, root)).select(*PLACED_COLUMNS)


def placement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of pre-coded, unlocated, outside and point-placed records."""
    return P.placement_audit(records_of(spark, root), counties_of(spark, root))


def utility_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Largest single record per county, hour and utility."""
    return L.utility_peaks(placed_records(spark, root)).select(
        "fips", "time_block", "utility_id", "peak")


def county_hour_labels(spark: SparkSession, root: str,
                       threshold: int = L.DEFAULT_THRESHOLD) -> DataFrame:
    """Sparse county-hour outage labels with a threshold flag."""
    return labels(spark, root, threshold)


def county_hour_labels_snapshot_total(spark: SparkSession, root: str,
                                      threshold: int = L.DEFAULT_THRESHOLD) -> DataFrame:
    """Labels where a utility's hourly value is its largest snapshot total."""
    return labels(spark, root, threshold, peak="snapshot_total")


def label_rate(spark: SparkSession, root: str) -> DataFrame:
    """Label count and positive share, for comparison with the national climatology."""
    return L.label_rate(labels(spark, root))


def county_coverage_map(spark: SparkSession, root: str) -> DataFrame:
    """Every county with its peak labelled customers out (null if never observed)."""
    return L.county_coverage(labels(spark, root), counties_of(spark, root))


def outage_events(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive flagged hours per county grouped into outage events."""
    return L.outage_events(labels(spark, root)).select(
        "fips", "start_block", "end_block", "n_hours", "peak_customers_out", "customer_hours")


def state_hour_outages(spark: SparkSession, root: str) -> DataFrame:
    """Labels rolled up to state and hour."""
    return L.state_hour_outages(labels(spark, root)).select(
        "state_fp", "time_block", "customers_out", "n_counties", "n_flagged")


def top_outage_counties(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per state, the counties with the most flagged hours."""
    return L.top_outage_counties(labels(spark, root), k)


def utility_county_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Counties each utility's placed records fall in, with counts and hours seen."""
    return L.utility_county_footprint(placed_records(spark, root)).select(
        "utility_id", "fips", "n_records", "n_hours", "first_seen", "last_seen")


def platform_label_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each county-hour's customers out by source platform."""
    return L.platform_label_share(placed_records(spark, root)).select(
        "fips", "time_block", "source_platform", "customers_out", "share")


def approx_daily_flagged_counties(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct flagged counties per state and day."""
    return L.approx_daily_flagged_counties(labels(spark, root)).select(
        "state_fp", "day", "approx_counties")


def approx_label_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of label counts per state."""
    return L.approx_label_quantiles(labels(spark, root)).select("state_fp", "n_labels", "p50", "p95")


def build_county_labels(spark: SparkSession, root: str, start=None, end=None,
                        threshold: int = L.DEFAULT_THRESHOLD, out: str | None = None) -> DataFrame:
    """Place records, compute labels, replace the stored label table, return it read back.

    A report beside the table (``<out>_report``) has one row: labels, share flagged, and how
    the records fared in placement.
    """
    out = (out or run_folder(spark, "labels")).rstrip("/")
    labelstore.write_labels(labels(spark, root, threshold, start, end), out)
    stored = labelstore.read_labels(spark, out)
    audit = P.placement_audit(records_within(spark, root, start, end), counties_of(spark, root))
    rate = L.label_rate(stored)
    report = audit.select("*", *[rate.select(c).scalar().alias(c) for c in rate.columns])
    report.write.mode("overwrite").json(f"{out}_report")
    return stored


def build_area_crosswalk(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Learn which county each utility's areas lie in; written as a table and read back."""
    out = out or run_folder(spark, "area_crosswalk")
    P.area_crosswalk(records_of(spark, root), counties_of(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def write_labels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute labels and replace the stored table twice; the table holds each label once."""
    out = out or run_folder(spark, "labels")
    fresh = labels(spark, root)
    labelstore.write_labels(fresh, out)
    labelstore.write_labels(fresh, out)
    return labelstore.read_labels(spark, out)


def relabel_late_dates(spark: SparkSession, root: str, cutoff: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Repair stored labels after late records by recomputing only the affected dates.

    The store starts with the peaks and labels of passes up to ``cutoff`` (default: the
    median distinct pass id).  Rows of later passes are then placed and added to the stored
    peaks, and the labels of the UTC dates they touch follow from those; every other date
    stays as it was.
    """
    out = (out or run_folder(spark, "labels")).rstrip("/")
    records, counties = records_of(spark, root), counties_of(spark, root)
    if cutoff is None:
        cutoff = median_pass_id(records)
    labelstore.write_labels(spark.createDataFrame([], labelstore.LABEL_SCHEMA), out)
    for part in (F.col("pass_id") <= F.lit(cutoff), F.col("pass_id") > F.lit(cutoff)):
        peakstore.update_labels(records.where(part), counties, f"{out}_peaks", out)
    return labelstore.read_labels(spark, out)


def median_pass_id(records: DataFrame) -> str | None:
    """The median distinct pass id in text order (the lower one for an even count).

    A distributed sort of the distinct pass ids; only the chosen id reaches the driver.
    """
    passes = records.select("pass_id").distinct()
    n = passes.count()
    if n == 0:
        return None
    return passes.orderBy("pass_id").offset((n - 1) // 2).first()["pass_id"]


def utility_customer_hours(spark: SparkSession, root: str) -> DataFrame:
    """Customer-hours without power per utility and day, also per customer served."""
    levels = customerhours.known_levels(read_snapshots(spark, root), load(spark, root, "collect_log"))
    return customerhours.utility_customer_hours(levels, load_in_file_order(spark, root, "utility_registry"))
