"""Checks over stored outage records: per-pass summaries, validation, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.functions.text import has_fips_prefix
from gridlabels.functions.timeparse import parse_utc

RECORD_COLUMNS = ["pass_id", "utility_id", "observed_at", "customers_out", "latitude",
                  "longitude", "area_name", "source_platform", "raw_id"]

# Records that one task compares; its memory stays the same however many there are in all.
PART_ROWS = 200_000


def snapshot_summary(records: DataFrame) -> DataFrame:
    """Record count and summed customers out per pass and utility."""
    return records.groupBy("pass_id", "utility_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("customers_out").alias("customers_total"))


def validation_reason():
    """First reason a record cannot be labelled, or null for a usable record."""
    pre = has_fips_prefix("area_name")
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    return (F.when(parse_utc("observed_at").isNull(), "bad_time")
            .when(F.col("customers_out").isNull(), "no_count")
            .when(~pre & missing, "no_location")
            .when(~pre & ((F.abs(lat) > 90) | (F.abs(lon) > 180)), "bad_coordinates"))


def validate_records(records: DataFrame) -> DataFrame:
    """Every record with ``reason`` (null when valid)."""
    return records.select(*RECORD_COLUMNS, validation_reason().alias("reason"))


def duplicate_record_audit(records: DataFrame) -> DataFrame:
    """Exact repeats within a pass and records re-sent by later passes, per pass and utility.

    Records of equal content come together once, in as many parts as keep each of them
    small.  There they are collapsed to distinct nine-column rows with their copy count, and
    the earliest pass of each eight-column content is found among those distinct rows only.
    """
    content = [c for c in RECORD_COLUMNS if c != "pass_id"]
    # grouping normalises coordinates, so parts that go by them would be shuffled again
    exact = [c for c in content if c not in ("latitude", "longitude")]
    parts = max(records.sparkSession.sparkContext.defaultParallelism, -(-records.count() // PART_ROWS))
    distinct = records.repartition(parts, *exact).groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    first = F.min("pass_id").over(Window.partitionBy(*content))
    marked = distinct.withColumn("resent", F.col("pass_id") > first)
    return (marked.groupBy("pass_id", "utility_id").agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_exact_repeats"),
        F.coalesce(F.sum(F.when(F.col("resent"), F.col("copies"))), F.lit(0)).alias("n_resent"))
        .where((F.col("n_exact_repeats") > 0) | (F.col("n_resent") > 0))
        .select("pass_id", "utility_id", F.col("n_rows").cast("bigint"),
                F.col("n_exact_repeats").cast("bigint"), F.col("n_resent").cast("bigint")))
