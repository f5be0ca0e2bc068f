"""Hourly peaks of each utility in each county, stored so that late records are cheap.

A peak is the largest record of a utility in a county and hour.  The largest of several partial
peaks is the peak of all their records, so new records only add rows: nothing stored is read or
changed for it, and adding the same records again has no effect.  Labels follow from the
peaks of their date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlabels.operators.labels import DEFAULT_THRESHOLD, labels_from_peaks, utility_peaks
from gridlabels.operators.placement import place_records
from gridlabels.session import checkpointed
from gridlabels.sources.labelstore import replace_label_dates

PEAK_SCHEMA = "fips string, time_block timestamp, utility_id string, peak bigint, block_date date"
_KEY = ["fips", "time_block", "utility_id", "block_date"]


def add_peaks(peaks: DataFrame, path: str) -> None:
    """Add partial peaks to the store, partitioned by the UTC date of the hour."""
    (peaks.withColumn("block_date", F.to_date("time_block")).hint("rebalance", "block_date")
     .write.mode("append").partitionBy("block_date").parquet(path))


def read_peaks(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """Whole peaks of the store, of all dates or only of some (no other partition is read)."""
    parts = spark.read.schema(PEAK_SCHEMA).parquet(path)
    if dates is not None:
        parts = parts.where(F.col("block_date").isin(dates))
    return parts.groupBy(*_KEY).agg(F.max("peak").alias("peak"))


def compact_peaks(spark: SparkSession, path: str, dates: list) -> None:
    """Replace the partial peaks of some dates by whole ones."""
    whole = checkpointed(read_peaks(spark, path, dates))
    (whole.hint("rebalance", "block_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("block_date").parquet(path))


def update_labels(records: DataFrame, counties: DataFrame, peaks: str, labels: str, threshold: int = DEFAULT_THRESHOLD) -> list:
    """Add new records, however late, to stored peaks and labels.  Returns the dates whose labels were renewed.

    Only the new records are placed, and only the peaks of their dates are read.  The labels are then
    the same as after a rebuild from all records.  An update that broke off is repaired by
    running it again.
    """
    spark = records.sparkSession
    new = checkpointed(utility_peaks(place_records(records, counties)))
    dates = [r.day for r in new.select(F.to_date("time_block").alias("day")).distinct().collect()]
    if dates:
        add_peaks(new, peaks)
        replace_label_dates(labels_from_peaks(read_peaks(spark, peaks, dates), threshold), labels)
    return dates
