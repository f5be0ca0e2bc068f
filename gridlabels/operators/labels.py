"""County-hour outage labels and the analyses built on them.

A record is a *level* (customers out now), so records are never summed over
time: within an hour each utility contributes its peak, and a county-hour's
value is the sum of its utilities' peaks.  Labels are sparse: a county-hour
appears only when some placed record with a count fell in it.

Both aggregations are two-phase (partial aggregation before each shuffle), so
a storm that puts a large share of records on one county or utility is
reduced map-side before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.functions.timeparse import block_floor, hour_floor, parse_utc

DEFAULT_THRESHOLD = 100
LABEL_COLUMNS = ["fips", "time_block", "customers_out", "outage_flag"]


def timed(placed: DataFrame) -> DataFrame:
    """Placed rows with a parsed time and its hour block; unparsable times dropped."""
    return (placed.withColumn("ts", parse_utc("observed_at"))
            .where(F.col("ts").isNotNull())
            .withColumn("time_block", hour_floor("ts")))


def utility_peaks(placed: DataFrame, block_hours: int = 1) -> DataFrame:
    """Largest single record count per (fips, time block, utility)."""
    if not 1 <= block_hours <= 24 or 24 % block_hours:
        raise ValueError("block_hours must divide a day")
    return (timed(placed).where(F.col("customers_out").isNotNull())
            .groupBy("fips", block_floor("ts", block_hours).alias("time_block"), "utility_id")
            .agg(F.max("customers_out").alias("peak")))


def snapshot_peaks(placed: DataFrame) -> DataFrame:
    """Largest snapshot total per (fips, hour, utility): records of one
    observed_at are summed first (repeats count each time)."""
    totals = (timed(placed).where(F.col("customers_out").isNotNull())
              .groupBy("fips", "utility_id", "ts", "time_block")
              .agg(F.sum("customers_out").alias("total")))
    return (totals.groupBy("fips", "time_block", "utility_id")
            .agg(F.max("total").alias("peak")))


def labels_from_peaks(peaks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return (peaks.groupBy("fips", "time_block")
            .agg(F.sum("peak").alias("customers_out"))
            .withColumn("outage_flag",
                        (F.col("customers_out") >= F.lit(threshold)).cast("int"))
            .select(*LABEL_COLUMNS))


def county_hour_labels(placed: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                       peak: str = "record") -> DataFrame:
    """Sparse county-hour labels.

    ``peak='record'`` takes each utility's largest single record in the hour;
    ``peak='snapshot_total'`` its largest per-snapshot sum.
    """
    if peak == "record":
        peaks = utility_peaks(placed)
    elif peak == "snapshot_total":
        peaks = snapshot_peaks(placed)
    else:
        raise ValueError(f"unknown peak rule {peak!r}")
    return labels_from_peaks(peaks, threshold)


def label_rate(labels: DataFrame) -> DataFrame:
    """Label count and share flagged (null share with no labels)."""
    return labels.agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_if(F.col("outage_flag") == 1).alias("n_flagged"),
    ).withColumn("positive_rate",
                 F.try_divide(F.col("n_flagged").cast("double"), F.col("n_labels")))


def county_coverage(labels: DataFrame, counties: DataFrame) -> DataFrame:
    """Every county with its peak label count; null where never observed."""
    peaks = labels.groupBy("fips").agg(F.max("customers_out").alias("peak_customers_out"))
    return (counties.select("fips", "name", "state_fp")
            .join(peaks, "fips", "left")
            .select("fips", "name", "state_fp", "peak_customers_out"))


def state_of(fips_col: str = "fips"):
    return F.substring(F.col(fips_col), 1, 2)


def outage_events(labels: DataFrame) -> DataFrame:
    """Runs of consecutive flagged hours per county (gaps-and-islands).

    A run's key is ``hour index − row number`` within the county's flagged
    hours, which is constant exactly along consecutive hours.  The window is
    per county; a county's flagged hours are bounded by the hours in the data.
    """
    flagged = (labels.where(F.col("outage_flag") == 1)
               .withColumn("h", F.floor(F.unix_seconds("time_block") / 3600)))
    w = Window.partitionBy("fips").orderBy("time_block")
    runs = flagged.withColumn("run", F.col("h") - F.row_number().over(w))
    return (runs.groupBy("fips", "run").agg(
        F.min("time_block").alias("start_block"),
        F.max("time_block").alias("end_block"),
        F.count(F.lit(1)).alias("n_hours"),
        F.max("customers_out").alias("peak_customers_out"),
        F.sum("customers_out").alias("customer_hours"))
        .drop("run"))


def state_hour_outages(labels: DataFrame) -> DataFrame:
    return (labels.withColumn("state_fp", state_of())
            .groupBy("state_fp", "time_block").agg(
                F.sum("customers_out").alias("customers_out"),
                F.count(F.lit(1)).alias("n_counties"),
                F.count_if(F.col("outage_flag") == 1).alias("n_flagged")))


def top_outage_counties(labels: DataFrame, k: int = 10) -> DataFrame:
    """Per state, the k counties with most flagged hours (then peak, then fips)."""
    per_county = (labels.groupBy("fips").agg(
        F.count_if(F.col("outage_flag") == 1).alias("flagged_hours"),
        F.max("customers_out").alias("peak"))
        .where(F.col("flagged_hours") > 0)
        .withColumn("state_fp", state_of()))
    w = Window.partitionBy("state_fp").orderBy(
        F.desc("flagged_hours"), F.desc_nulls_last("peak"), F.asc("fips"))
    return (per_county.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("state_fp", F.col("rank").cast("int"), "fips", "flagged_hours", "peak"))


def utility_county_footprint(placed: DataFrame) -> DataFrame:
    ts = parse_utc("observed_at")
    return (placed.withColumn("ts", ts).groupBy("utility_id", "fips").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct(hour_floor("ts")).alias("n_hours"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen")))


def platform_label_share(placed: DataFrame) -> DataFrame:
    """Each platform's part of a county-hour's customers out."""
    peaks = (timed(placed).where(F.col("customers_out").isNotNull())
             .groupBy("fips", "time_block", "utility_id", "source_platform")
             .agg(F.max("customers_out").alias("peak")))
    per_platform = (peaks.groupBy("fips", "time_block", "source_platform")
                    .agg(F.sum("peak").alias("customers_out")))
    total = F.sum("customers_out").over(Window.partitionBy("fips", "time_block"))
    return per_platform.withColumn(
        "share", F.try_divide(F.col("customers_out").cast("double"), total.cast("double")))


def approx_daily_flagged_counties(labels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct flagged counties per state and UTC day (HyperLogLog++)."""
    return (labels.where(F.col("outage_flag") == 1)
            .withColumn("state_fp", state_of())
            .withColumn("day", F.to_date("time_block"))
            .groupBy("state_fp", "day")
            .agg(F.approx_count_distinct("fips", rsd).alias("approx_counties")))


def approx_label_quantiles(labels: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of label counts per state."""
    return (labels.withColumn("state_fp", state_of())
            .groupBy("state_fp").agg(
                F.count(F.lit(1)).alias("n_labels"),
                F.percentile_approx("customers_out", 0.5, accuracy).alias("p50"),
                F.percentile_approx("customers_out", 0.95, accuracy).alias("p95")))
