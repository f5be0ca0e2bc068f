"""Collection cadence and collection-log health.

Cadence is audited from pass stamps (snapshot names or the collection log),
never from distinct observation times, so passes that found no outages count.
Per-utility windows hold one row per pass of one utility; the global pass
sequence is split into time buckets so that no window holds every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.functions.timeparse import minutes_between

DEFAULT_INTERVAL = 60.0
DEFAULT_TOLERANCE = 0.5
_BUCKET_SECONDS = 7 * 86400


def consecutive_pairs(times: DataFrame, ts: str, by: tuple[str, ...] = (),
                      bucket_seconds: int = _BUCKET_SECONDS) -> DataFrame:
    """(by…, prev, ts) for every pair of consecutive distinct times.

    Times are ordered within weekly buckets; the first time of a bucket takes
    its predecessor from the last time of the nearest earlier non-empty
    bucket (a window over the small per-bucket table).
    """
    by = list(by)
    d = (times.select(*by, ts).where(F.col(ts).isNotNull()).distinct()
         .withColumn("_bucket", F.floor(F.unix_seconds(ts) / bucket_seconds)))
    d = d.withColumn("_prev", F.lag(ts).over(Window.partitionBy(*by, "_bucket").orderBy(ts)))
    last = d.groupBy(*by, "_bucket").agg(F.max(ts).alias("_last"))
    last = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*by).orderBy("_bucket")))
    d = d.join(last.select(*by, "_bucket", "_carry"), [*by, "_bucket"])
    return (d.select(*by, F.coalesce("_prev", "_carry").alias("prev"), F.col(ts))
            .where(F.col("prev").isNotNull()))


def gaps(pairs: DataFrame, ts: str, interval: float = DEFAULT_INTERVAL,
         tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Consecutive pairs further apart than interval × (1 + tolerance), with missed passes."""
    minutes = minutes_between(ts, "prev")
    return (pairs.withColumn("gap_minutes", minutes)
            .where(F.col("gap_minutes") > F.lit(interval * (1.0 + tolerance)))
            .withColumn("missed", (F.floor(F.col("gap_minutes") / F.lit(float(interval))) - 1)
                        .cast("bigint"))
            .withColumnRenamed("prev", "gap_start").withColumnRenamed(ts, "gap_end"))


def coverage(times: DataFrame, ts: str, by: tuple[str, ...] = (),
             interval: float = DEFAULT_INTERVAL) -> DataFrame:
    """First, last, span in minutes, actual and expected pass counts and their ratio."""
    grouped = times.groupBy(*by) if by else times
    agg = grouped.agg(F.min(ts).alias("first_pass"), F.max(ts).alias("last_pass"),
                      F.count_distinct(ts).alias("actual"))
    span = minutes_between("last_pass", "first_pass")
    return (agg.withColumn("span_minutes", span)
            .withColumn("expected", (F.floor(F.col("span_minutes") / F.lit(float(interval))) + 1)
                        .cast("bigint"))
            .withColumn("coverage", F.try_divide(F.col("actual").cast("double"), F.col("expected"))))


def cadence_coverage(log: DataFrame, interval: float = DEFAULT_INTERVAL) -> DataFrame:
    """Per utility, span and actual versus expected passes from the collection log."""
    return coverage(log, "pass_ts", ("utility_id",), interval).select(
        "utility_id", "first_pass", "last_pass", "span_minutes", "actual", "expected", "coverage")


def cadence_gaps(passes: DataFrame, interval: float = DEFAULT_INTERVAL,
                 tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Gaps between consecutive passes beyond the tolerated interval."""
    return gaps(consecutive_pairs(passes, "pass_ts"), "pass_ts", interval, tolerance).select(
        "gap_start", "gap_end", "gap_minutes", "missed")


def audit_cadence(passes: DataFrame, interval: float = DEFAULT_INTERVAL,
                  tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """One row: span, expected versus actual passes, gap count and missed total.

    Pass rows and gap rows are unioned and summarised by a single aggregate;
    with no passes the result is empty.
    """
    found = gaps(consecutive_pairs(passes, "pass_ts"), "pass_ts", interval, tolerance)
    rows = (passes.select("pass_ts")
            .unionByName(found.select("missed"), allowMissingColumns=True))
    agg = rows.agg(F.min("pass_ts").alias("first_pass"), F.max("pass_ts").alias("last_pass"),
                   F.count_distinct("pass_ts").alias("actual"),
                   F.count("missed").alias("n_gaps"),
                   F.coalesce(F.sum("missed"), F.lit(0)).cast("bigint").alias("missed_total"))
    span = minutes_between("last_pass", "first_pass")
    return (agg.where(F.col("actual") > 0)
            .withColumn("span_minutes", span)
            .withColumn("expected", (F.floor(F.col("span_minutes") / F.lit(float(interval))) + 1)
                        .cast("bigint"))
            .withColumn("coverage", F.try_divide(F.col("actual").cast("double"), F.col("expected")))
            .select("first_pass", "last_pass", "span_minutes", "actual", "expected", "coverage",
                    "n_gaps", "missed_total"))


def utility_failure_gaps(log: DataFrame, interval: float = DEFAULT_INTERVAL,
                         tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Per utility, gaps between successful passes, with the failed passes inside each."""
    ok = log.where(F.col("status") == "ok").select("utility_id", "pass_ts")
    w = Window.partitionBy("utility_id").orderBy("pass_ts")
    pairs = (ok.distinct().withColumn("prev", F.lag("pass_ts").over(w))
             .where(F.col("prev").isNotNull()))
    found = gaps(pairs, "pass_ts", interval, tolerance)
    events = (ok.distinct().withColumn("is_ok", F.lit(1))
              .unionByName(log.where(F.col("status") == "fail")
                           .select("utility_id", "pass_ts", F.lit(0).alias("is_ok"))))
    before = (Window.partitionBy("utility_id").orderBy(F.unix_micros("pass_ts"))
              .rangeBetween(Window.unboundedPreceding, -1))
    same = Window.partitionBy("utility_id", "pass_ts")
    fails = (events.withColumn("prev_ok", F.max(F.when(F.col("is_ok") == 1, F.col("pass_ts"))).over(before))
             .withColumn("ok_here", F.max("is_ok").over(same))
             .where((F.col("is_ok") == 0) & (F.col("ok_here") == 0) & F.col("prev_ok").isNotNull())
             .groupBy("utility_id", F.col("prev_ok").alias("gap_start"))
             .agg(F.count(F.lit(1)).alias("n_failed")))
    return (found.join(fails, ["utility_id", "gap_start"], "left")
            .select("utility_id", "gap_start", "gap_end", "gap_minutes", "missed",
                    F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed")))


def failure_reason_counts(log: DataFrame) -> DataFrame:
    """Failed and skipped collections per utility, status and reason kind."""
    before_colon = F.regexp_replace(F.substring_index("reason", ":", 1), r"(?U)^\s+|\s+\z", "")
    kind = F.when(F.contains("reason", F.lit(":")), before_colon).otherwise(F.col("reason"))
    return (log.where(F.col("status").isin("fail", "skip"))
            .withColumn("reason_kind", kind)
            .groupBy("utility_id", "status", "reason_kind")
            .agg(F.count(F.lit(1)).alias("n"), F.min("pass_ts").alias("first_seen"),
                 F.max("pass_ts").alias("last_seen")))


def feed_failure_streaks(log: DataFrame, min_length: int = 2) -> DataFrame:
    """Runs of consecutive failed collections per utility (at least ``min_length``)."""
    w = (Window.partitionBy("utility_id").orderBy("pass_ts", "pass_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = log.withColumn("run", F.sum(F.when(F.col("status") != "fail", 1).otherwise(0)).over(w))
    return (runs.where(F.col("status") == "fail")
            .groupBy("utility_id", "run").agg(
                F.min("pass_ts").alias("first_fail"), F.max("pass_ts").alias("last_fail"),
                F.count(F.lit(1)).alias("n_fails"),
                F.array_sort(F.collect_set("reason")).alias("reasons"))
            .where(F.col("n_fails") >= min_length)
            .select("utility_id", "first_fail", "last_fail", "n_fails", "reasons"))


def pass_summary(log: DataFrame) -> DataFrame:
    """Per pass: records written by successful utilities, ok, failed and skipped counts."""
    ok = F.col("status") == "ok"
    return log.groupBy("pass_id").agg(
        F.max("pass_ts").alias("pass_ts"),
        F.coalesce(F.sum(F.when(ok, F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_records"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(F.col("status") == "fail").alias("n_failed"),
        F.count_if(F.col("status") == "skip").alias("n_skipped"))
