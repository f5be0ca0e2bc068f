"""Feeds that still answer but have gone silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.functions.timeparse import hour_floor


def find_silent_feeds(log: DataFrame, placed: DataFrame, official: DataFrame) -> DataFrame:
    """Per utility that was ever collected, how often it reported nothing when it should have.

    A test is an hour in which the utility was collected and the official series has customers
    out in a county that it serves, which is one where any of its ``placed`` records lies.  The
    feed was silent if no collection of that hour brought a record.
    """
    collected = log.where("status = 'ok' AND pass_ts IS NOT NULL")
    heard = F.coalesce(F.col("n_records") > 0, F.lit(False))
    watched = collected.groupBy("utility_id", hour_floor("pass_ts").alias("hour")).agg((~F.max(heard)).alias("silent"))
    outages = official.where("customers_out > 0 AND NOT isnan(customers_out)").select("fips", hour_floor("time_block").alias("hour")).distinct()
    expected = placed.select("utility_id", "fips").distinct().join(outages, "fips").select("utility_id", "hour").distinct()
    tests = watched.join(expected, ["utility_id", "hour"], "left_semi")

    # silent tests between the same two heard ones are a run; a utility has at most one test an hour
    runs = (tests.withColumn("run", F.count_if(~F.col("silent")).over(Window.partitionBy("utility_id").orderBy("hour")))
            .groupBy("utility_id", "run").agg(F.count(F.lit(1)).alias("tests"), F.count_if("silent").alias("silent"),
                                              F.max_by("silent", "hour").alias("last_silent")))
    tested = runs.groupBy("utility_id").agg(F.sum("tests").alias("n_tests"), F.sum("silent").alias("n_silent"),
                                            F.max("silent").alias("longest_silence"), F.max_by("last_silent", "run").alias("silent_now"))
    seen = collected.groupBy("utility_id").agg(F.max(F.when(heard, F.col("pass_ts"))).alias("last_seen"))
    return seen.join(tested, "utility_id", "left").select(
        "utility_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_tests", "n_silent", "longest_silence")], "last_seen", "silent_now")
