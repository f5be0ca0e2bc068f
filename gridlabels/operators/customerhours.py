"""Customer-hours without power, from the levels that successive passes saw."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.operators.common import broadcast_dimension

HOLDS = timedelta(minutes=90)


def known_levels(records: DataFrame, log: DataFrame) -> DataFrame:
    """Customers out of each utility at each instant that it was seen.

    ``records`` are typed.  A record that a later pass stored again counts once, and a
    collection that found no outages is a level of 0.
    """
    content = [c for c in records.columns if c != "pass_id"]
    counted = records.where("observed_at IS NOT NULL").select(*content).distinct()
    seen = counted.select("utility_id", F.col("observed_at").alias("ts"), F.greatest(F.coalesce("customers_out", F.lit(0)), F.lit(0)).alias("level"))
    quiet = log.where("status = 'ok' AND n_records = 0 AND pass_ts IS NOT NULL").select("utility_id", F.col("pass_ts").alias("ts"), F.lit(0).cast("bigint").alias("level"))
    return seen.unionByName(quiet).groupBy("utility_id", "ts").agg(F.sum("level").alias("level"))


def utility_customer_hours(levels: DataFrame, registry: DataFrame, holds: timedelta = HOLDS) -> DataFrame:
    """Per utility and UTC day, the hours with a known level and the customer-hours in them.

    A level holds until the utility is seen again, but not longer than ``holds``; after that it
    is unknown.  ``registry`` carries ``source_order``; its last entry tells the customers served.
    """
    longest = F.lit(holds)
    # A day also sees the levels that can end its last one, so each day is worked on by itself.
    near = levels.withColumn("day", F.explode(F.sequence(F.to_date(F.col("ts") - longest), F.to_date("ts"))))
    following = F.lead("ts").over(Window.partitionBy("utility_id", "day").orderBy("ts"))
    held = near.withColumn("until", F.least(following, F.col("ts") + longest)).where(F.to_date("ts") == F.col("day")).drop("day")
    parts = held.withColumn("day", F.explode(F.sequence(F.to_date("ts"), F.to_date("until"))))
    begin, end = F.greatest("ts", F.col("day").cast("timestamp")), F.least("until", F.date_add("day", 1).cast("timestamp"))
    parts = parts.withColumn("hours", (F.unix_micros(end) - F.unix_micros(begin)) / 3.6e9).where("hours > 0")
    days = parts.groupBy("utility_id", "day").agg(F.sum("hours").alias("hours_known"), F.sum(F.col("level") * F.col("hours")).alias("customer_hours"),
                                                  F.max("level").alias("peak_customers_out"))
    served = registry.groupBy("utility_id").agg(F.max_by("customers_served", "source_order").alias("served"))
    return (days.join(broadcast_dimension(served), "utility_id", "left")
            .withColumn("hours_per_customer", F.try_divide("customer_hours", "served")).drop("served"))
