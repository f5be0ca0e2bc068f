"""Storms: flagged county-hours that touch in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.operators.components import connected_components
from gridlabels.session import checkpointed


def county_neighbours(counties: DataFrame) -> DataFrame:
    """(``fips``, ``neighbour``), both ways, of counties whose rings share a side.

    A side is two end points in either direction, so a shared corner is not enough.
    """
    rings = counties.select("fips", F.explode(F.flatten("polygons")).alias("ring")).where(F.size("ring") > 1)
    sides = rings.select("fips", F.explode(F.zip_with(
        F.slice("ring", F.lit(1), F.size("ring") - 1), F.slice("ring", F.lit(2), F.size("ring") - 1),
        lambda a, b: F.struct(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")))).alias("side"))
    sides = sides.where("side.low <> side.high").select("fips", "side.low", "side.high").distinct()
    others = sides.withColumnRenamed("fips", "neighbour")
    return sides.join(others, ["low", "high"]).where("fips <> neighbour").select("fips", "neighbour").distinct()


def storm_events(labels: DataFrame, counties: DataFrame) -> DataFrame:
    """One row per storm: a largest set of flagged county-hours connected through links.

    Linked are consecutive hours of a county, and neighbouring counties in the same hour.
    The hours of a county are first joined into runs, so the graph has one node per run.
    A run is named by its first hour and county; the smallest name of a storm is
    therefore its first hour and the smallest county in it.
    """
    w = Window.partitionBy("fips").orderBy("time_block")
    hours = (labels.where("outage_flag = 1")
             .withColumn("_run", F.floor(F.unix_seconds("time_block") / 3600) - F.row_number().over(w))
             .withColumn("run", F.struct(F.min("time_block").over(Window.partitionBy("fips", "_run")).alias("start"), "fips"))
             .select("fips", "time_block", "customers_out", "run"))
    hours = checkpointed(hours)
    ahead = county_neighbours(counties).where("fips < neighbour")
    here = hours.join(ahead, "fips").select(F.col("neighbour").alias("fips"), "time_block", F.col("run").alias("a"))
    edges = here.join(hours.select("fips", "time_block", F.col("run").alias("b")), ["fips", "time_block"]).select("a", "b")
    roots = connected_components(edges).select(F.col("node").alias("run"), "root")
    members = hours.join(roots, "run", "left").withColumn("storm", F.coalesce("root", "run"))

    by_hour = (members.groupBy("storm", "time_block")
               .agg(F.sum("customers_out").alias("out"), F.count(F.lit(1)).alias("n")))
    totals = by_hour.groupBy("storm").agg(
        F.max("time_block").alias("end_block"), F.sum("n").alias("n_county_hours"),
        F.max("out").alias("peak_customers_out"), F.sum("out").alias("customer_hours"))
    n_counties = members.groupBy("storm").agg(F.count_distinct("fips").alias("n_counties"))
    return totals.join(n_counties, "storm").select(
        F.col("storm.start").alias("start_block"), F.col("storm.fips").alias("first_fips"), "end_block", "n_counties",
        "n_county_hours", "peak_customers_out", "customer_hours")
