"""County-list feeds and the county-name index that resolves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.functions import jsonvalues as J
from gridlabels.functions.numbers import count_from_text
from gridlabels.functions.text import FIPS_PREFIX, county_name_key, state_fp_of
from gridlabels.operators.common import broadcast_dimension

UNIT = ["pass_id", "utility_id"]


def build_county_index(counties: DataFrame) -> DataFrame:
    """(state_fp, name_key) → fips of the last county in file order, with the candidate count."""
    keyed = counties.withColumn("name_key", county_name_key("name"))
    return keyed.groupBy("state_fp", "name_key").agg(
        F.max_by("fips", "source_order").alias("fips"),
        F.count(F.lit(1)).alias("n_candidates"))


def county_name_collisions(counties: DataFrame) -> DataFrame:
    """Counties whose normalised name is shared within their state."""
    keyed = counties.withColumn("name_key", county_name_key("name"))
    group = Window.partitionBy("state_fp", "name_key")
    return (keyed.withColumn("_n", F.count(F.lit(1)).over(group))
            .withColumn("_last", F.max("source_order").over(group))
            .where(F.col("_n") >= 2)
            .select("state_fp", "name_key", "fips", "name", "source_order",
                    (F.col("source_order") == F.col("_last")).alias("chosen")))


def feed_rows(routed: DataFrame) -> DataFrame:
    """Every row of every readable county feed, with name and count text.

    Feeds whose rows are neither a bare list nor a list under records_key
    contribute nothing (``feed_unit_errors`` reports them).
    """
    feeds = (routed.where((F.col("platform") == "countyjson") & (F.col("kind") == "feed")
                          & (F.col("http_status") == 200))
             .withColumn("_v", J.parse("body")).where(F.col("_v").isNotNull()))
    rows = F.coalesce(J.as_list("_v"),
                      F.try_variant_get(F.try_element_at(J.as_map("_v"), F.col("records_key")),
                                        "$", "array<variant>"))
    exploded = feeds.select(*UNIT, "observed_at", "county_field", "customers_field", "state",
                            "source_order", F.posexplode(rows).alias("row_pos", "row"))
    m = J.as_map("row")
    count_text = F.replace(J.text_of(F.try_element_at(m, F.col("customers_field"))), F.lit(","), F.lit(""))
    return exploded.select(
        *UNIT, "observed_at", "state", "source_order", "row_pos", "row",
        J.text_of(F.try_element_at(m, F.col("county_field"))).alias("name"),
        count_from_text(count_text).alias("count"))


def resolve(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add state_fp and fips (null when the state or the name does not resolve)."""
    keyed = (rows.withColumn("state_fp", state_fp_of("state"))
             .withColumn("name_key", county_name_key("name")))
    idx = broadcast_dimension(index.select("state_fp", "name_key", "fips"))
    return keyed.join(idx, ["state_fp", "name_key"], "left")


def county_feed_records(resolved: DataFrame) -> DataFrame:
    usable = (F.col("name").isNotNull() & F.col("count").isNotNull() & (F.col("count") > 0)
              & F.col("fips").isNotNull())
    return resolved.where(usable).select(
        *UNIT, "observed_at", F.col("count").alias("customers_out"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        F.concat(F.lit(FIPS_PREFIX), F.col("fips")).alias("area_name"),
        F.lit("countyjson").alias("source_platform"), F.col("name").alias("raw_id"))


def unresolved_county_names(resolved: DataFrame) -> DataFrame:
    countable = F.col("name").isNotNull() & F.col("count").isNotNull() & (F.col("count") > 0)
    return (resolved.where(countable & F.col("fips").isNull())
            .groupBy(*UNIT).agg(F.count(F.lit(1)).alias("n_unresolved"),
                                F.array_sort(F.collect_set("name")).alias("names")))


def feed_unit_errors(routed: DataFrame) -> DataFrame:
    """County-feed units that fail: no readable feed, rows not a list, or a non-object row."""
    feeds = (routed.where((F.col("platform") == "countyjson") & (F.col("kind") == "feed"))
             .withColumn("_v", J.parse("body")))
    readable = (F.col("http_status") == 200) & F.col("_v").isNotNull()
    rows = F.coalesce(J.as_list("_v"),
                      F.try_variant_get(F.try_element_at(J.as_map("_v"), F.col("records_key")),
                                        "$", "array<variant>"))
    reason = (F.when(~readable, "feed_unreadable").when(rows.isNull(), "records_not_list")
              .when(F.exists(rows, lambda r: ~J.is_object(r)), "bad_row"))
    return (feeds.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy(*UNIT).agg(F.min("reason").alias("reason")))
