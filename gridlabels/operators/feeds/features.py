"""Paged feature-service feeds: the paging chain and feature records.

The chain reads offset 0, then one page size further each time, and stops
after the first page whose features list is empty or missing or whose
exceededTransferLimit is not truthy.  Per unit, page k (offset k × size) is
read when pages 0…k−1 exist, are readable and continue the chain; a missing
or unreadable page where the chain needs one leaves it open.  This is a
window over each unit's pages (a unit has as many pages as its layer has
thousands of features).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.functions import jsonvalues as J
from gridlabels.functions.numbers import count_from_variant
from gridlabels.operators.common import first_copy

UNIT = ["pass_id", "utility_id"]
DEFAULT_PAGE_SIZE = 2000


def landed_pages(routed: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Landed pages of arcgis units at offsets that the chain can read, with their parsed features."""
    return (routed.where((F.col("platform") == "arcgis") & (F.col("kind") == "page") & (F.col("page_offset") >= 0)
                         & (F.col("page_offset") % page_size == 0))
            .withColumn("_v", J.parse("body")).withColumn("features", J.as_list("_v", "$.features")))


def page_chain(routed: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every landed page of arcgis units with chain flags: read, open, next_offset.

    A few flags of each page decide the chain; bodies and features stay where they are.
    """
    readable = (F.col("http_status") == 200) & J.is_object("_v")
    continues = readable & F.coalesce(F.size("features") > 0, F.lit(False)) & J.truthy(J.get("_v", "$.exceededTransferLimit"))
    flags = landed_pages(routed, page_size).select(*UNIT, "page_offset", "source_order", readable.alias("readable"), continues.alias("continues"))
    pages = first_copy(flags.withColumn("page_order", F.col("source_order")), UNIT + ["page_offset"])
    pages = pages.withColumn("k", (F.col("page_offset") / page_size).cast("bigint"))
    order = Window.partitionBy(*UNIT).orderBy("k")
    unit = Window.partitionBy(*UNIT)
    pages = pages.withColumn("contiguous", (F.row_number().over(order) - 1) == F.col("k"))
    pages = (pages.withColumn("stop_k", F.min(F.when(F.col("contiguous") & ~F.col("continues"),
                                                     F.col("k"))).over(unit))
             .withColumn("n_contig", F.sum(F.col("contiguous").cast("int")).over(unit)))
    pages = pages.withColumn("stop_terminal", F.max(
        F.when(F.col("k") == F.col("stop_k"), F.col("readable").cast("int"))).over(unit) == 1)
    is_open = ~F.coalesce(F.col("stop_terminal"), F.lit(False))
    m = F.coalesce(F.col("stop_k"), F.col("n_contig"))
    read = F.col("contiguous") & ((F.col("k") < m) | ((F.col("k") == m) & ~is_open))
    return (pages.withColumn("open", is_open).withColumn("read", read)
            .withColumn("next_offset", F.when(is_open, (m * page_size).cast("int"))))


def select_feature_pages(chain: DataFrame) -> DataFrame:
    return chain.where("read").select(*UNIT, F.col("page_offset").cast("int"), "open",
                                      "next_offset")


def read_features(routed: DataFrame, chain: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Features ``f`` of the pages that closed chains read."""
    read = chain.where(F.col("read") & ~F.col("open")).select(*UNIT, "page_offset", F.col("page_order").alias("source_order"))
    features = landed_pages(routed, page_size).select(*UNIT, "page_offset", "source_order", "observed_at", "customers_field", "area_field", "id_field",
                                                      F.explode("features").alias("f"))
    return features.join(read, [*UNIT, "page_offset", "source_order"], "left_semi")


def feature_records(features: DataFrame) -> DataFrame:
    """One outage record per feature with a usable count, of those that ``read_features`` gives."""
    feats = features
    attrs = J.as_map("f", "$.attributes")
    feats = feats.withColumn("_a", attrs)
    count = count_from_variant(F.try_element_at("_a", F.col("customers_field")))
    area_field_ok = F.col("area_field").isNotNull() & (F.col("area_field") != "")
    return (feats.withColumn("customers_out", count).where(F.col("customers_out").isNotNull())
            .select(*UNIT, "observed_at", "customers_out",
                    J.get("f", "$.geometry.y", "double").alias("latitude"),
                    J.get("f", "$.geometry.x", "double").alias("longitude"),
                    F.when(area_field_ok, J.text_of(F.try_element_at("_a", F.col("area_field"))))
                    .alias("area_name"),
                    F.lit("arcgis").alias("source_platform"),
                    F.coalesce(J.text_of(F.try_element_at("_a", F.col("id_field"))), F.lit(""))
                    .alias("raw_id")))


def feature_unit_errors(features: DataFrame, chain: DataFrame) -> DataFrame:
    """Units that fail: the chain is open, or a read feature is not an object."""
    opened = chain.where("open").select(*UNIT).distinct().withColumn("reason", F.lit("open_page_chain"))
    bad = features.where(~J.is_object("f")).select(*UNIT).distinct().withColumn("reason", F.lit("bad_feature"))
    return opened.unionByName(bad).groupBy(*UNIT).agg(F.min("reason").alias("reason"))
