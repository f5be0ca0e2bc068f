"""Triage of candidate outage-map URLs from probed pages.

A page is classified by plain, case-insensitive substring signatures of the
two big vendors, and candidate data endpoints are harvested from absolute
URLs written in the page.  The worklist joins registry entries with their
probe results on the exact URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlabels.operators.registry import priority_order

# Vendor signatures: substrings of the lower-cased page.
KUBRA_SIGNATURES = ("kubra", "stormcenter")
KUBRA_STRONG = "kubra.io"
ARCGIS_SIGNATURES = ("arcgis", "/featureserver", "/mapserver")
# An absolute URL: http(s):// then characters other than white space, quotes,
# angle brackets and parentheses; scheme case-insensitive, Unicode white space.
URL_PATTERN = r"(?iU)https?://[^\s\"'<>()]+"


def _any_in(text: Column, needles) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(n)
    return cond


def page_platform(html: Column, status: Column) -> Column:
    low = F.lower(html)
    usable = html.isNotNull() & status.isNotNull() & (status < 400)
    return (F.when(~usable, "unknown")
            .when(_any_in(low, KUBRA_SIGNATURES), "kubra")
            .when(_any_in(low, ARCGIS_SIGNATURES), "arcgis")
            .otherwise("unknown"))


def page_endpoints(html: Column, platform: Column) -> Column:
    """Distinct kept URLs in code-point order (empty when none)."""
    urls = F.regexp_extract_all(html, F.lit(f"({URL_PATTERN})"), 1)
    kept = (F.when(platform == "kubra", F.filter(urls, lambda u: F.lower(u).contains("kubra")))
            .when(platform == "arcgis", F.filter(
                urls, lambda u: F.lower(u).contains("/featureserver") | F.lower(u).contains("/mapserver")))
            .otherwise(F.array().cast("array<string>")))
    return F.coalesce(F.array_sort(F.array_distinct(kept)), F.array().cast("array<string>"))


def classify(probes: DataFrame) -> DataFrame:
    """Per probed page: platform, confidence and harvested endpoints."""
    platform = page_platform(F.col("html"), F.col("http_status"))
    df = probes.withColumn("platform", platform)
    df = df.withColumn("endpoints", page_endpoints(F.col("html"), F.col("platform")))
    confidence = (F.when((F.col("platform") == "kubra") & F.lower("html").contains(KUBRA_STRONG), "medium")
                  .when((F.col("platform") == "arcgis") & (F.size("endpoints") > 0), "medium")
                  .otherwise("low"))
    return df.withColumn("confidence", confidence)


def classify_pages(probes: DataFrame) -> DataFrame:
    return classify(probes).select("url", "platform", "confidence")


def harvest_endpoints(probes: DataFrame) -> DataFrame:
    return classify(probes).select("url", "endpoints")


def triage_worklist(registry: DataFrame, probes: DataFrame, limit: int = 0) -> DataFrame:
    """Worklist rows in priority order (``pos``): liveness, platform guess, endpoints, note."""
    ordered = registry.withColumn("pos", F.row_number().over(Window.orderBy(*priority_order())))
    if limit:
        ordered = ordered.where(F.col("pos") <= limit)
    url = F.coalesce(F.nullif(F.col("_outage_map_url"), F.lit("")),
                     F.col("config.feed_url"), F.lit(""))
    entries = ordered.select(
        "pos", F.col("_priority_rank").cast("int").alias("rank"), "utility_id", "utility_name",
        F.coalesce(F.array_join("states", ","), F.lit("")).alias("states"),
        F.coalesce(F.floor(F.col("customers_served") / 1000), F.lit(0)).cast("bigint")
        .alias("customers_k"),
        url.alias("url"))
    pages = classify(probes).select(F.col("url").alias("_purl"), F.col("http_status").alias("_st"),
                                    "platform", "confidence", "endpoints")
    joined = entries.join(pages, entries["url"] == pages["_purl"], "left")
    st = F.col("_st")
    outcome = (F.when(F.col("url") == "", "no_url")
               .when(st.isNull(), "unreachable")
               .when((st >= 400) & (st <= 599), "dead_status")
               .when(F.col("platform") == "unknown", "unknown")
               .otherwise("detected"))
    alive = outcome.isin("unknown", "detected")
    return joined.select(
        "pos", "rank", "utility_id", "utility_name", "states", "customers_k", "url",
        F.when(F.col("url") == "", "").when(st.isNull(), "ERR").otherwise(st.cast("string"))
        .alias("http_status"),
        alive.alias("url_alive"),
        F.when(alive, F.col("platform")).otherwise("unknown").alias("platform_guess"),
        F.when(alive, F.col("confidence")).otherwise("low").alias("confidence"),
        F.when(alive, F.array_join(F.slice("endpoints", 1, 3), " | ")).otherwise("")
        .alias("candidate_urls"),
        outcome.alias("note"))


WORKLIST_COLUMNS = ["rank", "utility_id", "utility_name", "states", "customers_k", "url",
                    "http_status", "url_alive", "platform_guess", "confidence", "candidate_urls",
                    "note"]


def triage_summary(worklist: DataFrame) -> DataFrame:
    """A totals row (platform_guess null) plus one row per guessed platform among live URLs."""
    alive = F.coalesce(F.col("url_alive"), F.lit(False))
    totals = worklist.agg(
        F.count(F.lit(1)).alias("n_checked"), F.count_if(alive).alias("n_alive"),
        F.count_if(~alive).alias("n_dead")).select(
        F.lit(None).cast("string").alias("platform_guess"), "n_checked", "n_alive", "n_dead",
        F.lit(None).cast("bigint").alias("n_platform"))
    per = worklist.where(alive).groupBy("platform_guess").agg(
        F.count(F.lit(1)).alias("n_platform")).select(
        "platform_guess", F.lit(None).cast("bigint").alias("n_checked"),
        F.lit(None).cast("bigint").alias("n_alive"), F.lit(None).cast("bigint").alias("n_dead"),
        "n_platform")
    return totals.unionByName(per)


def triage_buckets(worklist: DataFrame) -> DataFrame:
    """Live kubra / arcgis / unknown and dead buckets, each in rank order."""
    alive = F.coalesce(F.col("url_alive"), F.lit(False))
    bucket = F.when(~alive, "dead").when(F.col("platform_guess").isin("kubra", "arcgis"),
                                         F.col("platform_guess")).otherwise("unknown")
    w = Window.partitionBy("bucket").orderBy(F.asc_nulls_last("rank"), F.asc("pos"))
    return (worklist.withColumn("bucket", bucket)
            .withColumn("pos_in_bucket", F.row_number().over(w).cast("int"))
            .select("bucket", F.col("pos_in_bucket").alias("pos"), "rank", "utility_id",
                    "utility_name", "states", "url", "note"))
