"""The hand-maintained utility registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ["utility_id", "utility_name", "platform", "states", "customers_served",
                    "enabled", "_priority_rank", "_outage_map_url", "_comment"]

REGISTRY_FIELDS = """
    utility_id: string, utility_name: string, platform: string, states: array<string>, customers_served: bigint,
    enabled: boolean, _priority_rank: int, _outage_map_url: string, _comment: string,
    config: struct<metadata_url: string, tile_url_template: string, max_zoom: int, min_zoom: int,
        seed_quadkeys: array<string>, service_url: string, customers_field: string, area_field: string,
        id_field: string, where: string, feed_url: string, state: string, records_key: string,
        county_field: string, served_field: string>"""


def read_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """All entries of hand-edited registry files.

    A file is a JSON array, over one or many lines, or has one JSON object on each line; files of
    one folder may differ.  Missing keys are null and unknown keys are ignored.  A file that is
    missing, is not valid JSON or holds a value of the wrong type is an error, so no entry gets lost.
    """
    files = spark.read.text(path, wholetext=True)
    strict = {"mode": "FAILFAST"}
    lines = F.filter(F.split("value", r"\r?\n"), lambda line: F.trim(line) != "")
    # lines are put in brackets one by one, so that a broken one can't hide behind another
    parts = F.when(F.rlike("value", F.lit(r"^\s*\[")), F.array("value")).otherwise(F.transform(lines, lambda line: F.concat(F.lit("["), line, F.lit("]"))))
    entries = files.select(F.explode(parts).alias("part")).select(F.from_json("part", f"array<struct<{REGISTRY_FIELDS}>>", strict).alias("entries"))
    return entries.select(F.inline("entries"))


def read_registry(registry: DataFrame, enabled_only: bool = True) -> DataFrame:
    """Registry rows, keeping only enabled ones by default (null means disabled)."""
    if enabled_only:
        registry = registry.where(F.coalesce(F.col("enabled"), F.lit(False)))
    return registry
