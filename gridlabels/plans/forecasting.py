"""Jobs that prepare and score outage forecasts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridlabels.operators import forecasts, storms, verify
from gridlabels.plans.labelling import counties_of, labels, placed_records
from gridlabels.plans.verification import official_of
from gridlabels.session import checkpointed
from gridlabels.sources.tables import load


def storm_events(spark: SparkSession, root: str) -> DataFrame:
    """Flagged county-hours joined into storms, so that forecasts can be judged storm by storm."""
    return storms.storm_events(labels(spark, root), counties_of(spark, root))


def build_verification_set(spark: SparkSession, root: str) -> DataFrame:
    """County-hours to verify a forecast against, with true zeros and each county's coverage ratio."""
    hours = checkpointed(forecasts.utility_hours(placed_records(spark, root)))
    pairs = verify.align_series(forecasts.labels_of(hours), official_of(spark, root))
    ratios = verify.agreement_by_county(pairs).selectExpr("fips", "ratio AS coverage_ratio")
    return forecasts.verification_set(hours, load(spark, root, "collect_log")).join(ratios, "fips", "left")


def score_persistence_forecast(spark: SparkSession, root: str, lead: timedelta = timedelta(hours=48)) -> DataFrame:
    """Per state, the score of the forecast that nothing changes within ``lead``."""
    hours = checkpointed(forecasts.utility_hours(placed_records(spark, root)))
    known = checkpointed(forecasts.verification_set(hours, load(spark, root, "collect_log")))
    return forecasts.score_persistence(known, lead)
