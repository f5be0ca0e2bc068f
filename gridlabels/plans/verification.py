"""Jobs comparing scraped labels with the official county-hour series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlabels.operators import verify as V
from gridlabels.operators.feedwatch import find_silent_feeds as _silent_feeds
from gridlabels.operators.labels import utility_peaks
from gridlabels.plans.labelling import labels, placed_records
from gridlabels.session import checkpointed
from gridlabels.sources.official import read_official_archive
from gridlabels.sources.official import read_official_series as _read_official
from gridlabels.sources.tables import load, table_path


def official_of(spark: SparkSession, root: str) -> DataFrame:
    return _read_official(load(spark, root, "official_county_hours"))


def pairs(spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    return V.align_series(labels(spark, root), official_of(spark, root), how)


def read_official_series(spark: SparkSession, root: str) -> DataFrame:
    """The official series with required columns checked, padded codes and UTC hours."""
    return official_of(spark, root)


def align_series(spark: SparkSession, root: str) -> DataFrame:
    """Scraped labels paired with official values on shared county-hours."""
    return pairs(spark, root)


def align_series_full(spark: SparkSession, root: str) -> DataFrame:
    """Scraped and official county-hours, including those only one side saw."""
    return pairs(spark, root, "full")


def coverage_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of the official customers out the scrape captures on shared county-hours."""
    return V.coverage_ratio(pairs(spark, root))


def pearson_agreement(spark: SparkSession, root: str) -> DataFrame:
    return V.pearson_agreement(pairs(spark, root))


def spearman_agreement(spark: SparkSession, root: str) -> DataFrame:
    return V.spearman_agreement(checkpointed(pairs(spark, root)))


def flag_agreement(spark: SparkSession, root: str, threshold: int = V.DEFAULT_THRESHOLD) -> DataFrame:
    return V.flag_agreement(pairs(spark, root), threshold)


def agreement_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Per-county agreement, to pick well-covered counties for verification."""
    return V.agreement_by_county(pairs(spark, root))


def official_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per-state line predicting official from scraped customers out."""
    return V.official_calibration(pairs(spark, root))


def crosscheck_official(spark: SparkSession, root: str) -> DataFrame:
    """Overlap, coverage ratio, correlations and flag agreement in one row."""
    return V.crosscheck(checkpointed(pairs(spark, root)))


def compare_time_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Agreement per state over blocks of 1 to 24 hours, to choose the block at which labels can be trusted."""
    return V.compare_blocks(utility_peaks(placed_records(spark, root)), official_of(spark, root))


def find_silent_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Feeds that answer without outages while the official series has some in their counties."""
    return _silent_feeds(load(spark, root, "collect_log"), placed_records(spark, root), official_of(spark, root))


def import_official_archive(spark: SparkSession, pattern: str, out: str) -> DataFrame:
    """Store the series of an archive of CSV files as the official table of the collection folder ``out``."""
    read_official_archive(spark, pattern).write.parquet(table_path(out, "official_county_hours"))
    return load(spark, out, "official_county_hours")
