"""The official county-hour outage series used as a benchmark."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlabels.functions.text import pad_code
from gridlabels.functions.timeparse import hour_floor
from gridlabels.session import stored_paths, use_utc
from gridlabels.sources.export import CSV_OPTIONS

REQUIRED = ("fips", "time_block", "customers_out")
ARCHIVE_REQUIRED = ("fips_code", "run_start_time", "customers_out")


def read_official_series(series: DataFrame) -> DataFrame:
    """Required columns checked; fips as padded text, time_block as a UTC timestamp."""
    missing = [c for c in REQUIRED if c not in series.columns]
    if missing:
        raise ValueError(f"official series lacks required columns: {missing}")
    fips_text = F.col("fips").cast("string")
    if dict(series.dtypes)["fips"] in ("float", "double"):
        fips_text = F.col("fips").cast("bigint").cast("string")
    time_block = F.col("time_block")
    if dict(series.dtypes)["time_block"] == "string":
        time_block = time_block.try_cast("timestamp")
    return series.select(
        pad_code(fips_text, 5).alias("fips"),
        time_block.cast("timestamp").alias("time_block"),
        F.col("customers_out").cast("double").alias("customers_out"))


def read_official_archive(spark: SparkSession, pattern: str) -> DataFrame:
    """The county-hour series of an archive of CSV files with readings every quarter of an hour.

    ``pattern`` names the files.  Their header lines may have the columns in any order; a file
    without a required one is an error, and so is a time or number that can't be read.  An hour
    has its largest reading, as a label takes the peak too; null if all of them are empty.
    """
    use_utc(spark)
    reader = spark.read.options(**CSV_OPTIONS)
    alike = defaultdict(list)
    for path in stored_paths(spark, pattern):
        columns = tuple(reader.csv(path).columns)
        missing = [c for c in ARCHIVE_REQUIRED if c not in columns]
        if missing:
            raise ValueError(f"{path} lacks required columns: {missing}")
        alike[columns].append(path)
    if not alike:
        raise ValueError(f"no file fits {pattern}")
    readings = reduce(DataFrame.unionByName, [reader.csv(paths).select(*ARCHIVE_REQUIRED) for paths in alike.values()])
    taken = F.to_timestamp("run_start_time", "yyyy-MM-dd HH:mm:ss")
    return readings.groupBy(pad_code(F.col("fips_code"), 5).alias("fips"), hour_floor(taken).alias("time_block")).agg(
        F.max(F.col("customers_out").cast("double")).alias("customers_out"))
