"""The stored county-hour label table, partitioned by UTC date of the hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlabels.operators.labels import LABEL_COLUMNS

LABEL_SCHEMA = "fips string, time_block timestamp, customers_out bigint, outage_flag int, block_date date"


def write_labels(labels: DataFrame, path: str) -> None:
    """Replace the whole stored label table."""
    (labels.select(*LABEL_COLUMNS).withColumn("block_date", F.to_date("time_block"))
     .write.mode("overwrite").partitionBy("block_date").parquet(path))


def replace_label_dates(labels: DataFrame, path: str) -> None:
    """Replace only the dates present in ``labels``; other dates stay untouched."""
    (labels.select(*LABEL_COLUMNS).withColumn("block_date", F.to_date("time_block"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("block_date").parquet(path))


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """The stored labels; a table without labels is empty."""
    return spark.read.schema(LABEL_SCHEMA).parquet(path).select(*LABEL_COLUMNS)
