"""Per-pass collection health kept current from a stream of collection-log rows.

A stateful aggregation by pass (one small state row per pass) runs in update
mode; each micro-batch's updated rows go to a change table partitioned by
batch id (overwritten on replay, so the sink is idempotent).  The current
health is the latest version of every pass in the change table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlabels.session import run_folder, use_utc
from gridlabels.sources.tables import batch_limit, stream_source

LOG_SCHEMA = T.StructType([
    T.StructField("pass_id", T.StringType()),
    T.StructField("pass_ts", T.TimestampType()),
    T.StructField("utility_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("reason", T.StringType()),
])
HEALTH_COLUMNS = ["pass_id", "pass_ts", "n_records", "n_ok", "n_failed", "n_skipped"]


def health_aggregate(log_stream: DataFrame) -> DataFrame:
    ok = F.col("status") == "ok"
    return log_stream.groupBy("pass_id").agg(
        F.max("pass_ts").alias("pass_ts"),
        F.coalesce(F.sum(F.when(ok, F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_records"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(F.col("status") == "fail").alias("n_failed"),
        F.count_if(F.col("status") == "skip").alias("n_skipped"))


def run_pass_health(spark: SparkSession, source: str, changes: str, checkpoint: str,
                    glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every collection-log file now in ``source`` and stop (resumable)."""
    use_utc(spark)
    reader = spark.readStream.schema(LOG_SCHEMA).options(**batch_limit(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    health = health_aggregate(reader.parquet(source))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    query = (health.writeStream.outputMode("update").foreachBatch(write_changes)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_health(spark: SparkSession, changes: str) -> DataFrame:
    """The latest state of every pass in the change table."""
    rows = spark.read.parquet(changes)
    latest = rows.groupBy("pass_id").agg(
        F.max_by(F.struct(*HEALTH_COLUMNS[1:]), "batch_id").alias("s"))
    return latest.select("pass_id", *[F.col(f"s.{c}").alias(c) for c in HEALTH_COLUMNS[1:]])


def stream_pass_health_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored collection log into pass health, then restart from the
    checkpoint (which finds nothing new) and return the current health."""
    base = run_folder(spark, "pass_health")
    source, glob = stream_source(spark, root, "collect_log")
    for _ in range(2):
        run_pass_health(spark, source, f"{base}/changes", f"{base}/checkpoint", glob)
    return current_health(spark, f"{base}/changes")
