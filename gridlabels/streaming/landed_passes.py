"""Continuous ingest of landed passes.

The responses of a pass may arrive in several files and micro-batches.  Each batch
first keeps its responses under its own number and lists their passes, then assembles every
pass it touched from the batches that hold responses of it, and replaces that pass in the store.  A batch that is
replayed after a crash replaces what it kept, so nothing is lost or repeated.  A pass
that cannot be assembled at all is logged as failed, and the others go on.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlabels.operators.feeds import assemble as A
from gridlabels.operators.feeds.countyfeed import build_county_index
from gridlabels.plans.feeds import store_pass
from gridlabels.session import run_folder, use_utc
from gridlabels.sources.counties import read_counties
from gridlabels.sources.snapshots import RECORD_SCHEMA, STAMP_FORMAT
from gridlabels.sources.tables import batch_limit, file_order, load, load_in_file_order, stream_source

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("pass_id", T.StringType()),
    T.StructField("utility_id", T.StringType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("quadkey", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def run_landed_passes(spark: SparkSession, source: str, registry: DataFrame,
                      county_index: DataFrame, out: str, checkpoint: str,
                      glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Ingest every landed pass file now in ``source`` and stop; resumable."""
    use_utc(spark)
    reader = (spark.readStream.schema(PAYLOAD_SCHEMA)
              .options(**batch_limit(max_files_per_trigger)))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    landed = reader.parquet(source).withColumn("source_order", file_order())

    def ingest(batch: DataFrame, batch_id: int) -> None:
        kept, listed = f"{out}/responses", f"{out}/response_passes"
        batch.write.mode("overwrite").parquet(f"{kept}/batch_id={batch_id}")
        (spark.read.schema(batch.schema).parquet(f"{kept}/batch_id={batch_id}").select("pass_id").distinct()
         .write.mode("overwrite").parquet(f"{listed}/batch_id={batch_id}"))
        touched = spark.read.schema("pass_id string").parquet(f"{listed}/batch_id={batch_id}")
        holders = (spark.read.schema("pass_id string, batch_id bigint").parquet(listed).join(touched, "pass_id", "left_semi")
                   .select("batch_id").distinct().collect())
        if not holders:
            return
        so_far = (spark.read.schema(batch.schema).parquet(*[f"{kept}/batch_id={h.batch_id}" for h in holders])
                  .join(touched, "pass_id", "left_semi"))
        try:
            store_assembled(so_far, registry, county_index, out)
        except (PySparkException, Py4JJavaError):
            store_in_halves(so_far, sorted(r.pass_id for r in touched.collect()), registry, county_index, out)

    query = (landed.writeStream.foreachBatch(ingest)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def store_assembled(payloads: DataFrame, registry: DataFrame, county_index: DataFrame, out: str) -> None:
    records, log = A.assemble(payloads, registry, county_index)
    store_pass(records, log, out)


def store_in_halves(payloads: DataFrame, passes: list[str], registry: DataFrame, county_index: DataFrame, out: str) -> None:
    """Store passes that failed together: half by half, until only the broken ones are left to fail."""
    if len(passes) == 1:
        store_or_log_failure(payloads.where(F.col("pass_id") == passes[0]), registry, county_index, out)
        return
    middle = len(passes) // 2
    for half in (passes[:middle], passes[middle:]):
        some = payloads.where(F.col("pass_id").between(half[0], half[-1]))
        try:
            store_assembled(some, registry, county_index, out)
        except (PySparkException, Py4JJavaError):
            store_in_halves(some, half, registry, county_index, out)


def store_or_log_failure(payloads: DataFrame, registry: DataFrame, county_index: DataFrame, out: str) -> None:
    """Store one pass, or log each of its units as failed with the kind of error."""
    try:
        store_assembled(payloads, registry, county_index, out)
    except (PySparkException, Py4JJavaError) as error:
        log = payloads.select("pass_id", "utility_id").distinct().select(
            "pass_id", F.try_to_timestamp("pass_id", F.lit(STAMP_FORMAT)).alias("pass_ts"), "utility_id",
            F.lit("fail").alias("status"), F.lit(0).cast("bigint").alias("n_records"), F.lit(type(error).__name__).alias("reason"))
        store_pass(payloads.sparkSession.createDataFrame([], RECORD_SCHEMA), log, out)


def stream_landed_passes_from_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the stored landed responses as a stream, run again from the
    checkpoint (nothing is repeated) and return the stored collection log."""
    out = run_folder(spark, "stream_ingest")
    registry = load_in_file_order(spark, root, "utility_registry")
    index = build_county_index(read_counties(load(spark, root, "county_shapes")))
    source, glob = stream_source(spark, root, "map_payloads")
    for _ in range(2):
        run_landed_passes(spark, source, registry, index, out, f"{out}/_checkpoint", glob)
    return spark.read.parquet(f"{out}/log").select(*A.LOG_COLUMNS).where(F.col("pass_id").isNotNull())
