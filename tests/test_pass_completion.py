"""Passes close once while their responses arrive in pieces, whatever the pieces are."""

from pyspark.sql import functions as F

from gridlabels.operators.feeds import assemble as A
from gridlabels.operators.feeds.completion import pass_progress
from gridlabels.operators.feeds.countyfeed import build_county_index
from gridlabels.plans.labelling import counties_of
from gridlabels.sources.snapshots import read_snapshot_store
from gridlabels.sources.tables import file_order, load, load_in_file_order
from gridlabels.streaming.landed_passes import PAYLOAD_SCHEMA
from gridlabels.streaming.pass_completion import PassCloser, start_pass_completion
from tests.conftest import data_root, rows


def test_passes_close_once_and_survive_a_stop(spark, tmp_path):
    root, landed, out = data_root("sf0.001"), str(tmp_path / "landed"), str(tmp_path / "out")
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{root}/map_payloads.parquet")
    passes = [r.pass_id for r in payloads.select("pass_id").distinct().orderBy("pass_id").limit(3).collect()]
    targets = load(spark, root, "pass_targets").where(F.col("pass_id") <= passes[-1])
    registry, index = load_in_file_order(spark, root, "utility_registry"), build_county_index(counties_of(spark, root))
    half = (F.col("pass_id") == passes[1]) & (F.crc32(F.col("utility_id").cast("binary")) % 2 == 0)
    pieces = [payloads.where((F.col("pass_id") == passes[0]) | half), payloads.where(((F.col("pass_id") == passes[1]) & ~half) | (F.col("pass_id") == passes[2]))]
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(landed)
        # a new closer each time, as after a stop
        closer = PassCloser(spark, targets, registry, index, out)
        start_pass_completion(closer, landed, f"{out}/checkpoint").awaitTermination()
    closer.end()
    closer.end()

    batch = spark.read.schema(PAYLOAD_SCHEMA).parquet(landed).withColumn("source_order", file_order())
    expected = pass_progress(batch, targets, registry).withColumn(
        "closed_by", F.when((F.col("n_targets") > 0) & (F.col("n_whole") == F.col("n_targets")), "complete").otherwise("timeout"))
    assert rows(closer.closed().drop("step")) == rows(expected)
    assert read_snapshot_store(spark, f"{out}/snapshots")[0].count() == A.assemble(batch, registry, index)[0].count()

    closed = rows(closer.closed())
    payloads.where(F.col("pass_id") == passes[0]).limit(1).write.mode("append").parquet(landed)
    query = start_pass_completion(closer, landed, f"{out}/checkpoint", every="1 second")
    query.processAllAvailable()
    query.stop()
    assert closer.late().count() == 1 and rows(closer.closed()) == closed
