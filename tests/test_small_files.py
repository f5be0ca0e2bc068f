"""Streams of many small response files take few batches, and a broken pass fails alone."""

from types import SimpleNamespace

from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridlabels.streaming import landed_passes
from gridlabels.streaming.landed_passes import PAYLOAD_SCHEMA
from gridlabels.streaming.pass_completion import start_pass_completion
from tests.conftest import rows

PASSES = [f"20260901T{hour:02d}0000Z" for hour in range(12)]


def land(spark, folder):
    made = spark.createDataFrame([(p, "U", None, "feed", None, None, 200, "[]") for p in PASSES], PAYLOAD_SCHEMA)
    made.repartitionByRange(12, "pass_id").write.parquet(folder)


def test_small_files_are_ingested_together_and_a_broken_pass_fails_alone(spark, tmp_path, monkeypatch):
    stored, asked = [], []

    def store(payloads, *_):
        found = sorted(r.pass_id for r in payloads.select("pass_id").distinct().collect())
        asked.append(len(found))
        if PASSES[7] in found:
            raise PySparkException("made up for the test")
        stored.extend(found)

    monkeypatch.setattr(landed_passes, "store_assembled", store)
    land(spark, str(tmp_path / "landed"))
    landed_passes.run_landed_passes(spark, str(tmp_path / "landed"), None, None, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert asked[0] == 12 and len(asked) < 12
    assert sorted(stored) == [p for p in PASSES if p != PASSES[7]]
    assert rows(spark.read.parquet(str(tmp_path / "out/log")), "pass_id", "status") == [(PASSES[7], "fail")]


def test_small_files_are_closed_together(spark, tmp_path):
    land(spark, str(tmp_path / "landed"))
    taken = []
    closer = SimpleNamespace(spark=spark, take=lambda batch, batch_id: taken.append(batch.agg(F.count("*")).first()[0]))
    start_pass_completion(closer, str(tmp_path / "landed"), str(tmp_path / "checkpoint")).awaitTermination()
    assert taken == [12]
