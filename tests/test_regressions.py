"""Stores, windows and streams on inputs that arrive in several pieces or turn empty."""

import datetime as dt

from pyspark.sql import functions as F

from gridlabels.functions.numbers import count_from_text, count_from_variant
from gridlabels.operators.cadence import failure_reason_counts
from gridlabels.operators.feeds import assemble as A
from gridlabels.operators.feeds.countyfeed import build_county_index
from gridlabels.operators.feeds.tiles import explode_tile_items
from gridlabels.plans import labelling
from gridlabels.sources import snapshots
from gridlabels.sources.counties import read_counties
from gridlabels.sources.tables import file_order, load, load_in_file_order, stream_source
from gridlabels.streaming.landed_passes import PAYLOAD_SCHEMA, run_landed_passes
from tests.conftest import data_root, rows


def test_labels_of_a_time_window(spark):
    root = data_root("sf0.001")
    day = labelling.build_county_labels(spark, root, start="2026-08-02", end="2026-08-02 23:59:59.999999")
    expected = labelling.county_hour_labels(spark, root).where("to_date(time_block) = '2026-08-02'")
    assert rows(day) == rows(expected) and day.count() > 0
    assert labelling.build_county_labels(spark, root, end="1999-01-01").count() == 0


def test_pass_in_two_files_and_batches_equals_batch(spark, tmp_path):
    root, landed, out = data_root("sf0.01"), str(tmp_path / "landed"), str(tmp_path / "out")
    payloads = spark.read.schema(PAYLOAD_SCHEMA).parquet(f"{root}/map_payloads.parquet")
    units = payloads.groupBy("pass_id").agg(F.collect_set("utility_id").alias("u")).where("size(u) > 1").orderBy("pass_id").first()
    one = payloads.where(F.col("pass_id") == units.pass_id)
    first = F.col("utility_id").isin(sorted(units.u)[:1])
    registry = load_in_file_order(spark, root, "utility_registry")
    index = build_county_index(read_counties(load(spark, root, "county_shapes")))
    for part in (one.where(first), one.where(~first)):
        part.coalesce(1).write.mode("append").parquet(landed)
        run_landed_passes(spark, landed, registry, index, out, f"{out}/checkpoint", max_files_per_trigger=1)
    batch = spark.read.parquet(landed).withColumn("source_order", file_order())
    records, log = A.assemble(batch, registry, index)
    assert rows(spark.read.parquet(f"{out}/log"), *A.LOG_COLUMNS) == rows(log, *A.LOG_COLUMNS)
    assert snapshots.read_snapshot_store(spark, f"{out}/snapshots")[0].count() == records.count()


def test_rewriting_a_pass_without_records_empties_it(spark, tmp_path):
    stamp = "20260801T000000Z"
    record = (stamp, "u", dt.datetime(2026, 8, 1), 5, None, None, None, "kubra", None)
    passes = spark.createDataFrame([(stamp, dt.datetime(2026, 8, 1))], "pass_id string, pass_ts timestamp")
    for kept in ([record], []):
        snapshots.write_snapshot(spark.createDataFrame(kept, snapshots.RECORD_SCHEMA), passes, str(tmp_path))
        stored, listed = snapshots.read_snapshot_store(spark, str(tmp_path))
        assert stored.count() == listed.first().n_rows == len(kept)


def test_streams_find_tables_of_one_or_many_files(spark, tmp_path):
    spark.range(4).repartition(2).write.parquet(str(tmp_path / "many.parquet"))
    assert stream_source(spark, str(tmp_path), "many") == (f"{tmp_path}/many.parquet", "*.parquet")
    root = data_root("sf0.001")
    assert stream_source(spark, root, "collect_log") == (root, "collect_log.parquet")


def test_counts_are_cut_not_rounded(spark):
    made = spark.createDataFrame([("12.9999999999",), ("-3." + "9" * 30,), ("1,000",), ("7",)], "t string")
    found = made.select(count_from_text("t").alias("a"), count_from_variant(F.try_parse_json(F.concat(F.lit('"'), "t", F.lit('"')))).alias("b"))
    assert [tuple(r) for r in found.collect()] == [(12, 12), (-3, -3), (None, None), (7, 7)]


def test_file_names_and_reasons_are_taken_whole(spark):
    names = spark.createDataFrame([("snapshot_20260801T000000Z.parquet",), ("snapshot_20260801T010000Z.parquet\n",)], "file_name string")
    assert snapshots.pass_times(names).count() == 1
    log = spark.createDataFrame([("u", "fail", "\ttimeout : 30 s", None), ("u", "fail", " odd ", None)],
                                "utility_id string, status string, reason string, pass_ts timestamp")
    assert {r.reason_kind for r in failure_reason_counts(log).collect()} == {"timeout", " odd "}


def test_tiles_without_a_quadkey_have_items(spark):
    row = ("p", "u", None, "tile", None, None, 200, '[{"a": 1}, {"desc": {"n_out": 2}}]')
    landed = spark.createDataFrame([row, row], PAYLOAD_SCHEMA)
    assert [(r.pos, r.is_cluster) for r in explode_tile_items(landed).orderBy("pos").collect()] == [(0, False), (1, True)]
