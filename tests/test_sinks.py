"""Write-and-read-back checks for the snapshot store and CSV reports.

Utility names and identifiers below are made up for the tests.
"""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from gridlabels.plans.feeds import store_log
from gridlabels.sources import export, snapshots
from tests.conftest import rows

RECORD_DDL = ("pass_id string, utility_id string, observed_at string, customers_out bigint, "
              "latitude double, longitude double, area_name string, source_platform string, "
              "raw_id string")


def test_rewriting_a_pass_replaces_it(spark):
    out = tempfile.mkdtemp(prefix="gridlabels-store-")
    recs = spark.createDataFrame(
        [("20260901T100000Z", "U", "2026-09-01T09:58:00+00:00", 5, 30.0, -90.0, None, "kubra", "a"),
         ("20260901T100000Z", "U", "2026-09-01T09:58:00+00:00", 5, 30.0, -90.0, None, "kubra", "a"),
         ("20260901T110000Z", "V", "bad time", None, None, None, "FIPS:1001", "arcgis", "b")],
        RECORD_DDL)
    passes = spark.createDataFrame(
        [("20260901T100000Z", datetime(2026, 9, 1, 10)), ("20260901T120000Z", datetime(2026, 9, 1, 12))],
        "pass_id string, pass_ts timestamp")
    snapshots.write_snapshot(recs, passes, out)
    snapshots.write_snapshot(recs, passes, out)
    stored, stored_passes = snapshots.read_snapshot_store(spark, out)
    assert stored.count() == 3
    got = sorted((r.pass_id, r.pass_ts, r.n_rows) for r in stored_passes.collect())
    assert got == [("20260901T100000Z", datetime(2026, 9, 1, 10), 2),
                   ("20260901T110000Z", None, 1),
                   ("20260901T120000Z", datetime(2026, 9, 1, 12), 0)]


def test_packed_store_reads_the_same(spark, tmp_path):
    out = str(tmp_path)
    stamps = [f"202609{day:02d}T{hour:02d}0000Z" for day in (1, 2) for hour in range(5)]
    # every pass brings a record of its own time and one that was observed two days before
    made = [(s, u, f"2026-{'09-' + s[6:8] if u == 'now' else '08-3' + str(int(s[7]) - 1)}T{s[9:11]}:00:00+00:00", i, None, None, None, "kubra", str(i))
            for i, s in enumerate(stamps) for u in ("now", "late")]
    records = spark.createDataFrame(made, RECORD_DDL)
    passes = spark.createDataFrame([(s, None) for s in stamps + ["20260903T000000Z"]], "pass_id string, pass_ts timestamp")
    snapshots.write_snapshot(records, passes, out)

    def stored(**window):
        return rows(snapshots.read_snapshot_store(spark, out, **window)[0])

    before, files = stored(), lambda: snapshots.read_snapshot_store(spark, out, with_file=True)[0].select("file").distinct().count()
    assert len(before) == 20 and files() == 10
    window = {"start": "2026-08-30", "end": "2026-08-30 23:59:59"}
    early = stored(**window)
    assert len(early) == 5
    assert snapshots.pack_snapshots(spark, out) == 10 and snapshots.pack_snapshots(spark, out) == 0
    assert stored() == before and stored(**window) == early and files() == 2

    again = records.where(f"pass_id = '{stamps[0]}' AND utility_id = 'now'")
    snapshots.write_snapshot(again, passes.where(f"pass_id = '{stamps[0]}'"), out)
    snapshots.write_snapshot(again.where("false"), passes.where(f"pass_id = '{stamps[1]}'"), out)
    expected = [r for r in before if r[0] not in stamps[:2] or (r[0] == stamps[0] and r[1] == "now")]
    assert stored() == expected and files() == 3
    # a packing that broke off has no list
    (tmp_path / "packings" / "00000002").mkdir()
    assert stored() == expected
    plan = snapshots.read_snapshot_store(spark, out, **window)[0]._jdf.queryExecution().executedPlan().toString()
    assert "obs_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_each_pass_gets_one_file_also_when_its_task_runs_again(spark, tmp_path):
    made = [(s, "U", "2026-09-01T10:00:00+00:00", i, None, None, None, "kubra", str(i)) for s in ("20260901T100000Z", "odd/pass=1", "") for i in range(5)]
    records = spark.createDataFrame(made, RECORD_DDL)
    passes = spark.createDataFrame([], "pass_id string, pass_ts timestamp")
    write_id = snapshots.write_snapshot(records, passes, str(tmp_path))
    stored = rows(snapshots.read_snapshot_store(spark, str(tmp_path))[0])
    assert len(stored) == 15
    batches = records.select(*snapshots.RECORD_COLUMNS[:2], F.to_timestamp("observed_at").alias("observed_at"), *snapshots.RECORD_COLUMNS[3:], snapshots.pass_date().alias("obs_date"))
    # rows of a pass come in more than one batch
    parts = batches.orderBy("pass_id").toArrow().to_batches(max_chunksize=4)
    written = list(snapshots._write_passes(f"file://{tmp_path}/records/write_id={write_id}", iter(parts)))
    assert [b.to_pydict() for b in written] == [{"n_rows": [5]}] * 3
    assert rows(snapshots.read_snapshot_store(spark, str(tmp_path))[0]) == stored
    assert len(list((tmp_path / "records").rglob("*.parquet"))) == 3


def test_csv_report_round_trip(spark):
    out = tempfile.mkdtemp(prefix="gridlabels-csv-") + "/report"
    lines = [(2, "B2", 'Power "North", Inc.', " spaced "), (1, "A1", "Line\nbreak", None),
            (3, "C3", "", "x,y")]
    df = spark.createDataFrame(lines, "rank int, utility_id string, utility_name string, note string")
    export.export_csv(df, out, ["rank"])
    back = export.read_csv_text(spark, out).orderBy("line_no").collect()
    assert [(r.line_no, r["rank"], r.utility_id, r.utility_name, r.note) for r in back] == [
        (1, "1", "A1", "Line\nbreak", None), (2, "2", "B2", 'Power "North", Inc.', " spaced "),
        (3, "3", "C3", None, "x,y")]


def test_passes_written_together_share_files_and_stay_replaceable(spark, tmp_path):
    stamps = [f"202609{day:02d}T{hour:02d}0000Z" for day in (1, 2) for hour in range(20)]
    records = spark.createDataFrame([(s, "U", None, i, None, None, None, "kubra", None) for i, s in enumerate(stamps)], RECORD_DDL)
    passes = records.selectExpr("pass_id", "CAST(NULL AS timestamp) AS pass_ts")
    snapshots.write_snapshot(records, passes, str(tmp_path), together=True)
    assert len(list(tmp_path.rglob("records/**/*.parquet"))) == 2
    one = records.where(f"pass_id = '{stamps[3]}'").withColumn("customers_out", F.lit(99).cast("bigint"))
    snapshots.write_snapshot(one, passes.where(f"pass_id = '{stamps[3]}'"), str(tmp_path), together=True)
    stored, listed = snapshots.read_snapshot_store(spark, str(tmp_path))
    assert rows(stored, "pass_id", "customers_out") == [(s, 99 if i == 3 else i) for i, s in enumerate(stamps)]
    assert listed.count() == 40


def test_log_of_a_pass_is_replaced_within_its_day(spark, tmp_path):
    def log(*units):
        return spark.createDataFrame(units, "pass_id string, utility_id string, status string")

    first, second = "20260901T100000Z", "20260901T110000Z"
    store_log(log((first, "U", "ok"), (first, "V", "ok"), (second, "U", "ok")), "00000001-a", str(tmp_path))
    store_log(log((first, "U", "fail")), "00000002-a", str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/log"), "pass_id", "utility_id", "status") == [(first, "U", "fail"), (second, "U", "ok")]
    assert len(list(tmp_path.glob("log/*/*.parquet"))) == 1
