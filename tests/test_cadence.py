from datetime import datetime, timedelta

from gridlabels.operators import cadence as C
from gridlabels.sources.snapshots import pass_times


def test_gaps_and_coverage(spark):
    t0 = datetime(2026, 9, 1)
    names = [f"snapshot_{(t0 + timedelta(minutes=m)).strftime('%Y%m%dT%H%M%SZ')}.parquet"
             for m in (0, 60, 150, 250, 490)]
    names += ["snapshot_20260901T000000Z.parquet.tmp", "collector.log",
              "snapshot_20261301T000000Z.parquet", "SNAPSHOT_20260901T010000Z.parquet"]
    files = spark.createDataFrame([(n,) for n in names], "file_name string")
    passes = pass_times(files)
    assert passes.count() == 5
    gaps = sorted((r.gap_minutes, r.missed) for r in C.cadence_gaps(passes).collect())
    assert gaps == [(100.0, 0), (240.0, 3)]
    audit = C.audit_cadence(passes).first()
    assert (audit.actual, audit.expected, audit.n_gaps, audit.missed_total) == (5, 9, 2, 3)


def test_failure_gaps_count_fails_strictly_inside(spark):
    t0 = datetime(2026, 9, 1)
    log = spark.createDataFrame(
        [("p", t0 + timedelta(hours=h), "U", s, 1, None) for h, s in
         [(0, "ok"), (1, "fail"), (2, "fail"), (3, "ok"), (4, "ok"), (5, "skip"), (6, "ok")]],
        "pass_id string, pass_ts timestamp, utility_id string, status string, n_records bigint, reason string")
    got = sorted((r.gap_minutes, r.missed, r.n_failed) for r in C.utility_failure_gaps(log).collect())
    assert got == [(120.0, 1, 0), (180.0, 2, 2)]
    streaks = C.feed_failure_streaks(log).collect()
    assert [(s.n_fails, s.first_fail.hour) for s in streaks] == [(2, 1)]
