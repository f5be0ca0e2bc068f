from pyspark.sql import functions as F

from gridlabels.operators import labels as L
from tests.conftest import rows

PLACED_DDL = ("pass_id string, utility_id string, observed_at string, customers_out bigint, "
              "source_platform string, fips string")


def placed(spark, data):
    return spark.createDataFrame(data, PLACED_DDL)


def test_sum_of_utility_peaks(spark):
    df = placed(spark, [("p1", "A", "2026-09-01T10:05:00+00:00", 40, "kubra", "12086"),
                        ("p2", "A", "2026-09-01T10:35:00Z", 70, "kubra", "12086"),
                        ("p1", "B", "2026-09-01 10:50:00.5Z", 30, "arcgis", "12086"),
                        ("p1", "B", "garbage", 900, "arcgis", "12086"),
                        ("p1", "B", "2026-09-01T10:59:00+00:00", None, "arcgis", "12086")])
    got = rows(L.county_hour_labels(df))
    assert len(got) == 1 and got[0][0] == "12086" and got[0][2:] == (100, 1)


def test_peak_is_single_record_unless_snapshot_total(spark):
    df = placed(spark, [("p1", "A", "2026-09-01T10:05:00+00:00", 60, "kubra", "01001"),
                        ("p1", "A", "2026-09-01T10:05:00+00:00", 60, "kubra", "01001")])
    assert [r[2:] for r in rows(L.county_hour_labels(df))] == [(60, 0)]
    assert [r[2:] for r in rows(L.county_hour_labels(df, peak="snapshot_total"))] == [(120, 1)]


def test_labels_ignore_order_and_repeats(spark):
    base = [("p1", "A", f"2026-09-01T{h:02d}:1{m}:00Z", 10 * h + m, "kubra", f"0100{m}")
            for h in range(5) for m in range(3)]
    once = L.county_hour_labels(placed(spark, base))
    twice = L.county_hour_labels(placed(spark, list(reversed(base)) + base))
    assert rows(once) == rows(twice)


def test_outage_events_split_on_gaps(spark):
    lab = spark.createDataFrame(
        [("01001", f"2026-09-01 0{h}:00:00", c, f) for h, c, f in
         [(0, 150, 1), (1, 300, 1), (2, 50, 0), (3, 120, 1), (5, 200, 1), (6, 100, 1)]],
        "fips string, time_block string, customers_out bigint, outage_flag int",
    ).withColumn("time_block", F.col("time_block").cast("timestamp"))
    got = [(r.n_hours, r.peak_customers_out, r.customer_hours)
           for r in L.outage_events(lab).orderBy("start_block").collect()]
    assert got == [(2, 300, 450), (1, 120, 120), (2, 200, 300)]
