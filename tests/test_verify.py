import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from gridlabels.operators import verify as V
from gridlabels.operators.feedwatch import find_silent_feeds
from tests.conftest import rows

PAIRS_DDL = "fips string, time_block timestamp, customers_out_scraped bigint, customers_out_official double"


def pairs(spark, a, b, fips=None):
    t0 = datetime(2026, 9, 1)
    return spark.createDataFrame(
        [(fips[i] if fips else "01001", t0 + timedelta(hours=i), x, y) for i, (x, y) in enumerate(zip(a, b))],
        PAIRS_DDL)


def test_worked_example(spark):
    df = pairs(spark, [50, 100, 100, 200], [100.0, 50.0, 150.0, 200.0])
    row = V.crosscheck(df).first()
    assert row.coverage_ratio == pytest.approx(0.9)
    assert row.pearson == pytest.approx(0.718185, abs=1e-6)
    assert row.spearman == pytest.approx(0.632456, abs=1e-6)
    assert (row.flag_agreement, row.misses, row.false_alarms) == (0.5, 1, 1)
    assert V.spearman_agreement(df).first().spearman == pytest.approx(0.632456, abs=1e-6)


def test_undefined_correlations_are_null(spark):
    const = pairs(spark, [5, 5, 5], [1.0, 2.0, 3.0])
    assert V.pearson_agreement(const).first().pearson is None
    assert V.spearman_agreement(const).first().spearman is None
    empty = pairs(spark, [], [])
    row = V.crosscheck(empty).first()
    assert row.n_overlap == 0 and row.pearson is None and row.coverage_ratio is None


def test_null_official_values(spark):
    df = pairs(spark, [150, 20, 300], [None, 10.0, 400.0])
    row = V.crosscheck(df).first()
    assert row.n_overlap == 3 and row.mean_b == pytest.approx(205.0)
    assert row.coverage_ratio == pytest.approx(470 / 410)
    assert row.false_alarms == 1 and row.misses == 0


def test_ranks_average_ties_across_buckets(spark):
    vals = spark.createDataFrame([(float(v),) for v in [1, 1, 5000, 5000, 5000, 3, 70000]], "v double")
    got = {r.v: r.rank for r in V.average_ranks(vals, "v", bucket_width=1024.0).collect()}
    assert got == {1.0: 1.5, 3.0: 3.0, 5000.0: 5.0, 70000.0: 7.0}


def test_calibration_line(spark):
    df = pairs(spark, [1, 2, 3, 4], [3.0, 5.0, 7.0, 9.0], fips=["12001"] * 4)
    row = V.official_calibration(df).first()
    assert (row.state_fp, row.n_pairs) == ("12", 4)
    assert row.slope == pytest.approx(2.0) and row.intercept == pytest.approx(1.0)
    assert row.r2 == pytest.approx(1.0)


def test_spearman_by_group_equals_plain_python(spark):
    draw = random.Random(5)
    made = [(draw.choice(["01001", "01003", None]), draw.choice([0, 1, 1, 5, 3000]), draw.choice([None, 0.0, 2.0, 2.0, 90000.0])) for _ in range(300)]
    made += [("02001", 5, 1.0), ("02001", 5, 2.0), ("02003", 1, 1.0), ("02005", 1, None)]
    got = V.spearman_agreement(pairs(spark, [m[1] for m in made], [m[2] for m in made], [m[0] for m in made]), ("fips",))
    groups = defaultdict(list)
    for fips, a, b in made:
        if fips and b is not None:
            groups[fips].append((a, b))
    expected = {fips: (len(found), plain_spearman(found)) for fips, found in groups.items()}
    assert {r.fips: (r.n_pairs, r.spearman and pytest.approx(r.spearman)) for r in got.collect()} == expected
    assert expected["02001"] == (2, None) and "02005" not in expected


def plain_spearman(found):
    def ranks(values):
        return [sum(w < v for w in values) + (sum(w == v for w in values) + 1) / 2 for v in values]

    x, y = (ranks(side) for side in zip(*found))
    mean = (len(found) + 1) / 2
    spread = math.sqrt(sum((v - mean) ** 2 for v in x) * sum((v - mean) ** 2 for v in y))
    return sum((v - mean) * (w - mean) for v, w in zip(x, y)) / spread if spread else None


def test_blocks_take_the_largest_values_of_all_their_hours(spark):
    at = [datetime(2026, 9, 1, h) for h in range(24)]
    peaks = spark.createDataFrame([("01001", at[0], "u", 60), ("01001", at[2], "u", 40), ("01001", at[1], "v", 50), ("01001", at[3], "v", 5), ("01003", at[0], "u", 1)],
                                  "fips string, time_block timestamp, utility_id string, peak bigint")
    official = spark.createDataFrame([("01001", at[1], 500.0), ("01001", at[2], float("nan")), ("01001", at[3], None), ("01001", at[9], 900.0)],
                                     "fips string, time_block timestamp, customers_out double")
    got = {r.block_hours: tuple(r)[2:] for r in V.compare_blocks(peaks, official, (1, 3, 24)).collect()}
    # hours: three have an official row, of which one has a value that only the official series flags
    assert got[1] == (5, 0.0, 3, pytest.approx(2 / 3), 1, 0, None)
    assert got[3] == (3, pytest.approx(1 / 3), 2, 1.0, 0, 0, None)
    assert got[24] == (2, 0.5, 1, 1.0, 0, 0, None)


def test_silent_feeds(spark):
    at = [datetime(2026, 9, 1, h) for h in range(24)]
    half = timedelta(minutes=30)
    log = [("u", "ok", at[h], n) for h, n in [(0, 0), (1, 3), (2, 0), (4, 0), (5, 0), (6, 9)]]
    log += [("u", "ok", at[2] + half, 0), ("u", "fail", at[8], 0), ("v", "ok", at[0], 0), ("w", "fail", at[0], 0), ("x", "ok", at[1], 0), ("x", "ok", at[1] + half, 2)]
    log = spark.createDataFrame(log + log[:3], "utility_id string, status string, pass_ts timestamp, n_records bigint")
    placed = spark.createDataFrame([("u", "a"), ("u", "b"), ("u", "a"), ("x", "b")], "utility_id string, fips string")
    official = spark.createDataFrame([("a", at[h], 5.0) for h in (0, 1, 2, 5, 8)] + [("b", at[4], 1.0), ("b", at[1], 2.0), ("a", at[6], float("nan")), ("c", at[6], 9.0)],
                                     "fips string, time_block timestamp, customers_out double")
    assert rows(find_silent_feeds(log, placed, official)) == [
        ("u", 5, 4, 3, at[6], True), ("v", 0, 0, 0, None, None), ("x", 1, 0, 0, at[1] + half, False)]
