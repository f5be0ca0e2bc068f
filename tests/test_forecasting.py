import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from gridlabels.operators import forecasts, repairs
from gridlabels.operators.customerhours import known_levels, utility_customer_hours
from gridlabels.operators.components import connected_components
from gridlabels.operators.placement import area_crosswalk
from gridlabels.operators.storms import storm_events
from gridlabels.plans import forecasting, labelling
from gridlabels.sources.tables import load
from tests.conftest import data_root, rows

HOUR = dt.timedelta(hours=1)
T0 = dt.datetime(2026, 8, 1)
LABELS = "fips string, time_block timestamp, customers_out bigint, outage_flag int"


def square(x, y):
    return [[[[float(a), float(b)] for a, b in [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]]]]


def test_storms_join_hours_and_neighbours_but_not_corners(spark):
    # a | b share a side; c touches b at a corner only; x is not a known county
    counties = spark.createDataFrame([("a", square(0, 0)), ("b", square(1, 0)), ("c", square(2, 1))],
                                     "fips string, polygons array<array<array<array<double>>>>")
    made = [("b", 0, 100), ("b", 1, 200), ("a", 1, 150), ("a", 2, 300), ("c", 1, 500), ("x", 1, 700), ("a", 4, 120), ("b", 3, 110)]
    labels = spark.createDataFrame([(f, T0 + h * HOUR, n, 1) for f, h, n in made] + [("b", T0 + 2 * HOUR, 5, 0)], LABELS)
    assert rows(storm_events(labels, counties)) == sorted([
        (T0, "b", T0 + 2 * HOUR, 2, 4, 350, 750), (T0 + HOUR, "c", T0 + HOUR, 1, 1, 500, 500),
        (T0 + HOUR, "x", T0 + HOUR, 1, 1, 700, 700), (T0 + 3 * HOUR, "b", T0 + 3 * HOUR, 1, 1, 110, 110),
        (T0 + 4 * HOUR, "a", T0 + 4 * HOUR, 1, 1, 120, 120)], key=repr)
    assert storm_events(labels.where("false"), counties).count() == 0


def test_storms_equal_a_search_over_all_flagged_hours(spark):
    root = data_root("sf0.001")
    flagged = {(r.fips, r.time_block): r.customers_out for r in labelling.county_hour_labels(spark, root).where("outage_flag = 1").collect()}
    sides = defaultdict(set)
    for county in labelling.counties_of(spark, root).collect():
        for ring in (ring for part in county.polygons for ring in part):
            for p, q in zip(ring, ring[1:]):
                sides[frozenset([tuple(p), tuple(q)])].add(county.fips)
    near = defaultdict(set)
    for group in sides.values():
        for fips in group:
            near[fips] |= group - {fips}
    left, expected = set(flagged), []
    while left:
        storm, todo = set(), [left.pop()]
        while todo:
            fips, hour = node = todo.pop()
            storm.add(node)
            linked = {(fips, hour - HOUR), (fips, hour + HOUR), *((n, hour) for n in near[fips])} & left
            left -= linked
            todo += linked
        by_hour = Counter()
        for node in storm:
            by_hour[node[1]] += flagged[node]
        start = min(by_hour)
        expected.append((start, min(f for f, h in storm if h == start), max(by_hour), len({f for f, _ in storm}), len(storm),
                         max(by_hour.values()), sum(by_hour.values())))
    assert rows(forecasting.storm_events(spark, root)) == sorted(expected, key=repr)


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 40).selectExpr("id AS a", "id - 1 AS b")
    assert rows(connected_components(chain)) == sorted([(n, 0) for n in range(1, 40)], key=repr)


def test_quiet_hours_need_a_watching_utility(spark):
    hours = spark.createDataFrame([("a", T0, "u", 150), ("a", T0, "v", None), ("a", None, "w", 9), ("b", T0, "v", 20)],
                                  "fips string, time_block timestamp, utility_id string, peak bigint")
    log = spark.createDataFrame([("u", "ok", T0 + HOUR), ("u", "ok", T0 + 1.5 * HOUR), ("v", "fail", T0), ("w", "ok", T0 + HOUR), ("z", "ok", T0)],
                                "utility_id string, status string, pass_ts timestamp")
    known = forecasts.verification_set(hours, log)
    assert rows(known) == sorted([("a", T0, 150, 1, 3, 0), ("a", T0 + HOUR, 0, 0, 3, 2), ("b", T0, 20, 0, 1, 0)], key=repr)
    scored = forecasts.score_persistence(known, HOUR).first()
    assert tuple(scored) == ("a", 1, 0, 0, 1, 0, None, 1.0, 0.0)


def test_verification_set_keeps_every_label(spark):
    root = data_root("sf0.001")
    known = forecasting.build_verification_set(spark, root)
    labels = labelling.county_hour_labels(spark, root)
    assert known.join(labels, labels.columns).count() == labels.count()
    assert known.where("n_watched = 0").count() == labels.join(known.where("n_watched = 0"), ["fips", "time_block"]).count()
    scores = forecasting.score_persistence_forecast(spark, root)
    assert scores.where("n_scored <> hits + misses + false_alarms + correct_quiet").count() == 0


def test_crosswalk_takes_the_most_frequent_county(spark):
    counties = spark.createDataFrame([("00001", square(0, 0)), ("00002", square(1, 0))],
                                     "fips string, polygons array<array<array<array<double>>>>")
    nan = float("nan")
    made = [("u", " Town ", 0.5, 1.5), ("u", "town", 0.5, 0.5), ("u", "TOWN", None, 0.5), ("u", "town", nan, nan), ("v", "town", 0.5, 1.5),
            ("u", "lost", nan, nan), ("u", " ", 0.5, 0.5), ("u", "FIPS:00001", 0.5, 0.5), ("u", None, 0.5, 0.5)]
    records = spark.createDataFrame([("p", u, None, 1, lat, lon, area, "kubra", None) for u, area, lat, lon in made],
                                    "pass_id string, utility_id string, observed_at string, customers_out bigint, latitude double, "
                                    "longitude double, area_name string, source_platform string, raw_id string")
    assert rows(area_crosswalk(records, counties)) == [("u", "town", "00001", 2, 0.5, 2), ("v", "town", "00002", 1, 1.0, 0)]


def test_repairs_put_failing_and_large_feeds_first(spark):
    log = spark.createDataFrame(
        [("p1", "a", "fail", T0), ("p1", "a", "fail", T0), ("p2", "a", "ok", T0 + HOUR), ("p1", "b", "fail", T0), ("p1", "c", "fail", T0), ("p1", "d", "ok", T0),
         ("p1", "off", "fail", T0)], "pass_id string, utility_id string, status string, pass_ts timestamp")
    registry = spark.createDataFrame(
        [(1, "a", True, " Kubra", 900, "u1"), (2, "b", True, "kubra", None, "u2"), (3, "c", True, "arcgis", 1, "u1"), (4, "c", True, None, 5, "u1"),
         (5, "c", False, "kubra", 7, "u1"), (6, "d", True, "kubra", 7, "u1"), (7, "off", None, "kubra", 7, "u1")],
        "source_order int, utility_id string, enabled boolean, platform string, customers_served bigint, _outage_map_url string")
    probes = spark.createDataFrame([("u1", 200, "<script src='//kubra.io/x'>")], "url string, http_status int, html string")
    found = repairs.plan_feed_repairs(log, registry, probes).orderBy("pos")
    assert [(r.pos, r.utility_id, r.n_fails, r.still_failing, r.platform, r.page_platform, r.moved) for r in found.collect()] == [
        (1, "c", 1, True, None, "kubra", True), (2, "b", 1, True, "kubra", None, False), (3, "a", 1, False, "kubra", "kubra", False)]


def test_label_report_tells_how_records_were_placed(spark, tmp_path):
    root, out = data_root("sf0.001"), str(tmp_path / "labels")
    labels = labelling.build_county_labels(spark, root, start="2026-08-02", out=out)
    report = spark.read.json(f"{out}_report").first()
    assert report.n_labels == labels.count() and report.positive_rate == pytest.approx(labels.where("outage_flag = 1").count() / labels.count())
    assert report.n_rows == report.n_precoded + report.n_no_location + report.n_outside + report.n_point_placed
    assert report.n_rows < load(spark, root, "outage_records").count()


def test_forecast_scores_equal_all_pairs(spark):
    draw = random.Random(3)
    known = {(f, T0 + h * HOUR): draw.randint(0, 1) for f in "abcd" for h in range(30) if draw.random() < 0.9}
    made = [(f, T0 + day * 24 * HOUR, lead, draw.choice([0.0, 0.1, 0.1, 0.5, 1.0, None])) for f in "abcd" for day in (0, 1) for lead in (1, 2, 29)]
    table = spark.createDataFrame([(*k, v) for k, v in known.items()], "fips string, time_block timestamp, outage_flag int")
    got = forecasts.score_forecast(spark.createDataFrame(made, "fips string, run_time timestamp, lead_hours int, probability double"), table)
    scored = defaultdict(list)
    for fips, run, lead, p in made:
        if p is not None and (fips, run + lead * HOUR) in known:
            scored[lead].append((p, known[fips, run + lead * HOUR]))
    assert {r.lead_hours for r in got.collect()} == set(scored)
    for r in got.collect():
        found = scored[r.lead_hours]
        base, brier = sum(o for _, o in found) / len(found), sum((p - o) ** 2 for p, o in found) / len(found)
        duels = [(p > q) + (p == q) / 2 for p, o in found for q, u in found if o > u]
        assert (r.n_scored, r.base_rate, r.brier) == (len(found), pytest.approx(base), pytest.approx(brier))
        assert r.skill == (pytest.approx(1 - brier / (base * (1 - base))) if 0 < base < 1 else None)
        assert r.roc_area == (pytest.approx(sum(duels) / len(duels)) if duels else None)


def test_customer_hours_split_at_midnight_and_end_after_a_while(spark):
    def at(hour):
        return T0 + hour * HOUR

    made = [("p1", "u", at(22), 10, "a"), ("p2", "u", at(22), 10, "a"), ("p1", "u", at(22), 5, "b"), ("p1", "u", at(22), -7, "c"), ("p1", "u", at(23), 40, "a"),
            ("p3", "u", at(24.25), 8, "a"), ("p3", "u", None, 900, "a"), ("p3", "v", at(1), None, None)]
    records = spark.createDataFrame(made, "pass_id string, utility_id string, observed_at timestamp, customers_out bigint, area_name string")
    log = spark.createDataFrame([("u", "ok", 0, at(24.75)), ("u", "fail", 0, at(24.5)), ("u", "ok", 3, at(24.5))],
                                "utility_id string, status string, n_records bigint, pass_ts timestamp")
    registry = spark.createDataFrame([("u", 5, 1), ("u", 10, 2), ("v", 0, 1)], "utility_id string, customers_served bigint, source_order int")
    found = utility_customer_hours(known_levels(records, log), registry)
    first, second = T0.date(), at(24).date()
    assert rows(found, "utility_id", "day", "hours_known", "customer_hours", "peak_customers_out", "hours_per_customer") == [
        ("u", first, 2.0, 55.0, 40, 5.5), ("u", second, 2.25, 14.0, 40, 1.4), ("v", first, 1.5, 0.0, 0, None)]
