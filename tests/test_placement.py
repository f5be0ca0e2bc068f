import random

from pyspark.sql import functions as F

from gridlabels.operators import placement as P
from gridlabels.sources.counties import read_counties

SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
HOLE = [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]
DIAMOND = [[7.0, 0.0], [9.0, 2.0], [7.0, 4.0], [5.0, 2.0], [7.0, 0.0]]
ISLAND = [[10.0, 10.0], [11.0, 10.0], [11.0, 11.0], [10.0, 11.0], [10.0, 10.0]]
CITY = HOLE

RECORD_DDL = ("pass_id string, utility_id string, observed_at string, customers_out bigint, "
              "latitude double, longitude double, area_name string, source_platform string, "
              "raw_id string")


def counties_df(spark):
    rows = [("01001", "01", "Square", [[SQUARE, HOLE], [ISLAND]], 0),
            ("01003", "01", "Diamond", [[DIAMOND]], 1),
            ("01005", "01", "City", [[CITY]], 2)]
    df = spark.createDataFrame(rows, "fips string, state_fp string, name string, "
                                     "polygons array<array<array<array<double>>>>, source_order bigint")
    return read_counties(df)


def record(lon, lat, area=None, n=5):
    return ("p1", "U", "2026-08-01T00:10:00+00:00", n, lat, lon, area, "kubra", "r")


def inside_ring(x, y, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def on_ring(x, y, ring):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if ((x - x1) * (y2 - y1) == (y - y1) * (x2 - x1) and min(x1, x2) <= x <= max(x1, x2)
                and min(y1, y2) <= y <= max(y1, y2)):
            return True
    return False


def brute_force(x, y):
    shapes = {"01001": [[SQUARE, HOLE], [ISLAND]], "01003": [[DIAMOND]], "01005": [[CITY]]}
    found = set()
    for fips, parts in shapes.items():
        for rings in parts:
            if any(on_ring(x, y, r) for r in rings):
                continue
            if inside_ring(x, y, rings[0]) and not any(inside_ring(x, y, h) for h in rings[1:]):
                found.add(fips)
    return found


def test_boundaries_holes_and_parts(spark):
    pts = {
        "inside": (3.0, 3.0), "edge": (4.0, 2.0), "vertex": (0.0, 0.0), "in_hole": (1.5, 1.5),
        "hole_edge": (1.0, 1.5), "island": (10.5, 10.5), "diamond": (7.0, 2.0),
        "diamond_edge": (8.0, 1.0), "sea": (50.0, 50.0),
    }
    recs = spark.createDataFrame([record(x, y, area=name) for name, (x, y) in pts.items()], RECORD_DDL)
    placed = P.place_by_point(recs, counties_df(spark))
    got = {(r.area_name, r.fips) for r in placed.collect()}
    assert got == {("inside", "01001"), ("in_hole", "01005"), ("island", "01001"),
                   ("diamond", "01003")}


def test_matches_brute_force_on_random_points(spark):
    rnd = random.Random(7)
    pts = [(rnd.choice([rnd.uniform(-1, 12), rnd.randint(-1, 12) / 2]),
            rnd.choice([rnd.uniform(-1, 12), rnd.randint(-1, 12) / 2])) for _ in range(400)]
    recs = spark.createDataFrame([record(x, y, area=str(i)) for i, (x, y) in enumerate(pts)], RECORD_DDL)
    got = {(r.area_name, r.fips) for r in P.place_by_point(recs, counties_df(spark)).collect()}
    expected = {(str(i), f) for i, (x, y) in enumerate(pts) for f in brute_force(x, y)}
    assert got == expected


def test_place_records_and_audit(spark):
    rows = [record(3.0, 3.0), record(3.0, 3.0),                      # repeated row
            record(50.0, 50.0, area="FIPS:1001"),                     # code beats coordinates
            record(None, None, area="FIPS:123456"),                   # longer code kept whole
            record(float("nan"), 3.0),                                # NaN in one coordinate
            record(None, None), record(4.0, 2.0),                     # unlocated; on an edge
            record(3.0, 3.0, area=" FIPS:01003")]                     # prefix must be at the start
    recs = spark.createDataFrame(rows, RECORD_DDL)
    placed = P.place_records(recs, counties_df(spark))
    assert sorted(r.fips for r in placed.collect()) == ["01001", "01001", "01001", "01001", "123456"]
    audit = P.placement_audit(recs, counties_df(spark)).first().asDict()
    assert audit == {"n_rows": 8, "n_precoded": 2, "n_no_location": 2, "n_outside": 1,
                     "n_point_placed": 3}
