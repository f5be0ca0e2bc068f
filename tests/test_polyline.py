import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlabels.functions.polyline import first_vertex, running_sums
from gridlabels.operators.feeds.tiles import decode_geometries


def encode(points, precision=5):
    """Plain encoder of the encoded-polyline format, used to build test input."""
    out, prev = [], (0, 0)
    for lat, lon in points:
        cur = (round(lat * 10 ** precision), round(lon * 10 ** precision))
        for d in (cur[0] - prev[0], cur[1] - prev[1]):
            v = ~(d << 1) if d < 0 else d << 1
            while v >= 0x20:
                out.append(chr((0x20 | (v & 0x1F)) + 63))
                v >>= 5
            out.append(chr(v + 63))
        prev = cur
    return "".join(out)


def test_known_polyline(spark):
    df = spark.createDataFrame([("_p~iF~ps|U_ulLnnqC_mqNvxq`@",)], "s string")
    sums = df.select(running_sums("s")).first()[0]
    pts = [(sums[i] / 1e5, sums[i + 1] / 1e5) for i in range(0, len(sums), 2)]
    assert pts == [(38.5, -120.2), (40.7, -120.95), (43.252, -126.453)]


def test_malformed_polylines_give_no_point(spark):
    cases = ["_p~iF", "_p~iF~ps|", "ab c", "_p~iF~ps|Ué", None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    lat, lon = first_vertex("s")
    assert [tuple(r) for r in df.select(lat, lon).collect()] == [(None, None)] * len(cases)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-9_000_000, 9_000_000), st.integers(-18_000_000, 18_000_000)),
                min_size=1, max_size=6))
def test_round_trip(spark, pts):
    points = [(a / 1e5, b / 1e5) for a, b in pts]
    df = spark.createDataFrame([(encode(points),)], "s string")
    sums = df.select(running_sums("s")).first()[0]
    assert [(sums[i] / 1e5, sums[i + 1] / 1e5) for i in range(0, len(sums), 2)] == points


def test_long_lines_decode_whole(spark):
    points = [((i * 7919) % 9_000_000 / 1e5, -(i * 104_729 % 18_000_000) / 1e5) for i in range(100_000)]
    element = json.dumps({"geom": {"p": encode(points)}})
    items = spark.createDataFrame([("p", "u", "0", 0, element)], "pass_id string, utility_id string, quadkey string, pos int, body string")
    found = decode_geometries(items.withColumn("element", F.parse_json("body"))).collect()
    assert [(r.lat, r.lon) for r in sorted(found, key=lambda r: r.pos)] == points
