"""Feed parsing on small landed responses.

All payload bodies, utilities and URLs below are made up for the tests, in
the shapes the vendors' feeds take.
"""

import json
import tempfile
from datetime import datetime

from pyspark.sql import Row
from pyspark.sql import functions as F

from gridlabels.operators.feeds import assemble as A
from gridlabels.operators.feeds import countyfeed, features, routing, tiles
from gridlabels.sources.counties import read_counties
from tests.conftest import data_root

T0 = datetime(2026, 9, 1, 10, 0)
PAYLOAD_DDL = ("pass_id string, utility_id string, observed_at timestamp, kind string, "
               "quadkey string, page_offset int, http_status int, body string, source_order int")

TILE = {"file_data": [
    {"id": "c1", "desc": {"cluster": True, "cust_a": {"val": 300}}},
    {"id": "o1", "desc": {"title": "North", "cust_a": {"val": "42"}}, "geom": {"p": ["_p~iF~ps|U"]}}]}


def stored(spark, df):
    """Write a small input to Parquet and read it back, as the jobs read tables."""
    path = tempfile.mkdtemp(prefix="gridlabels-feeds-") + "/t"
    df.write.parquet(path)
    return spark.read.parquet(path)


def registry(spark, entries):
    schema = spark.read.parquet(f"{data_root('sf0.001')}/utility_registry.parquet").schema
    cfg_fields = [f.name for f in schema["config"].dataType.fields]
    out = []
    for i, (uid, platform, cfg) in enumerate(entries):
        config = Row(**{k: cfg.get(k) for k in cfg_fields})
        out.append((uid, uid.title(), platform, ["FL"], 1000, True, i, None, None, config))
    df = spark.createDataFrame(out, schema).withColumn("source_order", F.monotonically_increasing_id())
    return stored(spark, df)


def payloads(spark, rows):
    data = [(p, u, T0, k, q, o, s, b if isinstance(b, str) or b is None else json.dumps(b), i)
            for i, (p, u, k, q, o, s, b) in enumerate(rows)]
    return stored(spark, spark.createDataFrame(data, PAYLOAD_DDL))


def kubra_registry(spark, max_zoom=14):
    return registry(spark, [("KU", " KUBRA ", {"metadata_url": "m", "tile_url_template": "t",
                                               "max_zoom": max_zoom, "seed_quadkeys": ["0", "0"]})])


def test_cluster_opens_children_below_max_zoom(spark):
    p = payloads(spark, [("p1", "KU", "metadata", None, None, 200, {"data": {"directory": "d1"}}),
                         ("p1", "KU", "tile", "0", None, 200, TILE),
                         ("p1", "KU", "tile", "01", None, 404, "not found")])
    routed = routing.route_feeds(p, kubra_registry(spark))
    walk = tiles.tile_walk(routed)
    visited = {(r.quadkey, r.landed, r.expands, r.depth) for r in walk.collect()}
    assert visited == {("0", True, True, 0), ("00", False, False, 1), ("01", True, False, 1),
                       ("02", False, False, 1), ("03", False, False, 1)}
    assert {r.quadkey for r in tiles.tile_frontier(walk).collect()} == {"00", "02", "03"}
    recs = tiles.tile_records(tiles.kept_tile_items(tiles.landed_items(routed), walk)).collect()
    assert [(r.customers_out, r.latitude, r.longitude, r.area_name, r.raw_id) for r in recs] == \
        [(42, 38.5, -120.2, "North", "o1")]


def test_cluster_kept_at_max_zoom(spark):
    p = payloads(spark, [("p1", "KU", "metadata", None, None, 200, {"directory": "d1"}),
                         ("p1", "KU", "tile", "0", None, 200, TILE)])
    routed = routing.route_feeds(p, kubra_registry(spark, max_zoom=1))
    recs = tiles.tile_records(tiles.kept_tile_items(tiles.landed_items(routed), tiles.tile_walk(routed))).collect()
    assert sorted((r.customers_out, r.latitude) for r in recs) == [(42, 38.5), (300, None)]


def test_unreachable_tiles_are_ignored(spark):
    leaf = {"file_data": [{"id": "o1", "desc": {"cust_a": 5}}]}
    p = payloads(spark, [("p1", "KU", "metadata", None, None, 200, {"directory": "d1"}),
                         ("p1", "KU", "tile", "0", None, 200, leaf),
                         ("p1", "KU", "tile", "01", None, 200, TILE)])
    routed = routing.route_feeds(p, kubra_registry(spark))
    assert {r.quadkey for r in tiles.tile_walk(routed).collect()} == {"0"}


def test_envelopes_and_cluster_marks(spark):
    bodies = [{"file_data": [], "outages": [{"id": "x"}]},
              [{"desc": {"cluster": False, "n_out": None}}, {"desc": {"cluster": "true"}}],
              {"data": {"outages": [{"id": "a"}, {"id": "b"}]}},
              "{truncated", {"unknown": [1]}]
    p = payloads(spark, [("p1", "KU", "tile", str(i), None, 200, b) for i, b in enumerate(bodies)])
    got = sorted((r.quadkey, r.pos, r.is_cluster) for r in tiles.explode_tile_items(p).collect())
    assert got == [("1", 0, True), ("1", 1, False), ("2", 0, False), ("2", 1, False)]


def test_counts_fall_back_on_null_only(spark):
    items = [{"id": "a", "desc": {"cust_a": "x", "numberOut": 5}},
             {"id": "b", "desc": {"cust_a": None, "numberOut": "7.9"}},
             {"id": "c", "desc": {"custOut": "1,200"}},
             {"id": "d", "desc": {"customers": True}},
             {"desc": {"cust_aff": -3}}]
    p = payloads(spark, [("p1", "KU", "metadata", None, None, 200, {"directory": "d"}),
                         ("p1", "KU", "tile", "0", None, 200, {"file_data": items})])
    routed = routing.route_feeds(p, kubra_registry(spark))
    recs = tiles.tile_records(tiles.kept_tile_items(tiles.landed_items(routed), tiles.tile_walk(routed))).collect()
    assert sorted((r.raw_id, r.customers_out) for r in recs) == [("", -3), ("b", 7)]


def test_page_chain_and_features(spark):
    page = {"exceededTransferLimit": False, "features": [
        {"attributes": {"OBJECTID": 1, "CustomersAffected": "12.7"}, "geometry": {"x": -99.5, "y": 35.5}},
        {"attributes": {"OBJECTID": 2, "CustomersAffected": 8}, "geometry": {"rings": []}},
        {"attributes": {"OBJECTID": 3, "CustomersAffected": ""}}]}
    more = {"exceededTransferLimit": True, "features": [{"attributes": {"OBJECTID": 9, "CustomersAffected": 1}}]}
    reg = registry(spark, [("AG", "arcgis", {"service_url": "s"}),
                           ("OP", "arcgis", {"service_url": "s"})])
    p = payloads(spark, [("p1", "AG", "page", None, 0, 200, more),
                         ("p1", "AG", "page", None, 2000, 200, page),
                         ("p1", "AG", "page", None, 4000, 200, more),
                         ("p1", "OP", "page", None, 0, 200, more),
                         ("p1", "OP", "page", None, 2000, 500, "<html>busy</html>")])
    routed = routing.route_feeds(p, reg)
    chain = features.page_chain(routed)
    got = sorted((r.utility_id, r.page_offset, r.open, r.next_offset)
                 for r in features.select_feature_pages(chain).collect())
    assert got == [("AG", 0, False, None), ("AG", 2000, False, None), ("OP", 0, True, 2000)]
    recs = sorted((r.raw_id, r.customers_out, r.latitude, r.longitude)
                  for r in features.feature_records(features.read_features(routed, chain)).collect())
    assert recs == [("1", 12, 35.5, -99.5), ("2", 8, None, None), ("9", 1, None, None)]


def test_county_feed_resolution(spark):
    counties = read_counties(spark.createDataFrame(
        [("12086", "12", "Miami-Dade", [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]], 0),
         ("12111", "12", "St. Lucie", [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]], 1)],
        "fips string, state_fp string, name string, polygons array<array<array<array<double>>>>, "
        "source_order bigint"))
    feed = {"outages": [{"County Name": "Miami-Dade", "Customers Out": "1,250"},
                        {"County Name": "Saint Lucie County", "Customers Out": "0"},
                        {"County Name": "Nowhere", "Customers Out": "5"}]}
    reg = registry(spark, [("CJ", "countyjson", {"feed_url": "f", "state": " fl "})])
    p = payloads(spark, [("p1", "CJ", "feed", None, None, 200, feed)])
    routed = routing.route_feeds(p, reg)
    resolved = countyfeed.resolve(countyfeed.feed_rows(routed), countyfeed.build_county_index(counties))
    assert sorted((r.name, r.fips) for r in resolved.collect()) == \
        [("Miami-Dade", "12086"), ("Nowhere", None), ("Saint Lucie County", "12111")]
    recs = countyfeed.county_feed_records(resolved).collect()
    assert [(r.area_name, r.customers_out, r.raw_id) for r in recs] == [("FIPS:12086", 1250, "Miami-Dade")]
    un = countyfeed.unresolved_county_names(resolved).first()
    assert (un.n_unresolved, un.names) == (1, ["Nowhere"])


def test_failed_unit_contributes_nothing(spark):
    bad = {"file_data": [{"id": "o1", "desc": None}, {"id": "o2", "desc": {"cust_a": 4}}]}
    good = {"file_data": [{"id": "o3", "desc": {"cust_a": 6}}]}
    reg = registry(spark, [("KU", "kubra", {"metadata_url": "m", "tile_url_template": "t"}),
                           ("KV", "kubra", {"metadata_url": "m", "tile_url_template": "t"}),
                           ("CU", "custom", {})])
    p = payloads(spark, [("p1", "KU", "metadata", None, None, 200, {"directory": "d"}),
                         ("p1", "KU", "tile", "0", None, 200, bad),
                         ("p1", "KV", "metadata", None, None, 200, {"directory": "d"}),
                         ("p1", "KV", "tile", "0", None, 200, good),
                         ("p1", "CU", "feed", None, None, 200, "[]")])
    county_index = spark.createDataFrame([], "state_fp string, name_key string, fips string")
    records, log = A.assemble(p, reg, county_index)
    assert [(r.utility_id, r.customers_out) for r in records.collect()] == [("KV", 6)]
    assert sorted((r.utility_id, r.status, r.n_records, r.reason) for r in log.collect()) == \
        [("CU", "skip", 0, "unknown_platform"), ("KU", "fail", 0, "bad_item"), ("KV", "ok", 1, None)]


def test_records_stay_in_place_when_failed_units_are_removed(spark):
    reg = kubra_registry(spark)
    p = payloads(spark, [("p1", "KU", "metadata", None, None, 200, {"directory": "d"}), ("p1", "KU", "tile", "0", None, 200, TILE)])
    county_index = spark.createDataFrame([], "state_fp string, name_key string, fips string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records, _ = A.assemble(p, reg, county_index)
        joins = [line for line in records._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftAnti" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert joins and all("BroadcastHashJoin" in line for line in joins)
