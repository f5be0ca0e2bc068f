import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from gridlabels.functions import jsonvalues as J
from gridlabels.plans import triage, verification
from gridlabels.session import use_utc
from gridlabels.sources.counties import read_county_geojson
from gridlabels.sources.registry import read_registry_json
from gridlabels.sources.snapshots import RECORD_SCHEMA, read_by_utility, read_snapshot_folder, write_by_utility
from tests.conftest import data_root, rows


def test_registry_file(spark, tmp_path):
    path = tmp_path / "registry.json"
    entry = {"utility_id": " A ", "states": [], "enabled": True, "config": {"max_zoom": 9, "seed_quadkeys": [], "other": 1}, "note": {"x": 1}}
    path.write_text(json.dumps([entry, {"utility_id": "B"}], indent=2))
    a, b = read_registry_json(spark, str(path)).orderBy("utility_id").collect()
    assert (a.utility_id, a.states, a.enabled, a.config.max_zoom, a.config.seed_quadkeys, a.config.where) == (" A ", [], True, 9, [], None)
    assert (b.utility_id, b.enabled, b.config) == ("B", None, None)
    path.write_text("[]")
    assert read_registry_json(spark, str(path)).count() == 0
    path.write_text(json.dumps(entry) + '\n\n{"utility_id": "B"}\r\n{"utility_id": "C", "enabled": false}')
    assert [r.utility_id for r in read_registry_json(spark, str(path)).collect()] == [" A ", "B", "C"]
    for broken in ('{"utility_id": "A"}\n{"utility_id": "B"\n{"utility_id": "C"}', '[{"utility_id": "A"}, {"utility', '{"utility_id": "A", "enabled": "often"}'):
        path.write_text(broken)
        with pytest.raises((PySparkException, Py4JJavaError)):
            read_registry_json(spark, str(path)).collect()
    with pytest.raises(AnalysisException):
        read_registry_json(spark, str(tmp_path / "missing.json"))


def test_county_boundaries_from_geojson(spark, tmp_path):
    square = lambda x: [[x, 0.5], [x + 1, 0.5], [x + 1, 1.5], [x, 0.5]]
    path = tmp_path / "counties.geojson"
    made = [{"properties": {"GEOID": 1001, "STATEFP": "1", "NAME": "Añb"}, "geometry": {"type": "Polygon", "coordinates": [square(0), [[*p, 7] for p in square(0.25)]]}},
            {"properties": {"GEOID": "02002", "STATEFP": 2, "NAME": None, "x": [1]}, "geometry": {"type": "MultiPolygon", "coordinates": [[square(3)], [square(5)]]}}]
    for indent in (None, 1):
        path.write_text(json.dumps({"type": "FeatureCollection", "features": made}, indent=indent))
        assert [tuple(r) for r in read_county_geojson(spark, str(path)).orderBy("source_order").collect()] == [
            ("01001", "01", "Añb", [[square(0.0), square(0.25)]], 0), ("02002", "02", None, [[square(3.0)], [square(5.0)]], 1)]
    path.write_text('{"features": []}')
    assert read_county_geojson(spark, str(path)).count() == 0
    with pytest.raises(AnalysisException):
        read_county_geojson(spark, str(tmp_path / "missing.geojson"))


def test_starter_registry_loads_back(spark, tmp_path):
    made = triage.build_starter_registry(spark, data_root("sf0.001"), str(tmp_path))
    back = read_registry_json(spark, str(tmp_path / "registry_json"))
    shared = [c for c in made.columns if c in back.columns]
    assert rows(back, *shared) == rows(made, *shared) and back.where("config IS NULL").count() == 0


def test_snapshot_folder_with_types_of_each_file(spark, tmp_path):
    with pytest.raises(ValueError):
        read_snapshot_folder(spark, str(tmp_path))
    use_utc(spark)
    none = pa.array([None, None], pa.null())
    pq.write_table(pa.table({"utility_id": ["u", "u"], "observed_at": ["2026-08-01T01:00:00+00:00", "x"], "customers_out": [1.0, None], "latitude": none,
                             "area_name": none}), tmp_path / "snapshot_1.parquet")
    pq.write_table(pa.table({"utility_id": ["v"], "latitude": [float("nan")], "area_name": ["t"]}), tmp_path / "snapshot_2.parquet")
    pq.write_table(pa.table({"utility_id": pa.nulls(0)}), tmp_path / "snapshot_3.parquet")
    (tmp_path / "snapshot_4.parquet.tmp").write_text("left over")
    found = read_snapshot_folder(spark, str(tmp_path)).withColumn("hour", F.hour("observed_at"))
    assert rows(found, "pass_id", "utility_id", "hour", "customers_out", "latitude", "area_name") == sorted(
        [("1", "u", 1, 1, None, None), ("1", "u", None, None, None, None), ("2", "v", None, None, None, "t")], key=repr)


def test_only_named_utilities_are_replaced(spark, tmp_path):
    def records(*made):
        return spark.createDataFrame([("p", u, None, n, None, None, None, None, None) for u, n in made], RECORD_SCHEMA)

    path = str(tmp_path / "store")
    write_by_utility(records(("001", 1), ("b", 2), ("c", 3)), path)
    write_by_utility(records(("b", 5)), path, replaced=spark.createDataFrame([("b",), ("c",)], "utility_id string"))
    assert rows(read_by_utility(spark, path), "utility_id", "customers_out") == [("001", 1), ("b", 5)]


def test_text_after_a_json_value_makes_it_unreadable(spark):
    use_utc(spark)
    cases = {"502 Bad Gateway": None, "[] x": None, '{"a":1}}': None, '{"a":1}]': None, "1,2": None, "": None, '{"a":1,"a":2}': '{"a":2}', " [1] ": "[1]",
             "null": "null"}
    made = spark.createDataFrame([(c,) for c in cases], "t string")
    assert {r.t: r.v for r in made.select("t", F.to_json(J.parse("t")).alias("v")).collect()} == cases


def test_starter_entries_fill_gaps_and_add_utilities(spark, tmp_path):
    own = [{"utility_id": "a", "enabled": True, "customers_served": 7, "_outage_map_url": "", "config": {"max_zoom": 9, "seed_quadkeys": []}},
           {"utility_id": "a", "_priority_rank": 3}, {"utility_id": "z", "platform": "kubra"}]
    new = [{"utility_id": "a", "customers_served": 1, "_priority_rank": 5, "_outage_map_url": "late"}, {"utility_id": "b", "enabled": False, "_priority_rank": 2},
           {"utility_id": "a", "customers_served": 2, "_priority_rank": 4, "_outage_map_url": "u"}]
    (tmp_path / "own.json").write_text(json.dumps(own, indent=1))
    (tmp_path / "new.json").write_text("\n".join(json.dumps(e) for e in new))
    merged = triage.merge_registry_files(spark, f"{tmp_path}/own.json", f"{tmp_path}/new.json", f"{tmp_path}/merged")
    assert rows(merged, "utility_id", "platform", "customers_served", "enabled", "_priority_rank", "_outage_map_url", "origin") == sorted([
        ("a", None, 7, True, 4, "", "registry"), ("a", None, 2, None, 3, "u", "registry"), ("z", "kubra", None, None, None, None, "registry"),
        ("b", None, None, False, 2, None, "starter")], key=repr)
    stored = json.loads("".join(r.value for r in spark.read.text(f"{tmp_path}/merged", wholetext=True).collect()))
    assert [e["utility_id"] for e in stored] == ["a", "a", "z", "b"] and stored[0]["config"] == own[0]["config"]
    (tmp_path / "new.json").write_text(json.dumps(new[0]) + '\n{"utility_id": "b", \n')
    with pytest.raises(Exception, match="MALFORMED|alformed"):
        triage.merge_registry_files(spark, f"{tmp_path}/own.json", f"{tmp_path}/new.json", f"{tmp_path}/again")


def test_official_archive_takes_the_largest_reading_of_an_hour(spark, tmp_path):
    (tmp_path / "a.csv").write_text('fips_code,county,state,customers_out,run_start_time\n1001,"Doña ""A"", B",X,5,2026-09-01 10:00:00\n'
                                    "1001,A,X,70,2026-09-01 10:45:00\n1001,A,X,,2026-09-01 11:00:00\n")
    (tmp_path / "b.csv").write_text("run_start_time,customers_out,fips_code\n2026-09-01 10:15:00,9,01001\n2026-09-01 10:59:59,,12001\n2026-09-01 10:15:00,2,12001\n")
    at = datetime(2026, 9, 1, 10)
    found = verification.import_official_archive(spark, f"{tmp_path}/*.csv", f"{tmp_path}/collection")
    assert rows(found) == [("01001", at, 70.0), ("01001", at.replace(hour=11), None), ("12001", at, 2.0)]
    (tmp_path / "c.csv").write_text("fips_code,customers_out\n1001,5\n")
    with pytest.raises(ValueError, match="c.csv lacks required columns: .*run_start_time"):
        verification.import_official_archive(spark, f"{tmp_path}/*.csv", f"{tmp_path}/other")
