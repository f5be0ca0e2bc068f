"""Late records, odd times and odd tile directories.  All utilities, counties and records are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridlabels.functions.timeparse import parse_utc
from gridlabels.operators.feeds.routing import route_feeds
from gridlabels.operators.feeds.tiles import seed_tiles
from gridlabels.operators.labels import county_hour_labels
from gridlabels.operators.placement import place_records
from gridlabels.plans import labelling
from gridlabels.session import use_utc
from gridlabels.sources import labelstore, peakstore
from gridlabels.sources.snapshots import RECORD_SCHEMA
from gridlabels.sources.tables import load_in_file_order
from gridlabels.streaming.landed_passes import PAYLOAD_SCHEMA
from tests.conftest import data_root, rows


def records(spark, *made):
    """Records of a county given by code: (utility, day, hour, minute, customers)."""
    return spark.createDataFrame([("p", u, dt.datetime(2026, 8, day, hour, minute), n, None, None, "FIPS:01001", "countyjson", None)
                                  for u, day, hour, minute, n in made], RECORD_SCHEMA)


def test_late_records_change_only_their_dates(spark, tmp_path):
    counties = labelling.counties_of(spark, data_root("sf0.001"))
    peaks, labels = str(tmp_path / "peaks"), str(tmp_path / "labels")
    first = records(spark, ("a", 1, 5, 0, 60), ("b", 1, 5, 10, 30), ("a", 2, 7, 0, 500))
    late = records(spark, ("b", 1, 5, 50, 45), ("a", 1, 5, 55, 10), ("c", 1, 6, 0, None), ("a", 3, 0, 0, 1))
    labelstore.write_labels(spark.createDataFrame([], labelstore.LABEL_SCHEMA), labels)
    assert sorted(peakstore.update_labels(first, counties, peaks, labels)) == [dt.date(2026, 8, 1), dt.date(2026, 8, 2)]
    untouched = {f.name for f in (tmp_path / "labels" / "block_date=2026-08-02").iterdir()}
    for _ in range(2):  # the same records again change nothing
        assert sorted(peakstore.update_labels(late, counties, peaks, labels)) == [dt.date(2026, 8, 1), dt.date(2026, 8, 3)]
    found = labelstore.read_labels(spark, labels)
    assert sorted((r.time_block, r.customers_out, r.outage_flag) for r in found.collect()) == [
        (dt.datetime(2026, 8, 1, 5), 105, 1), (dt.datetime(2026, 8, 2, 7), 500, 1), (dt.datetime(2026, 8, 3), 1, 0)]
    assert rows(found) == rows(county_hour_labels(place_records(first.unionByName(late), counties)))
    assert untouched == {f.name for f in (tmp_path / "labels" / "block_date=2026-08-02").iterdir()}

    before = rows(peakstore.read_peaks(spark, peaks))
    peakstore.compact_peaks(spark, peaks, [dt.date(2026, 8, 1)])
    assert rows(peakstore.read_peaks(spark, peaks)) == before
    assert spark.read.schema(peakstore.PEAK_SCHEMA).parquet(peaks).where("block_date = '2026-08-01'").count() == 2
    plan = peakstore.read_peaks(spark, peaks, [dt.date(2026, 8, 1)])._jdf.queryExecution().toString()
    assert "block_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_relabelled_dates_equal_a_rebuild(spark):
    root = data_root("sf0.001")
    found, rebuilt = labelling.relabel_late_dates(spark, root), labelling.county_hour_labels(spark, root)
    assert rows(found) == rows(rebuilt) and found.count() > 0


def test_times_need_a_date(spark):
    use_utc(spark)
    cases = {"10:30:00": None, "T10:30": None, "": None, "x": None, " 2026-08-01 10:30:00": dt.datetime(2026, 8, 1, 10, 30),
             "2026-08-01T10:30:00.5+02:00": dt.datetime(2026, 8, 1, 8, 30, 0, 500000), "2026-08-01": dt.datetime(2026, 8, 1)}
    found = spark.createDataFrame([(c,) for c in cases], "t string").select("t", parse_utc("t").alias("v")).collect()
    assert {r.t: r.v for r in found} == cases


@pytest.mark.parametrize(("body", "directory"), [
    ({"directory": "a", "data": {"directory": "b"}}, "a"), ({"directory": "", "data": {"directory": "b"}}, "b"), ({"directory": False, "data": {"directory": 7}}, "7"),
    ({"directory": [], "data": {"directory": ""}}, None), ({"directory": 0}, None), ({"data": "b"}, None), ([], None)])
def test_empty_directories_do_not_count(spark, body, directory):
    registry = load_in_file_order(spark, data_root("sf0.001"), "utility_registry").where("enabled AND lower(trim(platform)) = 'kubra'")
    utility = registry.orderBy("utility_id").first().utility_id
    landed = spark.createDataFrame([("p", utility, None, "metadata", None, None, 200, json.dumps(body))], PAYLOAD_SCHEMA).withColumn("source_order", F.lit(1))
    assert {r.directory for r in seed_tiles(route_feeds(landed, registry)).collect()} == ({directory} if directory else set())
