"""Checks over stored records, on rows made up for the tests."""

from gridlabels.operators import records as R
from tests.conftest import rows

SCHEMA = ("pass_id string, utility_id string, observed_at string, customers_out bigint, latitude double, longitude double, "
          "area_name string, source_platform string, raw_id string")


def test_repeats_are_compared_in_parts_of_bounded_size(spark, monkeypatch):
    nan = float("nan")
    monkeypatch.setattr(R, "PART_ROWS", 2)
    one = ("U", "t", 1, nan, 0.0, None, "kubra", "a")
    made = [("p1", *one), ("p1", *one), ("p2", *one[:4], -0.0, *one[5:])] + [("p1", "V", "t", i, None, None, None, "kubra", None) for i in range(37)]
    audit = R.duplicate_record_audit(spark.createDataFrame(made, SCHEMA))
    assert rows(audit) == [("p1", "U", 2, 1, 0), ("p2", "U", 1, 0, 1)]
    plan = audit._jdf.queryExecution().executedPlan().toString()
    # one exchange into 20 parts, and one of the counts by pass and utility
    assert plan.count("Exchange hashpartitioning") == 2 and ", 20), REPARTITION_BY_NUM" in plan
