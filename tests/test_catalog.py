"""As-of costs and merges on small tables made for the tests."""

import os
from datetime import datetime, timedelta, timezone

from optcost.operators.catalog import asof_cost

T0 = datetime(2025, 1, 31, tzinfo=timezone.utc)
INTERVALS = "Options_Code string, Model string, Material_Cost double, valid_from timestamp, valid_to timestamp"


def _day(n):
    return T0 + timedelta(days=n)


def test_asof_cost_of_one_busy_key(spark):
    changes = [0, 1, 2, 45, 200]
    intervals = [("A", None, float(a), _day(a), _day(b)) for a, b in zip(changes, changes[1:])]
    intervals += [("A", None, 200.0, _day(200), None), ("a", None, -1.0, _day(0), None)]
    sold = [None, *range(-2, 260), 90_000]
    sales = spark.createDataFrame([("A", None, None if n is None else _day(n), n) for n in sold], "o string, m string, t timestamp, n int")
    found = asof_cost(sales, spark.createDataFrame(intervals, INTERVALS), "t", "o", "m", block_micros=7 * 86_400_000_000)
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    want = {n: None if n is None else max((float(c) for c in changes if c <= n), default=None) for n in sold}
    rows = found.collect()
    assert len(rows) == len(sold)
    assert {r["n"]: r["asof_cost"] for r in rows} == want


def test_asof_cost_without_times_or_intervals(spark):
    sales = spark.createDataFrame([("A", "M", None), ("B", "M", None)], "o string, m string, t timestamp")
    some = spark.createDataFrame([("A", "M", 1.0, _day(0), None)], INTERVALS)
    assert [r["asof_cost"] for r in asof_cost(sales, some, "t", "o", "m").collect()] == [None, None]
    timed = spark.createDataFrame([("A", "M", _day(1))], "o string, m string, t timestamp")
    assert [r["asof_cost"] for r in asof_cost(timed, some.limit(0), "t", "o", "m").collect()] == [None]
