"""As-of and interval joins, and differences of deliveries, against brute force."""

import random
from datetime import datetime, timedelta

import pytest

from tests.conftest import rows_equal
from tests.oracle import duck_rows, spark_rows
from vendalytics.operators.matching import changed_rows, close_pairs, count_copies, difference_summary
from vendalytics.operators.ordered import latest_before
from vendalytics.plans import links

START = datetime(2025, 3, 29)


@pytest.fixture
def many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def some(pick, values, nulls=0.05):
    return None if pick.random() < nulls else pick.choice(values)


def test_latest_event_before_each_row(spark, many_tasks):
    pick = random.Random(1)
    # One key holds most rows, and many share a time.
    keys, times = ["hot"] * 8 + ["a", "b"], [START + timedelta(hours=h) for h in range(40)]
    asked = [(i, some(pick, keys), some(pick, times)) for i in range(300)]
    events = [(i, some(pick, keys), some(pick, times), float(i)) for i in range(300)]
    found = latest_before(
        spark.createDataFrame(asked, "id int, key string, time timestamp_ntz"),
        spark.createDataFrame(events, "id int, key string, time timestamp_ntz, value double"), ["key"], "time", "id", "event")
    got = {r.id: r.event and r.event.id for r in found.collect()}
    assert len(got) == found.count() == 300
    for i, key, time in asked:
        before = [(t, j) for j, k, t, _ in events if key is not None and k == key and t and time and t < time]
        assert got[i] == (max(before)[1] if before else None)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_latest_event_without_rows(spark):
    none = spark.createDataFrame([], "id int, key string, time timestamp_ntz")
    one = spark.createDataFrame([(1, "a", START)], none.schema)
    assert latest_before(none, one, ["key"], "time", "id", "event").count() == 0
    assert [tuple(r) for r in latest_before(one, none, ["key"], "time", "id", "event").collect()] == [(1, "a", START, None)]


@pytest.mark.parametrize("rows_per_split", [10, 10**6])
def test_pairs_close_in_time(spark, rows_per_split):
    pick = random.Random(2)
    times = [START + timedelta(hours=h, microseconds=m) for h in range(-30, 90, 6) for m in (-1, 0, 1)]
    left = [(i, some(pick, [1.5] * 5 + [2.0, 3.0]), some(pick, times)) for i in range(200)]
    right = [(i, some(pick, [1.5] * 5 + [2.0, 3.0]), some(pick, times)) for i in range(200)]
    found = close_pairs(spark.createDataFrame(left, "a int, k double, at timestamp_ntz"),
                        spark.createDataFrame(right, "b int, k double, bt timestamp_ntz"), "k", "at", "bt",
                        timedelta(hours=24), rows_per_split)
    expected = [(a, b) for a, k, t in left for b, m, u in right
                if None not in (k, t, m, u) and k == m and abs(t - u) <= timedelta(hours=24)]
    assert sorted((r.a, r.b) for r in found.collect()) == sorted(expected)


def test_difference_counts_copies(spark):
    schema = "a string, b double"
    old = spark.createDataFrame([("x", 1.0)] * 3 + [("y", None), (None, None), ("z", 2.0)], schema)
    new = spark.createDataFrame([("x", 1.0)] + [("y", None)] * 2 + [(None, None), ("X", 1.0)], schema)
    copies = count_copies(old, new)
    assert {tuple(r) for r in changed_rows(copies).collect()} == {
        ("x", 1.0, 3, 1), ("y", None, 1, 2), ("z", 2.0, 1, 0), ("X", 1.0, 0, 1)}
    assert tuple(difference_summary(copies).first()) == (2, 3, 3)
    assert changed_rows(count_copies(old, old)).count() == 0
    assert tuple(difference_summary(count_copies(old.limit(0), old.limit(0))).first()) == (0, 0, 0)


@pytest.mark.parametrize("run, sql", [(links.run_refund_purchases, links.REFUND_PURCHASES_SQL),
                                      (links.run_cross_feed_doubles, links.CROSS_FEED_DOUBLES_SQL)])
def test_matches_reference_sql(spark, small_dir, run, sql):
    got, want = (sorted(rows, key=lambda r: tuple(map(str, r[:2]))) for rows in (
        spark_rows(run(spark, small_dir)), duck_rows(small_dir, sql)))
    assert want and rows_equal(got, want), (got[:5], want[:5])
