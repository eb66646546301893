"""Cohorts and product pairs, against reference SQL and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import rows_equal
from tests.oracle import duck_rows, spark_rows
from vendalytics.plans import behaviour


@pytest.mark.parametrize("run, sql, key", [
    (behaviour.run_customer_cohorts, behaviour.CUSTOMER_COHORTS_SQL, 2),
    (behaviour.run_product_pairs, behaviour.PRODUCT_PAIRS_SQL, 2),
])
def test_equals_reference_sql(spark, tiny_dir, run, sql, key):
    found = sorted(spark_rows(run(spark, tiny_dir)), key=lambda r: r[:key])
    assert found and rows_equal(found, sorted(duck_rows(tiny_dir, sql), key=lambda r: r[:key]))


def test_cohorts_keep_months_without_returning_customers(spark):
    rows = [("a", dt.datetime(2024, 12, 5), 10.0), ("a", dt.datetime(2025, 2, 1), None), ("b", dt.datetime(2024, 12, 31), 5.0),
            ("c", dt.datetime(2025, 2, 1), 7.0), (None, dt.datetime(2025, 6, 1), 1.0), ("d", None, 1.0)]
    lines = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz, net_sales double")
    assert sorted(spark_rows(behaviour.customer_cohorts(lines))) == [
        ("2024-12", 0, 2, 2, 100.0, 15.0), ("2024-12", 1, 2, 0, 0.0, 0.0), ("2024-12", 2, 2, 1, 50.0, 0.0),
        ("2025-02", 0, 1, 1, 100.0, 7.0)]
    assert behaviour.customer_cohorts(lines.limit(0)).count() == 0


def test_pairs_ignore_repeats_and_missing_ids(spark):
    rows = [("1", "x"), ("1", "y"), ("1", "y"), ("2", "y"), ("2", None), (None, "x"), ("3", "x"), ("3", "y"), ("4", "z")]
    lines = spark.createDataFrame(rows, "order_id string, product_id string")
    assert spark_rows(behaviour.product_pairs(lines)) == [("x", "y", 2, 0.5, 1.0, pytest.approx(2 / 3), pytest.approx(4 / 3))]
    assert behaviour.product_pairs(lines.limit(0)).count() == 0
