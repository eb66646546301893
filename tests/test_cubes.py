"""Cube, stored sketches, moving revenue and pages against reference SQL and exact counts."""

import random
import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_equal
from tests.oracle import duck_rows, spark_rows
from vendalytics.plans import cubes, pages
from vendalytics.plans.common import order_lines

CASES = [
    (cubes.run_sales_cube, cubes.SALES_CUBE_SQL, 4),
    (cubes.run_product_moving_revenue, cubes.PRODUCT_MOVING_REVENUE_SQL, 2),
    (pages.run_line_page_index, pages.LINE_PAGE_INDEX_SQL, 1),
]


@pytest.mark.parametrize("run, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, run, sql, key):
    got, want = (sorted(rows, key=lambda r: tuple(map(str, r[:key]))) for rows in (
        spark_rows(run(spark, small_dir)), duck_rows(small_dir, sql)))
    assert want and rows_equal(got, want, abs_tol=2e-4), (got[:5], want[:5])


def test_active_customers_of_any_range(spark):
    pick, first = random.Random(1), date(2025, 1, 1)
    bought = [(pick.randint(0, 400), f"c{int(pick.paretovariate(0.4)) % 3000}") for _ in range(20000)]
    # A gap of ten days without orders.
    bought = [(d, c) for d, c in bought if not 100 <= d < 110] + [(None, "c1"), (5, None)]
    rows = [(d if d is None else datetime(2025, 1, 1, 23) + timedelta(days=d), c) for d, c in bought]
    location = tempfile.mkdtemp() + "/sketches"
    cubes.store_customer_sketches(spark.createDataFrame(rows, "order_date timestamp_ntz, customer_id string"), location)

    def exact(start, end):
        return len({c for d, c in bought if d is not None and c and start <= d <= end})

    found = cubes.active_customers(spark, location).orderBy("day").collect()
    assert [r.day for r in found] == [first + timedelta(days=i) for i in range(401)]
    for i, row in enumerate(found):
        for days in cubes.ACTIVE_RANGES:
            assert row[f"active_{days}"] == pytest.approx(exact(i - days + 1, i), rel=0.05)
    for start, end in ((3, 3), (90, 200), (101, 105), (390, 700), (-50, -1), (0, 400)):
        asked = cubes.customers_between(spark, location, first + timedelta(days=start), first + timedelta(days=end))
        assert asked == pytest.approx(exact(start, end), rel=0.05)


def test_no_customers(spark):
    location = tempfile.mkdtemp() + "/sketches"
    cubes.store_customer_sketches(spark.createDataFrame([], "order_date timestamp_ntz, customer_id string"), location)
    assert cubes.active_customers(spark, location).count() == 0
    assert cubes.customers_between(spark, location, date(2025, 1, 1), date(2025, 1, 2)) == 0


def test_pages_hold_every_line_once(spark, tiny_dir):
    # Half of all lines share one time.
    lines = order_lines(spark, tiny_dir).withColumn(
        "order_date", F.when(F.col("line_id") % 2 == 0, F.lit("2025-01-01").cast("timestamp_ntz")).otherwise(F.col("order_date")))
    location = tempfile.mkdtemp() + "/pages"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pages.store_pages(lines, location)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = sorted(lines.select("line_id", "order_date").collect(), key=lambda r: r.line_id)
    rows.sort(key=lambda r: r.order_date or datetime.min, reverse=True)
    expected = [r.line_id for r in rows]
    index = {r.page: r for r in pages.page_index(spark, location, size=70).collect()}
    assert len(index) == -(-len(rows) // 70)
    for page in (1, 2, len(index) // 2, len(index)):
        found = [r.line_id for r in pages.open_page(spark, location, page, size=70).collect()]
        assert found == expected[(page - 1) * 70:page * 70]
        assert (index[page].first_line_id, index[page].last_line_id, index[page].lines) == (found[0], found[-1], len(found))
    assert pages.open_page(spark, location, len(index) + 1, size=70).count() == 0
