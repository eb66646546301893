"""Small cases whose answers are worked out by hand. All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vendalytics.operators import clean
from vendalytics.plans import feed, insights, jobs, mapping, products
from vendalytics.plans.common import prepare_lines
from vendalytics.plans.feed import MAIN_FEED_SCHEMA

DAY = dt.datetime(2025, 1, 1)


def feed_rows(spark, *rows):
    """Rows of the main export from the columns given; the others are null."""
    names = [f.split()[0] for f in MAIN_FEED_SCHEMA.split(",")]
    base = {"batch_file": "a.csv", "ingested_at": DAY, "line_no": "1"}
    return spark.createDataFrame([tuple((base | r).get(n) for n in names) for r in rows], MAIN_FEED_SCHEMA)


def test_quarantine_splits_all_rows(spark, tmp_path):
    raw = feed_rows(spark, {"order_id": "ok", "quantity": "2", "discount": "-5"}, {"order_id": "ok"},
                    {"order_id": "bad", "order_date": "soon", "quantity": "-1", "cost": "x"},
                    {"order_id": "bad", "order_date": "soon", "quantity": "-1", "cost": "x"})
    feed.quarantine_invalid_rows(raw, str(tmp_path / "good"), str(tmp_path / "bad"))
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert [r["problems"] for r in bad] == [["invalid_dates", "invalid_numerics", "negative_quantity"]] * 2
    assert [r["order_id"] for r in spark.read.parquet(str(tmp_path / "good")).collect()] == ["ok", "ok"]


def test_usable_names():
    assert clean.usable_names(["Qty", "qty ", "#", "qty_2", "QTY", "Unit\t Price"]) == [
        ("qty", True, "qty"), ("qty", True, "qty_3"), ("", False, "column_3"), ("qty_2", False, "qty_2"),
        ("qty", True, "qty_4"), ("unit_price", False, "unit_price")]


def test_upload_is_stored_under_usable_names(spark, tmp_path):
    upload = spark.createDataFrame([("1", "a"), ("1", "a")], "c1 string, c2 string")
    named = mapping.store_under_usable_names(upload, {1: "Order No", 2: "order-no"}, str(tmp_path / "t"))
    assert [r["unique_name"] for r in named.orderBy("position").collect()] == ["order_no", "order_no_2"]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).collect()] == [("1", "a")] * 2


def test_merges_keep_the_latest_version(spark, tmp_path):
    def batch(*rows):
        return clean.clean_feed(feed_rows(spark, *rows))

    def table():
        rows = jobs.merged_lines(spark, str(tmp_path), first.schema).collect()
        return {r["order_id"]: r["quantity"] for r in rows}

    first = batch({"order_id": "a", "quantity": "1"}, {"order_id": "b", "quantity": "1.5"}, {"order_id": None})
    second = batch({"order_id": "a", "quantity": "2", "ingested_at": DAY + dt.timedelta(1)},
                   {"order_id": "b", "quantity": "7", "ingested_at": DAY - dt.timedelta(1)}, {"order_id": "c"})
    jobs.upsert_latest_lines(first, str(tmp_path), 0)
    assert table() == {"a": 1.0, "b": 1.5}
    for merge in (1, 1, 2):
        jobs.upsert_latest_lines(second, str(tmp_path), merge)
        assert table() == {"a": 2.0, "b": 1.5, "c": None}


def test_explorer_reads_the_view_only(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "lines"))
    spark.range(3).write.parquet(str(tmp_path / "other"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    assert jobs.sql_explorer(spark, lines, "select ';' as mark, id from transactions").count() == 3
    for bad in (f"select * from parquet.`{tmp_path}/other`", "select java_method('java.lang.Math', 'abs', 1)"):
        with pytest.raises(jobs.QueryRejected):
            jobs.sql_explorer(spark, lines, bad)


def test_products_without_ids_go_by_name(spark):
    lines = spark.createDataFrame([("pen", 2.0), ("pen", 3.0), ("ink", 4.0)], "product_name string, sales_amount double")
    top = products.top_products_by_revenue(prepare_lines(lines)).collect()
    assert [(r["product_name"], r["revenue"]) for r in top] == [("pen", 5.0), ("ink", 4.0)]


def test_insight_summary_without_insights(spark):
    none = spark.createDataFrame([], "insight_type string")
    row = insights.insight_engine_summary(none).first()
    assert (row["available"], row["insight_count"]) == (False, 0) and row["reason"]


def test_featured_load_of_an_empty_export(spark, tmp_path):
    feed_rows(spark, {}).where(F.lit(False)).write.parquet(str(tmp_path / "txn_feed.parquet"))
    assert jobs.run_build_featured_transactions(spark, str(tmp_path)).count() == 0
