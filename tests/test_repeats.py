"""Exact repeats are told apart by hashes of whole rows, in tables and in streams."""

import tempfile

from pyspark.sql import functions as F

from vendalytics.operators.clean import count_copies
from vendalytics.plans.feed import MAIN_FEED_SCHEMA
from vendalytics.streaming import feed_stream

HEAP_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def feed(spark, rows):
    """Lines of an export, made up for the test, from (order_id, customer_id, product_id, category, region)."""
    known = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, category string, region string")
    fields = [f.strip().split(" ") for f in MAIN_FEED_SCHEMA.split(",")]
    fixed = {"ingested_at": F.lit("2024-05-01 10:00:00"), "order_date": F.lit("2024-05-01"), "quantity": F.lit("2"),
             "unit_price": F.lit("3"), "line_no": F.lit("1")}
    return known.select(*[(F.col(n) if n in known.columns else fixed.get(n, F.lit(None))).cast(t).alias(n) for n, t in fields])


FIRST, MOVED, REPEATED = ("o1", "c1", "p1", "A", None), ("o1", "c1", "p1", None, "A"), ("o2", None, "p1", "", None)


def test_copies_are_counted_by_more_tasks_than_one(spark):
    copies = count_copies(feed(spark, [FIRST, MOVED, REPEATED, REPEATED]))
    assert copies.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    assert sorted(r.n for r in copies.collect()) == [1, 1, 2]


def test_values_in_other_columns_are_no_repeats_of_earlier_batches(spark):
    seen = tempfile.mkdtemp(prefix="seen-")
    assert feed_stream.new_rows(feed(spark, [FIRST, REPEATED, REPEATED]), 0, seen).count() == 2
    new = feed_stream.new_rows(feed(spark, [MOVED, REPEATED, FIRST]), 1, seen).collect()
    assert [(r.category, r.region) for r in new] == [(None, "A")]


def test_stream_state_is_on_disk_whatever_the_session_says(spark):
    src, out, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("src-", "out-", "ckpt-"))
    feed(spark, [FIRST, MOVED, REPEATED, REPEATED]).write.mode("append").parquet(src)
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, HEAP_STATE)
    try:
        query = feed_stream.append_feed_stream(spark, src, out, checkpoint, state_partitions=2)
        query.awaitTermination()
        assert spark.conf.get(key) == HEAP_STATE
    finally:
        spark.conf.set(key, before)
    assert any("rocksdb" in name for p in query.recentProgress for s in p["stateOperators"] for name in s["customMetrics"])
    assert spark.read.parquet(out).count() == 3


def test_rows_that_differ_in_other_columns_stay_apart(spark, tmp_path):
    rows = spark.sql("""SELECT CAST(at AS timestamp_ntz) AS ingested_at, order_id, note FROM VALUES
        ('2024-05-01 08:00:00', 'A', 'x'), ('2024-05-01 08:00:00', 'A', 'y'), ('2024-05-01 08:00:00', 'A', 'y') AS t(at, order_id, note)""")
    for batch_id, expected in ((0, ["A", "A"]), (1, [])):
        found = feed_stream.new_rows(rows, batch_id, f"{tmp_path}/seen", ["order_id"])
        assert found.columns == ["order_id"] and [r.order_id for r in found.collect()] == expected
