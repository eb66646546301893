"""Joins and aggregates with a key holding a third of all rows."""

from pyspark.sql import functions as F

from vendalytics.operators.aggregates import skew_safe_left_join


def test_skew_safe_join_equals_plain_join_and_splits_hot_key(spark):
    n = 3000
    lines = spark.range(n).select(
        F.col("id").alias("line_id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("key"),
    )
    table = lines.where("key IS NOT NULL").groupBy("key").agg(F.count(F.lit(1)).alias("lines"))
    table = table.withColumn("feature", F.length("key") * 10)
    got = skew_safe_left_join(lines, table, "key", "lines", partitions=8)
    plain = lines.join(table.drop("lines"), "key", "left")
    assert sorted(got.select("line_id", "key", "feature").collect()) == sorted(
        plain.select("line_id", "key", "feature").collect()
    )
    # With a shuffled join, the hot key's lines land in several partitions, not one.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = (
            skew_safe_left_join(lines, table, "key", "lines", partitions=8)
            .where("key = 'HOT'")
            .select(F.spark_partition_id().alias("pid"))
            .distinct()
            .count()
        )
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts > 1


def test_aggregate_with_hot_key_combines_before_shuffle(spark):
    import contextlib
    import io

    from vendalytics.plans.customers import customer_orders

    df = spark.createDataFrame(
        [("HOT", f"o{i % 40}", 1.0) for i in range(900)] + [(f"c{i}", f"x{i}", 2.0) for i in range(100)],
        "customer_id string, order_id string, net_sales double",
    )
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        customer_orders(df).explain()
    plan = buf.getvalue()
    assert "partial_sum" in plan and "partial_count" in plan
    hot = customer_orders(df).where("customer_id = 'HOT'").first()
    assert hot["order_count"] == 40 and hot["revenue"] == 900.0
