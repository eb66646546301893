"""Work that needs one order over a whole table: latest earlier matches and access by row number.

Rows are sorted over all tasks by value ranges, so that one key that holds many
rows is spread over several tasks. What a task has to know of the tasks before it
is one row for each task, however large the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalytics.session import stage_table

# The numbers that Spark gives to rows within a task start at the task's number times 2^33.
PLACE_BITS = 33


def latest_before(asked: DataFrame, events: DataFrame, keys: list[str], time: str, tie: str, found: str) -> DataFrame:
    """Add to each row of ``asked`` the latest row of ``events`` with the same keys and an earlier time (an as-of join).

    The match is a struct of all columns of ``events``, named ``found``; of events
    at the same time the one with the greatest ``tie`` counts. It is null if there
    is none, or if a key or the time of the asked row is null. Every row of
    ``asked`` is returned once. Both sides are sorted together by keys and time and
    the last event is carried forward, so no pairs are built.
    """
    known = F.lit(True)
    for c in (*keys, time):
        known = known & F.col(c).isNotNull()
    key, own, event = F.struct(*keys).alias("key"), F.struct(*asked.columns), F.struct(*events.columns)
    # At the same time, asked rows stand before events.
    rows = asked.where(known).select(key, F.col(time).alias("at"), F.lit(None).cast(events.schema[tie].dataType).alias("tie"),
                                     own.alias("own"), F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType).alias("event"))
    rows = rows.unionByName(events.where(known).select(key, F.col(time).alias("at"), F.col(tie).alias("tie"), event.alias("event")),
                            allowMissingColumns=True)
    is_event = F.col("event").isNotNull()
    order = ["key", "at", is_event, "tie"]
    placed = stage_table(rows.repartitionByRange(*order).withColumn("task", F.spark_partition_id()), "in-order")
    # Only the first and the last key of a task can go on in others.
    ends = placed.groupBy("task").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    shared = ends.select(F.explode(F.array("first", "last")).alias("key")).groupBy("key").count().where("count > 1").select("key")
    last = F.max_by("event", F.when(is_event, F.struct("at", "tie")))
    earlier = Window.partitionBy("key").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.join(F.broadcast(shared), "key").groupBy("key", "task").agg(last.alias("event"))
               .withColumn("carried", F.last("event", ignorenulls=True).over(earlier)).select("key", "task", "carried"))
    so_far = Window.partitionBy("key", "task").orderBy("at", is_event, "tie").rowsBetween(Window.unboundedPreceding, 0)
    matched = (placed.withColumn("event", F.last("event", ignorenulls=True).over(so_far)).where("own is not null")
               .join(F.broadcast(carried), ["key", "task"], "left").select("own.*", F.coalesce("event", "carried").alias(found)))
    return matched.unionByName(asked.where(~known), allowMissingColumns=True)


def store_in_order(df: DataFrame, order: list[Column], location: str) -> None:
    """Store a table in one order over all its files, so that :func:`rows_between` opens any stretch of it.

    ``order`` has to end with a unique column, or equal rows may change places when the table is stored again.
    """
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(
        f"{location}/rows")
    stored = df.sparkSession.read.parquet(f"{location}/rows")
    sizes = stored.groupBy(F.shiftright("place", PLACE_BITS).alias("task")).agg(F.count("*").alias("rows"))
    # One row for each task that wrote a file.
    before = F.sum("rows").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    sizes.withColumn("before", before).coalesce(1).write.parquet(f"{location}/ranges")


def numbered_rows(spark: SparkSession, location: str) -> DataFrame:
    """A table stored in order, with each row's ``row_number`` from 0 on."""
    rows, ranges = spark.read.parquet(f"{location}/rows"), spark.read.parquet(f"{location}/ranges")
    inside = F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    return rows.withColumn("task", F.shiftright("place", PLACE_BITS)).join(F.broadcast(ranges), "task").withColumn(
        "row_number", F.col("before") + inside).drop("task", "rows", "before", "place")


def rows_between(spark: SparkSession, location: str, first: int, end: int) -> DataFrame:
    """Rows number ``first`` up to but without ``end`` of a table stored in order.

    The filter is on places, whose bounds are in the files' statistics: only files that hold such rows are read.
    """
    ranges = spark.read.parquet(f"{location}/ranges").where((F.col("before") < end) & (F.col("before") + F.col("rows") > first))
    wanted = F.lit(False)
    for r in ranges.collect():
        start = r.task << PLACE_BITS
        wanted = wanted | F.col("place").between(start + max(0, first - r.before), start + min(r.rows, end - r.before) - 1)
    return spark.read.parquet(f"{location}/rows").where(wanted).orderBy("place").drop("place")
