"""Streams that follow customers and order lines over time: buying sessions, and lines that stay pending.

Every batch writes its own folders, named by the batch, so a batch that runs again
after a stop replaces its own output. What a batch reads of the past does not grow
with all rows received: row hashes of the arrival days it holds, or open lines only.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalytics.operators.aggregates import sum_or_zero
from vendalytics.operators.clean import clean_values
from vendalytics.plans.jobs import LINE_KEY, latest_lines
from vendalytics.streaming.feed_stream import (
    REVENUE_FIELDS,
    line_revenue,
    new_rows,
    read_feed_stream,
    start_stream,
    with_trigger,
)

SESSION_GAP = timedelta(days=7)
STUCK_AFTER = timedelta(hours=168)


def _start(spark: SparkSession, source_dir: str, checkpoint_location: str, process: Callable[[DataFrame, int], None],
           max_files_per_trigger: int | None, available_now: bool):
    writer = read_feed_stream(spark, source_dir, max_files_per_trigger).writeStream.option(
        "checkpointLocation", checkpoint_location).foreachBatch(process)
    return start_stream(spark, with_trigger(writer, available_now))


# --- buying sessions ------------------------------------------------------------------------

SESSION_PARTS = ("customer_id string, day date, order_id string, first timestamp_ntz, last timestamp_ntz, lines long, "
                 "revenue double, batch_id long")


def session_parts(cleaned: DataFrame) -> DataFrame:
    """Lines of known customers and dates, added up by customer, day and order."""
    bought = cleaned.withColumn("line_revenue", line_revenue(cleaned)).where("order_date is not null and customer_id <> ''")
    return bought.groupBy("customer_id", F.to_date("order_date").alias("day"), "order_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.count("*").alias("lines"),
        sum_or_zero("line_revenue").alias("revenue"))


def sessions_of(parts: DataFrame) -> DataFrame:
    """One row per buying session: purchases of a customer with gaps of at most seven days.

    All purchases of one day belong together, so a customer's days decide where
    sessions begin: at most one row per date, however much a customer buys.
    Parts of any batches may be given in any order.
    """
    days = parts.groupBy("customer_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    before = F.lag("last").over(by_day)
    begins = F.when(before.isNull() | (F.col("first") > before + F.lit(SESSION_GAP)), F.col("first"))
    starts = days.withColumn("begins", begins).withColumn(
        "session_start", F.last("begins", ignorenulls=True).over(by_day)).select("customer_id", "day", "session_start")
    by_order = parts.join(starts, ["customer_id", "day"]).groupBy("customer_id", "session_start", "order_id").agg(
        F.max("last").alias("last"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    return by_order.groupBy("customer_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("lines").alias("lines"),
        F.count_if(F.col("order_id") != "").alias("orders"), F.sum("revenue").alias("revenue"))


def stream_buying_sessions(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_location: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the session stream; :func:`buying_sessions` gives the sessions so far."""
    def process(batch: DataFrame, batch_id: int) -> None:
        bought = new_rows(batch, batch_id, f"{output_dir}/seen", ("order_id", "order_date", "customer_id", *REVENUE_FIELDS))
        session_parts(clean_values(bought)).write.mode("overwrite").parquet(
            f"{output_dir}/parts/batch_id={batch_id}")

    return _start(spark, source_dir, checkpoint_location, process, max_files_per_trigger, available_now)


def buying_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The sessions of all batches so far; rows that came late have extended or joined them."""
    return sessions_of(spark.read.schema(SESSION_PARTS).parquet(f"{output_dir}/parts"))


# --- lines that stay pending ----------------------------------------------------------------

OPEN_LINES = "order_id string, line_no string, at timestamp_ntz, customer_id string, reported boolean"
STUCK_LINES = "order_id string, line_no string, pending_since timestamp_ntz, customer_id string, batch_id long"


def follow_pending(events: DataFrame, still_open: DataFrame, clock) -> DataFrame:
    """Stretches in which lines were pending, with ``stuck`` if one lasted over 168 hours by the time ``clock``.

    ``events`` holds (order_id, line_no, at, customer_id, pending) after those of ``still_open``.
    """
    known = events.withColumn("reported", F.lit(False)).unionByName(still_open.withColumn("pending", F.lit(True)))
    by_time = Window.partitionBy(*LINE_KEY).orderBy("at")
    later = by_time.rowsBetween(1, Window.unboundedFollowing)
    marked = known.withColumns({
        "starts": F.col("pending") & ~F.coalesce(F.lag("pending").over(by_time), F.lit(False)),
        "ended": F.min(F.when(~F.col("pending"), F.col("at"))).over(later)}).where("starts")
    limit = F.col("at") + F.lit(STUCK_AFTER)
    return marked.withColumn("stuck", F.coalesce((F.lit(clock).cast("timestamp_ntz") > limit) & (
        F.col("ended").isNull() | (F.col("ended") > limit)), F.lit(False))).drop("starts", "pending")


def pending_batch(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Process one batch: write lines newly found stuck, lines still pending, and the latest arrival time."""
    spark, before = batch.sparkSession, f"batch_id={batch_id - 1}"
    clock = batch.agg(F.max("ingested_at")).first()[0]
    still_open = spark.createDataFrame([], OPEN_LINES)
    if batch_id:
        still_open = spark.read.schema(OPEN_LINES).parquet(f"{output_dir}/open/{before}")
        earlier = spark.read.parquet(f"{output_dir}/clock/{before}").first().clock
        clock = max((t for t in (clock, earlier) if t is not None), default=None)
    rows = clean_values(batch).where("order_id <> '' and order_status <> ''")
    # Of several rows of a line with one arrival time the same one counts as when lines are merged.
    events = latest_lines(rows, key=(*LINE_KEY, "ingested_at")).select(
        *LINE_KEY, F.col("ingested_at").alias("at"), "customer_id", (F.lower("order_status") == "pending").alias("pending"))
    found = follow_pending(events, still_open, clock).persist()
    try:
        found.where("stuck and not reported").select(*LINE_KEY, F.col("at").alias("pending_since"), "customer_id").write.mode(
            "overwrite").parquet(f"{output_dir}/stuck/batch_id={batch_id}")
        found.where("ended is null").withColumn("reported", F.col("reported") | F.col("stuck")).drop("ended", "stuck").write.mode(
            "overwrite").parquet(f"{output_dir}/open/batch_id={batch_id}")
    finally:
        found.unpersist()
    spark.createDataFrame([(clock,)], "clock timestamp_ntz").write.mode("overwrite").parquet(f"{output_dir}/clock/batch_id={batch_id}")


def stream_stuck_lines(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_location: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that reports lines still pending after seven days; read them with :func:`stuck_lines`.

    Files have to arrive in the order of ``ingested_at``. The state holds only lines that are pending.
    """
    return _start(spark, source_dir, checkpoint_location, lambda batch, batch_id: pending_batch(batch, batch_id, output_dir),
                  max_files_per_trigger, available_now)


def stuck_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every line and time it became pending that lasted over seven days, reported once."""
    return spark.read.schema(STUCK_LINES).parquet(f"{output_dir}/stuck").drop("batch_id")
