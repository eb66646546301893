"""Streaming jobs over the main export arriving as files in a folder.

* ``append_feed_stream`` cleans arriving rows and appends them to the cleaned
  line table (file sink: exactly-once across restarts through its commit log).
* ``stream_feed_totals`` keeps running totals: kept lines, units, revenue and
  distinct orders, from sums by order that each batch leaves.
* ``stream_daily_revenue`` sums revenue per order day and sets aside rows
  that arrive more than 30 days behind the latest order date seen before
  them; per-batch outputs are keyed by batch id, so a replayed batch
  overwrites its own output.

Exact repeated raw rows are dropped across the whole stream, however late a
file is delivered: no watermark applies, as it would drop the rows of late
files. Totals and daily revenue keep row hashes by arrival day and read only the
days that a batch holds; the appending stream keeps hashes of all rows in the state
store, which is on disk whatever the session's settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalytics.functions.measures import net_sales
from vendalytics.operators.clean import clean_values, row_hashes
from vendalytics.operators.ranks import prior_max
from vendalytics.plans.feed import MAIN_FEED_SCHEMA
from vendalytics.session import TASK_INPUT, settings

LATE_DAYS = 30
EPOCH = "1970-01-01 00:00:00"
# Keeps the state of streams on each executor's disk; Spark's own default keeps all of it on the heap.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The main export's arriving files (Parquet, fixed all-text schema) as a stream."""
    reader = spark.readStream.schema(MAIN_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def drop_repeats_in_stream(stream: DataFrame) -> DataFrame:
    """Drop exact repeated rows across the stream, keeping the first to arrive.

    The state holds a hash of each row, not its texts.
    """
    return stream.withColumns(row_hashes(stream.columns)).dropDuplicates(["h1", "h2"]).select(*stream.columns)


def new_rows(batch: DataFrame, batch_id: int, seen_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The distinct rows of a batch that no earlier batch had, however late they are delivered.

    With ``columns``, only those of each row are returned, and only they are shuffled.

    Exact repeats share their arrival time. So each row leaves a 128-bit hash with
    its arrival day, and a batch is compared only with the days it holds: folders by
    month and the day's bounds in each file keep the others from being read.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date("ingested_at").cast("string"), F.lit("none"))
    columns = list(columns or batch.columns)
    hashed = batch.withColumns(row_hashes(batch.columns)).select("h1", "h2", *columns).dropDuplicates()
    own = f"{seen_dir}/batch_id={batch_id}"
    # Each day goes to one file, or every task would write a file for every month.
    batch.withColumns(row_hashes(batch.columns)).select("h1", "h2", day.alias("day")).repartition("day").withColumn(
        "month", F.substring("day", 1, 7)).write.mode("overwrite").partitionBy("month").parquet(own)
    if batch_id == 0:
        return hashed.select(*columns)
    # A batch holds few arrival days.
    days = [r.day for r in spark.read.schema("day string").parquet(own).distinct().collect()]
    seen = spark.read.schema("h1 long, h2 long, day string, batch_id long, month string").parquet(seen_dir).where(
        (F.col("batch_id") < batch_id) & F.col("month").isin(sorted({d[:7] for d in days})) & F.col("day").isin(days))
    return hashed.join(seen.select("h1", "h2"), ["h1", "h2"], "left_anti").select(*columns)


def cleaned_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return clean_values(drop_repeats_in_stream(read_feed_stream(spark, source_dir, max_files_per_trigger)))


REVENUE_FIELDS = ("quantity", "unit_price", "discount")


def line_revenue(df: DataFrame):
    """quantity x unit_price less a valid discount; null when quantity or price is null."""
    gross = F.col("quantity") * F.col("unit_price")
    return net_sales(gross, F.col("discount"))


def with_trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_stream(spark: SparkSession, writer, state_partitions: int | None = None):
    """Start a query with its state on disk; ``state_partitions`` sizes its state store and shuffles.

    The number of state partitions is fixed when a query first starts (it is
    kept in the checkpoint), so it is set only while starting and should
    match the stream's volume, not the batch jobs' shuffle setting.
    """
    values = TASK_INPUT | {"spark.sql.streaming.stateStore.providerClass": DISK_STATE}
    if state_partitions:
        values["spark.sql.shuffle.partitions"] = str(state_partitions)
    with settings(spark, values):
        return writer.start()


def append_feed_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Start the cleaning stream; with ``available_now`` it stops once caught up."""
    writer = (
        cleaned_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_location)
        .option("path", output_dir)
    )
    return start_stream(spark, with_trigger(writer, available_now), state_partitions)


ORDER_PARTS = "order_id string, lines long, quantity double, revenue double, batch_id long"


def totals_batch(batch: DataFrame, batch_id: int, folder: str, output_dir: str) -> None:
    """Process one batch: add its new lines up by order, and publish the totals of all batches so far."""
    spark = batch.sparkSession
    cleaned = clean_values(new_rows(batch, batch_id, f"{folder}/seen", ("order_id", *REVENUE_FIELDS)))
    cleaned.withColumn("line_revenue", line_revenue(cleaned)).groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("line_revenue").alias("revenue"),
    ).write.mode("overwrite").parquet(f"{folder}/orders/batch_id={batch_id}")
    sums = [F.sum(c).alias(c) for c in ("lines", "quantity", "revenue")]
    orders = spark.read.schema(ORDER_PARTS).parquet(f"{folder}/orders").groupBy("order_id").agg(*sums)
    orders.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.count_if(F.col("order_id") != "").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    ).write.mode("overwrite").parquet(output_dir)


def stream_feed_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Start the running-totals stream; each batch replaces the one-row totals table.

    Row hashes and sums by order are kept beside the stream's progress, in its checkpoint folder.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        totals_batch(batch, batch_id, f"{checkpoint_location}/totals", output_dir)

    stream = read_feed_stream(spark, source_dir, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(process)
    return start_stream(spark, with_trigger(writer, available_now), state_partitions)


# --- daily revenue with late rows set aside -------------------------------------------------

MARK_SCHEMA = "batch_id long, max_ts long, max_date_before timestamp_ntz, max_date_at timestamp_ntz"


def _latest_mark(spark: SparkSession, marks_dir: str, batch_id: int):
    """The high-water mark left by the newest batch before ``batch_id`` (None at the start)."""
    if batch_id == 0:
        return None
    # Batches are numbered without gaps, and each mark covers all batches before it.
    return spark.read.schema(MARK_SCHEMA).parquet(f"{marks_dir}/batch={batch_id - 1}").first()


def split_late_rows(batch: DataFrame, mark, late_days: int = LATE_DAYS) -> tuple[DataFrame, DataFrame]:
    """Part the dated rows into those surely in time and those that may be late.

    The latter carry ``_prior``, the latest order date among rows that arrived
    strictly before them, ``is_late`` and ``days_behind``. Earlier batches
    contribute through ``mark`` (their newest arrival time, and the latest order
    date before and at that time); rows of this batch through a prefix maximum over
    arrival time. The latest order date up to the end of a row's arrival day shows
    for most rows that they are in time, so only the others are joined with that maximum.
    """
    limit = F.expr(f"INTERVAL {late_days} DAYS")
    before, at = [F.lit(mark[c] if mark else None).cast("timestamp_ntz") for c in ("max_date_before", "max_date_at")]
    dated = batch.where(F.col("order_date").isNotNull()).withColumns({
        "_ts": F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("ingested_at")),
        "_day": F.to_date("ingested_at")})
    # One row per arrival day.
    by_day = dated.groupBy("_day").agg(F.max("order_date").alias("_latest")).withColumn(
        "_latest", F.max("_latest").over(Window.orderBy("_day")))
    bounded = dated.join(F.broadcast(by_day), "_day", "left").withColumn("_maybe", F.coalesce(
        F.col("order_date") < F.greatest("_latest", before, at) - limit, F.lit(False))).drop("_day", "_latest")
    in_time, maybe = [bounded.where(F.col("_maybe") == late).drop("_maybe") for late in (False, True)]
    carried = before if mark is None else F.when(F.col("_ts") > F.lit(mark["max_ts"]), F.greatest(before, at)).otherwise(before)
    prior = F.greatest(F.col("_prior_batch"), carried)
    with_prior = maybe.join(prior_max(dated, "_ts", "order_date", "_prior_batch"), "_ts", "left")
    return in_time, with_prior.select(
        *maybe.columns,
        prior.alias("_prior"),
        F.coalesce(F.col("order_date") < prior - limit, F.lit(False)).alias("is_late"),
        F.floor(F.timestamp_diff("MICROSECOND", F.col("order_date"), prior) / 86_400_000_000).cast("int").alias("days_behind"),
    )


def _max_of(*values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def _next_mark(spark: SparkSession, dated: DataFrame, mark, batch_id: int) -> DataFrame:
    """Cumulative high-water mark after this batch: newest arrival time, and the latest
    order date of rows before it and at it."""
    batch_max = dated.agg(F.max("_ts").alias("m")).first()["m"]
    prev_ts = mark["max_ts"] if mark else None
    new_ts = _max_of(prev_ts, batch_max)
    if new_ts is None:
        return spark.createDataFrame([(batch_id, None, None, None)], MARK_SCHEMA)
    stats = dated.agg(
        F.max(F.when(F.col("_ts") < new_ts, F.col("order_date"))).alias("before"),
        F.max(F.when(F.col("_ts") == new_ts, F.col("order_date"))).alias("at"),
    ).first()
    if mark is None or prev_ts is None:
        before, at = stats["before"], stats["at"]
    elif prev_ts < new_ts:
        before = _max_of(mark["max_date_before"], mark["max_date_at"], stats["before"])
        at = stats["at"]
    else:
        before = _max_of(mark["max_date_before"], stats["before"])
        at = _max_of(mark["max_date_at"], stats["at"])
    return spark.createDataFrame([(batch_id, new_ts, before, at)], MARK_SCHEMA)


def daily_revenue_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output_dir: str,
                        late_days: int = LATE_DAYS) -> None:
    """Process one micro-batch: per-day partial sums, late rows aside, new high-water mark."""
    marks_dir = f"{output_dir}/_marks"
    mark = _latest_mark(spark, marks_dir, batch_id)
    # Read several times: for the value ranges of the arrival times, and for each output.
    batch = batch.persist()
    in_time, maybe = split_late_rows(batch, mark, late_days)
    maybe = maybe.persist()
    try:
        kept = in_time.unionByName(maybe.where(~F.col("is_late")).select(*in_time.columns))
        parts = kept.groupBy(F.to_date("order_date").alias("order_day")).agg(
            F.sum(line_revenue(kept)).alias("revenue"), F.count(F.lit(1)).alias("lines")
        )
        parts.write.mode("overwrite").parquet(f"{output_dir}/_parts/batch_id={batch_id}")
        late = maybe.where(F.col("is_late")).select(
            *batch.columns, F.col("_prior").alias("latest_order_date"), "days_behind")
        late.write.mode("overwrite").parquet(f"{output_dir}/late/batch_id={batch_id}")
        _next_mark(spark, in_time.unionByName(maybe.select(*in_time.columns)), mark, batch_id).write.mode("overwrite").parquet(
            f"{marks_dir}/batch={batch_id}"
        )
    finally:
        maybe.unpersist()
        batch.unpersist()


def stream_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    late_days: int = LATE_DAYS,
    state_partitions: int | None = None,
):
    """Start the daily-revenue stream; read the result with :func:`daily_revenue`."""
    stream = read_feed_stream(spark, source_dir, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_values(new_rows(batch, batch_id, f"{output_dir}/_seen"))
        daily_revenue_batch(spark, cleaned, batch_id, output_dir, late_days)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(process)
    return start_stream(spark, with_trigger(writer, available_now), state_partitions)


def daily_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """Revenue and kept lines per order day, over all processed batches."""
    parts = spark.read.schema("order_day date, revenue double, lines bigint, batch_id long").parquet(
        f"{output_dir}/_parts"
    )
    return (
        parts.groupBy("order_day")
        .agg(F.sum("revenue").alias("revenue"), F.sum("lines").cast("long").alias("lines"))
        .orderBy("order_day")
    )


def late_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows set aside as late, with the latest earlier order date and the whole days they were behind it."""
    return spark.read.parquet(f"{output_dir}/late").drop("batch_id")


# --- batch answers the streams must reach ----------------------------------------------------


def feed_totals_batch(cleaned: DataFrame) -> DataFrame:
    """The totals the stream reaches once caught up, computed over a cleaned table."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("order_id") != "", F.col("order_id"))).alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
        F.coalesce(F.sum(line_revenue(cleaned)), F.lit(0.0)).alias("revenue"),
    )
