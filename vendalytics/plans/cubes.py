"""Figures over many groups or date ranges at once: cubes, stored customer sketches and moving sums."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalytics.operators.aggregates import sum_or_zero
from vendalytics.plans.common import LINES_CTE_SQL, measured_lines, order_lines
from vendalytics.session import stage_table, work_dir

# --- sales cube ---------------------------------------------------------------------------

DIMENSIONS = ("region", "category", "month")
SUBSETS = [s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]


def _groups(cell: Column, schema: DataFrame) -> Column:
    """All groups that a cell of the cube belongs to, from the total to itself."""
    return F.array(*[F.struct(F.lit("+".join(subset) or "total").alias("level"), *[
        (cell[d] if d in subset else F.lit(None).cast(schema.schema[d].dataType)).alias(d) for d in DIMENSIONS])
        for subset in SUBSETS])


def sales_cube(lines: DataFrame) -> DataFrame:
    """Lines, revenue, orders and customers for every combination of region, category and month and every subtotal.

    ``lines`` has net_sales (see ``with_line_measures``). The lines are read once
    and added up per cell, order and customer. Sums of larger groups follow from
    the cells. For distinct counts, the cells of each order and customer are gathered:
    the groups it counts in, once each, follow from them, so no line is copied for
    every subtotal and a group with all customers is no single task.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("month")
    parts = stage_table(
        lines.select("region", "category", month, "order_id", "customer_id", "net_sales")
        .groupBy(*DIMENSIONS, "order_id", "customer_id")
        .agg(F.count("*").alias("lines"), sum_or_zero("net_sales").alias("revenue")), "cube-parts")
    cell = F.struct(*DIMENSIONS).alias("cell")
    sums = parts.groupBy(*DIMENSIONS).agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")).select(
        F.explode(_groups(F.struct(*DIMENSIONS), parts)).alias("group"), "lines", "revenue",
        F.lit(0).alias("orders"), F.lit(0).alias("customers"))
    members = parts.select(cell, F.explode(F.array(
        F.struct(F.lit(True).alias("order"), F.col("order_id").alias("id")),
        F.struct(F.lit(False).alias("order"), F.col("customer_id").alias("id")))).alias("member"))
    groups = F.array_distinct(F.flatten(F.transform("cells", lambda c: _groups(c, parts))))
    counts = members.where("member.id is not null").groupBy("member").agg(F.collect_set("cell").alias("cells")).select(
        F.explode(groups).alias("group"), F.lit(0).alias("lines"), F.lit(0.0).alias("revenue"),
        F.col("member.order").cast("int").alias("orders"), (~F.col("member.order")).cast("int").alias("customers"))
    return sums.union(counts).groupBy("group").agg(
        *[F.sum(c).alias(c) for c in ("lines", "revenue", "orders", "customers")]).select("group.*", "lines", "revenue", "orders", "customers")


def run_sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_cube(measured_lines(spark, base_dir))


SALES_CUBE_SQL = LINES_CTE_SQL + """
SELECT COALESCE(NULLIF(concat_ws('+', CASE WHEN GROUPING(region) = 0 THEN 'region' END,
    CASE WHEN GROUPING(category) = 0 THEN 'category' END, CASE WHEN GROUPING(month) = 0 THEN 'month' END), ''), 'total') AS level,
  region, category, month, COUNT(*) AS lines, COALESCE(SUM(net_sales), 0) AS revenue,
  COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM l) GROUP BY CUBE (region, category, month)
"""

# --- active customers ---------------------------------------------------------------------

# 2^14 registers: a standard error of 0.8 percent, so errors over 5 percent practically never occur.
SKETCH_BITS = 14
LONGEST_RANGE = 365
ACTIVE_RANGES = (1, 7, 28, LONGEST_RANGE)


def _either(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def store_customer_sketches(lines: DataFrame, location: str, longest: int = LONGEST_RANGE) -> None:
    """Store sketches of the customers of each day, and of the 2, 4, 8, ... days up to it.

    Any date range up to ``longest`` days is then the union of two of them (see
    :func:`customers_between`): customers in both count once. There is one row per
    calendar date from the first to the last order and per length; lengths are
    stored one by one as ``days=<length>``, each from the one before.
    """
    spark = lines.sparkSession
    daily = stage_table(lines.where("order_date is not null and customer_id is not null").groupBy(
        F.to_date("order_date").alias("day")).agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")), "daily-sketches")
    # An empty table has no first date and so no dates.
    dates = daily.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    dates.join(daily, "day", "left").write.parquet(f"{location}/days=1")
    days = 1
    while 2 * days <= longest:
        shorter = spark.read.parquet(f"{location}/days={days}")
        before = shorter.select(F.date_add("day", days).alias("day"), F.col("sketch").alias("before"))
        days *= 2
        shorter.join(before, "day", "left").select("day", _either(F.col("sketch"), F.col("before")).alias("sketch")).write.parquet(
            f"{location}/days={days}")


def _range_sketch(spark: SparkSession, location: str, days: int) -> DataFrame:
    """Sketch of the ``days`` days up to each date, from two stored ones that overlap or adjoin."""
    half = 1 << (days.bit_length() - 1)
    stored = spark.read.parquet(f"{location}/days={half}")
    if half == days:
        return stored
    first = stored.select(F.date_add("day", days - half).alias("day"), F.col("sketch").alias("first"))
    return stored.join(first, "day", "left").select("day", _either(F.col("sketch"), F.col("first")).alias("sketch"))


def _estimate(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def customers_between(spark: SparkSession, location: str, first: date, last: date) -> float:
    """About how many customers bought from ``first`` to ``last``, both included, from stored sketches only.

    Dates outside the stored ones count as days without orders. Ranges longer than
    those stored for take one more sketch for every further longest length.
    """
    stored = spark.read.parquet(location)
    dates = stored.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.max("days").alias("longest")).first()
    if dates.first is None or last < dates.first or first > dates.last or first > last:
        return 0.0
    first, last = max(first, dates.first), min(last, dates.last)
    span = (last - first).days + 1
    length = 1 << (min(span, dates.longest).bit_length() - 1)
    ends = [last - timedelta(days=length * i) for i in range(span // length)] + [first + timedelta(days=length - 1)]
    found = stored.where((F.col("days") == length) & F.col("day").isin(ends))
    return found.agg(_estimate(F.hll_union_agg("sketch"))).first()[0]


def active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Customers of every date and of the 7, 28 and 365 days up to it, from stored sketches."""
    result = None
    for days in ACTIVE_RANGES:
        active = _range_sketch(spark, location, days).select("day", _estimate(F.col("sketch")).alias(f"active_{days}"))
        result = active if result is None else result.join(active, "day")
    return result


def run_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    location = work_dir(spark, "customer-sketches")
    store_customer_sketches(order_lines(spark, base_dir), location)
    return active_customers(spark, location)


# --- moving revenue -----------------------------------------------------------------------

MOVING_DAYS = 28


def product_moving_revenue(lines: DataFrame) -> DataFrame:
    """Revenue of each product and date with that of the 28 days up to it and of the 28 days before those.

    Lines are added up per product and date first: what is left of a product is at
    most one row per date, however many lines it has.
    """
    daily = lines.where("product_id is not null and order_date is not null").groupBy(
        "product_id", F.to_date("order_date").alias("day")).agg(sum_or_zero("net_sales").alias("revenue"))
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("day"))

    def revenue(first: int, last: int) -> Column:
        return F.round(F.coalesce(F.sum("revenue").over(by_day.rangeBetween(first, last)), F.lit(0.0)), 4)

    return daily.select("product_id", "day", F.round("revenue", 4).alias("revenue"),
                        revenue(1 - MOVING_DAYS, 0).alias("revenue_28"),
                        revenue(1 - 2 * MOVING_DAYS, -MOVING_DAYS).alias("previous_28"))


def run_product_moving_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_moving_revenue(measured_lines(spark, base_dir))


PRODUCT_MOVING_REVENUE_SQL = LINES_CTE_SQL + """
, d AS (SELECT product_id, CAST(order_date AS DATE) AS day, COALESCE(SUM(net_sales), 0) AS revenue FROM l
  WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT a.product_id, a.day, round(a.revenue, 4) AS revenue,
  round(SUM(b.revenue) FILTER (WHERE b.day > a.day - 28), 4) AS revenue_28,
  round(COALESCE(SUM(b.revenue) FILTER (WHERE b.day <= a.day - 28), 0), 4) AS previous_28
FROM d a JOIN d b ON a.product_id = b.product_id AND b.day BETWEEN a.day - 55 AND a.day GROUP BY a.product_id, a.day, a.revenue
"""
