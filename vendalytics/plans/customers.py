"""Customer analytics: revenue, order frequency, order value, repeat split,
contribution and summary over known customers (null customer_id left out).

A customer's order count is the number of distinct non-null order ids; the
hot guest account is a customer like any other, and partial aggregation
before the shuffle keeps its lines from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.operators.aggregates import sum_or_zero, with_share_of_total
from vendalytics.plans.common import LINES_CTE_SQL, measured_lines

TOP_K = 10


def customer_orders(lines: DataFrame) -> DataFrame:
    """Per known customer: revenue (nulls as 0), distinct orders and average order value."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            sum_or_zero("net_sales").alias("revenue"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .withColumn(
            "average_order_value",
            F.when(F.col("order_count") == 0, F.lit(0.0)).otherwise(
                F.col("revenue") / F.col("order_count")
            ),
        )
    )


def customer_order_counts(lines: DataFrame) -> DataFrame:
    """Per known customer: distinct non-null orders only (no money columns read)."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )


def customer_revenue_top(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        customer_orders(lines)
        .select("customer_id", "revenue")
        .orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def customer_order_frequency(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        customer_order_counts(lines)
        .orderBy(F.col("order_count").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def customer_order_value(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        customer_orders(lines)
        .select("customer_id", "revenue", "order_count", "average_order_value")
        .orderBy(F.col("average_order_value").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def top_customers(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        customer_orders(lines)
        .select("customer_id", "revenue", "order_count", "average_order_value")
        .orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
        .limit(k)
    )


_CUST_CTE_SQL = (
    LINES_CTE_SQL
    + ", c AS (SELECT customer_id, SUM(COALESCE(net_sales, 0)) AS revenue, "
    "COUNT(DISTINCT order_id) AS order_count FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id), "
    "ca AS (SELECT *, CASE WHEN order_count = 0 THEN 0.0 ELSE revenue / order_count END "
    "AS average_order_value FROM c)\n"
)
CUSTOMER_REVENUE_TOP_SQL = (
    _CUST_CTE_SQL + "SELECT customer_id, revenue FROM ca ORDER BY revenue DESC, customer_id LIMIT 10"
)
CUSTOMER_ORDER_FREQUENCY_SQL = (
    _CUST_CTE_SQL
    + "SELECT customer_id, order_count FROM ca ORDER BY order_count DESC, customer_id LIMIT 10"
)
CUSTOMER_ORDER_VALUE_SQL = (
    _CUST_CTE_SQL
    + "SELECT customer_id, revenue, order_count, average_order_value FROM ca "
    "ORDER BY average_order_value DESC, customer_id LIMIT 10"
)
TOP_CUSTOMERS_SQL = (
    _CUST_CTE_SQL
    + "SELECT customer_id, revenue, order_count, average_order_value FROM ca "
    "ORDER BY revenue DESC, customer_id LIMIT 10"
)


def repeat_customer_split(lines: DataFrame) -> DataFrame:
    """Repeat (more than one order) versus one-time customers, with percent of all."""
    return _repeat_split_from(customer_order_counts(lines))


def _repeat_split_from(counts: DataFrame) -> DataFrame:
    typed = counts.select(
        F.when(F.col("order_count") > 1, "Repeat Customer")
        .otherwise("One-Time Customer")
        .alias("customer_type")
    )
    counts = typed.groupBy("customer_type").agg(F.count(F.lit(1)).alias("customer_count"))
    shared = with_share_of_total(counts, "customer_count", "percentage")
    return shared.withColumn("percentage", F.round("percentage", 2)).orderBy(
        F.col("customer_count").desc(), "customer_type"
    )


REPEAT_CUSTOMER_SPLIT_SQL = (
    _CUST_CTE_SQL
    + ", t AS (SELECT CASE WHEN order_count > 1 THEN 'Repeat Customer' ELSE 'One-Time Customer' END "
    "AS customer_type FROM ca)\n"
    "SELECT customer_type, COUNT(*) AS customer_count, "
    "ROUND(100.0 * COUNT(*) / (SELECT COUNT(*) FROM t), 2) AS percentage FROM t "
    "GROUP BY customer_type ORDER BY customer_count DESC, customer_type"
)


def customer_contribution(lines: DataFrame) -> DataFrame:
    """Every known customer's revenue and percent share of all customer revenue."""
    rev = customer_orders(lines).select("customer_id", "revenue")
    # The total comes straight from the lines: no second grouping by customer.
    total = lines.where(F.col("customer_id").isNotNull()).agg(sum_or_zero("net_sales").alias("total"))
    return with_share_of_total(rev, "revenue", "contribution_percent", total=total).orderBy(
        F.col("revenue").desc(), F.col("customer_id").asc()
    )


CUSTOMER_CONTRIBUTION_SQL = (
    _CUST_CTE_SQL
    + ", t AS (SELECT SUM(revenue) AS total FROM ca)\n"
    "SELECT customer_id, revenue, CASE WHEN t.total = 0 THEN 0.0 ELSE 100.0 * revenue / t.total END "
    "AS contribution_percent FROM ca, t ORDER BY revenue DESC, customer_id"
)


def customer_summary(lines: DataFrame) -> DataFrame:
    """One row: known, repeat and one-time customers and the repeat rate."""
    return _summary_from(customer_order_counts(lines))


def _summary_from(counts: DataFrame) -> DataFrame:
    return counts.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum(F.when(F.col("order_count") > 1, 1).otherwise(0)).cast("long").alias("repeat_customers"),
        F.sum(F.when(F.col("order_count") == 1, 1).otherwise(0)).cast("long").alias("one_time_customers"),
    ).select(
        "total_customers",
        F.coalesce("repeat_customers", F.lit(0).cast("long")).alias("repeat_customers"),
        F.coalesce("one_time_customers", F.lit(0).cast("long")).alias("one_time_customers"),
        F.when(
            F.col("total_customers") > 0,
            F.col("repeat_customers") * 100.0 / F.col("total_customers"),
        ).alias("repeat_customer_rate"),
    )


CUSTOMER_SUMMARY_SQL = (
    _CUST_CTE_SQL
    + "SELECT COUNT(*) AS total_customers, "
    "COALESCE(SUM(CASE WHEN order_count > 1 THEN 1 ELSE 0 END), 0) AS repeat_customers, "
    "COALESCE(SUM(CASE WHEN order_count = 1 THEN 1 ELSE 0 END), 0) AS one_time_customers, "
    "CASE WHEN COUNT(*) > 0 THEN 100.0 * SUM(CASE WHEN order_count > 1 THEN 1 ELSE 0 END) / COUNT(*) END "
    "AS repeat_customer_rate FROM ca"
)


def run_customer_revenue_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_revenue_top(measured_lines(spark, base_dir))


def run_customer_order_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_order_frequency(measured_lines(spark, base_dir))


def run_customer_order_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_order_value(measured_lines(spark, base_dir))


def run_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_customers(measured_lines(spark, base_dir))


def run_repeat_customer_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return repeat_customer_split(measured_lines(spark, base_dir))


def run_customer_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_contribution(measured_lines(spark, base_dir))


def run_customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_summary(measured_lines(spark, base_dir))


def customer_analytics(lines: DataFrame, k: int = TOP_K, orders: DataFrame | None = None) -> dict[str, DataFrame]:
    """The customer suite as named, lazily evaluated results.

    ``orders`` is the per-customer aggregate of :func:`customer_orders` when
    the caller has it already; every result derives from it.
    """
    orders = orders if orders is not None else customer_orders(lines)
    counts = orders.select("customer_id", "order_count")
    return {
        "customer_revenue_top": orders.select("customer_id", "revenue")
        .orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k),
        "customer_order_frequency": counts.orderBy(F.col("order_count").desc(), F.col("customer_id").asc()).limit(k),
        "customer_order_value": orders.select("customer_id", "revenue", "order_count", "average_order_value")
        .orderBy(F.col("average_order_value").desc(), F.col("customer_id").asc()).limit(k),
        "top_customers": orders.select("customer_id", "revenue", "order_count", "average_order_value")
        .orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k),
        "repeat_customer_split": _repeat_split_from(counts),
        "customer_contribution": with_share_of_total(
            orders.select("customer_id", "revenue"), "revenue", "contribution_percent"
        ).orderBy(F.col("revenue").desc(), F.col("customer_id").asc()),
        "customer_summary": _summary_from(counts),
    }
