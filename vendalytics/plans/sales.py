"""Core sales queries: totals, sales by dimension, top products and customers, time series.

Group-bys here keep the null group (lines without a category, region, ... are
a group of their own), as a SQL GROUP BY does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.operators.aggregates import safe_ratio
from vendalytics.plans.common import LINES_CTE_SQL, measured_lines

TOP_K = 10


def sales_by_dimension(lines: DataFrame, dim: str, order_by_count: bool = False) -> DataFrame:
    """Total sales and line count per value of ``dim`` (null group kept)."""
    agg = lines.groupBy(dim).agg(
        F.sum("net_sales").cast("double").alias("total_sales"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    if order_by_count:
        order = [F.col("transaction_count").desc(), F.col(dim).asc_nulls_first()]
    else:
        order = [F.col("total_sales").desc_nulls_last(), F.col(dim).asc_nulls_first()]
    return agg.select(dim, "total_sales", "transaction_count").orderBy(*order)


def _by_dim_sql(dim: str, order: str) -> str:
    return (
        LINES_CTE_SQL
        + f"SELECT {dim}, SUM(net_sales) AS total_sales, COUNT(*) AS transaction_count "
        f"FROM l GROUP BY {dim} ORDER BY {order}"
    )


SALES_BY_CATEGORY_SQL = _by_dim_sql("category", "total_sales DESC NULLS LAST, category ASC NULLS FIRST")
SALES_BY_REGION_SQL = _by_dim_sql("region", "total_sales DESC NULLS LAST, region ASC NULLS FIRST")
SALES_BY_PAYMENT_SQL = _by_dim_sql(
    "payment_method", "total_sales DESC NULLS LAST, payment_method ASC NULLS FIRST"
)
SALES_BY_STATUS_SQL = _by_dim_sql(
    "order_status", "transaction_count DESC, order_status ASC NULLS FIRST"
)


def run_sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by_dimension(measured_lines(spark, base_dir), "category")


def run_sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by_dimension(measured_lines(spark, base_dir), "region")


def run_sales_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by_dimension(measured_lines(spark, base_dir), "payment_method")


def run_sales_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by_dimension(measured_lines(spark, base_dir), "order_status", order_by_count=True)


def core_top_products(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k (product_id, product_name) pairs by total sales; unknown products included."""
    agg = lines.groupBy("product_id", "product_name").agg(
        F.sum("net_sales").cast("double").alias("total_sales"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    return agg.orderBy(
        F.col("total_sales").desc_nulls_last(),
        F.col("product_id").asc_nulls_first(),
        F.col("product_name").asc_nulls_first(),
    ).limit(k)


CORE_TOP_PRODUCTS_SQL = (
    LINES_CTE_SQL
    + "SELECT product_id, product_name, SUM(net_sales) AS total_sales, COUNT(*) AS transaction_count "
    "FROM l GROUP BY product_id, product_name "
    "ORDER BY total_sales DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST "
    "LIMIT 10"
)


def run_core_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_top_products(measured_lines(spark, base_dir))


def core_top_customers(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k known customers by total spend, with their line counts."""
    agg = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("net_sales").cast("double").alias("total_spend"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
    )
    return agg.orderBy(F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()).limit(k)


CORE_TOP_CUSTOMERS_SQL = (
    LINES_CTE_SQL
    + "SELECT customer_id, SUM(net_sales) AS total_spend, COUNT(*) AS transaction_count "
    "FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id "
    "ORDER BY total_spend DESC NULLS LAST, customer_id ASC LIMIT 10"
)


def run_core_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_top_customers(measured_lines(spark, base_dir))


def core_totals(lines: DataFrame) -> DataFrame:
    """One-row totals, computed in one scan and one shuffle by order.

    Lines with a null order_id form one order of their own for the average
    order value, as a SQL GROUP BY would group them.
    """
    margin = F.when(
        F.col("net_sales") != 0, F.col("profit") * 100.0 / F.col("net_sales")
    )
    per_order = lines.groupBy("order_id").agg(
        F.sum("net_sales").alias("o_sales"),
        F.sum("quantity").alias("o_qty"),
        F.sum("profit").alias("o_profit"),
        F.sum(margin).alias("o_margin_sum"),
        F.count(margin).alias("o_margin_n"),
    )
    return per_order.agg(
        F.sum("o_sales").cast("double").alias("total_sales"),
        F.count("order_id").alias("total_orders"),
        F.sum("o_qty").cast("double").alias("total_quantity"),
        F.avg("o_sales").cast("double").alias("average_order_value"),
        F.sum("o_profit").cast("double").alias("total_profit"),
        safe_ratio(F.sum("o_margin_sum"), F.sum("o_margin_n")).alias("average_profit_margin"),
    )


CORE_TOTALS_SQL = (
    LINES_CTE_SQL
    + ", o AS (SELECT order_id, SUM(net_sales) AS s FROM l GROUP BY order_id)\n"
    "SELECT (SELECT SUM(net_sales) FROM l) AS total_sales, "
    "(SELECT COUNT(DISTINCT order_id) FROM l) AS total_orders, "
    "(SELECT SUM(quantity) FROM l) AS total_quantity, "
    "(SELECT AVG(s) FROM o) AS average_order_value, "
    "(SELECT SUM(profit) FROM l) AS total_profit, "
    "(SELECT AVG(CASE WHEN net_sales <> 0 THEN 100.0 * profit / net_sales END) FROM l) "
    "AS average_profit_margin"
)


def run_core_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return core_totals(measured_lines(spark, base_dir))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Total sales per (year, month) of order date; lines without a date form one group."""
    return (
        lines.groupBy(
            F.year("order_date").alias("year"), F.month("order_date").alias("month")
        )
        .agg(F.sum("net_sales").cast("double").alias("total_sales"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


MONTHLY_SALES_SQL = (
    LINES_CTE_SQL
    + "SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, "
    "SUM(net_sales) AS total_sales FROM l GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"
)


def run_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_sales(measured_lines(spark, base_dir))


def daily_sales(lines: DataFrame) -> DataFrame:
    """Total sales per calendar date of order date; lines without a date form one group."""
    return (
        lines.groupBy(F.to_date("order_date").alias("order_date"))
        .agg(F.sum("net_sales").cast("double").alias("total_sales"))
        .orderBy(F.col("order_date").asc_nulls_first())
    )


DAILY_SALES_SQL = (
    LINES_CTE_SQL
    + "SELECT CAST(order_date AS DATE) AS order_date, SUM(net_sales) AS total_sales "
    "FROM l GROUP BY 1 ORDER BY 1 NULLS FIRST"
)


def run_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_sales(measured_lines(spark, base_dir))


def monthly_revenue_trend(lines: DataFrame) -> DataFrame:
    """Revenue per yyyy-MM month of dated lines, for the overview chart."""
    return (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.sum("net_sales").cast("double").alias("revenue"))
        .orderBy("month")
    )


MONTHLY_REVENUE_TREND_SQL = (
    LINES_CTE_SQL
    + "SELECT strftime(order_date, '%Y-%m') AS month, SUM(net_sales) AS revenue "
    "FROM l WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"
)


def run_monthly_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_revenue_trend(measured_lines(spark, base_dir))
