"""The twelve headline KPIs of a line table, as one row and as metric/value rows.

Computed one KPI at a time, twelve KPIs would be twelve scans. Here they
share three aggregates: one shuffle by order (sums, rows, AOV), one by
(customer, order) for repeat customers, one by product for distinct products.
Each result is a single row, so they are combined by cross joins of one row
each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.functions.text import trim_ws
from vendalytics.operators.aggregates import null_cell_count, safe_ratio
from vendalytics.plans.common import LINES_CTE_SQL, measured_lines

# return_status spellings (trimmed, lower-cased) that count as a return.
RETURN_WORDS = ("returned", "return", "refunded", "refund")

KPI_COLUMNS = (
    "total_revenue",
    "total_orders",
    "total_quantity",
    "average_order_value",
    "unique_customers",
    "repeat_customer_rate",
    "unique_products",
    "total_profit",
    "profit_margin",
    "average_selling_price",
    "return_rate",
    "missing_value_rate",
)


def kpi_summary(lines: DataFrame, source_columns: list[str] | None = None) -> DataFrame:
    """One row with the twelve KPIs.

    ``source_columns`` are the table's own columns, for the missing-value rate
    (derived columns such as net_sales are not cells of the stored table).
    """
    cols = source_columns or [c for c in lines.columns if c not in ("net_sales", "profit")]
    returned = F.lower(trim_ws("return_status")).isin(*RETURN_WORDS).cast("long")
    per_order = lines.groupBy("order_id").agg(
        F.sum("net_sales").alias("o_sales"),
        F.sum("quantity").alias("o_qty"),
        F.sum("profit").alias("o_profit"),
        F.sum("unit_price").alias("o_price_sum"),
        F.count("unit_price").alias("o_price_n"),
        F.sum(F.coalesce(returned, F.lit(0))).alias("o_returns"),
        F.sum(null_cell_count(lines, cols)).alias("o_nulls"),
        F.count(F.lit(1)).alias("o_rows"),
    )
    totals = per_order.agg(
        F.coalesce(F.sum("o_sales"), F.lit(0.0)).alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.coalesce(F.sum("o_qty"), F.lit(0.0)).alias("total_quantity"),
        F.avg(F.when(F.col("order_id").isNotNull(), F.col("o_sales"))).alias("average_order_value"),
        F.coalesce(F.sum("o_profit"), F.lit(0.0)).alias("total_profit"),
        F.sum("o_sales").alias("_sales"),
        F.sum("o_profit").alias("_profit"),
        safe_ratio(F.sum("o_price_sum"), F.sum("o_price_n")).alias("average_selling_price"),
        F.coalesce(F.sum("o_returns"), F.lit(0)).alias("_returns"),
        F.coalesce(F.sum("o_nulls"), F.lit(0)).alias("_nulls"),
        F.coalesce(F.sum("o_rows"), F.lit(0)).alias("_rows"),
    )
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
        .agg(
            F.count(F.lit(1)).alias("unique_customers"),
            F.sum(F.when(F.col("n_orders") > 1, 1).otherwise(0)).alias("_repeat"),
        )
    )
    products = (
        lines.where(F.col("product_id").isNotNull())
        .select("product_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("unique_products"))
    )
    n_cols = len(cols)
    row = totals.crossJoin(per_customer).crossJoin(products)
    return row.select(
        F.col("total_revenue").cast("double"),
        F.col("total_orders").cast("long"),
        F.col("total_quantity").cast("double"),
        F.col("average_order_value").cast("double"),
        F.col("unique_customers").cast("long"),
        safe_ratio(F.col("_repeat") * 100.0, F.col("unique_customers")).alias("repeat_customer_rate"),
        F.col("unique_products").cast("long"),
        F.col("total_profit").cast("double"),
        safe_ratio(F.col("_profit") * 100.0, F.col("_sales")).alias("profit_margin"),
        F.col("average_selling_price").cast("double"),
        safe_ratio(F.col("_returns") * 100.0, F.col("total_orders")).alias("return_rate"),
        safe_ratio(F.col("_nulls") * 100.0, F.col("_rows") * n_cols).alias("missing_value_rate"),
    )


def _null_cells_sql(columns: list[str]) -> str:
    return " + ".join(f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in columns)


ORDER_LINES_COLUMNS = [
    "line_id", "order_id", "order_date", "customer_id", "product_id", "product_name", "category",
    "quantity", "unit_price", "sales_amount", "discount", "cost", "region", "country", "city",
    "payment_method", "order_status", "return_status", "currency",
]

_KPI_CTE_SQL = (
    LINES_CTE_SQL
    + ", c AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n FROM l "
    "WHERE customer_id IS NOT NULL GROUP BY customer_id), "
    "o AS (SELECT order_id, SUM(net_sales) AS s FROM l WHERE order_id IS NOT NULL GROUP BY order_id), "
    "k AS (SELECT COALESCE(SUM(net_sales), 0) AS total_revenue, COUNT(DISTINCT order_id) AS total_orders, "
    "COALESCE(SUM(quantity), 0) AS total_quantity, (SELECT AVG(s) FROM o) AS average_order_value, "
    "(SELECT COUNT(*) FROM c) AS unique_customers, "
    "(SELECT SUM(CASE WHEN n > 1 THEN 1 ELSE 0 END) FROM c) AS repeat_n, "
    "COUNT(DISTINCT product_id) AS unique_products, COALESCE(SUM(profit), 0) AS total_profit, "
    "SUM(profit) AS sp, SUM(net_sales) AS sn, AVG(unit_price) AS average_selling_price, "
    "SUM(CASE WHEN lower(trim(return_status)) IN ('returned','return','refunded','refund') THEN 1 ELSE 0 END) "
    "AS returns_n, SUM(" + _null_cells_sql(ORDER_LINES_COLUMNS) + ") AS nulls_n, COUNT(*) AS rows_n FROM l)\n"
)
KPI_SUMMARY_SQL = (
    _KPI_CTE_SQL
    + "SELECT total_revenue, total_orders, total_quantity, average_order_value, unique_customers, "
    "CASE WHEN unique_customers > 0 THEN 100.0 * repeat_n / unique_customers END AS repeat_customer_rate, "
    "unique_products, total_profit, CASE WHEN sn <> 0 THEN 100.0 * sp / sn END AS profit_margin, "
    "average_selling_price, CASE WHEN total_orders > 0 THEN 100.0 * returns_n / total_orders END "
    "AS return_rate, CASE WHEN rows_n > 0 THEN 100.0 * nulls_n / (rows_n * 19) END AS missing_value_rate FROM k"
)


def kpi_long(kpis: DataFrame) -> DataFrame:
    """The KPI row as (metric, value, available) rows, in KPI order."""
    values = [F.col(c).cast("double").alias(c) for c in KPI_COLUMNS]
    long = kpis.select(*values).unpivot([], list(KPI_COLUMNS), "metric", "value")
    return long.withColumn("available", F.col("value").isNotNull())


KPI_LONG_SQL = (
    "WITH s AS (" + KPI_SUMMARY_SQL + ")\n"
    + " UNION ALL ".join(
        f"SELECT '{c}' AS metric, CAST({c} AS DOUBLE) AS value, {c} IS NOT NULL AS available FROM s"
        for c in KPI_COLUMNS
    )
)


def run_kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_summary(measured_lines(spark, base_dir))


def run_kpi_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_long(kpi_summary(measured_lines(spark, base_dir)))
