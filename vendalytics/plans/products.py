"""Product analytics: top products by revenue, units and profit, category performance,
revenue contribution and the weakest products.

Products are grouped by product_id (lines without one are left out); the
representative name is the greatest non-null name of the product's lines.
Null measures count as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.operators.aggregates import sum_or_zero, with_share_of_total
from vendalytics.plans.common import LINES_CTE_SQL, measured_lines

TOP_K = 10


def product_totals(lines: DataFrame) -> DataFrame:
    """Per known product: name, revenue, units sold and profit (nulls as 0)."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max("product_name").alias("product_name"),
            sum_or_zero("net_sales").alias("revenue"),
            sum_or_zero("quantity").alias("quantity_sold"),
            sum_or_zero("profit").alias("profit"),
        )
    )


def top_products_from(totals: DataFrame, measure: str, k: int = TOP_K) -> DataFrame:
    """Top-k products by ``measure`` from a :func:`product_totals` table."""
    return (
        totals.select("product_id", "product_name", measure)
        .orderBy(F.col(measure).desc(), F.col("product_id").asc())
        .limit(k)
    )


def _top_by(lines: DataFrame, measure: str, k: int) -> DataFrame:
    return top_products_from(product_totals(lines), measure, k)


def top_products_by_revenue(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    return _top_by(lines, "revenue", k)


def top_products_by_quantity(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    return _top_by(lines, "quantity_sold", k)


def top_products_by_profit(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    return _top_by(lines, "profit", k)


def _top_sql(expr: str, alias: str) -> str:
    return (
        LINES_CTE_SQL
        + f"SELECT product_id, MAX(product_name) AS product_name, SUM(COALESCE({expr}, 0)) AS {alias} "
        f"FROM l WHERE product_id IS NOT NULL GROUP BY product_id "
        f"ORDER BY {alias} DESC, product_id LIMIT 10"
    )


TOP_PRODUCTS_BY_REVENUE_SQL = _top_sql("net_sales", "revenue")
TOP_PRODUCTS_BY_QUANTITY_SQL = _top_sql("quantity", "quantity_sold")
TOP_PRODUCTS_BY_PROFIT_SQL = _top_sql("profit", "profit")


def run_top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products_by_revenue(measured_lines(spark, base_dir))


def run_top_products_by_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products_by_quantity(measured_lines(spark, base_dir))


def run_top_products_by_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_products_by_profit(measured_lines(spark, base_dir))


def category_performance(lines: DataFrame) -> DataFrame:
    """Revenue, units and profit per known category (exact text), highest revenue first."""
    return (
        lines.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            sum_or_zero("net_sales").alias("revenue"),
            sum_or_zero("quantity").alias("quantity_sold"),
            sum_or_zero("profit").alias("profit"),
        )
        .orderBy(F.col("revenue").desc(), F.col("category").asc())
    )


CATEGORY_PERFORMANCE_SQL = (
    LINES_CTE_SQL
    + "SELECT category, SUM(COALESCE(net_sales, 0)) AS revenue, "
    "SUM(COALESCE(quantity, 0)) AS quantity_sold, SUM(COALESCE(profit, 0)) AS profit "
    "FROM l WHERE category IS NOT NULL GROUP BY category ORDER BY revenue DESC, category"
)


def run_category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_performance(measured_lines(spark, base_dir))


def contribution_from(totals: DataFrame, total: DataFrame | None = None) -> DataFrame:
    """Every product's revenue and percent share, from a :func:`product_totals` table."""
    rev = totals.select("product_id", "product_name", "revenue")
    return with_share_of_total(rev, "revenue", "contribution_percent", total=total).orderBy(
        F.col("revenue").desc(), F.col("product_id").asc()
    )


def low_products_from(totals: DataFrame, k: int = TOP_K, total: DataFrame | None = None) -> DataFrame:
    """The k products with the lowest revenue and their share, from a totals table."""
    rev = totals.select("product_id", "product_name", "revenue")
    return (
        with_share_of_total(rev, "revenue", "contribution_percent", total=total)
        .orderBy(F.col("revenue").asc(), F.col("product_id").asc())
        .limit(k)
    )


def _product_revenue_total(lines: DataFrame) -> DataFrame:
    """Sum of all product revenue straight from the lines (no second grouping)."""
    return lines.where(F.col("product_id").isNotNull()).agg(sum_or_zero("net_sales").alias("total"))


def product_contribution(lines: DataFrame) -> DataFrame:
    """Every product's revenue and percent share of all product revenue (no cap)."""
    return contribution_from(product_totals(lines), _product_revenue_total(lines))


def low_products(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k products with the lowest revenue, with their share of product revenue."""
    return low_products_from(product_totals(lines), k, _product_revenue_total(lines))


_CONTRIBUTION_SQL = (
    LINES_CTE_SQL
    + ", p AS (SELECT product_id, MAX(product_name) AS product_name, "
    "SUM(COALESCE(net_sales, 0)) AS revenue FROM l WHERE product_id IS NOT NULL GROUP BY product_id), "
    "t AS (SELECT SUM(revenue) AS total FROM p)\n"
    "SELECT product_id, product_name, revenue, "
    "CASE WHEN t.total = 0 THEN 0.0 ELSE 100.0 * revenue / t.total END AS contribution_percent "
    "FROM p, t "
)
PRODUCT_CONTRIBUTION_SQL = _CONTRIBUTION_SQL + "ORDER BY revenue DESC, product_id"
LOW_PRODUCTS_SQL = _CONTRIBUTION_SQL + "ORDER BY revenue ASC, product_id LIMIT 10"


def run_product_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_contribution(measured_lines(spark, base_dir))


def run_low_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return low_products(measured_lines(spark, base_dir))


def product_analytics(lines: DataFrame, k: int = TOP_K, totals: DataFrame | None = None) -> dict[str, DataFrame]:
    """The product suite as named, lazily evaluated results.

    ``totals`` is the per-product aggregate when the caller has it already
    (for instance persisted once for the whole suite); five of the six
    results derive from it.
    """
    totals = totals if totals is not None else product_totals(lines)
    return {
        "top_products_by_revenue": top_products_from(totals, "revenue", k),
        "top_products_by_quantity": top_products_from(totals, "quantity_sold", k),
        "top_products_by_profit": top_products_from(totals, "profit", k),
        "category_performance": category_performance(lines),
        "product_contribution": contribution_from(totals),
        "low_products": low_products_from(totals, k),
    }
