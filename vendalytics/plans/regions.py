"""Regional analytics: performance and revenue share per region, best and weakest
regions, and performance per country and city (null places left out)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.operators.aggregates import sum_or_zero, with_share_of_total
from vendalytics.plans.common import LINES_CTE_SQL, measured_lines

TOP_K = 10


def place_performance(lines: DataFrame, place: str) -> DataFrame:
    """Per known ``place``: revenue, distinct orders, units and profit (null measures as 0)."""
    return (
        lines.where(F.col(place).isNotNull())
        .groupBy(place)
        .agg(
            sum_or_zero("net_sales").alias("revenue"),
            F.count_distinct("order_id").alias("order_count"),
            sum_or_zero("quantity").alias("quantity_sold"),
            sum_or_zero("profit").alias("profit"),
        )
    )


def region_performance(lines: DataFrame) -> DataFrame:
    perf = place_performance(lines, "region").withColumn(
        "average_order_value",
        F.when(F.col("order_count") == 0, F.lit(0.0)).otherwise(
            F.col("revenue") / F.col("order_count")
        ),
    )
    return perf.select(
        "region", "revenue", "order_count", "quantity_sold", "average_order_value", "profit"
    ).orderBy(F.col("revenue").desc(), F.col("region").asc())


def region_contribution(lines: DataFrame) -> DataFrame:
    rev = (
        lines.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(sum_or_zero("net_sales").alias("revenue"))
    )
    total = lines.where(F.col("region").isNotNull()).agg(sum_or_zero("net_sales").alias("total"))
    return with_share_of_total(rev, "revenue", "contribution_percent", total=total).orderBy(
        F.col("revenue").desc(), F.col("region").asc()
    )


def top_regions(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    return region_performance(lines).orderBy(F.col("revenue").desc(), "region").limit(k)


def low_regions(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    return region_performance(lines).orderBy(F.col("revenue").asc(), "region").limit(k)


def country_performance(lines: DataFrame) -> DataFrame:
    return (
        place_performance(lines, "country")
        .select("country", "order_count", "revenue", "quantity_sold", "profit")
        .orderBy(F.col("revenue").desc(), F.col("country").asc())
    )


def city_performance(lines: DataFrame) -> DataFrame:
    return (
        place_performance(lines, "city")
        .select("city", "order_count", "revenue", "quantity_sold", "profit")
        .orderBy(F.col("revenue").desc(), F.col("city").asc())
    )


def _place_sql(place: str) -> str:
    return (
        LINES_CTE_SQL
        + f", p AS (SELECT {place}, SUM(COALESCE(net_sales, 0)) AS revenue, "
        "COUNT(DISTINCT order_id) AS order_count, SUM(COALESCE(quantity, 0)) AS quantity_sold, "
        f"SUM(COALESCE(profit, 0)) AS profit FROM l WHERE {place} IS NOT NULL GROUP BY {place})\n"
    )


_REGION_SQL = (
    _place_sql("region")
    + "SELECT region, revenue, order_count, quantity_sold, "
    "CASE WHEN order_count = 0 THEN 0.0 ELSE revenue / order_count END AS average_order_value, "
    "profit FROM p "
)
REGION_PERFORMANCE_SQL = _REGION_SQL + "ORDER BY revenue DESC, region"
TOP_REGIONS_SQL = _REGION_SQL + "ORDER BY revenue DESC, region LIMIT 10"
LOW_REGIONS_SQL = _REGION_SQL + "ORDER BY revenue ASC, region LIMIT 10"
REGION_CONTRIBUTION_SQL = (
    _place_sql("region")
    + ", t AS (SELECT SUM(revenue) AS total FROM p)\n"
    "SELECT region, revenue, CASE WHEN t.total = 0 THEN 0.0 ELSE 100.0 * revenue / t.total END "
    "AS contribution_percent FROM p, t ORDER BY revenue DESC, region"
)
COUNTRY_PERFORMANCE_SQL = (
    _place_sql("country")
    + "SELECT country, order_count, revenue, quantity_sold, profit FROM p ORDER BY revenue DESC, country"
)
CITY_PERFORMANCE_SQL = (
    _place_sql("city")
    + "SELECT city, order_count, revenue, quantity_sold, profit FROM p ORDER BY revenue DESC, city"
)


def run_region_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_performance(measured_lines(spark, base_dir))


def run_region_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_contribution(measured_lines(spark, base_dir))


def run_top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_regions(measured_lines(spark, base_dir))


def run_low_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return low_regions(measured_lines(spark, base_dir))


def run_country_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return country_performance(measured_lines(spark, base_dir))


def run_city_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_performance(measured_lines(spark, base_dir))


def regional_analytics(lines: DataFrame, k: int = TOP_K, performance: DataFrame | None = None) -> dict[str, DataFrame]:
    """The regional suite as named, lazily evaluated results.

    ``performance`` is :func:`region_performance` when the caller has it
    already; the region results derive from it.
    """
    perf = performance if performance is not None else region_performance(lines)
    return {
        "region_performance": perf.orderBy(F.col("revenue").desc(), F.col("region").asc()),
        "region_contribution": with_share_of_total(
            perf.select("region", "revenue"), "revenue", "contribution_percent"
        ).orderBy(F.col("revenue").desc(), F.col("region").asc()),
        "top_regions": perf.orderBy(F.col("revenue").desc(), "region").limit(k),
        "low_regions": perf.orderBy(F.col("revenue").asc(), "region").limit(k),
        "country_performance": country_performance(lines),
        "city_performance": city_performance(lines),
    }
