"""Inputs shared by the analytic plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.functions.measures import with_line_measures
from vendalytics.sources.tables import read_table

# Reference-SQL fragments for the canonical line table ``order_lines``:
# a line's revenue and profit, stated once.
NET_SALES_SQL = (
    "CASE WHEN discount BETWEEN 0 AND 100 THEN sales_amount * (1 - discount / 100) "
    "ELSE sales_amount END"
)
LINES_CTE_SQL = (
    "WITH l AS (SELECT *, " + NET_SALES_SQL + " AS net_sales, ("
    + NET_SALES_SQL + ") - cost AS profit FROM order_lines)\n"
)


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored canonical line table."""
    return read_table(spark, base_dir, "order_lines")


def measured_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored line table with ``net_sales`` and ``profit`` per line."""
    return with_line_measures(order_lines(spark, base_dir))


# Canonical fields and their types, for tables that lack some of them.
CANONICAL_TYPES = {
    "order_id": "string", "order_date": "timestamp_ntz", "customer_id": "string",
    "product_id": "string", "product_name": "string", "category": "string",
    "quantity": "double", "unit_price": "double", "sales_amount": "double",
    "discount": "double", "cost": "double", "profit": "double", "region": "string",
    "country": "string", "city": "string", "payment_method": "string",
    "order_status": "string", "return_status": "string", "currency": "string",
}


def prepare_lines(df: DataFrame) -> DataFrame:
    """A line table ready for every suite, whatever canonical columns it lacks.

    Adds ``net_sales`` and ``profit`` (see :func:`with_line_measures`) and an
    all-null column for each absent canonical field, so an absent optional
    column behaves like an empty one: groups over it are empty, sums over it
    are null or 0. A table without order ids gets one id per line, so every
    order count falls back to a line count; products without ids go by their names.
    """
    out = with_line_measures(df)
    if "order_id" not in out.columns:
        out = out.withColumn("order_id", F.concat(F.lit("line-"), F.monotonically_increasing_id().cast("string")))
    if "product_id" not in out.columns and "product_name" in out.columns:
        out = out.withColumn("product_id", F.col("product_name"))
    missing = {c: t for c, t in CANONICAL_TYPES.items() if c not in out.columns}
    return out.withColumns({c: F.lit(None).cast(t) for c, t in missing.items()}) if missing else out
