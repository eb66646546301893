"""Per-line derivations: money measures and calendar parts of the order date.

Each step adapts to the columns present: a step whose inputs are missing is
skipped and reported as such, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalytics.functions.measures import discount_amount


def add_sales_amount(df: DataFrame) -> DataFrame:
    """sales_amount = quantity x unit_price, only when the table has no sales_amount."""
    if "sales_amount" in df.columns or not {"quantity", "unit_price"} <= set(df.columns):
        return df
    return df.withColumn("sales_amount", F.col("quantity") * F.col("unit_price"))


def add_line_measures(df: DataFrame) -> DataFrame:
    """discount_amount, net_sales, profit, profit_margin, average_item_value, presence flags."""
    cols = set(df.columns)
    out = df
    if {"discount", "sales_amount"} <= cols:
        out = out.withColumn(
            "discount_amount", discount_amount(F.col("sales_amount"), F.col("discount"))
        )
    if "sales_amount" in cols:
        if "discount_amount" in out.columns:
            out = out.withColumn(
                "net_sales",
                F.col("sales_amount") - F.coalesce(F.col("discount_amount"), F.lit(0.0)),
            )
        else:
            out = out.withColumn("net_sales", F.col("sales_amount"))
    if "profit" not in cols and {"net_sales", "cost"} <= set(out.columns):
        out = out.withColumn("profit", F.col("net_sales") - F.col("cost"))
    if {"profit", "net_sales"} <= set(out.columns):
        out = out.withColumn(
            "profit_margin",
            F.when(F.col("net_sales") != 0, F.col("profit") / F.col("net_sales") * 100),
        )
    if {"net_sales", "quantity"} <= set(out.columns):
        out = out.withColumn(
            "average_item_value",
            F.when(F.col("quantity") != 0, F.col("net_sales") / F.col("quantity")),
        )
    if "customer_id" in cols:
        out = out.withColumn("has_customer", F.col("customer_id").isNotNull().cast("int"))
    if "product_id" in cols:
        out = out.withColumn("has_product", F.col("product_id").isNotNull().cast("int"))
    return out


LINE_MEASURE_COLUMNS = (
    "discount_amount",
    "net_sales",
    "profit",
    "profit_margin",
    "average_item_value",
    "has_customer",
    "has_product",
)

DATE_PART_COLUMNS = (
    "order_year",
    "order_month",
    "order_month_name",
    "order_quarter",
    "order_day",
    "order_day_name",
    "order_week",
    "order_date_only",
)


def add_date_parts(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Calendar parts of the order date (English names, ISO 8601 week)."""
    if date_col not in df.columns:
        return df
    d = F.col(date_col)
    return df.withColumns(
        {
            "order_year": F.year(d),
            "order_month": F.month(d),
            "order_month_name": F.date_format(d, "MMMM"),
            "order_quarter": F.quarter(d),
            "order_day": F.dayofmonth(d),
            "order_day_name": F.date_format(d, "EEEE"),
            "order_week": F.weekofyear(d),
            "order_date_only": F.to_date(d),
        }
    )
