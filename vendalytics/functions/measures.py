"""Per-line money measures of the canonical line table.

A line's revenue (``net_sales``) is its sales amount less the discount, the
discount being a percentage honoured only between 0 and 100 inclusive. Profit
is revenue less the line's cost (cost is a line total, not per unit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _valid_discount(discount: Column) -> Column:
    return discount.between(0, 100)


def discount_amount(sales: Column, discount: Column) -> Column:
    """sales x discount / 100 for a discount in [0, 100] and known sales, else null."""
    return F.when(sales.isNotNull() & _valid_discount(discount), sales * discount / 100)


def net_sales(sales: Column, discount: Column | None) -> Column:
    """sales x (1 - discount / 100) when the discount is in [0, 100], else sales."""
    if discount is None:
        return sales
    return F.when(_valid_discount(discount), sales * (1 - discount / 100)).otherwise(sales)


def line_profit(revenue: Column, cost: Column) -> Column:
    """revenue - cost, null when either is null."""
    return revenue - cost


def with_line_measures(df: DataFrame) -> DataFrame:
    """Add ``net_sales`` and ``profit`` to a canonical line table, adapting to its columns.

    An existing ``net_sales`` or ``profit`` column is kept. Without a sales
    column, ``net_sales`` is null; without cost, ``profit`` is null.
    """
    cols = set(df.columns)
    out = df
    if "net_sales" not in cols:
        if "sales_amount" in cols:
            disc = F.col("discount") if "discount" in cols else None
            out = out.withColumn("net_sales", net_sales(F.col("sales_amount"), disc))
        elif {"quantity", "unit_price"} <= cols:
            disc = F.col("discount") if "discount" in cols else None
            gross = F.col("quantity") * F.col("unit_price")
            out = out.withColumn("net_sales", net_sales(gross, disc))
        else:
            out = out.withColumn("net_sales", F.lit(None).cast("double"))
    if "profit" not in cols:
        if "cost" in cols:
            out = out.withColumn("profit", line_profit(F.col("net_sales"), F.col("cost")))
        else:
            out = out.withColumn("profit", F.lit(None).cast("double"))
    return out
