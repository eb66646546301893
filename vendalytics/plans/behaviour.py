"""How customers buy: who comes back after a first order, and which products go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalytics.plans.common import LINES_CTE_SQL, measured_lines, order_lines
from vendalytics.session import stage_table


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order, with those who return and their revenue in each later month.

    Every cohort has a row for each month up to the latest order, also where nobody
    came back. Lines without a customer or an order date are left out.
    """
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    # One row for each customer and month, so that a customer with many lines is no large group.
    active = (lines.where("customer_id is not null and order_date is not null")
              .groupBy("customer_id", month.alias("month")).agg(F.coalesce(F.sum("net_sales"), F.lit(0.0)).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = stage_table(
        active.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_after"))
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue")), "cohort-cells")
    # From here on there is one row for each pair of months.
    latest = cells.agg(F.max(F.col("first") + F.col("months_after")).alias("latest"))
    grid = (cells.where("months_after = 0").select("first", F.col("customers").alias("cohort_size")).crossJoin(F.broadcast(latest))
            .select("first", "cohort_size", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("first"))).alias("months_after")))
    customers = F.coalesce("customers", F.lit(0))
    return grid.join(cells, ["first", "months_after"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"), "months_after",
        "cohort_size", customers.alias("customers"), (100.0 * customers / F.col("cohort_size")).alias("retention_percent"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def run_customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cohorts(measured_lines(spark, base_dir))


CUSTOMER_COHORTS_SQL = LINES_CTE_SQL + """
, k AS (SELECT customer_id, net_sales, year(order_date) * 12 + month(order_date) - 1 AS m FROM l
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first FROM k GROUP BY 1),
s AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY 1),
g AS (SELECT first, cohort_size, unnest(range(0, (SELECT max(m) FROM k) - first + 1)) AS after FROM s),
c AS (SELECT first, m - first AS after, count(DISTINCT customer_id) AS customers, sum(net_sales) AS revenue
      FROM k JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort, CAST(after AS INT) AS months_after, cohort_size,
  coalesce(customers, 0) AS customers, 100.0 * coalesce(customers, 0) / cohort_size AS retention_percent,
  coalesce(revenue, 0) AS revenue
FROM g LEFT JOIN c USING (first, after)
"""


def product_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of products found in one order: how often, and how much more often than by chance (lift).

    Quantities and repeated lines do not matter. Each pair stands once, the smaller
    id first. The join is on the order, and adaptive execution splits an order that
    holds very many products.
    """
    baskets = stage_table(
        lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct(), "baskets")
    orders = baskets.agg(F.count_distinct("order_id").alias("orders"))
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("sold"))
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (first.join(second, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    together = F.col("orders_together")
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("sold").alias("a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("sold").alias("b")), "product_b")
        .crossJoin(F.broadcast(orders))
        .select("product_a", "product_b", "orders_together", (together / F.col("orders")).alias("support"),
                (together / F.col("a")).alias("confidence_a"), (together / F.col("b")).alias("confidence_b"),
                (together / F.col("a") * (F.col("orders") / F.col("b"))).alias("lift"))
    )


def run_product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_pairs(order_lines(spark, base_dir))


PRODUCT_PAIRS_SQL = """
WITH k AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS sold FROM k GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM k x JOIN k y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2),
n AS (SELECT count(DISTINCT order_id) AS orders FROM k)
SELECT product_a, product_b, orders_together, orders_together / orders AS support,
  orders_together / a.sold AS confidence_a, orders_together / b.sold AS confidence_b,
  orders_together * orders / (a.sold * b.sold) AS lift
FROM p JOIN s a ON a.product_id = product_a JOIN s b ON b.product_id = product_b, n
"""
