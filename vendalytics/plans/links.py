"""Links between lines and orders: refunds to purchases, and orders recorded by two systems."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.operators.features import whole_days
from vendalytics.operators.matching import changed_rows, close_pairs, count_copies, difference_summary
from vendalytics.operators.ordered import latest_before
from vendalytics.plans.common import order_lines
from vendalytics.plans.jobs import UPSERT_LATEST_LINES_SQL, run_upsert_latest_lines
from vendalytics.plans.mapping import MAP_PARTNER_FEED_SQL, run_map_partner_feed
from vendalytics.session import stage_table
from vendalytics.sources.sinks import write_table


def refund_purchases(lines: DataFrame) -> DataFrame:
    """Each refund line with the customer's latest earlier purchase of the same product, which it most likely reverses."""
    columns = ["line_id", "customer_id", "product_id", "order_date", "sales_amount"]
    refunds, purchases = lines.where("sales_amount < 0").select(columns[:-1]), lines.where("sales_amount > 0").select(columns)
    linked = latest_before(refunds, purchases, ["customer_id", "product_id"], "order_date", "line_id", "purchase")
    return linked.select(
        "line_id", F.col("purchase.line_id").alias("purchase_line_id"), F.col("purchase.order_date").alias("purchase_date"),
        F.col("purchase.sales_amount").alias("purchase_amount"),
        whole_days(F.col("order_date"), F.col("purchase.order_date")).alias("days_between"))


def run_refund_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return refund_purchases(order_lines(spark, base_dir))


REFUND_PURCHASES_SQL = """
WITH pairs AS (
  SELECT r.line_id AS refund, r.order_date AS refund_date, p.*,
    row_number() OVER (PARTITION BY r.line_id ORDER BY p.order_date DESC, p.line_id DESC) AS place
  FROM order_lines r JOIN order_lines p
    ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.order_date < r.order_date
  WHERE r.sales_amount < 0 AND p.sales_amount > 0)
SELECT r.line_id, p.line_id AS purchase_line_id, p.order_date AS purchase_date, p.sales_amount AS purchase_amount,
  CAST(floor(epoch(p.refund_date - p.order_date) / 86400) AS INT) AS days_between
FROM order_lines r LEFT JOIN pairs p ON p.refund = r.line_id AND p.place = 1
WHERE r.sales_amount < 0
"""

SAME_ORDER_WITHIN = timedelta(hours=24)


def order_amounts(lines: DataFrame, amount: str) -> DataFrame:
    """One row per order: ``at``, its first time, ``amount``, and ``customers``, all its customers.

    Orders without a time, with a line of unknown amount or without a positive amount are left out.
    """
    customer = F.when(F.col("customer_id") != "", F.col("customer_id"))
    return lines.where("order_id <> ''").withColumn("line_amount", F.expr(amount)).groupBy("order_id").agg(
        F.min("order_date").alias("at"), F.round(F.sum("line_amount"), 2).alias("amount"),
        F.count_if(F.col("line_amount").isNull()).alias("unknown"), F.collect_set(customer).alias("customers"),
    ).where("at is not null and unknown = 0 and amount > 0").drop("unknown")


def orders_in_both(main_lines: DataFrame, partner_lines: DataFrame) -> DataFrame:
    """Pairs of a main and a partner order of equal amounts within a day: probably one order that both systems recorded."""
    main = stage_table(order_amounts(main_lines, "quantity * unit_price"), "main-orders")
    partner = stage_table(order_amounts(partner_lines, "sales_amount"), "partner-orders").select(
        "amount", *[F.col(c).alias(f"partner_{c}") for c in ("order_id", "at", "customers")])
    pairs = close_pairs(main, partner, "amount", "at", "partner_at", SAME_ORDER_WITHIN)
    micros = F.timestamp_diff("MICROSECOND", F.col("at").cast("timestamp_ntz"), F.col("partner_at").cast("timestamp_ntz"))
    return pairs.select("order_id", "partner_order_id", "amount", (micros / 3.6e9).alias("hours_apart"),
                        F.arrays_overlap("customers", "partner_customers").alias("same_customer"))


def run_cross_feed_doubles(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders_in_both(run_upsert_latest_lines(spark, base_dir), run_map_partner_feed(spark, base_dir))


def _order_amounts_sql(lines: str, amount: str) -> str:
    return (f"SELECT order_id, MIN(order_date) AS at, round(SUM({amount}), 2) AS amount, "
            f"list(DISTINCT customer_id) FILTER (WHERE customer_id <> '') AS customers FROM ({lines}) WHERE order_id <> '' "
            f"GROUP BY order_id HAVING COUNT(*) = COUNT({amount}) AND round(SUM({amount}), 2) > 0 AND MIN(order_date) IS NOT NULL")


CROSS_FEED_DOUBLES_SQL = (
    f"WITH m AS ({_order_amounts_sql(UPSERT_LATEST_LINES_SQL, 'quantity * unit_price')}),\n"
    f"p AS ({_order_amounts_sql(MAP_PARTNER_FEED_SQL, 'sales_amount')})\n"
    "SELECT m.order_id, p.order_id AS partner_order_id, m.amount, epoch(p.at - m.at) / 3600 AS hours_apart,\n"
    "  COALESCE(list_has_any(m.customers, p.customers), false) AS same_customer\n"
    "FROM m JOIN p ON m.amount = p.amount AND abs(epoch(p.at - m.at)) <= 86400"
)


def compare_deliveries(old: DataFrame, new: DataFrame, location: str) -> DataFrame:
    """Store how two deliveries of one export differ, and return the rows with other numbers of copies.

    ``location`` gets the tables ``changes`` and ``summary`` (rows added, removed and kept).
    """
    copies = stage_table(count_copies(old, new), "copies")
    write_table(changed_rows(copies), f"{location}/changes")
    write_table(difference_summary(copies), f"{location}/summary")
    return old.sparkSession.read.parquet(f"{location}/changes")
