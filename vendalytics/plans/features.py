"""Per-line derivations and features of the stored line table, keyed by line_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.operators import derive, features
from vendalytics.plans.common import LINES_CTE_SQL, measured_lines, order_lines


def derive_line_measures(lines: DataFrame) -> DataFrame:
    out = derive.add_line_measures(lines)
    return out.select("line_id", *derive.LINE_MEASURE_COLUMNS)


DERIVE_LINE_MEASURES_SQL = (
    "WITH d AS (SELECT *, CASE WHEN discount BETWEEN 0 AND 100 AND sales_amount IS NOT NULL "
    "THEN sales_amount * discount / 100 END AS discount_amount FROM order_lines), "
    "n AS (SELECT *, sales_amount - COALESCE(discount_amount, 0) AS net_sales FROM d), "
    "p AS (SELECT *, net_sales - cost AS profit FROM n)\n"
    "SELECT line_id, discount_amount, net_sales, profit, "
    "CASE WHEN net_sales <> 0 THEN profit / net_sales * 100 END AS profit_margin, "
    "CASE WHEN quantity <> 0 THEN net_sales / quantity END AS average_item_value, "
    "CAST(customer_id IS NOT NULL AS INTEGER) AS has_customer, "
    "CAST(product_id IS NOT NULL AS INTEGER) AS has_product FROM p ORDER BY line_id"
)


def run_derive_line_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive_line_measures(order_lines(spark, base_dir))


def derive_date_parts(lines: DataFrame) -> DataFrame:
    return derive.add_date_parts(lines).select("line_id", *derive.DATE_PART_COLUMNS)


DERIVE_DATE_PARTS_SQL = (
    "SELECT line_id, CAST(year(order_date) AS INTEGER) AS order_year, "
    "CAST(month(order_date) AS INTEGER) AS order_month, monthname(order_date) AS order_month_name, "
    "CAST(quarter(order_date) AS INTEGER) AS order_quarter, CAST(day(order_date) AS INTEGER) AS order_day, "
    "dayname(order_date) AS order_day_name, CAST(weekofyear(order_date) AS INTEGER) AS order_week, "
    "CAST(order_date AS DATE) AS order_date_only FROM order_lines ORDER BY line_id"
)


def run_derive_date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return derive_date_parts(order_lines(spark, base_dir))


def order_value_flag(lines: DataFrame) -> DataFrame:
    return features.add_order_value_flag(lines).select("line_id", "order_value", "is_high_value_order")


ORDER_VALUE_FLAG_SQL = (
    LINES_CTE_SQL
    + ", m AS (SELECT median(net_sales) AS med FROM l)\n"
    "SELECT line_id, net_sales AS order_value, "
    "COALESCE(CAST(net_sales > m.med AS INTEGER), 0) AS is_high_value_order FROM l, m ORDER BY line_id"
)


def run_order_value_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_value_flag(measured_lines(spark, base_dir))


def customer_features(lines: DataFrame) -> DataFrame:
    return features.add_customer_features(lines).select("line_id", *features.CUSTOMER_FEATURES)


CUSTOMER_FEATURES_SQL = (
    LINES_CTE_SQL
    + ", c AS (SELECT customer_id, COUNT(*) AS customer_order_count, SUM(net_sales) AS customer_total_spend, "
    "AVG(net_sales) AS customer_avg_order_value, MIN(order_date) AS first_order_date, "
    "MAX(order_date) AS last_order_date FROM l WHERE customer_id IS NOT NULL AND order_date IS NOT NULL "
    "GROUP BY customer_id)\n"
    "SELECT l.line_id, c.customer_order_count, c.customer_total_spend, c.customer_avg_order_value, "
    "c.first_order_date, c.last_order_date, "
    "CAST(floor(epoch(c.last_order_date - c.first_order_date) / 86400) AS INTEGER) AS customer_lifetime_days, "
    "CAST(c.customer_order_count > 1 AS INTEGER) AS is_repeat_customer "
    "FROM l LEFT JOIN c ON l.customer_id = c.customer_id ORDER BY l.line_id"
)


def run_customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_features(measured_lines(spark, base_dir))


def rfm_features(lines: DataFrame, reference_time=None) -> DataFrame:
    out = features.add_rfm_features(lines, reference_time=reference_time)
    return out.select("line_id", *features.RFM_FEATURES)


RFM_FEATURES_SQL = (
    LINES_CTE_SQL
    + ", d AS (SELECT * FROM l WHERE customer_id IS NOT NULL AND order_date IS NOT NULL), "
    "r AS (SELECT MAX(order_date) + INTERVAL 1 DAY AS ref FROM d), "
    "c AS (SELECT customer_id, MAX(order_date) AS last, COUNT(*) AS frequency, SUM(net_sales) AS monetary "
    "FROM d GROUP BY customer_id)\n"
    "SELECT l.line_id, CAST(floor(epoch(r.ref - c.last) / 86400) AS INTEGER) AS recency_days, "
    "c.frequency, c.monetary FROM l LEFT JOIN c ON l.customer_id = c.customer_id, r ORDER BY l.line_id"
)


def run_rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_features(measured_lines(spark, base_dir))


def rfm_row_scores(lines: DataFrame, reference_time=None) -> DataFrame:
    out = features.add_rfm_scores(lines, reference_time=reference_time)
    return out.select("line_id", *features.RFM_SCORE_COLUMNS)


def _score_sql(v: str, reverse: bool) -> str:
    n = f"COUNT({v}) OVER ()"
    r2 = f"(2 * (rank() OVER (ORDER BY {v} NULLS LAST) - 1) + COUNT(*) OVER (PARTITION BY {v}) + 1)"
    if reverse:
        r2 = f"(2 * {n} + 2 - {r2})"
    exact = f"LEAST(5, GREATEST(1, (5 * {r2} + 2 * {n} - 1) // (2 * {n})))"
    return (
        f"CASE WHEN {n} < 2 OR {v} IS NULL THEN NULL "
        f"WHEN (SELECT COUNT(DISTINCT {v}) FROM f) < 2 THEN 3 ELSE {exact} END"
    )


RFM_ROW_SCORES_SQL = (
    "WITH f AS (" + RFM_FEATURES_SQL + "), s AS (SELECT line_id, "
    + f"CAST({_score_sql('recency_days', True)} AS INTEGER) AS recency_score, "
    + f"CAST({_score_sql('frequency', False)} AS INTEGER) AS frequency_score, "
    + f"CAST({_score_sql('monetary', False)} AS INTEGER) AS monetary_score FROM f)\n"
    "SELECT line_id, recency_score, frequency_score, monetary_score, "
    "recency_score + frequency_score + monetary_score AS rfm_score, "
    "CASE WHEN recency_score + frequency_score + monetary_score >= 13 THEN 'High RFM Score' "
    "WHEN recency_score + frequency_score + monetary_score >= 9 THEN 'Medium RFM Score' "
    "WHEN recency_score + frequency_score + monetary_score >= 6 THEN 'Low RFM Score' "
    "ELSE 'Insufficient Data' END AS rfm_segment FROM s ORDER BY line_id"
)


def run_rfm_row_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_row_scores(measured_lines(spark, base_dir))


def product_features(lines: DataFrame) -> DataFrame:
    return features.add_product_features(lines).select("line_id", *features.PRODUCT_FEATURES)


def region_features(lines: DataFrame) -> DataFrame:
    return features.add_region_features(lines).select("line_id", *features.REGION_FEATURES)


def _group_features_sql(key: str, prefix: str) -> str:
    return (
        LINES_CTE_SQL
        + f", g AS (SELECT {key}, COUNT(*) AS {prefix}_order_count, "
        f"COALESCE(SUM(net_sales), 0) AS {prefix}_total_sales, AVG(net_sales) AS {prefix}_average_order_value "
        f"FROM l WHERE {key} IS NOT NULL GROUP BY {key})\n"
        f"SELECT l.line_id, g.{prefix}_order_count, g.{prefix}_total_sales, g.{prefix}_average_order_value "
        f"FROM l LEFT JOIN g ON l.{key} = g.{key} ORDER BY l.line_id"
    )


PRODUCT_FEATURES_SQL = _group_features_sql("product_id", "product")
REGION_FEATURES_SQL = _group_features_sql("region", "region")


def run_product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_features(measured_lines(spark, base_dir))


def run_region_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_features(measured_lines(spark, base_dir))


def sorted_by_line(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("line_id"))
