"""The stored line table in pages, newest lines first, for browsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.operators.ordered import numbered_rows, rows_between, store_in_order
from vendalytics.plans.common import order_lines
from vendalytics.plans.jobs import EXPLORER_MAX_ROWS
from vendalytics.session import work_dir


def store_pages(lines: DataFrame, location: str) -> None:
    """Store a line table so that any page of it can be opened: newest lines first, undated ones last, then by line_id."""
    store_in_order(lines, [F.desc_nulls_last("order_date"), F.asc("line_id")], location)


def page_index(spark: SparkSession, location: str, size: int = EXPLORER_MAX_ROWS) -> DataFrame:
    """One row per page of ``size`` lines: its number from 1 on, its first and last line and how many it has."""
    rows = numbered_rows(spark, location).select("line_id", "row_number")
    return rows.groupBy((F.floor(F.col("row_number") / size) + 1).alias("page")).agg(
        F.min_by("line_id", "row_number").alias("first_line_id"), F.max_by("line_id", "row_number").alias("last_line_id"),
        F.count("*").cast("int").alias("lines"))


def open_page(spark: SparkSession, location: str, page: int, size: int = EXPLORER_MAX_ROWS) -> DataFrame:
    """The lines of page number ``page`` in their order; none if there is no such page."""
    if page < 1:
        raise ValueError("pages are numbered from 1 on")
    return rows_between(spark, location, (page - 1) * size, page * size)


def run_line_page_index(spark: SparkSession, base_dir: str) -> DataFrame:
    location = work_dir(spark, "pages")
    store_pages(order_lines(spark, base_dir), location)
    return page_index(spark, location)


LINE_PAGE_INDEX_SQL = f"""
WITH n AS (SELECT line_id, row_number() OVER (ORDER BY order_date DESC NULLS LAST, line_id) - 1 AS place FROM order_lines)
SELECT place // {EXPLORER_MAX_ROWS} + 1 AS page, arg_min(line_id, place) AS first_line_id, arg_max(line_id, place) AS last_line_id,
  COUNT(*)::INT AS lines
FROM n GROUP BY page
"""
