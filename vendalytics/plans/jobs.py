"""End-to-end jobs: the featured load, table store and export, suites that publish
their results, the SQL explorer, column browsing, combined reports and the
latest-version merge of re-sent lines."""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vendalytics.operators import clean, derive, features
from vendalytics.plans import customers, kpis, products, regions, sales, segments
from vendalytics.functions.measures import with_line_measures
from vendalytics.plans.common import measured_lines, order_lines, prepare_lines
from vendalytics.plans.feed import LOAD_MAIN_FEED_SQL, MAIN_FEED_SCHEMA, read_main_feed
from vendalytics.plans.insights import all_insights
from vendalytics.session import stage_table, work_dir
from vendalytics.sources.sinks import export_csv, read_stored_table, store_table, write_table

_FEED_COLUMN_NAMES = [f.strip().split(" ")[0] for f in MAIN_FEED_SCHEMA.split(",")]

# --- featured transactions -----------------------------------------------------------------


def with_derived_columns(lines: DataFrame) -> DataFrame:
    return derive.add_date_parts(derive.add_line_measures(derive.add_sales_amount(lines)))


def featured_transactions(cleaned: DataFrame) -> tuple[DataFrame, list[tuple[str, str, str, list[str]]]]:
    """Derive and feature a cleaned line table; returns the table and a per-step report.

    The cleaned table is written once to the session's shared checkpoint folder
    and read back before the feature aggregates read it, so the raw export is
    parsed, de-duplicated and cleaned once, not once per feature, and the lineage
    of the later joins starts at that table. Derived columns follow from a row's
    other columns, so they are neither stored there nor shuffled with the lines.
    """
    report: list[tuple[str, str, str, list[str]]] = []

    def step(stage: str, name: str, before: DataFrame, after: DataFrame) -> DataFrame:
        new = [c for c in after.columns if c not in before.columns]
        report.append((stage, name, "completed" if new else "skipped", new))
        return after

    stored = df = stage_table(cleaned, "featured-base")
    df = step("transform", "sales_amount", df, derive.add_sales_amount(df))
    df = step("transform", "line_measures", df, derive.add_line_measures(df))
    df = step("transform", "date_parts", df, derive.add_date_parts(df))
    base = df
    cols = set(base.columns)
    has_sales = "net_sales" in cols
    out = base
    # Every feature table is an aggregate of the staged lines, itself staged
    # (it is read three times by the skew-safe join) and attached by one left
    # join, so the plan stays linear in the number of features.
    if has_sales:
        out = step("features", "order_value", out, features.add_order_value_flag(out))
    if has_sales and {"customer_id", "order_date"} <= cols:
        # Both feature sets of a customer are joined first, so the lines are matched with customers once.
        rfm_columns = features.RFM_FEATURES + features.RFM_SCORE_COLUMNS
        scores = features.rfm_score_table(stage_table(features.rfm_customer_table(base), "rfm-customers"))
        customer_table = stage_table(features.customer_feature_table(base).join(
            scores.select("customer_id", *rfm_columns), "customer_id", "left"), "customer-features")
        matched = features.attach_by_key(
            out.select(*stored.columns, "is_high_value_order"), customer_table, "customer_id",
            features.CUSTOMER_FEATURES + rfm_columns, "customer_order_count",
        ).withColumn("rfm_segment", F.coalesce("rfm_segment", F.lit("Insufficient Data")))
        joined = with_derived_columns(matched).withColumn("order_value", F.col("net_sales").cast("double")).select(
            *out.columns, *features.CUSTOMER_FEATURES, *rfm_columns)
        out = step("features", "customer", out, joined.select(*out.columns, *features.CUSTOMER_FEATURES))
        out = step("features", "rfm", out, joined)
    else:
        report += [("features", "customer", "skipped", []), ("features", "rfm", "skipped", [])]
    if has_sales and "product_id" in cols:
        table = stage_table(features.group_feature_table(base, "product_id", "product"), "product-features")
        out = step("features", "product", out,
                   features.attach_by_key(out, table, "product_id", features.PRODUCT_FEATURES,
                                           "product_order_count"))
    if has_sales and "region" in cols:
        table = stage_table(features.group_feature_table(base, "region", "region"), "region-features")
        out = step("features", "region", out,
                   features.attach_by_key(out, table, "region", features.REGION_FEATURES,
                                           "region_order_count"))
    order = list(base.columns)
    for group in (
        ("order_value", "is_high_value_order"),
        features.CUSTOMER_FEATURES,
        features.RFM_FEATURES,
        features.RFM_SCORE_COLUMNS,
        features.PRODUCT_FEATURES,
        features.REGION_FEATURES,
    ):
        order += [c for c in group if c in out.columns]
    return out.select(*order), report


REPORT_SCHEMA = "stage string, step string, status string, new_columns array<string>"


# Stored layout of the featured table: one folder per order month, so date
# filters read only the months they need.
TRANSACTIONS_PARTITIONS = ["order_year", "order_month"]


def build_featured_transactions(spark: SparkSession, raw: DataFrame, location: str) -> tuple[DataFrame, StructType]:
    """Whole load: clean, derive, feature and store table ``transactions`` under ``location``
    (replacing it), partitioned by order year and month. Returns the per-step report and
    the table's schema. Each task writes its lines to the months it has, as shuffling these
    wide rows once more would cost more than the joins do."""
    table, steps = featured_transactions(clean.clean_feed(raw))
    partitions = [c for c in TRANSACTIONS_PARTITIONS if c in table.columns]
    store_table(table, location, "transactions", mode="replace", partition_by=partitions or None,
                bring_together=False)
    return spark.createDataFrame(steps, REPORT_SCHEMA), table.schema


def _score_window_sql(v: str, reverse: bool) -> str:
    n = f"COUNT({v}) OVER ()"
    r2 = f"(2 * (rank() OVER (ORDER BY {v} NULLS LAST) - 1) + COUNT(*) OVER (PARTITION BY {v}) + 1)"
    if reverse:
        r2 = f"(2 * {n} + 2 - {r2})"
    exact = f"LEAST(5, GREATEST(1, (5 * {r2} + 2 * {n} - 1) // (2 * {n})))"
    return (
        f"CAST(CASE WHEN {n} < 2 OR {v} IS NULL THEN NULL "
        f"WHEN (SELECT COUNT(DISTINCT {v}) FROM rf) < 2 THEN 3 ELSE {exact} END AS INTEGER)"
    )


_FEATURED_ORDER = (
    _FEED_COLUMN_NAMES
    + ["sales_amount", "discount_amount", "net_sales", "profit", "profit_margin", "average_item_value",
       "has_customer", "has_product", "order_year", "order_month", "order_month_name", "order_quarter",
       "order_day", "order_day_name", "order_week", "order_date_only", "order_value", "is_high_value_order",
       "customer_order_count", "customer_total_spend", "customer_avg_order_value", "first_order_date",
       "last_order_date", "customer_lifetime_days", "is_repeat_customer", "recency_days", "frequency",
       "monetary", "recency_score", "frequency_score", "monetary_score", "rfm_score", "rfm_segment",
       "product_order_count", "product_total_sales", "product_average_order_value", "region_order_count",
       "region_total_sales", "region_average_order_value"]
)

BUILD_FEATURED_TRANSACTIONS_SQL = (
    "WITH c AS (" + LOAD_MAIN_FEED_SQL + "), "
    "s AS (SELECT *, row_number() OVER () AS _rid, quantity * unit_price AS sales_amount FROM c), "
    "d AS (SELECT *, CASE WHEN discount BETWEEN 0 AND 100 AND sales_amount IS NOT NULL "
    "THEN sales_amount * discount / 100 END AS discount_amount FROM s), "
    "n AS (SELECT *, sales_amount - COALESCE(discount_amount, 0) AS net_sales FROM d), "
    "p AS (SELECT *, net_sales - cost AS profit FROM n), "
    "m AS (SELECT *, CASE WHEN net_sales <> 0 THEN profit / net_sales * 100 END AS profit_margin, "
    "CASE WHEN quantity <> 0 THEN net_sales / quantity END AS average_item_value, "
    "CAST(customer_id IS NOT NULL AS INTEGER) AS has_customer, CAST(product_id IS NOT NULL AS INTEGER) AS has_product, "
    "CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month, "
    "monthname(order_date) AS order_month_name, CAST(quarter(order_date) AS INTEGER) AS order_quarter, "
    "CAST(day(order_date) AS INTEGER) AS order_day, dayname(order_date) AS order_day_name, "
    "CAST(weekofyear(order_date) AS INTEGER) AS order_week, CAST(order_date AS DATE) AS order_date_only FROM p), "
    "med AS (SELECT median(net_sales) AS med FROM m), "
    "ov AS (SELECT m.*, net_sales AS order_value, COALESCE(CAST(net_sales > med.med AS INTEGER), 0) "
    "AS is_high_value_order FROM m, med), "
    "dated AS (SELECT * FROM ov WHERE customer_id IS NOT NULL AND order_date IS NOT NULL), "
    "cf AS (SELECT customer_id, COUNT(*) AS customer_order_count, SUM(net_sales) AS customer_total_spend, "
    "AVG(net_sales) AS customer_avg_order_value, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date, "
    "MAX(order_date) AS _last, SUM(net_sales) AS _monetary FROM dated GROUP BY customer_id), "
    "ref AS (SELECT MAX(order_date) + INTERVAL 1 DAY AS r FROM dated), "
    "rf AS (SELECT ov.*, cf.customer_order_count, cf.customer_total_spend, cf.customer_avg_order_value, "
    "cf.first_order_date, cf.last_order_date, "
    "CAST(floor(epoch(cf.last_order_date - cf.first_order_date) / 86400) AS INTEGER) AS customer_lifetime_days, "
    "CAST(cf.customer_order_count > 1 AS INTEGER) AS is_repeat_customer, "
    "CAST(floor(epoch(ref.r - cf._last) / 86400) AS INTEGER) AS recency_days, "
    "cf.customer_order_count AS frequency, cf._monetary AS monetary "
    "FROM ov LEFT JOIN cf ON ov.customer_id = cf.customer_id, ref), "
    "sc AS (SELECT *, " + _score_window_sql("recency_days", True) + " AS recency_score, "
    + _score_window_sql("frequency", False) + " AS frequency_score, "
    + _score_window_sql("monetary", False) + " AS monetary_score FROM rf), "
    "sg AS (SELECT *, recency_score + frequency_score + monetary_score AS rfm_score, "
    "CASE WHEN recency_score + frequency_score + monetary_score >= 13 THEN 'High RFM Score' "
    "WHEN recency_score + frequency_score + monetary_score >= 9 THEN 'Medium RFM Score' "
    "WHEN recency_score + frequency_score + monetary_score >= 6 THEN 'Low RFM Score' "
    "ELSE 'Insufficient Data' END AS rfm_segment FROM sc), "
    "pf AS (SELECT product_id, COUNT(*) AS product_order_count, COALESCE(SUM(net_sales), 0) AS product_total_sales, "
    "AVG(net_sales) AS product_average_order_value FROM ov WHERE product_id IS NOT NULL GROUP BY product_id), "
    "gf AS (SELECT region, COUNT(*) AS region_order_count, COALESCE(SUM(net_sales), 0) AS region_total_sales, "
    "AVG(net_sales) AS region_average_order_value FROM ov WHERE region IS NOT NULL GROUP BY region)\n"
    "SELECT " + ", ".join(
        f"pf.{col}" if col.startswith("product_") and col not in ("product_id", "product_name")
        else f"gf.{col}" if col.startswith("region_")
        else f"sg.{col}"
        for col in _FEATURED_ORDER
    )
    + " FROM sg LEFT JOIN pf ON sg.product_id = pf.product_id LEFT JOIN gf ON sg.region = gf.region"
)


def run_build_featured_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    location = work_dir(spark, "warehouse")
    _, schema = build_featured_transactions(spark, read_main_feed(spark, base_dir), location)
    return read_stored_table(spark, location, "transactions", schema)


# --- store and export ----------------------------------------------------------------------


STORE_TRANSACTIONS_TABLE_SQL = (
    "SELECT 'transactions' AS table_name, COUNT(*) AS rows, 19 AS columns, true AS created, "
    "['line_id', 'order_id', 'order_date', 'customer_id', 'product_id', 'product_name', 'category', "
    "'quantity', 'unit_price', 'sales_amount', 'discount', 'cost', 'region', 'country', 'city', "
    "'payment_method', 'order_status', 'return_status', 'currency'] AS column_names FROM order_lines"
)


def run_store_transactions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the line table as ``transactions`` in a fresh (empty) warehouse folder."""
    return store_table(order_lines(spark, base_dir), work_dir(spark, "warehouse"), "transactions", "replace")


def run_export_text_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the line table as CSV text and read it back with every column as text."""
    from vendalytics.sources.csv_feed import read_csv_text

    out = work_dir(spark, "export")
    export_csv(order_lines(spark, base_dir), out)
    return read_csv_text(spark, out)


EXPORT_TEXT_TABLE_SQL = (
    "SELECT CAST(line_id AS VARCHAR) AS line_id, nullif(order_id, '') AS order_id, "
    "strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date, "
    + ", ".join(
        f"nullif({c}, '') AS {c}" if c not in ("quantity", "unit_price", "sales_amount", "discount", "cost")
        else f"CAST({c} AS VARCHAR) AS {c}"
        for c in ("customer_id", "product_id", "product_name", "category", "quantity", "unit_price",
                  "sales_amount", "discount", "cost", "region", "country", "city", "payment_method",
                  "order_status", "return_status", "currency")
    )
    + " FROM order_lines"
)


# --- suites that publish their results -----------------------------------------------------


def publish(results: dict[str, DataFrame], location: str) -> DataFrame:
    """Write each named result under ``location``; returns (result, rows, path) per result."""
    spark = next(iter(results.values())).sparkSession
    index = []
    for name, df in results.items():
        path = f"{location.rstrip('/')}/{name}"
        index.append((name, write_table(df, path, mode="overwrite"), path))
    return spark.createDataFrame(index, "result string, rows bigint, path string")


def shared_aggregates(lines: DataFrame) -> dict[str, DataFrame]:
    """Per-product, per-customer and per-region aggregates that most suite results derive from."""
    prepared = prepare_lines(lines)
    return {
        "products": products.product_totals(prepared),
        "customers": customers.customer_orders(prepared),
        "regions": regions.region_performance(prepared),
    }


def analytics_results(lines: DataFrame, shared: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """KPI, core, product, customer and regional suites over a line table.

    Works on any table with canonical column names; absent optional columns
    behave as empty ones (see :func:`prepare_lines`). ``shared`` holds the
    aggregates of :func:`shared_aggregates` when they are already computed.
    """
    source_columns = [c for c in lines.columns if c not in ("net_sales", "profit")]
    shared = shared or {}
    lines = prepare_lines(lines)
    kpi = kpis.kpi_summary(lines, source_columns)
    out = {
        "kpi_summary": kpi,
        "kpi_long": kpis.kpi_long(kpi),
        "core_totals": sales.core_totals(lines),
        "sales_by_category": sales.sales_by_dimension(lines, "category"),
        "sales_by_region": sales.sales_by_dimension(lines, "region"),
        "sales_by_payment": sales.sales_by_dimension(lines, "payment_method"),
        "sales_by_status": sales.sales_by_dimension(lines, "order_status", order_by_count=True),
        "monthly_sales": sales.monthly_sales(lines),
        "daily_sales": sales.daily_sales(lines),
        "core_top_products": sales.core_top_products(lines),
        "core_top_customers": sales.core_top_customers(lines),
    }
    out.update(products.product_analytics(lines, totals=shared.get("products")))
    out.update(customers.customer_analytics(lines, orders=shared.get("customers")))
    out.update(regions.regional_analytics(lines, performance=shared.get("regions")))
    return out


def publish_analytics(lines: DataFrame, location: str) -> DataFrame:
    """Compute and write every analytics result under ``location``; returns the index.

    The three shared aggregates are persisted while the results are written,
    so the line table is aggregated by product, customer and region once
    instead of once per result (a lost executor recomputes its part of them
    from the lines).
    """
    from pyspark import StorageLevel

    shared = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in shared_aggregates(lines).items()}
    try:
        return publish(analytics_results(lines, shared), location)
    finally:
        for df in shared.values():
            df.unpersist()


def run_analytics_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_analytics(order_lines(spark, base_dir), work_dir(spark, "analytics"))


def segmentation_and_insights(lines: DataFrame) -> dict[str, DataFrame]:
    """Segmentation results and ranked insights over a line table (absent columns tolerated)."""
    source_columns = [c for c in lines.columns if c not in ("net_sales", "profit")]
    results = segments.customer_segmentation(prepare_lines(lines))
    results["all_insights"] = all_insights(with_line_measures(lines), source_columns)
    return results


def publish_segments_and_insights(lines: DataFrame, location: str) -> DataFrame:
    """Write segmentation results and ranked insights under ``location``; returns the index.

    The customer RFM table and the scored segments, which four results each
    read, are persisted while writing.
    """
    from pyspark import StorageLevel

    prepared = prepare_lines(lines)
    rfm = segments.customer_rfm(prepared).persist(StorageLevel.MEMORY_AND_DISK)
    scored = segments.customer_segments(rfm).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = segments.customer_segmentation(prepared, rfm=rfm, segments=scored)
        source_columns = [c for c in lines.columns if c not in ("net_sales", "profit")]
        results["all_insights"] = all_insights(with_line_measures(lines), source_columns)
        return publish(results, location)
    finally:
        scored.unpersist()
        rfm.unpersist()


def run_segment_and_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_segments_and_insights(order_lines(spark, base_dir), work_dir(spark, "segments-insights"))


# --- SQL explorer and browsing -------------------------------------------------------------


class QueryRejected(ValueError):
    """A statement given to the explorer is not a single read-only SELECT."""


# Relations that read no stored data: constants, number ranges and names defined in the statement.
OWN_RELATIONS = ("OneRowRelation", "LocalRelation", "Range", "CTERelationRef")


def _elements(sequence):
    return (sequence.apply(i) for i in range(sequence.size()))


def _check_expression(expression) -> None:
    if expression.getClass().getSimpleName() == "CallMethodViaReflection":
        raise QueryRejected("functions that call Java code are not allowed")
    for part in _elements(expression.children()):
        _check_expression(part)


def _check_relations(plan, view: str) -> None:
    """Reject an analysed plan that reads anything but ``view``, in subqueries too."""
    kind = plan.getClass().getSimpleName()
    if kind == "View" and plan.isTempView() and plan.desc().identifier().table() == view:
        return
    # Inner children are the plans of subqueries.
    below = [*_elements(plan.children()), *_elements(plan.innerChildren())]
    if kind == "View" or not plan.children().size() and kind not in OWN_RELATIONS:
        raise QueryRejected(f"only the view {view} can be read")
    for expression in _elements(plan.expressions()):
        _check_expression(expression)
    for part in below:
        _check_relations(part, view)


def sql_explorer(spark: SparkSession, lines: DataFrame, statement: str) -> DataFrame:
    """Run one read-only SELECT against the view ``transactions``.

    Anything not starting with SELECT (WITH included, as the explorer has
    always done) is rejected, as are a second statement, functions that call
    Java code, and any other table, view or file, wherever in the statement it
    stands. Names that the statement defines itself may be used.
    """
    if not statement.strip().lower().startswith("select"):
        raise QueryRejected("only SELECT statements are allowed")
    lines.createOrReplaceTempView("transactions")
    try:
        found = spark.sql(statement)
    except ParseException as exc:
        raise QueryRejected("this is not one valid SELECT statement") from exc
    _check_relations(found._jdf.queryExecution().analyzed(), "transactions")
    return found


EXPLORER_EXAMPLE = (
    "SELECT region, COUNT(*) AS lines, SUM(sales_amount) AS sales_amount "
    "FROM transactions GROUP BY region ORDER BY region NULLS FIRST"
)


# The example statement, as DuckDB runs it over the stored table.
SQL_EXPLORER_SQL = EXPLORER_EXAMPLE.replace("FROM transactions", "FROM order_lines")


def run_sql_explorer(spark: SparkSession, base_dir: str) -> DataFrame:
    return sql_explorer(spark, order_lines(spark, base_dir), EXPLORER_EXAMPLE)


EXPLORER_MIN_ROWS, EXPLORER_MAX_ROWS, EXPLORER_DEFAULT_ROWS = 10, 500, 50


def explorer_project(lines: DataFrame, columns: list[str], n: int = EXPLORER_DEFAULT_ROWS) -> DataFrame:
    """Chosen columns of the stored table, first ``n`` lines by line_id (10 <= n <= 500)."""
    if not EXPLORER_MIN_ROWS <= n <= EXPLORER_MAX_ROWS:
        raise ValueError(f"n must be between {EXPLORER_MIN_ROWS} and {EXPLORER_MAX_ROWS}")
    unknown = [c for c in columns if c not in lines.columns]
    if unknown or not columns:
        raise ValueError(f"unknown or no columns: {unknown}")
    order = "line_id" if "line_id" in lines.columns else columns[0]
    return lines.orderBy(order).limit(n).select(*columns)


EXPLORER_COLUMNS = ["line_id", "order_id", "order_date", "customer_id", "region", "sales_amount"]


def run_explorer_project(spark: SparkSession, base_dir: str) -> DataFrame:
    return explorer_project(order_lines(spark, base_dir), EXPLORER_COLUMNS, EXPLORER_DEFAULT_ROWS)


EXPLORER_PROJECT_SQL = (
    f"SELECT {', '.join(EXPLORER_COLUMNS)} FROM order_lines ORDER BY line_id LIMIT {EXPLORER_DEFAULT_ROWS}"
)


# --- combined report -----------------------------------------------------------------------


def combine_sections(sections: list[tuple[str, DataFrame | None]]) -> DataFrame:
    """Stack differently shaped sections: section first, then the union of columns
    in first-appearance order, nulls where a section lacks a column."""
    present = [(name, df) for name, df in sections if df is not None]
    if not present:
        raise ValueError("no sections to combine")
    out = None
    for name, df in present:
        tagged = df.select(F.lit(name).alias("section"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


_COMBINED_COLUMNS = [
    ("metric", "VARCHAR"), ("value", "DOUBLE"), ("available", "BOOLEAN"), ("region", "VARCHAR"),
    ("revenue", "DOUBLE"), ("order_count", "BIGINT"), ("quantity_sold", "DOUBLE"),
    ("average_order_value", "DOUBLE"), ("profit", "DOUBLE"), ("segment", "VARCHAR"),
    ("customer_count", "BIGINT"), ("total_monetary", "DOUBLE"), ("avg_monetary", "DOUBLE"),
    ("avg_frequency", "DOUBLE"), ("avg_recency_days", "DOUBLE"), ("revenue_percent", "DOUBLE"),
]


def _section_sql(section: str, sql: str, present: list[str]) -> str:
    cols = ", ".join(c if c in present else f"CAST(NULL AS {t}) AS {c}" for c, t in _COMBINED_COLUMNS)
    return f"SELECT '{section}' AS section, {cols} FROM ({sql})"


COMBINED_REPORT_SQL = " UNION ALL ".join(
    [
        _section_sql("kpis", kpis.KPI_LONG_SQL, ["metric", "value", "available"]),
        _section_sql("regions", regions.REGION_PERFORMANCE_SQL,
                     ["region", "revenue", "order_count", "quantity_sold", "average_order_value", "profit"]),
        _section_sql("segments", segments.SEGMENT_SUMMARY_SQL,
                     ["segment", "customer_count", "total_monetary", "avg_monetary", "avg_frequency",
                      "avg_recency_days", "revenue_percent"]),
    ]
)


def run_combined_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = measured_lines(spark, base_dir)
    seg = segments.customer_segments(segments.staged_customer_rfm(lines))
    return combine_sections(
        [
            ("kpis", kpis.kpi_long(kpis.kpi_summary(lines))),
            ("regions", regions.region_performance(lines)),
            ("segments", segments.segment_summary(seg)),
        ]
    )


# --- dashboards at scale -------------------------------------------------------------------

DISTINCT_RSD = 0.01


def approx_monthly_customers(lines: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per yyyy-MM month (1 % standard error)."""
    return (
        lines.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers"))
        .orderBy("month")
    )


def run_approx_monthly_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_monthly_customers(order_lines(spark, base_dir))


# --- latest version of re-sent lines -------------------------------------------------------

LINE_KEY = ("order_id", "line_no")


def latest_lines(*tables: DataFrame, key: tuple[str, ...] = LINE_KEY) -> DataFrame:
    """Merge cleaned line tables into one row per (order_id, line_no), or another ``key``: newest ingested_at
    wins; among rows sharing it, the greatest when columns are compared as text in table
    order (nulls lowest). Rows without a key are left out. Order of inputs does not matter,
    and merging the result again changes nothing.

    Implemented as a max of an ordering struct per key, an aggregate with
    map-side partial merging, so a key repeated many times is reduced before
    the shuffle.
    """
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    keyed = union.where(
        F.col("order_id").isNotNull() & (F.col("order_id") != "") & F.col("line_no").isNotNull()
    )
    # Rows of a group have equal keys, and equal arrival times once these decide nothing.
    others = [c for c in union.columns if c not in (*key, "ingested_at")]
    rank = F.struct(F.col("ingested_at").alias("_t"), *[F.col(c).cast("string").alias(f"_k{i}") for i, c in enumerate(others)])
    best = keyed.groupBy(*key).agg(F.max(rank).alias("_best"))
    # The text of a number or a zone-less time reads back as the same value.
    found = {c: F.col(f"_best._k{i}").cast(union.schema[c].dataType) for i, c in enumerate(others)}
    found["ingested_at"] = F.col("_best._t")
    return best.select(*[found.get(c, F.col(c)).alias(c) for c in union.columns])


# Buckets of the merged table: a merge rewrites only those that the batch has lines for.
LINE_BUCKETS = 64


def line_bucket() -> Column:
    """The bucket of a line, by the hash that also deals merged lines to tasks: each task has few buckets,
    and the merged lines are written without being shuffled again."""
    return F.pmod(F.hash(*LINE_KEY), F.lit(LINE_BUCKETS))


def merged_lines(spark: SparkSession, location: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The line table at ``location``: each bucket as the newest merge (below number ``before``) left it."""
    stored = StructType([*schema.fields, StructField("merge", IntegerType()), StructField("bucket", IntegerType())])
    rows = spark.read.schema(stored).parquet(location)
    if before is not None:
        rows = rows.where(F.col("merge") < before)
    # At most one row per bucket.
    newest = rows.groupBy("bucket").agg(F.max("merge").alias("merge"))
    return rows.join(F.broadcast(newest), ["bucket", "merge"]).select(*schema.names)


def upsert_latest_lines(batch: DataFrame, location: str, merge: int) -> None:
    """Merge a cleaned batch into the line table at ``location``.

    ``merge`` numbers the merges from 0 on. Each writes new versions of the
    buckets it changes beside the old ones, so a merge that fails leaves the
    table as it was, and one that runs again replaces its own output.
    """
    spark, bucket = batch.sparkSession, line_bucket()
    tables = [batch]
    if merge:
        touched = batch.select(bucket.alias("touched")).distinct()
        current = merged_lines(spark, location, batch.schema, before=merge)
        tables.append(current.join(F.broadcast(touched), bucket == F.col("touched"), "left_semi"))
    write_table(latest_lines(*tables).withColumn("bucket", bucket), f"{location}/merge={merge}", partition_by=["bucket"],
                bring_together=False)


UPSERT_LATEST_LINES_SQL = (
    "WITH c AS (" + LOAD_MAIN_FEED_SQL + "), k AS (SELECT *, row_number() OVER (PARTITION BY order_id, line_no "
    "ORDER BY ingested_at DESC, "
    + ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in _FEED_COLUMN_NAMES)
    + ") AS rn FROM c WHERE order_id IS NOT NULL AND order_id <> '' AND line_no IS NOT NULL)\n"
    "SELECT " + ", ".join(_FEED_COLUMN_NAMES) + " FROM k WHERE rn = 1"
)


def run_upsert_latest_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the main export into an empty line table in two batches of whole files."""
    cleaned, location = stage_table(clean.clean_feed(read_main_feed(spark, base_dir)), "cleaned-lines"), work_dir(spark, "lines")
    for merge in (0, 1):
        upsert_latest_lines(cleaned.where(F.pmod(F.xxhash64("batch_file"), F.lit(2)) == merge), location, merge)
    return merged_lines(spark, location, cleaned.schema)
