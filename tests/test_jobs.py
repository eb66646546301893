"""End-to-end jobs: featured load, store modes, CSV export, explorer, reports, merges."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vendalytics.plans import jobs
from vendalytics.plans.common import order_lines
from vendalytics.plans.feed import read_main_feed
from vendalytics.operators.clean import clean_feed
from vendalytics.sources.sinks import TableExistsError, store_table

FEATURED_COLUMNS = (
    "batch_file ingested_at order_id line_no order_date customer_id product_id product_name category quantity "
    "unit_price discount cost region payment_method order_status return_status currency sales_amount "
    "discount_amount net_sales profit profit_margin average_item_value has_customer has_product order_year "
    "order_month order_month_name order_quarter order_day order_day_name order_week order_date_only order_value "
    "is_high_value_order customer_order_count customer_total_spend customer_avg_order_value first_order_date "
    "last_order_date customer_lifetime_days is_repeat_customer recency_days frequency monetary recency_score "
    "frequency_score monetary_score rfm_score rfm_segment product_order_count product_total_sales "
    "product_average_order_value region_order_count region_total_sales region_average_order_value"
).split()


def test_build_featured_transactions(spark, tiny_dir):
    out = jobs.run_build_featured_transactions(spark, tiny_dir)
    assert out.columns == FEATURED_COLUMNS
    cleaned = clean_feed(read_main_feed(spark, tiny_dir))
    assert out.count() == cleaned.count()
    pdf = out.toPandas()
    sales = pdf["quantity"] * pdf["unit_price"]
    assert ((pdf["sales_amount"] - sales).abs().fillna(0) < 1e-6).all()
    assert set(pdf["rfm_segment"]) <= {"High RFM Score", "Medium RFM Score", "Low RFM Score", "Insufficient Data"}
    known = pdf[pdf["customer_id"].notna()]
    per_cust = known.groupby("customer_id")["customer_order_count"].nunique(dropna=False)
    assert (per_cust <= 1).all()


def test_store_table_modes(spark, tiny_dir):
    lines = order_lines(spark, tiny_dir)
    wh = tempfile.mkdtemp(prefix="wh-")
    first = store_table(lines, wh, "transactions", "replace").first()
    n = lines.count()
    assert (first["rows"], first["columns"], first["created"]) == (n, 19, True)
    assert first["column_names"] == lines.columns
    again = store_table(lines, wh, "transactions", "append").first()
    assert again["created"] is False
    assert spark.read.parquet(os.path.join(wh, "transactions")).count() == 2 * n
    store_table(lines, wh, "transactions", "replace")
    assert spark.read.parquet(os.path.join(wh, "transactions")).count() == n
    with pytest.raises(TableExistsError):
        store_table(lines, wh, "transactions", "fail")
    assert spark.read.parquet(os.path.join(wh, "transactions")).count() == n


def test_export_text_round_trip(spark, tiny_dir):
    got = jobs.run_export_text_table(spark, tiny_dir)
    src = order_lines(spark, tiny_dir).toPandas().set_index("line_id")
    back = got.toPandas().set_index("line_id")
    assert len(back) == len(src)
    assert set(got.columns) == set(["line_id"] + list(src.columns))
    for lid, row in back.sample(200, random_state=1).iterrows():
        s = src.loc[int(lid)]
        for col in ("quantity", "unit_price", "sales_amount", "discount", "cost"):
            v = s[col]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                assert row[col] is None
            else:
                assert float(row[col]) == float(v) and "e" not in row[col].lower() and "." in row[col]
                assert row[col] == repr(float(v)) or len(row[col]) <= len(repr(float(v)))
        if s["order_date"] is not None and str(s["order_date"]) != "NaT":
            assert row["order_date"] == s["order_date"].strftime("%Y-%m-%d %H:%M:%S")
        for col in ("product_name", "region"):
            v = s[col]
            assert row[col] == (v if v not in ("",) else None)


def test_plain_double_text(spark):
    from vendalytics.sources.sinks import plain_double_text
    from pyspark.sql import functions as F

    vals = [644.0, 446.76, 0.1, 1e7, 12345678.9, 1.5e-5, -3.25, 0.30000000000000004]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(plain_double_text(F.col("v"))).collect()]
    assert got == ["644.0", "446.76", "0.1", "10000000.0", "12345678.9", "0.000015", "-3.25", "0.30000000000000004"]


def test_sql_explorer_guard(spark, tiny_dir):
    lines = order_lines(spark, tiny_dir)
    rows = jobs.sql_explorer(spark, lines, "select count(*) as n from transactions;").first()
    assert rows["n"] == lines.count()
    for bad in ("WITH x AS (SELECT 1) SELECT * FROM x", "DROP TABLE transactions", "select 1; drop table t"):
        with pytest.raises(jobs.QueryRejected):
            jobs.sql_explorer(spark, lines, bad)


def test_sql_explorer_reads_its_view_only(spark, tiny_dir):
    lines, path = order_lines(spark, tiny_dir), f"{tiny_dir}/txn_feed.parquet"
    read_main_feed(spark, tiny_dir).createOrReplaceTempView("feed_rows")
    for bad in (f"select * from parquet.`{path}`", f"select (select max(order_id) from parquet.`{path}`) from transactions",
                "select * from feed_rows", "select 1 from transactions where order_id in (select order_id from feed_rows)",
                "select * from transactions t join (with f as (select * from feed_rows) select * from f) using (order_id)",
                "select exists (select 1 from (select (select count(*) from feed_rows)))",
                "select reflect('java.lang.String', 'valueOf', 1)",
                "select 1 from transactions order by java_method('java.lang.String', 'valueOf', 1)"):
        with pytest.raises(jobs.QueryRejected):
            jobs.sql_explorer(spark, lines, bad)
    for good in ("select 'reflect' as word, n from (with a as (select count(*) as n from transactions) select * from a)",
                 "select count(*) from transactions t where exists (select 1 from transactions u where u.line_id > t.line_id)",
                 "select * from range(3), (values (1)) as v(x)"):
        assert jobs.sql_explorer(spark, lines, good).collect()


def test_explorer_project_bounds(spark, tiny_dir):
    lines = order_lines(spark, tiny_dir)
    got = jobs.explorer_project(lines, ["line_id", "region"], 10).collect()
    assert len(got) == 10 and [r["line_id"] for r in got] == sorted(r["line_id"] for r in got)
    for n in (9, 501):
        with pytest.raises(ValueError):
            jobs.explorer_project(lines, ["region"], n)


def test_combined_report_shape(spark, tiny_dir):
    out = jobs.run_combined_report(spark, tiny_dir)
    assert out.columns[:4] == ["section", "metric", "value", "available"]
    assert "segment" in out.columns and "region" in out.columns
    counts = {r["section"]: r["count"] for r in out.groupBy("section").count().collect()}
    assert counts["kpis"] == 12
    assert out.where("section = 'kpis' AND region IS NOT NULL").count() == 0


def test_approx_monthly_customers_within_five_percent(spark, small_dir):
    got = {r["month"]: r["customers"] for r in jobs.run_approx_monthly_customers(spark, small_dir).collect()}
    pdf = order_lines(spark, small_dir).toPandas()
    pdf = pdf[pdf["order_date"].notna() & pdf["customer_id"].notna()]
    exact = pdf.groupby(pdf["order_date"].dt.strftime("%Y-%m"))["customer_id"].nunique()
    assert set(got) == set(exact.index)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_latest_lines_order_independent_and_idempotent(spark, tiny_dir):
    cleaned = clean_feed(read_main_feed(spark, tiny_dir)).cache()
    a, b = cleaned.randomSplit([0.5, 0.5], seed=7)
    once = jobs.latest_lines(cleaned)
    ab = jobs.latest_lines(jobs.latest_lines(a), b)
    ba = jobs.latest_lines(b, jobs.latest_lines(a))
    again = jobs.latest_lines(once, cleaned)
    key = ["order_id", "line_no"]
    base = sorted(once.collect(), key=lambda r: (r["order_id"], r["line_no"]))
    for other in (ab, ba, again):
        assert sorted(other.collect(), key=lambda r: (r["order_id"], r["line_no"])) == base
    assert once.count() == once.select(*key).distinct().count()
    cleaned.unpersist()


def test_merged_lines_of_a_task_share_a_bucket(spark):
    rows = spark.range(2000).selectExpr("cast(id % 700 as string) order_id", "cast(id % 3 as string) line_no",
                                        "timestamp_ntz'2024-05-01 10:00:00' ingested_at", "cast(id as double) quantity")
    settings = {"spark.sql.shuffle.partitions": str(jobs.LINE_BUCKETS), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        placed = jobs.latest_lines(rows).select(F.spark_partition_id().alias("task"), jobs.line_bucket().alias("bucket")).distinct().collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(placed) == len({r.task for r in placed}) == len({r.bucket for r in placed}) > 1


def test_latest_lines_newest_wins_then_text_order(spark):
    # Made-up re-sent line versions: a later arrival wins; on equal arrival the greater text row wins.
    rows = [
        ("O1", "1", "2024-01-01 10:00:00", "Pending", None),
        ("O1", "1", "2024-01-02 10:00:00", "Completed", None),
        ("O2", "1", "2024-01-01 10:00:00", None, "x"),
        ("O2", "1", "2024-01-01 10:00:00", "Shipped", None),
        ("", "1", "2024-01-03 10:00:00", "Completed", None),
        ("O3", None, "2024-01-03 10:00:00", "Completed", None),
    ]
    df = spark.createDataFrame(rows, "order_id string, line_no string, t string, order_status string, note string")
    df = df.selectExpr("order_id", "line_no", "cast(t as timestamp_ntz) as ingested_at", "order_status", "note")
    got = {r["order_id"]: r for r in jobs.latest_lines(df).collect()}
    assert set(got) == {"O1", "O2"}
    assert got["O1"]["order_status"] == "Completed"
    assert got["O2"]["order_status"] == "Shipped"


@pytest.mark.parametrize(
    "run, sql",
    [
        (jobs.run_sql_explorer, jobs.SQL_EXPLORER_SQL),
        (jobs.run_explorer_project, jobs.EXPLORER_PROJECT_SQL),
        (jobs.run_store_transactions_table, jobs.STORE_TRANSACTIONS_TABLE_SQL),
    ],
    ids=["sql_explorer", "explorer_project", "store_transactions_table"],
)
def test_jobs_match_reference_sql(spark, small_dir, run, sql):
    from tests.conftest import rows_equal
    from tests.oracle import duck_rows, spark_rows

    got = spark_rows(run(spark, small_dir))
    want = duck_rows(small_dir, sql)
    assert rows_equal(got, want), (got[:3], want[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["UPSERT_LATEST_LINES_SQL", "COMBINED_REPORT_SQL", "EXPORT_TEXT_TABLE_SQL"],
)
def test_more_jobs_match_reference_sql(spark, folder, name):
    from tests.conftest import rows_equal
    from tests.oracle import duck_rows, spark_rows

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    run = {
        "UPSERT_LATEST_LINES_SQL": jobs.run_upsert_latest_lines,
        "COMBINED_REPORT_SQL": jobs.run_combined_report,
        "EXPORT_TEXT_TABLE_SQL": jobs.run_export_text_table,
    }[name]
    got = sorted(spark_rows(run(spark, base)), key=repr)
    want = sorted(duck_rows(base, getattr(jobs, name)), key=repr)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal([g], [w], rel=1e-7)]
    assert not bad, bad[:3]


def test_featured_table_is_partitioned_by_month(spark, tiny_dir):
    raw = read_main_feed(spark, tiny_dir)
    location = tempfile.mkdtemp(prefix="wh-")
    report, schema = jobs.build_featured_transactions(spark, raw, location)
    folders = os.listdir(os.path.join(location, "transactions"))
    assert any(f.startswith("order_year=") for f in folders)
    stored = spark.read.parquet(os.path.join(location, "transactions"))
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        stored.where("order_year = 2025 AND order_month = 3").explain()
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(order_year" in plan
    steps = {r["step"]: r for r in report.collect()}
    assert steps["rfm"]["status"] == "completed" and "rfm_segment" in steps["rfm"]["new_columns"]
    assert set(schema.names) == set(stored.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_featured_build_matches_reference_sql(spark, folder):
    from tests.conftest import rows_equal
    from tests.oracle import duck_rows, spark_rows

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(spark_rows(jobs.run_build_featured_transactions(spark, base)), key=repr)
    want = sorted(duck_rows(base, jobs.BUILD_FEATURED_TRANSACTIONS_SQL), key=repr)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal([g], [w], rel=1e-7)]
    assert not bad, bad[:2]


def test_published_suite_matches_single_queries(spark, small_dir):
    from tests.conftest import rows_equal
    from tests.oracle import spark_rows
    from vendalytics.plans import customers, products, regions

    location = tempfile.mkdtemp(prefix="suite-")
    index = {r["result"]: r for r in jobs.publish_analytics(order_lines(spark, small_dir), location).collect()}
    singles = {
        "product_contribution": products.run_product_contribution,
        "low_products": products.run_low_products,
        "top_products_by_profit": products.run_top_products_by_profit,
        "customer_contribution": customers.run_customer_contribution,
        "customer_summary": customers.run_customer_summary,
        "repeat_customer_split": customers.run_repeat_customer_split,
        "customer_order_frequency": customers.run_customer_order_frequency,
        "top_regions": regions.run_top_regions,
        "region_contribution": regions.run_region_contribution,
    }
    for name, run in singles.items():
        got = sorted(spark_rows(spark.read.parquet(index[name]["path"])), key=repr)
        want = sorted(spark_rows(run(spark, small_dir)), key=repr)
        assert rows_equal(got, want), name


def test_published_segments_match_single_queries(spark, small_dir):
    from tests.conftest import rows_equal
    from tests.oracle import spark_rows
    from vendalytics.plans import segments

    location = tempfile.mkdtemp(prefix="seg-")
    index = {r["result"]: r for r in jobs.publish_segments_and_insights(order_lines(spark, small_dir), location).collect()}
    assert set(index) >= {"customer_rfm", "rfm_quantile_cuts", "customer_segments", "segment_summary",
                          "segment_distribution", "all_insights"}
    for name, run in {"segment_summary": segments.run_segment_summary,
                      "segment_distribution": segments.run_segment_distribution,
                      "rfm_quantile_cuts": segments.run_rfm_quantile_cuts}.items():
        got = sorted(spark_rows(spark.read.parquet(index[name]["path"])), key=repr)
        want = sorted(spark_rows(run(spark, small_dir)), key=repr)
        assert rows_equal(got, want), name
