"""Cleaning, validation and profiling of the raw main export."""

import os

import pytest

from tests.conftest import rows_equal
from tests.oracle import duck_rows, spark_rows
from vendalytics.plans import feed


def _sorted(df):
    return df.orderBy(*df.columns)


def test_load_main_feed_matches_reference_sql(spark, small_dir):
    got = spark_rows(_sorted(feed.run_load_main_feed(spark, small_dir)))
    want = duck_rows(small_dir, f"SELECT * FROM ({feed.LOAD_MAIN_FEED_SQL}) ORDER BY ALL NULLS FIRST")
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal([g], [w])]
    assert not bad, bad[:3]


CASES = [
    (feed.run_cleaning_report, feed.CLEANING_REPORT_SQL),
    (feed.run_value_issues, feed.VALUE_ISSUES_SQL),
    (feed.run_duplicate_issues, feed.DUPLICATE_ISSUES_SQL),
    (feed.run_quality_score, feed.QUALITY_SCORE_SQL),
    (feed.run_quality_penalties, feed.QUALITY_PENALTIES_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checks_match_reference_sql(spark, run, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(spark_rows(run(spark, base)), key=repr)
    want = sorted(duck_rows(base, sql), key=repr)
    assert rows_equal(got, want), (got, want)


def test_schema_issues_of_main_feed(spark, small_dir):
    rows = {r["issue"]: r for r in feed.run_schema_issues(spark, small_dir).collect()}
    # Every required field and a price field are mapped; three columns are not.
    assert set(rows) == {"unmapped_columns"}
    assert rows["unmapped_columns"]["count"] == 3
    assert rows["unmapped_columns"]["severity"] == "INFO"
    assert rows["unmapped_columns"]["percentage"] == round(300 / 18, 2)


def test_validation_report_counts_severities(spark, small_dir):
    report = feed.run_validation_report(spark, small_dir).first()
    issues = feed.validate_main_feed(spark, small_dir)["issues"].collect()
    assert report["error_count"] == sum(1 for i in issues if i["severity"] == "ERROR")
    assert report["warning_count"] == sum(1 for i in issues if i["severity"] == "WARNING")
    assert report["info_count"] == sum(1 for i in issues if i["severity"] == "INFO")
    assert report["is_valid"] == (report["error_count"] == 0)
    score = feed.run_quality_score(spark, small_dir).first()["quality_score"]
    assert report["quality_score"] == score


def test_cleaning_rules_on_made_up_cells(spark):
    from vendalytics.operators.clean import clean_feed

    nbsp = " "
    rows = [
        # made-up raw lines: padded text, odd numbers and dates, and one exact repeat
        (" O1 ", "2024-01-05", "  t-shirt  men's ", " 3 ", "1,299.00", "-5", "-10", f"north{nbsp}"),
        (" O1 ", "2024-01-05", "  t-shirt  men's ", " 3 ", "1,299.00", "-5", "-10", f"north{nbsp}"),
        ("O2", "01/05/2024", "", "5d", "1e3", "150", "abc", None),
        ("O3", "Jan 5, 2024", "HOME   &  kitchen", "-1", " 12.50 ", "0", "", "  "),
        ("O4", "INVALID_DATE", None, "inf", "NaN", "", "3.0", "WEST"),
    ]
    df = spark.createDataFrame(
        rows, "order_id string, order_date string, category string, quantity string, unit_price string, "
        "discount string, cost string, region string",
    )
    got = {r["order_id"]: r for r in clean_feed(df).collect()}
    assert len(got) == 4
    a = got["O1"]
    assert (a["category"], a["quantity"], a["unit_price"], a["discount"], a["cost"], a["region"]) == (
        "T-Shirt Men'S", 3.0, None, None, -10.0, "North")
    b = got["O2"]
    assert (b["category"], b["quantity"], b["unit_price"], b["discount"], b["cost"]) == ("", None, 1000.0, 150.0, None)
    assert b["order_date"].day == 5 and b["order_date"].month == 1
    c = got["O3"]
    assert (c["category"], c["quantity"], c["unit_price"], c["region"]) == ("Home & Kitchen", None, 12.5, "")
    d = got["O4"]
    assert d["order_date"] is None and d["quantity"] is None and d["unit_price"] is None and d["cost"] == 3.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_report_matches_reference_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(feed.run_validation_report(spark, base))
    want = duck_rows(base, feed.VALIDATION_REPORT_SQL)
    assert rows_equal(got, want), (got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partner_quality_score_matches_reference_sql(spark, folder):
    from vendalytics.plans import mapping as mp

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(mp.run_partner_quality_score(spark, base))
    want = duck_rows(base, mp.PARTNER_QUALITY_SCORE_SQL)
    assert rows_equal(got, want), (got, want)
