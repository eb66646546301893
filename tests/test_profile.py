"""Column and dataset profiles of the raw main export against brute force."""

import os
import re

import pytest

from vendalytics.plans import feed

NUM = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    df = feed.read_main_feed(spark, small_dir)
    return df, df.toPandas()


def test_profile_columns_counts(spark, small_dir, raw):
    _, pdf = raw
    got = {r["column_name"]: r for r in feed.run_profile_columns(spark, small_dir).collect()}
    assert list(got) == list(pdf.columns)
    n = len(pdf)
    for col in pdf.columns:
        s = pdf[col]
        assert got[col]["missing_count"] == int(s.isna().sum()), col
        assert got[col]["missing_percent"] == round(100 * s.isna().sum() / n, 2), col
        assert got[col]["distinct_count"] == s.dropna().nunique(), col
    assert got["ingested_at"]["dtype"] == "timestamp" and got["ingested_at"]["detected_type"] == "date-like"
    assert got["order_id"]["detected_type"] == "categorical"
    assert got["line_no"]["detected_type"] == "numeric"
    assert got["order_date"]["detected_type"] == "date-like"
    # quantity carries text such as 'abc', so not every value is a number
    present = [v for v in pdf["quantity"].dropna() if v.strip()]
    all_num = all(NUM.fullmatch(v.strip()) for v in present)
    assert got["quantity"]["detected_type"] == ("numeric" if all_num else "categorical")


def test_profile_dataset(spark, small_dir, raw):
    _, pdf = raw
    row = feed.run_profile_dataset(spark, small_dir).first()
    assert row["rows"] == len(pdf) and row["columns"] == 18
    assert row["missing_cells"] == int(pdf.isna().sum().sum())
    assert row["duplicate_rows"] == int(len(pdf) - len(pdf.drop_duplicates()))
    prof = {r["column_name"]: r["detected_type"] for r in feed.run_profile_columns(spark, small_dir).collect()}
    assert row["numeric_columns"] == [c for c in pdf.columns if prof[c] == "numeric"]
    assert row["date_columns"] == [c for c in pdf.columns if prof[c] == "date-like"]
    assert row["categorical_columns"] == [c for c in pdf.columns if prof[c] == "categorical"]
    assert row["boolean_columns"] == []


def test_approx_distinct(spark, small_dir, raw):
    _, pdf = raw
    got = {r["column_name"]: r for r in feed.run_approx_column_distinct(spark, small_dir).collect()}
    for col in pdf.columns:
        exact = pdf[col].dropna().nunique()
        est = got[col]["distinct_estimate"]
        if exact < 100:
            assert est == exact, col
        else:
            assert abs(est - exact) <= 0.05 * exact, col
        assert got[col]["missing_count"] == int(pdf[col].isna().sum())


def test_profile_bytes_and_summary(spark, small_dir, raw):
    _, pdf = raw
    b = feed.run_profile_bytes(spark, small_dir).first()
    assert b["rows"] == len(pdf) and b["estimated_bytes"] > 0
    s = feed.run_dataset_summary(spark, small_dir).first()
    assert (s["rows"], s["columns"]) == (len(pdf), 18)


def test_profile_on_odd_tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = feed.read_main_feed(spark, base)
    pdf = df.toPandas()
    got = {r["column_name"]: r for r in feed.run_profile_columns(spark, base).collect()}
    for col in pdf.columns:
        assert got[col]["distinct_count"] == pdf[col].dropna().nunique(), col


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["PROFILE_COLUMNS_SQL", "PROFILE_DATASET_SQL"])
def test_profiles_match_reference_sql(spark, folder, name):
    from tests.conftest import rows_equal
    from tests.oracle import duck_rows, spark_rows

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    run = {"PROFILE_COLUMNS_SQL": feed.run_profile_columns, "PROFILE_DATASET_SQL": feed.run_profile_dataset}[name]
    got = spark_rows(run(spark, base))
    want = duck_rows(base, getattr(feed, name))
    assert rows_equal(got, want), (got, want)
