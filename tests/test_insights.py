"""Insight rules: metrics, values and priorities against a pandas brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from vendalytics.plans import insights as ins
from vendalytics.plans.common import measured_lines


@pytest.fixture(scope="module")
def frame(spark, small_dir):
    lines = measured_lines(spark, small_dir)
    return lines, lines.toPandas()


def _net(pdf):
    d = pdf["discount"]
    ok = (d >= 0) & (d <= 100)
    return np.where(ok, pdf["sales_amount"] * (1 - d / 100), pdf["sales_amount"])


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def _expected(pdf):
    pdf = pdf.copy()
    pdf["net"] = _net(pdf)
    pdf["prof"] = pdf["net"] - pdf["cost"]
    out = {}
    t, a = pdf["net"].sum(min_count=1), pdf["net"].mean()
    if t > 0:
        out["total_revenue"] = ("Medium", t)
    if a > 0:
        out["average_line_revenue"] = ("Low", a)
    dated = pdf[pdf["order_date"].notna()]
    months = dated.groupby(dated["order_date"].dt.strftime("%Y-%m"))["net"].sum(min_count=1).dropna().sort_index()
    if len(months) >= 2 and months.iloc[-2] != 0:
        v = (months.iloc[-1] - months.iloc[-2]) * 100 / abs(months.iloc[-2])
        out["month_over_month_change_percent"] = ("High" if v > 10 or v < -10 else "Low", v)
    prod = pdf[pdf["product_name"].notna()].groupby("product_name")["net"].apply(lambda s: s.fillna(0).sum())
    prod = prod.reset_index().sort_values(["net", "product_name"], ascending=[False, True])
    out["top_product_revenue"] = ("Medium", prod.iloc[0]["net"])
    if len(prod) >= 3:
        low = prod.sort_values(["net", "product_name"], ascending=[True, True]).iloc[0]["net"]
        out["lowest_product_revenue"] = ("Medium", low)
    cat = pdf[pdf["category"].notna()].groupby("category")["net"].apply(lambda s: s.fillna(0).sum())
    if cat.sum() != 0:
        out["top_category_share_percent"] = (None, cat.max() * 100 / cat.sum())
    reg = pdf[pdf["region"].notna()].groupby("region")["net"].apply(lambda s: s.fillna(0).sum())
    if reg.sum() != 0:
        out["top_region_share_percent"] = ("Medium", reg.max() * 100 / reg.sum())
        if len(reg) >= 3:
            out["lowest_region_share_percent"] = ("Low", reg.min() * 100 / reg.sum())
    known = pdf[pdf["customer_id"].notna()]
    cust = known.groupby("customer_id").agg(rev=("net", lambda s: s.sum(min_count=1)), orders=("order_id", "nunique"))
    cust = cust[cust["rev"].notna()]
    out["top_customer_revenue"] = ("Medium", cust["rev"].max())
    out["repeat_customer_percent"] = ("Medium", (cust["orders"] > 1).sum() * 100 / len(cust))
    if pdf["prof"].notna().any():
        tp = pdf["prof"].sum()
        out["total_profit"] = ("High" if tp < 0 else "Medium", tp)
        out["average_profit"] = ("Low", pdf["prof"].mean())
    rr = pdf["return_status"].str.lower().isin(["returned", "return", "yes", "true"]).sum() * 100 / len(pdf)
    out["return_rate_percent"] = ("High" if rr > 10 else "Medium" if rr > 5 else "Low", rr)
    cols = [c for c in pdf.columns if c not in ("net_sales", "profit", "net", "prof")]
    mv = pdf[cols].isna().sum().sum() * 100 / (len(pdf) * len(cols))
    out["missing_value_percent"] = ("Low" if mv <= 5 else "Medium" if mv <= 15 else "High", mv)
    return out


def test_all_insights_values_and_priorities(frame):
    lines, pdf = frame
    want = _expected(pdf)
    got = {r["metric"]: r for r in ins.all_insights(lines).collect()}
    assert set(got) == set(want)
    for metric, (priority, value) in want.items():
        assert _close(got[metric]["value"], float(value)), metric
        if priority:
            assert got[metric]["priority"] == priority, metric
        assert got[metric]["title"] and got[metric]["finding"] and got[metric]["recommendation"]
    ranks = sorted(r["rank"] for r in got.values())
    assert ranks == list(range(1, len(got) + 1))
    order = [got[m]["priority"] for m in sorted(got, key=lambda m: got[m]["rank"])]
    prio_rank = {"High": 0, "Medium": 1, "Low": 2}
    assert order == sorted(order, key=prio_rank.get)


def test_values_are_quoted_with_two_decimals(frame):
    lines, _ = frame
    row = ins.revenue_insights(lines).where("metric = 'total_revenue'").first()
    assert f"{row['value']:,.2f}" in row["finding"]


def test_insight_counts_cover_every_insight(frame):
    lines, _ = frame
    allr = ins.all_insights(lines)
    counts = ins.insight_counts(allr).collect()
    n = allr.count()
    assert sum(r["insights"] for r in counts if r["dimension"] == "priority") == n
    assert sum(r["insights"] for r in counts if r["dimension"] == "insight_type") == n


def test_rules_skip_without_columns(spark):
    # A made-up table with only an order id and a quantity: only the quality rule applies.
    df = spark.createDataFrame([("o1", 1.0), ("o2", None)], "order_id string, quantity double")
    got = ins.all_insights(df).collect()
    assert [r["metric"] for r in got] == ["missing_value_percent"]
    assert got[0]["value"] == 25.0


def test_trend_needs_two_months_and_nonzero_previous(spark):
    rows = [
        ("2024-01-05", 100.0),
        ("2024-03-05", 50.0),
    ]
    df = spark.createDataFrame(rows, "d string, net_sales double").selectExpr(
        "cast(d as timestamp_ntz) as order_date", "net_sales"
    )
    r = ins.trend_insight(df).first()
    assert r["value"] == -50.0 and r["priority"] == "High"
    zero_prev = spark.createDataFrame([("2024-01-05", 0.0), ("2024-02-05", 5.0)], "d string, net_sales double")
    zero_prev = zero_prev.selectExpr("cast(d as timestamp_ntz) as order_date", "net_sales")
    assert ins.trend_insight(zero_prev).count() == 0
