"""Line derivations and features: reference SQL where it states the result,
brute force (pandas over the same rows) for the percent-rank scores."""

import math

import pandas as pd
import pytest

from tests.conftest import rows_equal
from tests.oracle import duck_rows, spark_rows
from vendalytics.plans import features as fp

CASES = [
    (fp.run_derive_line_measures, fp.DERIVE_LINE_MEASURES_SQL),
    (fp.run_derive_date_parts, fp.DERIVE_DATE_PARTS_SQL),
    (fp.run_order_value_flag, fp.ORDER_VALUE_FLAG_SQL),
    (fp.run_customer_features, fp.CUSTOMER_FEATURES_SQL),
    (fp.run_rfm_features, fp.RFM_FEATURES_SQL),
    (fp.run_product_features, fp.PRODUCT_FEATURES_SQL),
    (fp.run_region_features, fp.REGION_FEATURES_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, run, sql):
    got = spark_rows(fp.sorted_by_line(run(spark, small_dir)))
    want = duck_rows(small_dir, sql)
    assert rows_equal(got, want), (got[:3], want[:3])


def _brute_scores(values: pd.Series, reverse: bool) -> pd.Series:
    valid = values.dropna()
    n = len(valid)
    if n < 2:
        return pd.Series([None] * len(values), index=values.index, dtype=object)
    if valid.nunique() < 2:
        return values.map(lambda v: None if pd.isna(v) else 3)
    out = []
    for v in values:
        if pd.isna(v):
            out.append(None)
            continue
        b = int((valid < v).sum())
        e = int((valid == v).sum())
        r = 2 * b + e + 1
        if reverse:
            r = 2 * n + 2 - r
        out.append(min(5, max(1, math.ceil(5 * r / (2 * n)))))
    return pd.Series(out, index=values.index, dtype=object)


def test_rfm_row_scores_match_brute_force(spark, tiny_dir):
    lines = fp.measured_lines(spark, tiny_dir)
    feats = fp.rfm_features(lines).toPandas().set_index("line_id").sort_index()
    got = fp.rfm_row_scores(lines).toPandas().set_index("line_id").sort_index()
    want_r = _brute_scores(feats["recency_days"], True)
    want_f = _brute_scores(feats["frequency"], False)
    want_m = _brute_scores(feats["monetary"], False)
    for col, want in (("recency_score", want_r), ("frequency_score", want_f), ("monetary_score", want_m)):
        g = [None if pd.isna(v) else int(v) for v in got[col].tolist()]
        w = [None if v is None or pd.isna(v) else int(v) for v in want.tolist()]
        assert g == w, col
    total = got["recency_score"] + got["frequency_score"] + got["monetary_score"]
    assert (got["rfm_score"].dropna() == total.dropna()).all()
    assert set(got["rfm_segment"]) <= {"High RFM Score", "Medium RFM Score", "Low RFM Score", "Insufficient Data"}


def test_scores_with_ties_single_value_and_nulls(spark):
    from vendalytics.operators.features import rfm_score_table

    # Four customers: two tie on every measure, one has no monetary value.
    table = spark.createDataFrame(
        [
            ("a", 1, 5, 2, 10.0),
            ("b", 1, 5, 2, 10.0),
            ("c", 3, 1, 1, 4.0),
            ("d", 2, 9, 4, None),
        ],
        "customer_id string, line_weight long, recency_days int, frequency long, monetary double",
    )
    got = {r["customer_id"]: r for r in rfm_score_table(table).collect()}
    # Monetary: lines a(1) b(1) c(3) -> n = 5; c has b=0,e=3 -> r=4 -> ceil(20/10)=2.
    assert got["c"]["monetary_score"] == 2
    # a and b share value 10: b=3, e=2 -> r=9 -> ceil(45/10)=5.
    assert got["a"]["monetary_score"] == 5 == got["b"]["monetary_score"]
    assert got["d"]["monetary_score"] is None
    assert got["d"]["rfm_segment"] == "Insufficient Data"


def test_quantiles_and_median_match_numpy(spark):
    import numpy as np

    from vendalytics.operators.ranks import interpolated_quantiles, median

    vals = [5.0, 1.0, 1.0, 3.0, 9.5, 2.0, 2.0, 2.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    q = interpolated_quantiles(df, "v", [0.2, 0.4, 0.6, 0.8]).first()
    want = np.quantile(vals, [0.2, 0.4, 0.6, 0.8])
    assert [round(q[f"q{i}"], 9) for i in range(4)] == [round(x, 9) for x in want]
    assert median(df, "v").first()["median"] == float(np.median(vals))
    empty = spark.createDataFrame([], "v double")
    assert interpolated_quantiles(empty, "v", [0.5]).first()["q0"] == 0.0
    assert median(empty, "v").first()["median"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rfm_row_scores_match_reference_sql(spark, folder):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(fp.sorted_by_line(fp.run_rfm_row_scores(spark, base)))
    want = duck_rows(base, fp.RFM_ROW_SCORES_SQL)
    assert rows_equal(got, want), [(g, w) for g, w in zip(got, want) if g != w][:3]
