"""RFM segmentation against reference SQL; approximate cuts against exact ranks."""

import pytest

from tests.conftest import rows_equal
from tests.oracle import duck_rows, spark_rows
from vendalytics.plans import segments as sg

CASES = [
    (sg.run_customer_rfm, sg.CUSTOMER_RFM_SQL, None),
    (sg.run_rfm_quantile_cuts, sg.RFM_QUANTILE_CUTS_SQL, None),
    (sg.run_customer_segments, sg.CUSTOMER_SEGMENTS_SQL, "customer_id"),
    (sg.run_segment_summary, sg.SEGMENT_SUMMARY_SQL, None),
    (sg.run_segment_distribution, sg.SEGMENT_DISTRIBUTION_SQL, None),
]


@pytest.mark.parametrize("run, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, run, sql, key):
    df = run(spark, small_dir)
    if key:
        df = df.orderBy(key)
        sql = f"SELECT * FROM ({sql}) ORDER BY {key}"
    got = spark_rows(df)
    want = duck_rows(small_dir, sql)
    assert rows_equal(got, want, rel=1e-7), (got[:3], want[:3])


def test_approx_cuts_within_one_percent_rank(spark, small_dir):
    import numpy as np

    rfm = sg.customer_rfm(sg.measured_lines(spark, small_dir)).toPandas()
    approx = {r["measure"]: r for r in sg.run_approx_rfm_cuts(spark, small_dir).collect()}
    for m in sg.MEASURES:
        vals = np.sort(rfm[m].astype(float).to_numpy())
        for p, col in zip((20, 40, 60, 80), sg.CUT_COLUMNS):
            lo = np.quantile(vals, max(p - 1, 0) / 100)
            hi = np.quantile(vals, min(p + 1, 100) / 100)
            assert lo - 1e-9 <= approx[m][col] <= hi + 1e-9, (m, col)


def test_segmentation_summary_availability(spark, tiny_dir):
    lines = sg.measured_lines(spark, tiny_dir)
    ok = sg.segmentation_summary(lines)
    assert ok["available"] and ok["reason"] is None
    assert ok["results"]["segment_distribution"].count() > 0
    missing = sg.segmentation_summary(lines.drop("customer_id"))
    assert not missing["available"] and "customer_id" in missing["reason"]
    none_dated = sg.segmentation_summary(lines.withColumn("order_date", lines["order_date"].cast("string").cast("timestamp_ntz").alias("order_date")).where("order_date IS NULL"))
    assert not none_dated["available"]
