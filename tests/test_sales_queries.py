"""Core sales queries against their reference SQL on the generated tables."""

import pytest

from tests.conftest import rows_equal
from tests.oracle import duck_rows, spark_rows
from vendalytics.plans import sales

CASES = [
    (sales.run_sales_by_category, sales.SALES_BY_CATEGORY_SQL),
    (sales.run_sales_by_region, sales.SALES_BY_REGION_SQL),
    (sales.run_sales_by_payment, sales.SALES_BY_PAYMENT_SQL),
    (sales.run_sales_by_status, sales.SALES_BY_STATUS_SQL),
    (sales.run_core_top_products, sales.CORE_TOP_PRODUCTS_SQL),
    (sales.run_core_top_customers, sales.CORE_TOP_CUSTOMERS_SQL),
    (sales.run_core_totals, sales.CORE_TOTALS_SQL),
    (sales.run_monthly_sales, sales.MONTHLY_SALES_SQL),
    (sales.run_daily_sales, sales.DAILY_SALES_SQL),
    (sales.run_monthly_revenue_trend, sales.MONTHLY_REVENUE_TREND_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, run, sql):
    got = spark_rows(run(spark, small_dir))
    want = duck_rows(small_dir, sql)
    assert rows_equal(got, want), (got[:5], want[:5])
