"""Product, customer, regional and KPI suites against their reference SQL."""

import pytest

from tests.conftest import rows_equal
from tests.oracle import duck_rows, spark_rows
from vendalytics.plans import customers, kpis, products, regions

CASES = [
    (products.run_top_products_by_revenue, products.TOP_PRODUCTS_BY_REVENUE_SQL),
    (products.run_top_products_by_quantity, products.TOP_PRODUCTS_BY_QUANTITY_SQL),
    (products.run_top_products_by_profit, products.TOP_PRODUCTS_BY_PROFIT_SQL),
    (products.run_category_performance, products.CATEGORY_PERFORMANCE_SQL),
    (products.run_product_contribution, products.PRODUCT_CONTRIBUTION_SQL),
    (products.run_low_products, products.LOW_PRODUCTS_SQL),
    (customers.run_customer_revenue_top, customers.CUSTOMER_REVENUE_TOP_SQL),
    (customers.run_customer_order_frequency, customers.CUSTOMER_ORDER_FREQUENCY_SQL),
    (customers.run_customer_order_value, customers.CUSTOMER_ORDER_VALUE_SQL),
    (customers.run_top_customers, customers.TOP_CUSTOMERS_SQL),
    (customers.run_repeat_customer_split, customers.REPEAT_CUSTOMER_SPLIT_SQL),
    (customers.run_customer_contribution, customers.CUSTOMER_CONTRIBUTION_SQL),
    (customers.run_customer_summary, customers.CUSTOMER_SUMMARY_SQL),
    (regions.run_region_performance, regions.REGION_PERFORMANCE_SQL),
    (regions.run_region_contribution, regions.REGION_CONTRIBUTION_SQL),
    (regions.run_top_regions, regions.TOP_REGIONS_SQL),
    (regions.run_low_regions, regions.LOW_REGIONS_SQL),
    (regions.run_country_performance, regions.COUNTRY_PERFORMANCE_SQL),
    (regions.run_city_performance, regions.CITY_PERFORMANCE_SQL),
    (kpis.run_kpi_summary, kpis.KPI_SUMMARY_SQL),
    (kpis.run_kpi_long, kpis.KPI_LONG_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, run, sql):
    got = spark_rows(run(spark, small_dir))
    want = duck_rows(small_dir, sql)
    assert rows_equal(got, want), (got[:5], want[:5])
