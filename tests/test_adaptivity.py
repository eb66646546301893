"""Suites keep working when optional columns are absent, as with foreign exports."""

import pytest

from vendalytics.plans import jobs
from vendalytics.plans.common import order_lines

OPTIONAL = [
    "order_id", "customer_id", "product_id", "product_name", "category", "quantity", "unit_price",
    "discount", "cost", "region", "country", "city", "payment_method", "order_status",
    "return_status", "currency", "order_date",
]


@pytest.mark.parametrize("dropped", OPTIONAL)
def test_suites_without_column(spark, tiny_dir, dropped):
    lines = order_lines(spark, tiny_dir).drop(dropped)
    results = jobs.analytics_results(lines)
    results.update(jobs.segmentation_and_insights(lines))
    for name, df in results.items():
        df.collect()
    kpi = results["kpi_summary"].first()
    n = lines.count()
    if dropped == "order_id":
        # Without order ids every line counts as an order.
        assert kpi["total_orders"] == n
    if dropped in ("customer_id",):
        assert results["customer_contribution"].count() == 0
        assert kpi["unique_customers"] == 0
    metrics = {r["metric"] for r in results["all_insights"].collect()}
    assert "missing_value_percent" in metrics


def test_suites_on_sales_only_table(spark):
    # A made-up minimal export: order id, date, quantity and price, no sales amount.
    df = spark.createDataFrame(
        [("o1", "2024-01-05", 2.0, 10.0), ("o1", "2024-01-05", 1.0, 5.0), ("o2", "2024-02-01", 1.0, 7.0)],
        "order_id string, d string, quantity double, unit_price double",
    ).selectExpr("order_id", "cast(d as timestamp_ntz) as order_date", "quantity", "unit_price")
    kpi = jobs.analytics_results(df)["kpi_summary"].first()
    assert kpi["total_revenue"] == 32.0 and kpi["total_orders"] == 2 and kpi["average_order_value"] == 16.0
