"""Physical plans: everything stays in the JVM and aggregate suites use no windows."""

import contextlib
import io

import pytest

from vendalytics.plans import customers, features, feed, insights, kpis, mapping, products, regions, sales, segments

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

SUITE_QUERIES = [
    sales.run_sales_by_category, sales.run_core_totals, sales.run_monthly_sales, sales.run_core_top_products,
    kpis.run_kpi_summary, products.run_product_contribution, products.run_top_products_by_revenue,
    customers.run_customer_contribution, customers.run_customer_summary, regions.run_region_performance,
    regions.run_city_performance,
]
OTHER_QUERIES = [
    features.run_customer_features, features.run_rfm_row_scores, features.run_order_value_flag,
    segments.run_customer_segments, insights.run_all_insights, feed.run_profile_columns,
    feed.run_quality_score, mapping.run_value_signals,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("run", SUITE_QUERIES + OTHER_QUERIES, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, tiny_dir, run):
    plan = _plan(run(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("run", SUITE_QUERIES, ids=lambda f: f.__name__)
def test_aggregate_suites_use_no_window(spark, tiny_dir, run):
    plan = _plan(run(spark, tiny_dir))
    assert "Window" not in plan
    assert "HashAggregate" in plan or "SortAggregate" in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(sales.run_sales_by_category(spark, tiny_dir))
    assert "ReadSchema: struct<category:string,sales_amount:double,discount:double>" in plan
    from vendalytics.operators.features import customer_feature_table
    from vendalytics.plans.common import measured_lines

    plan = _plan(customer_feature_table(measured_lines(spark, tiny_dir)))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(order_date)]" in plan
