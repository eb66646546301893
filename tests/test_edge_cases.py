"""Hand-computed results on small made-up line tables: nulls, ties, zero divisors."""

import pytest

from vendalytics.functions.measures import with_line_measures
from vendalytics.plans import customers, kpis, products, regions, sales

SCHEMA = (
    "line_id long, order_id string, customer_id string, product_id string, product_name string, "
    "category string, quantity double, unit_price double, sales_amount double, discount double, cost double, "
    "region string, return_status string"
)
# Made-up lines: a null order id, a discount out of range, a zero sale, a null sale and ties.
ROWS = [
    (1, "O1", "C1", "P1", "Desk", "Furniture", 2.0, 50.0, 100.0, 10.0, 60.0, "North", None),
    (2, "O1", "C1", "P2", "Lamp", "Furniture", 1.0, 20.0, 20.0, 150.0, 5.0, "North", "Returned"),
    (3, "O2", "C2", "P1", "Desk", "Furniture", 1.0, 50.0, 50.0, 0.0, 30.0, "South", " refund "),
    (4, None, "C2", "P3", None, None, 1.0, 0.0, 0.0, 0.0, 1.0, None, None),
    (5, None, None, None, "Pen", "Office", None, None, None, None, None, "South", "yes"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return with_line_measures(spark.createDataFrame(ROWS, SCHEMA))


def test_line_revenue_rules(lines):
    got = {r["line_id"]: r["net_sales"] for r in lines.select("line_id", "net_sales").collect()}
    # 10 % off 100; 150 % is out of range so no discount; none on 50; zero stays zero; null stays null.
    assert got == {1: 90.0, 2: 20.0, 3: 50.0, 4: 0.0, 5: None}


def test_kpis_exclude_null_orders_from_aov(lines):
    k = kpis.kpi_summary(lines).first()
    assert k["total_revenue"] == 160.0
    assert k["total_orders"] == 2
    assert k["average_order_value"] == pytest.approx((110.0 + 50.0) / 2)
    assert k["unique_customers"] == 2 and k["unique_products"] == 3
    # C1 has one order, C2 one order (its second line has no order id).
    assert k["repeat_customer_rate"] == 0.0
    # Trimmed, lower-cased 'returned' and 'refund' count; 'yes' does not.
    assert k["return_rate"] == pytest.approx(100.0 * 2 / 2)
    assert k["profit_margin"] == pytest.approx(100.0 * (30 + 15 + 20 - 1) / 160.0)


def test_core_totals_group_null_orders(lines):
    t = sales.core_totals(lines).first()
    assert t["total_sales"] == 160.0 and t["total_orders"] == 2
    # Orders O1 = 110, O2 = 50 and the null-order group = 0 (line 5's null sum is skipped).
    assert t["average_order_value"] == pytest.approx((110.0 + 50.0 + 0.0) / 3)
    # Margins: line 1 30/90, line 2 15/20, line 3 20/50; line 4 has zero revenue, line 5 none.
    assert t["average_profit_margin"] == pytest.approx(100 * (30 / 90 + 15 / 20 + 20 / 50) / 3)


def test_sales_by_category_keeps_null_group(lines):
    got = {r["category"]: (r["total_sales"], r["transaction_count"]) for r in
           sales.sales_by_dimension(lines, "category").collect()}
    assert got == {"Furniture": (160.0, 3), None: (0.0, 1), "Office": (None, 1)}


def test_top_products_ties_and_null_as_zero(lines):
    rows = products.top_products_by_revenue(lines).collect()
    assert [(r["product_id"], r["revenue"]) for r in rows] == [("P1", 140.0), ("P2", 20.0), ("P3", 0.0)]
    contrib = {r["product_id"]: r["contribution_percent"] for r in products.product_contribution(lines).collect()}
    assert contrib["P1"] == pytest.approx(87.5)


def test_customer_and_region_suites(lines):
    aov = {r["customer_id"]: r for r in customers.customer_orders(lines).collect()}
    assert aov["C1"]["order_count"] == 1 and aov["C1"]["average_order_value"] == 110.0
    assert aov["C2"]["revenue"] == 50.0 and aov["C2"]["order_count"] == 1
    summary = customers.customer_summary(lines).first()
    assert (summary["total_customers"], summary["repeat_customers"], summary["one_time_customers"]) == (2, 0, 2)
    perf = {r["region"]: r for r in regions.region_performance(lines).collect()}
    assert set(perf) == {"North", "South"}
    assert perf["South"]["revenue"] == 50.0 and perf["South"]["order_count"] == 1


def test_zero_total_gives_zero_share(spark):
    df = with_line_measures(spark.createDataFrame(
        [(1, "O1", "C1", "P1", "A", "X", 1.0, 0.0, 0.0, 0.0, 0.0, "North", None)], SCHEMA))
    assert products.product_contribution(df).first()["contribution_percent"] == 0.0
    assert kpis.kpi_summary(df).first()["profit_margin"] is None
