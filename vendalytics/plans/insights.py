"""Rule-based insights over the stored line table.

Every rule is a small aggregate turned into zero or more insight rows
(insight_type, priority, title, finding, recommendation, metric, value).
Numbers in the texts use two decimals with thousands separators. A rule
whose input columns are absent contributes no rows; the decision is made
from the table's columns while the plan is built, never by catching errors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalytics.operators.aggregates import null_cell_count, sum_or_zero
from vendalytics.plans.common import measured_lines

INSIGHT_COLUMNS = (
    "insight_type",
    "priority",
    "title",
    "finding",
    "recommendation",
    "metric",
    "value",
)
PRIORITY_ORDER = ("High", "Medium", "Low")
# return_status spellings (lower-cased, not trimmed) that count as returned lines.
RETURN_FLAG_WORDS = ("returned", "return", "yes", "true")


def _money(c: Column) -> Column:
    return F.format_number(c, 2)


def _as_col(v: Column | str) -> Column:
    return F.lit(v) if isinstance(v, str) else v


def _insight(
    df: DataFrame,
    insight_type: str,
    priority: Column | str,
    title: Column | str,
    finding: Column,
    recommendation: str,
    metric: str,
    value: Column,
    row: int = 0,
) -> DataFrame:
    return df.select(
        F.lit(insight_type).alias("insight_type"),
        _as_col(priority).alias("priority"),
        _as_col(title).alias("title"),
        finding.alias("finding"),
        F.lit(recommendation).alias("recommendation"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
        F.lit(row).alias("_row"),
    )


def global_stats(lines: DataFrame, source_columns: list[str] | None = None) -> DataFrame:
    """One pass over the lines for every whole-table rule: revenue, profit, returns, missing cells."""
    cols = set(lines.columns)
    nothing = F.lit(None).cast("double")
    flagged = F.lower(F.col("return_status")).isin(*RETURN_FLAG_WORDS) if "return_status" in cols else None
    return lines.agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("net_sales") if "net_sales" in cols else F.max(nothing)).alias("rev_t"),
        (F.avg("net_sales") if "net_sales" in cols else F.max(nothing)).alias("rev_a"),
        (F.sum("profit") if "profit" in cols else F.max(nothing)).alias("pro_t"),
        (F.avg("profit") if "profit" in cols else F.max(nothing)).alias("pro_a"),
        (F.count("profit") if "profit" in cols else F.lit(0).cast("long")).alias("pro_n"),
        (F.sum(F.when(flagged, 1).otherwise(0)) if flagged is not None else F.lit(0).cast("long")).alias("ret_r"),
        (F.sum(null_cell_count(lines, source_columns)) if source_columns else F.lit(0).cast("long")).alias("nulls"),
    )


def _candidate(
    keep: Column,
    insight_type: str,
    priority: Column | str,
    title: Column | str,
    finding: Column,
    recommendation: str,
    metric: str,
    value: Column,
    row: int,
) -> Column:
    return F.struct(
        keep.alias("keep"),
        F.lit(insight_type).alias("insight_type"),
        _as_col(priority).alias("priority"),
        _as_col(title).alias("title"),
        finding.alias("finding"),
        F.lit(recommendation).alias("recommendation"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
        F.lit(row).alias("_row"),
    )


def _revenue_candidates() -> list[Column]:
    t, a = F.col("rev_t"), F.col("rev_a")
    return [
        _candidate(t > 0, "revenue", "Medium", "Revenue baseline",
                   F.concat(F.lit("Total revenue across all lines is "), _money(t), F.lit(".")),
                   "Track this baseline to judge future growth.", "total_revenue", t, 0),
        _candidate(a > 0, "revenue", "Low", "Average line revenue",
                   F.concat(F.lit("An average line brings "), _money(a), F.lit(" in revenue.")),
                   "Bundles and upselling can raise the value of each line.", "average_line_revenue", a, 1),
    ]


def _profit_candidates() -> list[Column]:
    t, a, n = F.col("pro_t"), F.col("pro_a"), F.col("pro_n")
    return [
        _candidate(n > 0, "profit", F.when(t < 0, "High").otherwise("Medium"),
                   F.when(t < 0, "Business runs at a loss").otherwise("Business is profitable"),
                   F.concat(F.lit("Total profit is "), _money(t), F.lit(".")),
                   "Review costs and discounts of the lines that lose money.", "total_profit", t, 0),
        _candidate(n > 0, "profit", "Low", "Average line profit",
                   F.concat(F.lit("An average line earns "), _money(a), F.lit(" in profit.")),
                   "Favour products with a healthy margin per line.", "average_profit", a, 1),
    ]


def _return_candidates() -> list[Column]:
    rate = F.col("ret_r") * 100.0 / F.col("n")
    priority = F.when(rate > 10, "High").when(rate > 5, "Medium").otherwise("Low")
    return [
        _candidate(F.col("n") > 0, "return", priority, "Return rate",
                   F.concat(_money(rate), F.lit("% of lines are flagged as returned.")),
                   "Check product quality and descriptions of the most returned items.",
                   "return_rate_percent", rate, 0),
    ]


def _quality_candidates(n_columns: int) -> list[Column]:
    pct = F.col("nulls") * 100.0 / (F.col("n") * n_columns)
    priority = F.when(pct <= 5, "Low").when(pct <= 15, "Medium").otherwise("High")
    title = (
        F.when(pct == 0, "No missing values")
        .when(pct <= 5, "Few missing values")
        .when(pct <= 15, "Some missing values")
        .otherwise("Many missing values")
    )
    return [
        _candidate(F.col("n") > 0, "data_quality", priority, title,
                   F.concat(_money(pct), F.lit("% of the table's cells are empty.")),
                   "Fill or fix missing fields at the source before relying on detailed reports.",
                   "missing_value_percent", pct, 0),
    ]


def _from_candidates(stats: DataFrame, candidates: list[tuple[int, Column]]) -> DataFrame:
    """Explode (rule order, candidate) structs of one stats row and keep those that apply."""
    tagged = [F.struct(F.lit(rule).alias("_rule"), c.alias("c")) for rule, c in candidates]
    return (
        stats.select(F.explode(F.array(*tagged)).alias("x"))
        .where(F.col("x.c.keep"))
        .select(*[F.col(f"x.c.{name}").alias(name) for name in INSIGHT_COLUMNS], "x.c._row", "x._rule")
    )


def revenue_insights(lines: DataFrame) -> DataFrame:
    return _from_candidates(global_stats(lines), [(0, c) for c in _revenue_candidates()]).drop("_rule")


def trend_insight(lines: DataFrame) -> DataFrame:
    months = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.sum("net_sales").alias("rev"))
        .where(F.col("rev").isNotNull())
    )
    last_two = months.orderBy(F.col("month").desc()).limit(2)
    pair = last_two.agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("rev", "month").alias("last"),
        F.min_by("rev", "month").alias("prev"),
        F.max("month").alias("last_month"),
        F.min("month").alias("prev_month"),
    ).where((F.col("n") >= 2) & (F.col("prev") != 0))
    change = (F.col("last") - F.col("prev")) * 100.0 / F.abs(F.col("prev"))
    pair = pair.withColumn("chg", change)
    priority = F.when((F.col("chg") > 10) | (F.col("chg") < -10), "High").otherwise("Low")
    title = (
        F.when(F.col("chg") > 10, "Revenue is rising")
        .when(F.col("chg") < -10, "Revenue is falling")
        .otherwise("Revenue is stable")
    )
    finding = F.concat(
        F.lit("Revenue in "), F.col("last_month"), F.lit(" changed by "), _money(F.col("chg")),
        F.lit("% against "), F.col("prev_month"), F.lit("."),
    )
    return _insight(
        pair, "trend", priority, title, finding,
        "Look into the products and regions behind the latest monthly change.",
        "month_over_month_change_percent", F.col("chg"),
    )


def _ranked_pick(agg: DataFrame, key: str, measure: str, ascending: bool) -> DataFrame:
    order = [F.col(measure).asc() if ascending else F.col(measure).desc(), F.col(key).asc()]
    return agg.orderBy(*order).limit(1)


def product_insights(lines: DataFrame) -> DataFrame:
    agg = (
        lines.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(sum_or_zero("net_sales").alias("rev"))
    )
    count = agg.agg(F.count(F.lit(1)).alias("n_products"))
    top = _insight(
        _ranked_pick(agg, "product_name", "rev", False), "product", "Medium", "Best-selling product",
        F.concat(F.col("product_name"), F.lit(" leads with revenue of "), _money(F.col("rev")), F.lit(".")),
        "Keep the best seller in stock and feature it in campaigns.", "top_product_revenue", F.col("rev"), 0,
    )
    low_pick = _ranked_pick(agg, "product_name", "rev", True).crossJoin(count).where(F.col("n_products") >= 3)
    low = _insight(
        low_pick, "product", "Medium", "Weakest product",
        F.concat(F.col("product_name"), F.lit(" has the lowest revenue, "), _money(F.col("rev")), F.lit(".")),
        "Review pricing, visibility or the place of this product in the range.",
        "lowest_product_revenue", F.col("rev"), 1,
    )
    return top.unionByName(low)


def category_insight(lines: DataFrame) -> DataFrame:
    agg = (
        lines.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(sum_or_zero("net_sales").alias("rev"))
    )
    total = agg.agg(F.sum("rev").alias("total"))
    top = _ranked_pick(agg, "category", "rev", False).crossJoin(total).where(F.col("total") != 0)
    share = F.col("rev") * 100.0 / F.col("total")
    return _insight(
        top, "category", "Medium", "Leading category",
        F.concat(F.col("category"), F.lit(" brings "), _money(share), F.lit("% of category revenue.")),
        "Protect the leading category and grow the smaller ones next to it.",
        "top_category_share_percent", share,
    )


def region_insights(lines: DataFrame) -> DataFrame:
    agg = (
        lines.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(sum_or_zero("net_sales").alias("rev"))
    )
    stats = agg.agg(F.sum("rev").alias("total"), F.count(F.lit(1)).alias("n_regions"))
    share = F.col("rev") * 100.0 / F.col("total")
    top_pick = _ranked_pick(agg, "region", "rev", False).crossJoin(stats).where(F.col("total") != 0)
    low_pick = (
        _ranked_pick(agg, "region", "rev", True)
        .crossJoin(stats)
        .where((F.col("total") != 0) & (F.col("n_regions") >= 3))
    )
    top = _insight(
        top_pick, "region", "Medium", "Strongest region",
        F.concat(F.col("region"), F.lit(" holds "), _money(share), F.lit("% of regional revenue.")),
        "Use what works in the strongest region in the others.", "top_region_share_percent", share, 0,
    )
    low = _insight(
        low_pick, "region", "Low", "Weakest region",
        F.concat(F.col("region"), F.lit(" holds only "), _money(share), F.lit("% of regional revenue.")),
        "Check reach, delivery and offers in the weakest region.", "lowest_region_share_percent", share, 1,
    )
    return top.unionByName(low)


def customer_insights(lines: DataFrame) -> DataFrame:
    agg = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("net_sales").alias("rev"), F.count_distinct("order_id").alias("orders"))
        .where(F.col("rev").isNotNull())
    )
    top = _insight(
        _ranked_pick(agg, "customer_id", "rev", False), "customer", "Medium", "Top customer",
        F.concat(
            F.col("customer_id"), F.lit(" spent "), _money(F.col("rev")), F.lit(" over "),
            F.col("orders").cast("string"), F.lit(" orders."),
        ),
        "Look after the most valuable customers with loyalty offers.", "top_customer_revenue", F.col("rev"), 0,
    )
    rep = agg.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("orders") > 1, 1).otherwise(0)).alias("rep"),
    ).where(F.col("n") > 0)
    pct = F.col("rep") * 100.0 / F.col("n")
    repeat = _insight(
        rep, "customer", "Medium", "Repeat customers",
        F.concat(_money(pct), F.lit("% of customers placed more than one order.")),
        "Follow-up offers after the first order can raise the repeat share.",
        "repeat_customer_percent", pct, 1,
    )
    return top.unionByName(repeat)


def profit_insights(lines: DataFrame) -> DataFrame:
    return _from_candidates(global_stats(lines), [(0, c) for c in _profit_candidates()]).drop("_rule")


def return_insight(lines: DataFrame) -> DataFrame:
    return _from_candidates(global_stats(lines), [(0, c) for c in _return_candidates()]).drop("_rule")


def quality_insight(lines: DataFrame, source_columns: list[str]) -> DataFrame:
    stats = global_stats(lines, source_columns)
    return _from_candidates(stats, [(0, c) for c in _quality_candidates(len(source_columns))]).drop("_rule")


# Rule order of the ranked list.
RULE_ORDER = ("revenue", "trend", "product", "category", "region", "customer", "profit", "return", "data_quality")


def all_insights(lines: DataFrame, source_columns: list[str] | None = None) -> DataFrame:
    """Every applicable rule's rows, ranked by priority, rule order and row order.

    The whole-table rules (revenue, profit, returns, data quality) come from
    one aggregate row; the others each group the lines by their own key. A
    rule whose columns are absent contributes nothing; that is decided from
    the columns while the plan is built.
    """
    cols = set(lines.columns)
    source_columns = source_columns or [c for c in lines.columns if c not in ("net_sales", "profit")]
    rank_of = {name: i for i, name in enumerate(RULE_ORDER)}
    has_sales = "net_sales" in cols
    candidates: list[tuple[int, Column]] = []
    if has_sales:
        candidates += [(rank_of["revenue"], c) for c in _revenue_candidates()]
    if "profit" in cols:
        candidates += [(rank_of["profit"], c) for c in _profit_candidates()]
    if "return_status" in cols:
        candidates += [(rank_of["return"], c) for c in _return_candidates()]
    candidates += [(rank_of["data_quality"], c) for c in _quality_candidates(len(source_columns))]
    parts = [_from_candidates(global_stats(lines, source_columns), candidates)]
    grouped: list[tuple[str, Callable[[], DataFrame]]] = []
    if has_sales:
        if "order_date" in cols:
            grouped.append(("trend", lambda: trend_insight(lines)))
        if "product_name" in cols:
            grouped.append(("product", lambda: product_insights(lines)))
        if "category" in cols:
            grouped.append(("category", lambda: category_insight(lines)))
        if "region" in cols:
            grouped.append(("region", lambda: region_insights(lines)))
        if "customer_id" in cols and "order_id" in cols:
            grouped.append(("customer", lambda: customer_insights(lines)))
    parts += [build().withColumn("_rule", F.lit(rank_of[name])) for name, build in grouped]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    prio = F.array_position(F.array(*[F.lit(p) for p in PRIORITY_ORDER]), F.col("priority"))
    # At most two rows per rule: an unpartitioned window over this union is a bounded job.
    w = Window.orderBy(prio, F.col("_rule"), F.col("_row"))
    return (
        union.withColumn("rank", F.row_number().over(w).cast("int"))
        .select(*INSIGHT_COLUMNS, "rank")
        .orderBy("rank")
    )


def insight_counts(insights: DataFrame) -> DataFrame:
    """Insights per priority and per area, in one pass over the insights."""
    pairs = insights.select(
        F.explode(
            F.array(
                F.struct(F.lit("priority").alias("dimension"), F.col("priority").alias("value")),
                F.struct(F.lit("insight_type").alias("dimension"), F.col("insight_type").alias("value")),
            )
        ).alias("p")
    ).select("p.dimension", "p.value")
    return (
        pairs.groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("insights"))
        .orderBy("dimension", "value")
    )


def _strip(df: DataFrame) -> DataFrame:
    return df.select(*INSIGHT_COLUMNS)


def run_revenue_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return _strip(revenue_insights(measured_lines(spark, base_dir)))


def run_trend_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return _strip(trend_insight(measured_lines(spark, base_dir)))


def run_product_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return _strip(product_insights(measured_lines(spark, base_dir)))


def run_category_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return _strip(category_insight(measured_lines(spark, base_dir)))


def run_region_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return _strip(region_insights(measured_lines(spark, base_dir)))


def run_customer_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return _strip(customer_insights(measured_lines(spark, base_dir)))


def run_profit_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return _strip(profit_insights(measured_lines(spark, base_dir)))


def run_return_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return _strip(return_insight(measured_lines(spark, base_dir)))


def run_quality_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = measured_lines(spark, base_dir)
    cols = [c for c in lines.columns if c not in ("net_sales", "profit")]
    return _strip(quality_insight(lines, cols))


def run_all_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_insights(measured_lines(spark, base_dir))


def run_insight_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return insight_counts(all_insights(measured_lines(spark, base_dir)))


NO_INSIGHTS = "no rule applies to the columns and values of this table"


def insight_engine_summary(insights: DataFrame) -> DataFrame:
    """One row: whether there are insights, why or why not, and how many."""
    some = F.col("insight_count") > 0
    return insights.agg(F.count(F.lit(1)).alias("insight_count")).select(
        some.alias("available"),
        F.when(some, "insights were generated").otherwise(NO_INSIGHTS).alias("reason"),
        "insight_count",
    )


def run_insight_engine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return insight_engine_summary(all_insights(measured_lines(spark, base_dir)))


def insight_engine(lines: DataFrame, source_columns: list[str] | None = None) -> dict:
    """Run every rule: availability, the reason when nothing applies, ranked insights and their count."""
    ranked = all_insights(lines, source_columns)
    count = ranked.count()
    return {
        "available": count > 0,
        "reason": None if count else NO_INSIGHTS,
        "insights": ranked,
        "count": count,
    }
