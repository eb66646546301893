"""RFM customer segmentation by quantile cuts over customers.

Unlike the per-line RFM features, each known customer counts once here:
frequency is distinct orders, the reference time is the latest order itself
(no day added), and scores come from the 20/40/60/80 % cut points of the
customers' values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.operators.aggregates import sum_or_zero, with_share_of_total
from vendalytics.operators.features import whole_days
from vendalytics.operators.ranks import grouped_quantiles
from vendalytics.plans.common import LINES_CTE_SQL, measured_lines
from vendalytics.session import stage_table

PROBS = (0.2, 0.4, 0.6, 0.8)
MEASURES = ("recency_days", "frequency", "monetary")
CUT_COLUMNS = ("q20", "q40", "q60", "q80")


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Per known customer over dated lines: last order, recency, distinct orders, revenue."""
    agg = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("frequency"),
            sum_or_zero("net_sales").alias("monetary"),
        )
    )
    ref = agg.agg(F.max("last_order_date").alias("_ref"))
    return (
        agg.crossJoin(F.broadcast(ref))
        .select(
            "customer_id",
            "last_order_date",
            whole_days(F.col("_ref"), F.col("last_order_date")).alias("recency_days"),
            "frequency",
            "monetary",
        )
        .orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
    )


_CUSTOMER_RFM_CTE_SQL = (
    LINES_CTE_SQL
    + ", c AS (SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(DISTINCT order_id) AS frequency, "
    "SUM(COALESCE(net_sales, 0)) AS monetary FROM l WHERE customer_id IS NOT NULL AND order_date IS NOT NULL "
    "GROUP BY customer_id), r AS (SELECT MAX(last_order_date) AS ref FROM c), "
    "cr AS (SELECT customer_id, last_order_date, "
    "CAST(floor(epoch(r.ref - last_order_date) / 86400) AS INTEGER) AS recency_days, frequency, monetary "
    "FROM c, r)\n"
)
CUSTOMER_RFM_SQL = _CUSTOMER_RFM_CTE_SQL + "SELECT * FROM cr ORDER BY monetary DESC, customer_id"


def rfm_quantile_cuts(rfm: DataFrame) -> DataFrame:
    """Exact interpolated 20/40/60/80 % cuts of each RFM measure over customers, in one plan."""
    q = grouped_quantiles(rfm, list(MEASURES), PROBS)
    return q.select("measure", *[F.col(f"q{i}").alias(name) for i, name in enumerate(CUT_COLUMNS)])


RFM_QUANTILE_CUTS_SQL = _CUSTOMER_RFM_CTE_SQL + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, "
    + ", ".join(
        f"COALESCE(quantile_cont({m}, {p}), 0) AS q{int(p * 100)}" for p in PROBS
    )
    + " FROM cr"
    for m in MEASURES
)


def approx_rfm_cuts(rfm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate cuts by ``percentile_approx`` (rank error 1/accuracy of n); 0 when empty."""
    parts = []
    for measure in MEASURES:
        q = rfm.agg(F.percentile_approx(F.col(measure).cast("double"), list(PROBS), accuracy).alias("a"))
        parts.append(
            q.select(
                F.lit(measure).alias("measure"),
                *[
                    F.coalesce(F.col("a")[i], F.lit(0.0)).cast("double").alias(name)
                    for i, name in enumerate(CUT_COLUMNS)
                ],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _cuts_row(cuts: DataFrame) -> DataFrame:
    """The three cut rows as one row of twelve columns (one aggregate over three rows)."""
    return cuts.agg(
        *[
            F.max(F.when(F.col("measure") == measure, F.col(c))).alias(f"{short}_{c}")
            for measure, short in zip(MEASURES, ("r", "f", "m"))
            for c in CUT_COLUMNS
        ]
    )


def _score_low_is_good(v: Column, prefix: str) -> Column:
    q = [F.col(f"{prefix}_{c}") for c in CUT_COLUMNS]
    return (
        F.when(v <= q[0], 5).when(v <= q[1], 4).when(v <= q[2], 3).when(v <= q[3], 2).otherwise(1)
    )


def _score_high_is_good(v: Column, prefix: str) -> Column:
    q = [F.col(f"{prefix}_{c}") for c in CUT_COLUMNS]
    return (
        F.when(v <= q[0], 1).when(v <= q[1], 2).when(v <= q[2], 3).when(v <= q[3], 4).otherwise(5)
    )


def segment_name(r: Column, f: Column, m: Column) -> Column:
    """Named RFM segment of 1..5 scores, first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 4), "Loyal Customers")
        .when((r >= 4) & (f >= 2), "Potential Loyalists")
        .when((r >= 4) & (f == 1), "New Customers")
        .when((r == 3) & (f <= 2), "Needs Attention")
        .when((r == 2) & (f >= 3), "At Risk")
        .when((r <= 2) & (f <= 2), "Lost Customers")
        .otherwise("Regular Customers")
    )


def customer_segments(rfm: DataFrame, cuts: DataFrame | None = None) -> DataFrame:
    """Score each customer on the quantile cuts and name its segment."""
    cuts = cuts if cuts is not None else rfm_quantile_cuts(rfm)
    scored = rfm.crossJoin(F.broadcast(_cuts_row(cuts))).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score_low_is_good(F.col("recency_days"), "r").cast("int").alias("r_score"),
        _score_high_is_good(F.col("frequency"), "f").cast("int").alias("f_score"),
        _score_high_is_good(F.col("monetary"), "m").cast("int").alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "*",
        (r + f + m).cast("int").alias("rfm_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_code"),
        segment_name(r, f, m).alias("segment"),
    )


CUSTOMER_SEGMENTS_SQL = (
    _CUSTOMER_RFM_CTE_SQL
    + ", q AS (SELECT "
    + ", ".join(
        f"COALESCE(quantile_cont({m}, {p}), 0) AS {s}{int(p * 100)}"
        for m, s in zip(MEASURES, ("r", "f", "m"))
        for p in PROBS
    )
    + " FROM cr), s AS (SELECT customer_id, recency_days, frequency, monetary, "
    "CASE WHEN recency_days <= r20 THEN 5 WHEN recency_days <= r40 THEN 4 WHEN recency_days <= r60 THEN 3 "
    "WHEN recency_days <= r80 THEN 2 ELSE 1 END AS r_score, "
    "CASE WHEN frequency <= f20 THEN 1 WHEN frequency <= f40 THEN 2 WHEN frequency <= f60 THEN 3 "
    "WHEN frequency <= f80 THEN 4 ELSE 5 END AS f_score, "
    "CASE WHEN monetary <= m20 THEN 1 WHEN monetary <= m40 THEN 2 WHEN monetary <= m60 THEN 3 "
    "WHEN monetary <= m80 THEN 4 ELSE 5 END AS m_score FROM cr, q)\n"
    "SELECT *, r_score + f_score + m_score AS rfm_score, "
    "CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code, "
    "CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions' "
    "WHEN r_score >= 3 AND f_score >= 4 THEN 'Loyal Customers' "
    "WHEN r_score >= 4 AND f_score >= 2 THEN 'Potential Loyalists' "
    "WHEN r_score >= 4 AND f_score = 1 THEN 'New Customers' "
    "WHEN r_score = 3 AND f_score <= 2 THEN 'Needs Attention' "
    "WHEN r_score = 2 AND f_score >= 3 THEN 'At Risk' "
    "WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost Customers' ELSE 'Regular Customers' END AS segment "
    "FROM s"
)


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: customers, total/mean monetary, mean frequency and recency, revenue share."""
    agg = segments.groupBy("segment").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("monetary").cast("double").alias("total_monetary"),
        F.avg("monetary").cast("double").alias("avg_monetary"),
        F.avg("frequency").cast("double").alias("avg_frequency"),
        F.avg("recency_days").cast("double").alias("avg_recency_days"),
    )
    return with_share_of_total(agg, "total_monetary", "revenue_percent").orderBy(
        F.col("total_monetary").desc(), F.col("segment").asc()
    )


SEGMENT_SUMMARY_SQL = (
    "WITH seg AS (" + CUSTOMER_SEGMENTS_SQL + "), t AS (SELECT SUM(monetary) AS total FROM seg)\n"
    "SELECT segment, COUNT(DISTINCT customer_id) AS customer_count, SUM(monetary) AS total_monetary, "
    "AVG(monetary) AS avg_monetary, AVG(frequency) AS avg_frequency, AVG(recency_days) AS avg_recency_days, "
    "CASE WHEN MAX(t.total) = 0 THEN 0.0 ELSE 100.0 * SUM(monetary) / MAX(t.total) END AS revenue_percent "
    "FROM seg, t GROUP BY segment ORDER BY total_monetary DESC, segment"
)


def segment_distribution(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.col("customer_count").desc(), F.col("segment").asc())
    )


SEGMENT_DISTRIBUTION_SQL = (
    "WITH seg AS (" + CUSTOMER_SEGMENTS_SQL + ")\n"
    "SELECT segment, COUNT(*) AS customer_count FROM seg GROUP BY segment "
    "ORDER BY customer_count DESC, segment"
)


def staged_customer_rfm(lines: DataFrame) -> DataFrame:
    """:func:`customer_rfm` written once to the shared checkpoint folder and read back.

    Cuts, scores, summaries and distributions each read the customer table
    several times; staging it means the lines are aggregated once.
    """
    return stage_table(customer_rfm(lines), "customer-rfm")


def run_customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_rfm(measured_lines(spark, base_dir))


def run_rfm_quantile_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_quantile_cuts(staged_customer_rfm(measured_lines(spark, base_dir)))


def run_approx_rfm_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_rfm_cuts(staged_customer_rfm(measured_lines(spark, base_dir)))


def run_customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_segments(staged_customer_rfm(measured_lines(spark, base_dir)))


def run_segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_summary(customer_segments(staged_customer_rfm(measured_lines(spark, base_dir))))


def run_segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_distribution(customer_segments(staged_customer_rfm(measured_lines(spark, base_dir))))


def segment_migration(lines: DataFrame) -> DataFrame:
    """Customers by quarter, segment at the quarter before (null if not known then) and segment at its end.

    Every calendar quarter from the first to the last order is scored anew from
    the lines up to its end, so the number of passes is that of the quarters.
    """
    dated = stage_table(
        lines.where(F.col("order_date").isNotNull()).select(
            "customer_id", "order_id", "order_date", "net_sales",
            (F.year("order_date") * 4 + F.quarter("order_date") - 1).alias("quarter")), "dated-lines")
    first, last = dated.agg(F.min("quarter"), F.max("quarter")).first()
    # Without any dated line one empty quarter gives the result its columns.
    quarters = range(first, last + 1) if first is not None else [0]
    ends = stage_table(reduce(DataFrame.unionByName, [
        customer_segments(staged_customer_rfm(dated.where(F.col("quarter") <= q))).select(
            F.lit(q).alias("quarter"), "customer_id", F.col("segment").alias("to_segment")) for q in quarters
    ]), "quarter-segments")
    before = ends.select((F.col("quarter") + 1).alias("quarter"), "customer_id", F.col("to_segment").alias("from_segment"))
    name = F.format_string("%d-Q%d", F.floor(F.col("quarter") / 4), F.col("quarter") % 4 + 1)
    return (
        ends.join(before, ["quarter", "customer_id"], "left")
        .groupBy(name.alias("quarter"), "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def run_segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    return segment_migration(measured_lines(spark, base_dir))


def customer_segmentation(
    lines: DataFrame, rfm: DataFrame | None = None, segments: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Segmentation results: customer RFM, cuts, segments, summary and distribution.

    ``rfm`` and ``segments`` may be given when already computed (for
    instance persisted once for a publish of every result).
    """
    rfm = rfm if rfm is not None else customer_rfm(lines)
    cuts = rfm_quantile_cuts(rfm)
    segments = segments if segments is not None else customer_segments(rfm, cuts)
    return {
        "customer_rfm": rfm,
        "rfm_quantile_cuts": cuts,
        "customer_segments": segments,
        "segment_summary": segment_summary(segments),
        "segment_distribution": segment_distribution(segments),
    }


def segmentation_summary(lines: DataFrame) -> dict:
    """Segmentation with availability: whether it could run, why not, and its results.

    It needs customer ids, order dates and a sales column, and at least one
    customer with a dated line.
    """
    missing = [c for c in ("customer_id", "order_date", "net_sales") if c not in lines.columns]
    if missing:
        return {"available": False, "reason": f"missing columns: {', '.join(missing)}", "results": {}}
    results = customer_segmentation(lines)
    if results["customer_rfm"].isEmpty():
        return {"available": False, "reason": "no customer has a dated line", "results": results}
    return {"available": True, "reason": None, "results": results}
