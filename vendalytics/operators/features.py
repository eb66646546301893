"""Features joined back to every line: order value flag, customer, RFM, product and region.

Each feature family is one aggregate per key (with map-side partial
aggregation) joined back to the lines with one left join. The join splits
hot keys - one customer with a large share of all lines - using the per-key
line counts the aggregate already carries, and spreads lines with a null key
(which get null features) instead of hashing them to one partition; see
:func:`vendalytics.operators.aggregates.skew_safe_left_join`. Adaptive
execution may still turn a join into a broadcast join once it has measured a
small side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalytics.operators.aggregates import skew_safe_left_join
from vendalytics.session import MOST_BROADCAST_ROWS, stage_table
from vendalytics.operators.ranks import median, range_boundaries_of, value_weights, with_weight_before

SECONDS_PER_DAY = 86_400


def whole_days(later: Column, earlier: Column) -> Column:
    """Whole elapsed 24-hour periods from ``earlier`` to ``later`` (floored).

    ``timestampdiff`` on zone-less timestamps does not depend on the session
    time zone, so a daylight-saving change never adds or removes an hour.
    """
    seconds = F.timestamp_diff("SECOND", earlier.cast("timestamp_ntz"), later.cast("timestamp_ntz"))
    return F.floor(seconds / SECONDS_PER_DAY).cast("int")


def attach_by_key(
    lines: DataFrame,
    features: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    weight: str | None = None,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Left-join per-key ``features`` (one row per key) onto ``lines``.

    ``weight`` names a column of ``features`` holding each key's number of
    lines (it may also be one of the features); hot keys are then split
    across several tasks (see :func:`skew_safe_left_join`), and lines with a
    null key, which get null features, are spread instead of hashing to one
    partition. ``weights`` optionally gives (key, weight) from a cheaper table.
    That table, or else ``features``, is a stored one and is counted first: up to
    ``MOST_BROADCAST_ROWS`` keys are broadcast, and the lines are not shuffled.
    """
    if weight is None:
        joined = lines.join(features, key, "left")
    elif (features if weights is None else weights).count() <= MOST_BROADCAST_ROWS:
        joined = lines.join(F.broadcast(features), key, "left")
    else:
        table = features
        weight_col = weight
        if weights is None and weight in feature_cols:
            weight_col = "_line_weight"
            table = features.withColumn(weight_col, F.col(weight))
        joined = skew_safe_left_join(lines, table, key, weight_col, weights=weights)
    return joined.select(*lines.columns, *feature_cols)


# --- order value -------------------------------------------------------------------------


def add_order_value_flag(lines: DataFrame, value_col: str = "net_sales") -> DataFrame:
    """order_value = the line's value; is_high_value_order = 1 when it exceeds the table median."""
    out = lines.withColumn("order_value", F.col(value_col).cast("double"))
    med = median(out, "order_value")
    return (
        out.crossJoin(F.broadcast(med))
        .withColumn(
            "is_high_value_order",
            F.coalesce((F.col("order_value") > F.col("median")).cast("int"), F.lit(0)),
        )
        .drop("median")
    )


# --- customer ----------------------------------------------------------------------------

CUSTOMER_FEATURES = (
    "customer_order_count",
    "customer_total_spend",
    "customer_avg_order_value",
    "first_order_date",
    "last_order_date",
    "customer_lifetime_days",
    "is_repeat_customer",
)


def customer_feature_table(lines: DataFrame, value_col: str = "net_sales") -> DataFrame:
    """Per customer over dated lines: lines, spend, mean spend, first/last date, lifetime, repeat flag."""
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    agg = dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("customer_order_count"),
        F.sum(value_col).cast("double").alias("customer_total_spend"),
        F.avg(value_col).cast("double").alias("customer_avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return agg.withColumns(
        {
            "customer_lifetime_days": whole_days(F.col("last_order_date"), F.col("first_order_date")),
            "is_repeat_customer": (F.col("customer_order_count") > 1).cast("int"),
        }
    ).select("customer_id", *CUSTOMER_FEATURES)


def add_customer_features(lines: DataFrame, value_col: str = "net_sales") -> DataFrame:
    # The per-customer table is read three times by the skew-safe join: staged once.
    table = stage_table(customer_feature_table(lines, value_col), "customer-features")
    return attach_by_key(lines, table, "customer_id", CUSTOMER_FEATURES, "customer_order_count")


# --- RFM on lines ------------------------------------------------------------------------

RFM_FEATURES = ("recency_days", "frequency", "monetary")
RFM_SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score", "rfm_score", "rfm_segment")


def rfm_customer_table(
    lines: DataFrame, value_col: str = "net_sales", reference_time=None
) -> DataFrame:
    """Per customer: recency from the day after the latest order, frequency in lines, monetary total.

    Also carries ``line_weight``: the number of lines of the customer (dated
    or not), which is how many lines carry these values.
    """
    known = lines.where(F.col("customer_id").isNotNull())
    dated = F.col("order_date").isNotNull()
    agg = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("line_weight"),
        F.count(F.when(dated, F.lit(1))).alias("frequency"),
        F.sum(F.when(dated, F.col(value_col))).cast("double").alias("monetary"),
        F.max("order_date").alias("_last"),
    ).where(F.col("frequency") > 0)
    if reference_time is None:
        ref = agg.agg((F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("_ref"))
    else:
        ref = agg.sparkSession.range(1).select(F.lit(reference_time).cast("timestamp_ntz").alias("_ref"))
    return (
        agg.crossJoin(F.broadcast(ref))
        .withColumn("recency_days", whole_days(F.col("_ref"), F.col("_last")))
        .select("customer_id", "line_weight", *RFM_FEATURES)
    )


def add_rfm_features(lines: DataFrame, value_col: str = "net_sales", reference_time=None) -> DataFrame:
    table = stage_table(rfm_customer_table(lines, value_col, reference_time), "rfm-customers")
    return attach_by_key(lines, table, "customer_id", RFM_FEATURES, "line_weight")


def _exact_score(r2: Column, n: Column) -> Column:
    """ceil(5 r2 / (2n)) in integer arithmetic, clipped to 1..5."""
    raw = F.floor((F.lit(5) * r2 + 2 * n - 1) / (2 * n))
    return F.least(F.greatest(raw, F.lit(1)), F.lit(5)).cast("int")


def _measure_scores(table: DataFrame, measure: str, reverse: bool, bounds: list) -> DataFrame:
    """The greatest value of ``measure`` with each score over lines (customers weighted by lines): five rows at most."""
    vw = value_weights(table, measure, "line_weight")
    ranked = with_weight_before(vw, measure, "weight", bounds)
    stats = vw.agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("_n"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    r2 = 2 * F.col("before") + F.col("weight") + 1
    if reverse:
        r2 = 2 * F.col("_n") + 2 - r2
    score = (
        F.when(F.col("_n") < 2, F.lit(None).cast("int"))
        .when(F.col("_distinct") < 2, F.lit(3))
        .otherwise(_exact_score(r2, F.col("_n")))
    )
    return ranked.crossJoin(F.broadcast(stats)).groupBy(score.alias("score")).agg(F.max(measure).cast("double").alias("up_to")).select(
        F.lit(measure).alias("measure"), "score", "up_to")


def segment_band(score: Column) -> Column:
    """Name of the RFM band of a 3..15 score; null or low scores are 'Insufficient Data'."""
    return (
        F.when(score >= 13, "High RFM Score")
        .when(score >= 9, "Medium RFM Score")
        .when(score >= 6, "Low RFM Score")
        .otherwise("Insufficient Data")
    )


def rfm_score_table(table: DataFrame) -> DataFrame:
    """Per customer: recency, frequency and monetary scores by percent rank over lines.

    With n lines holding a value, b lines with a smaller value and e with an
    equal one, r = 2b + e + 1 is twice the average rank and the score is
    ceil(5r / 2n) computed exactly (recency uses 2n + 2 - r). Fewer than two
    lines give null scores; fewer than two distinct values give 3.
    """
    # One pass over the customers gives the value ranges of all three measures.
    bounds = range_boundaries_of(table, list(RFM_FEATURES))
    cuts = reduce(DataFrame.union, [_measure_scores(table, m, m == "recency_days", bounds[m]) for m in RFM_FEATURES])
    # Scores rise or fall with the value, so few bounds decide them.
    scores = {m: F.lit(None).cast("int") for m in RFM_FEATURES}
    for cut in sorted(cuts.collect(), key=lambda c: c.up_to, reverse=True):
        scores[cut.measure] = F.when(F.col(cut.measure) <= cut.up_to, F.lit(cut.score).cast("int")).otherwise(scores[cut.measure])
    scored = table.withColumns({name: scores[m] for name, m in zip(RFM_SCORE_COLUMNS, RFM_FEATURES)})
    total = F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")
    return scored.select(
        "customer_id",
        "line_weight",
        *RFM_FEATURES,
        "recency_score",
        "frequency_score",
        "monetary_score",
        total.cast("int").alias("rfm_score"),
        segment_band(total).alias("rfm_segment"),
    )


def add_rfm_scores(lines: DataFrame, value_col: str = "net_sales", reference_time=None) -> DataFrame:
    """Attach RFM features and scores to every line (null features for unknown customers)."""
    # Read by the range boundaries, three value tables, the hot-key list and
    # the scores: written once so the lines are aggregated once.
    customers = stage_table(rfm_customer_table(lines, value_col, reference_time), "rfm-customers")
    scores = rfm_score_table(customers)
    cols = RFM_FEATURES + RFM_SCORE_COLUMNS
    out = attach_by_key(
        lines, scores, "customer_id", cols, "line_weight", weights=customers.select("customer_id", "line_weight")
    )
    return out.withColumn("rfm_segment", F.coalesce("rfm_segment", F.lit("Insufficient Data")))


# --- product and region ------------------------------------------------------------------


def group_feature_table(lines: DataFrame, key: str, prefix: str, value_col: str = "net_sales") -> DataFrame:
    """Per non-null key: line count, total (0 when all null) and mean of the value."""
    return (
        lines.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias(f"{prefix}_order_count"),
            F.coalesce(F.sum(value_col), F.lit(0.0)).cast("double").alias(f"{prefix}_total_sales"),
            F.avg(value_col).cast("double").alias(f"{prefix}_average_order_value"),
        )
    )


PRODUCT_FEATURES = ("product_order_count", "product_total_sales", "product_average_order_value")
REGION_FEATURES = ("region_order_count", "region_total_sales", "region_average_order_value")


def add_product_features(lines: DataFrame, value_col: str = "net_sales") -> DataFrame:
    table = stage_table(group_feature_table(lines, "product_id", "product", value_col), "product-features")
    return attach_by_key(lines, table, "product_id", PRODUCT_FEATURES, "product_order_count")


def add_region_features(lines: DataFrame, value_col: str = "net_sales") -> DataFrame:
    table = stage_table(group_feature_table(lines, "region", "region", value_col), "region-features")
    return attach_by_key(lines, table, "region", REGION_FEATURES, "region_order_count")
