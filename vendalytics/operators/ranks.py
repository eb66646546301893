"""Exact weighted ranks, medians and quantiles without a single-task pass.

An unpartitioned window (``Window.orderBy(v)``) or an exact ``percentile``
aggregate moves every distinct value through one task. Instead, a table of
distinct values with weights is cut into value ranges whose boundaries come
from ``percentile_approx`` (a few hundred numbers collected to the driver, a
fixed-size transfer, so the range of a value never changes between jobs or
task retries). Range totals (one row per range) give each range its offset,
and a running sum inside each range, partitioned by range, gives every value
the exact weight of all smaller values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Grid of approximate boundaries computed in one pass; the number of ranges
# actually used grows with the number of distinct values.
BOUNDARY_GRID = 256
ROWS_PER_RANGE = 1_000_000
APPROX_ACCURACY = 10_000


def _range_index(value: Column, bounds: Sequence[float], lo: int, hi: int) -> Column:
    """Index of the range of ``value``: number of bounds strictly below it (binary tree of CASEs)."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(
        value <= F.lit(bounds[mid]), _range_index(value, bounds, lo, mid)
    ).otherwise(_range_index(value, bounds, mid + 1, hi))


def _pick_bounds(n, cuts) -> list:
    if not n or not cuts:
        return []
    ranges = min(BOUNDARY_GRID, max(1, math.ceil(n / ROWS_PER_RANGE)))
    if ranges == 1:
        return []
    step = BOUNDARY_GRID / ranges
    picked = [cuts[int(round(step * i)) - 1] for i in range(1, ranges)]
    return sorted(set(v for v in picked if v is not None))


def range_boundaries(values: DataFrame, value: str) -> list:
    """Sorted distinct approximate cut points splitting ``values`` into ranges of bounded size."""
    return range_boundaries_of(values, [value])[value]


def range_boundaries_of(values: DataFrame, columns: list[str]) -> dict[str, list]:
    """Range boundaries of several columns of one table, computed in a single pass."""
    grid = [i / BOUNDARY_GRID for i in range(1, BOUNDARY_GRID)]
    measures = []
    for i, c in enumerate(columns):
        measures += [
            F.count(F.col(c)).alias(f"n{i}"),
            F.percentile_approx(c, grid, APPROX_ACCURACY).alias(f"cuts{i}"),
        ]
    row = values.agg(*measures).first()
    return {c: _pick_bounds(row[f"n{i}"], row[f"cuts{i}"]) for i, c in enumerate(columns)}


def with_weight_before(
    weighted: DataFrame, value: str, weight: str, bounds: list | None = None
) -> DataFrame:
    """Add ``before`` = total weight of strictly smaller values.

    ``weighted`` holds one row per distinct non-null ``value`` with its
    ``weight`` (a count of rows holding it). ``bounds`` are range boundaries
    of the values (computed here when not given); any boundaries give exact
    results, balanced ones spread the work evenly.
    """
    if bounds is None:
        bounds = range_boundaries(weighted, value)
    tagged = weighted.withColumn(
        "_range", _range_index(F.col(value), bounds, 0, len(bounds)) if bounds else F.lit(0)
    )
    totals = tagged.groupBy("_range").agg(F.sum(weight).alias("_range_total"))
    # At most BOUNDARY_GRID rows: an unpartitioned window here is a bounded job.
    offsets = totals.select(
        "_range",
        F.coalesce(
            F.sum("_range_total").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn(
            "before",
            (F.col("_offset") + F.coalesce(F.sum(weight).over(within), F.lit(0))).cast("long"),
        )
        .drop("_range", "_offset")
    )


def value_weights(df: DataFrame, value: str, weight: str | None = None) -> DataFrame:
    """Distinct non-null values of ``df[value]`` with their total weight (row count by default)."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(w.cast("long").alias("weight"))
    )


def _grouped_range(group: str, value: str, bounds: dict) -> Column:
    chain = None
    for g, b in bounds.items():
        if not b:
            continue
        idx = _range_index(F.col(value), b, 0, len(b))
        cond = F.col(group) == F.lit(g)
        chain = F.when(cond, idx) if chain is None else chain.when(cond, idx)
    return chain.otherwise(F.lit(0)) if chain is not None else F.lit(0)


def with_weight_before_grouped(
    weighted: DataFrame, group: str, value: str, weight: str, bounds: dict
) -> DataFrame:
    """:func:`with_weight_before` for several independent value sets at once.

    ``weighted`` holds one row per (``group``, distinct ``value``); ranks are
    taken within each group. ``bounds`` maps a group to its range boundaries.
    The offsets table has at most groups x BOUNDARY_GRID rows.
    """
    tagged = weighted.withColumn("_range", _grouped_range(group, value, bounds))
    totals = tagged.groupBy(group, "_range").agg(F.sum(weight).alias("_range_total"))
    offsets = totals.select(
        group,
        "_range",
        F.coalesce(
            F.sum("_range_total").over(
                Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.join(F.broadcast(offsets), [group, "_range"])
        .withColumn(
            "before",
            (F.col("_offset") + F.coalesce(F.sum(weight).over(within), F.lit(0))).cast("long"),
        )
        .drop("_range", "_offset")
    )


def grouped_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], bounds: dict | None = None
) -> DataFrame:
    """Exact linear-interpolation quantiles of several numeric columns in one plan.

    Returns one row per column: ``measure`` (the column name) and ``q<i>``
    per probability; all 0 for a column without values. With n sorted values
    v0..vn-1 and h = p(n - 1), the quantile is v[floor h] + (h - floor h)
    (v[ceil h] - v[floor h]).
    """
    spark = df.sparkSession
    if bounds is None:
        bounds = range_boundaries_of(df, list(columns))
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("m")
    ).select("m.measure", "m.v")
    vw = long.where(F.col("v").isNotNull()).groupBy("measure", "v").agg(F.count(F.lit(1)).alias("weight"))
    ranked = with_weight_before_grouped(vw, "measure", "v", "weight", bounds)
    n = vw.groupBy("measure").agg(F.sum("weight").cast("long").alias("_n"))
    probs_df = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "qi int, p double")
    # groups x probabilities rows: a bounded table, broadcast to the ranked values.
    pos = (
        n.crossJoin(F.broadcast(probs_df))
        .withColumn("h", F.col("p") * (F.col("_n") - 1))
        .select("measure", "qi", "h", F.floor("h").cast("long").alias("lo"), F.ceil("h").cast("long").alias("hi"))
    )

    def value_at(idx: str, out: str) -> DataFrame:
        p = pos.select(F.col("measure").alias("_m"), "qi", idx)
        cond = (
            (F.col("measure") == F.col("_m"))
            & (F.col(idx) >= F.col("before"))
            & (F.col(idx) < F.col("before") + F.col("weight"))
        )
        return ranked.join(F.broadcast(p), cond).select(F.col("_m").alias("measure"), "qi", F.col("v").alias(out))

    per_q = (
        pos.join(value_at("lo", "v_lo"), ["measure", "qi"], "left")
        .join(value_at("hi", "v_hi"), ["measure", "qi"], "left")
        .select(
            "measure",
            "qi",
            (F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"),
        )
    )
    wide = per_q.groupBy("measure").pivot("qi", list(range(len(probs)))).agg(F.first("q"))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(columns)], "_pos int, measure string")
    return (
        names.join(F.broadcast(wide), "measure", "left")
        .orderBy("_pos")
        .select(
            "measure",
            *[F.coalesce(F.col(str(i)), F.lit(0.0)).cast("double").alias(f"q{i}") for i in range(len(probs))],
        )
    )


def interpolated_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], bounds: list | None = None
) -> DataFrame:
    """One row with column ``q<i>`` per probability: linear-interpolation quantiles of ``value``
    (0 when there are no values)."""
    grouped = grouped_quantiles(df, [value], probs, None if bounds is None else {value: bounds})
    return grouped.drop("measure")


def median(df: DataFrame, value: str) -> DataFrame:
    """One row, column ``median``: mean of the two middle values (null when there are none)."""
    vw = value_weights(df, value)
    ranked = with_weight_before(vw, value, "weight")
    n = vw.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("_n"))
    mids = n.select(
        F.floor((F.col("_n") - 1) / 2).cast("long").alias("lo"),
        F.floor(F.col("_n") / 2).cast("long").alias("hi"),
        "_n",
    )
    picked = ranked.crossJoin(F.broadcast(mids)).select(
        F.when(
            (F.col("lo") >= F.col("before")) & (F.col("lo") < F.col("before") + F.col("weight")),
            F.col(value),
        ).alias("v_lo"),
        F.when(
            (F.col("hi") >= F.col("before")) & (F.col("hi") < F.col("before") + F.col("weight")),
            F.col(value),
        ).alias("v_hi"),
    )
    return picked.agg(
        ((F.max("v_lo").cast("double") + F.max("v_hi").cast("double")) / 2).alias("median")
    )


def prior_max(df: DataFrame, order: str, value: str, out: str = "prior_max") -> DataFrame:
    """For each ``order`` of ``df``: ``out`` = max of ``value`` over rows whose ``order`` is strictly smaller.

    ``order`` must be numeric (e.g. epoch microseconds). Works on the distinct
    ``order`` values with the same value ranges as :func:`with_weight_before`,
    so no task sees more than one range.
    """
    per = df.groupBy(order).agg(F.max(value).alias("_vmax"))
    bounds = range_boundaries(per, order)
    tagged = per.withColumn(
        "_range", _range_index(F.col(order), bounds, 0, len(bounds)) if bounds else F.lit(0)
    )
    totals = tagged.groupBy("_range").agg(F.max("_vmax").alias("_range_max"))
    offsets = totals.select(
        "_range",
        F.max("_range_max")
        .over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .select(order, F.greatest(F.col("_offset"), F.max("_vmax").over(within)).alias(out))
    )
