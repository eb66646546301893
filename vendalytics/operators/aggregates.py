"""Aggregate helpers shared by the analytic suites.

Every helper is a DataFrame plan: partial (map-side) aggregation before the
shuffle, one-row totals attached by a broadcast cross join (a single row is a
proven size bound), and top-k by ``orderBy(...).limit(k)``, which Spark runs
as a per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_or_zero(c: Column | str) -> Column:
    """Sum where nulls count as 0 (so an all-null group sums to 0)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(F.coalesce(col, F.lit(0.0)))


def with_share_of_total(
    df: DataFrame, value: str, share: str, total_alias: str = "__total", total: DataFrame | None = None
) -> DataFrame:
    """Add ``share`` = 100 x value / sum(value over df), 0 when that sum is 0.

    The total is a one-row aggregate broadcast to every partition, so no
    single task ever sees all rows. ``total`` may give that one-row frame
    (one column) computed more cheaply, e.g. as a sum over the lines the
    grouped ``df`` came from, instead of aggregating ``df`` a second time.
    """
    if total is None:
        total = df.agg(F.sum(value).alias(total_alias))
    else:
        total = total.select(F.col(total.columns[0]).alias(total_alias))
    joined = df.crossJoin(F.broadcast(total))
    pct = F.when(
        F.col(total_alias) == 0, F.lit(0.0)
    ).otherwise(F.col(value) * 100.0 / F.col(total_alias))
    return joined.withColumn(share, F.coalesce(pct, F.lit(0.0))).drop(total_alias)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def null_cell_count(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Column expression: number of null cells of the listed columns in one row."""
    cols = list(columns if columns is not None else df.columns)
    if not cols:
        return F.lit(0).cast("long")
    expr = None
    for c in cols:
        term = F.col(c).isNull().cast("long")
        expr = term if expr is None else expr + term
    return expr


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    weight: str,
    partitions: int | None = None,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``right`` (one row per key) onto ``left``, splitting hot keys.

    ``weight`` is a column of ``right`` giving how many ``left`` rows each key
    is expected to have. A key whose weight exceeds an average partition's
    share (total / P) is hot; there can be at most P such keys, so the hot-key
    table is broadcast with a proven bound. A hot key's row is replicated
    ceil(weight x P / total) times and its ``left`` rows are spread over the
    replicas by a hash of the row, so no task receives more than about one
    partition's share. Rows with a null key are spread over P salts (they
    match nothing). The ``weight`` column is not added to the output.

    ``weights`` may give the (key, weight) pairs as a separate, cheaper table
    than ``right`` (for instance the aggregate ``right`` was scored from), so
    an expensive ``right`` is computed once.
    """
    spark = left.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = weights if weights is not None else right.select(key, weight)
    total = source.agg(F.sum(weight).alias("_total"))
    hot = (
        source.crossJoin(F.broadcast(total))
        .where(F.col(weight) * p > F.col("_total"))
        .select(F.col(key).alias("_hot_key"), F.ceil(F.col(weight) * p / F.col("_total")).cast("int").alias("_reps"))
    )
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = (
        left.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
        .withColumn(
            "_salt",
            F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(p)))
            .otherwise(F.pmod(row_hash, F.coalesce(F.col("_reps"), F.lit(1))))
            .cast("int"),
        )
        .drop("_hot_key", "_reps")
    )
    salted_right = (
        right.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_reps"), F.lit(1)) - 1)))
        .drop("_hot_key", "_reps", *([weight] if weight in right.columns else []))
    )
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")
