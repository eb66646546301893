"""Column and dataset profiles of a raw table.

All per-column measures come from one aggregate pass. Exact distinct counts
use one unpivot to (column, value) pairs, de-duplicated with map-side
partial aggregation and counted per column, instead of one COUNT(DISTINCT)
per column (which Spark would plan as an Expand of the whole table per
column). ``approx_column_distinct`` is the HyperLogLog variant for very
large tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalytics.functions.parse import is_boolean_text, is_plain_number, parse_date
from vendalytics.functions.text import trim_ws
from vendalytics.operators.clean import count_copies

DATE_LIKE_SHARE = 0.8
TYPE_ORDER = ("numeric", "date-like", "categorical", "boolean")


def _dtype_name(dt) -> str:
    s = dt.simpleString()
    return "timestamp" if s.startswith("timestamp") else s


def _type_measures(name: str, dtype: str) -> list[Column]:
    c = F.col(name)
    if dtype != "string":
        return []
    present = c.isNotNull() & (trim_ws(c) != "")
    return [
        F.sum(present.cast("long")).alias(f"{name}__m"),
        F.sum((present & is_boolean_text(c)).cast("long")).alias(f"{name}__b"),
        F.sum((present & is_plain_number(c)).cast("long")).alias(f"{name}__n"),
        F.sum((present & parse_date(c).isNotNull()).cast("long")).alias(f"{name}__d"),
    ]


def _detected(name: str, dtype: str) -> Column:
    if dtype in ("timestamp", "date"):
        return F.lit("date-like")
    if dtype in ("boolean",):
        return F.lit("boolean")
    if dtype != "string":
        return F.lit("numeric")
    m, b, n, d = (F.col(f"{name}__{k}") for k in ("m", "b", "n", "d"))
    return (
        F.when(F.coalesce(m, F.lit(0)) == 0, "categorical")
        .when(b == m, "boolean")
        .when(n == m, "numeric")
        .when(d >= m * DATE_LIKE_SHARE, "date-like")
        .otherwise("categorical")
    )


def exact_distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, distinct_count) of non-null values, exact; one shuffle for all columns."""
    cols = columns if columns is not None else df.columns
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count bigint")
    pairs = _column_value_pairs(df, list(cols)).where(F.col("v").isNotNull())
    return (
        pairs.distinct()
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
        .select(F.col("k").alias("column_name"), "distinct_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: stored type, missing count and percent, distinct values, detected type."""
    fields = [(f.name, _dtype_name(f.dataType)) for f in df.schema.fields]
    measures = [F.count(F.lit(1)).alias("__rows")]
    for name, dtype in fields:
        measures.append(F.sum(F.col(name).isNull().cast("long")).alias(f"{name}__null"))
        measures += _type_measures(name, dtype)
    agg = df.agg(*measures)
    per_col = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.lit(name).alias("column_name"),
                        F.lit(dtype).alias("dtype"),
                        F.coalesce(F.col(f"{name}__null"), F.lit(0)).alias("missing_count"),
                        F.when(
                            F.col("__rows") > 0,
                            F.round(F.col(f"{name}__null") * 100.0 / F.col("__rows"), 2),
                        ).otherwise(F.lit(0.0)).alias("missing_percent"),
                        _detected(name, dtype).alias("detected_type"),
                    )
                    for i, (name, dtype) in enumerate(fields)
                ]
            )
        ).alias("c")
    ).select("c.*")
    distinct = exact_distinct_counts(df)
    return (
        per_col.join(F.broadcast(distinct), "column_name", "left")
        .select(
            "position",
            "column_name",
            "dtype",
            F.col("missing_count").cast("long"),
            F.col("missing_percent").cast("double"),
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
            "detected_type",
        )
        .orderBy("position")
        .drop("position")
    )


def profile_dataset(df: DataFrame, columns_profile: DataFrame | None = None) -> DataFrame:
    """One row: rows, columns, missing cells, duplicate rows and the columns of each detected type."""
    prof = columns_profile if columns_profile is not None else profile_columns(df)
    positions = {c: i for i, c in enumerate(df.columns)}
    pos_map = F.create_map(*[x for c, i in positions.items() for x in (F.lit(c), F.lit(i))])
    typed = prof.select(pos_map[F.col("column_name")].alias("pos"), "column_name", "detected_type", "missing_count")

    def names_of(t: str) -> Column:
        picked = F.filter(F.col("cols"), lambda s: s["t"] == F.lit(t))
        return F.transform(picked, lambda s: s["name"])

    lists = typed.agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("pos").alias("p"), F.col("column_name").alias("name"),
                                    F.col("detected_type").alias("t")))
        ).alias("cols"),
        F.sum("missing_count").alias("missing_cells"),
    )
    dup = count_copies(df).agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("duplicate_rows")
    )
    return dup.crossJoin(lists).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.lit(len(df.columns)).alias("columns"),
        F.coalesce("missing_cells", F.lit(0)).cast("long").alias("missing_cells"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
        names_of("numeric").alias("numeric_columns"),
        names_of("date-like").alias("date_columns"),
        names_of("categorical").alias("categorical_columns"),
        names_of("boolean").alias("boolean_columns"),
    )


def profile_bytes(df: DataFrame) -> DataFrame:
    """Estimated in-memory size: UTF-8 bytes of text plus 8 bytes per fixed-width value.

    The figure is an engine-neutral estimate, not the JVM or pandas footprint.
    """
    terms = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            terms.append(F.coalesce(F.octet_length(c), F.lit(0)).cast("long"))
        else:
            terms.append(F.when(c.isNotNull(), F.lit(8)).otherwise(F.lit(0)).cast("long"))
    row_bytes = terms[0] if terms else F.lit(0)
    for t in terms[1:]:
        row_bytes = row_bytes + t
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("estimated_bytes"))
    return agg.select(
        "rows",
        F.lit(len(df.columns)).alias("columns"),
        F.coalesce("estimated_bytes", F.lit(0)).cast("long").alias("estimated_bytes"),
        F.round(F.coalesce("estimated_bytes", F.lit(0)) / (1024.0 * 1024.0), 4).alias("estimated_mb"),
    )


# Columns whose estimate is below this are counted exactly; at such small
# counts HyperLogLog++ is within a few percent, so a true count below 100
# always has an estimate below this bound.
EXACT_BELOW = 1_000
APPROX_RSD = 0.01


def _column_value_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """(k, v): every cell of the listed columns as (column name, value as text)."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in columns])
        ).alias("p")
    ).select("p.k", "p.v")


def approx_column_distinct(df: DataFrame) -> DataFrame:
    """Per column: HyperLogLog++ distinct estimate (exact for small counts) and exact nulls.

    Cells are unpivoted to (column, value) pairs and grouped by column, so
    each task keeps one sketch per column (a few kB each); one wide global
    aggregate holding every column's sketch would instead build a single
    buffer of tens of thousands of fields. The per-column estimates and null
    counts (two numbers per column) reach the driver; a second pass counts
    exactly the columns with small estimates, whose pairs collapse map-side.
    """
    spark = df.sparkSession
    stats = (
        _column_value_pairs(df, df.columns)
        .groupBy("k")
        .agg(
            F.approx_count_distinct("v", APPROX_RSD).alias("estimate"),
            F.sum(F.col("v").isNull().cast("long")).alias("missing"),
        )
        .collect()
    )
    by_col = {r["k"]: r for r in stats}
    small = [c for c in df.columns if c in by_col and (by_col[c]["estimate"] or 0) < EXACT_BELOW]
    est = spark.createDataFrame(
        [
            (i, c, float(by_col[c]["estimate"] or 0) if c in by_col else 0.0,
             int(by_col[c]["missing"] or 0) if c in by_col else 0)
            for i, c in enumerate(df.columns)
        ],
        "position int, column_name string, estimate double, missing_count bigint",
    )
    exact = exact_distinct_counts(df, small)
    return (
        est.join(exact, "column_name", "left")
        .select(
            "position",
            "column_name",
            F.when(F.col("column_name").isin(*small) if small else F.lit(False),
                   F.coalesce(F.col("distinct_count"), F.lit(0)).cast("double"))
            .otherwise(F.col("estimate"))
            .alias("distinct_estimate"),
            "missing_count",
        )
        .orderBy("position")
        .drop("position")
    )


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row: number of rows and columns of a loaded table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("rows").cast("long"), F.lit(len(df.columns)).alias("columns")
    )
