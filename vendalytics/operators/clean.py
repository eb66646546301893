"""Cleaning of raw, all-text sales lines.

Order of work, as the loader defines it: exact repeated rows are dropped
first (nulls compare equal; rows that only become equal after cleaning are
kept), then every cell is cleaned in one projection:

* text fields lose leading and trailing Unicode white space (an empty text
  stays empty); category, region and payment_method also get inner white
  space collapsed and Python-style title case;
* order_date becomes a zone-less timestamp when it is in an accepted format;
* numeric fields become doubles when they are plain decimal numbers;
* negative quantity, unit_price and discount become null (a negative cost,
  sales amount or profit is kept: refunds and losses are real).

Columns that are not canonical fields pass unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendalytics.functions.parse import parse_date, parse_non_negative, parse_number
from vendalytics.functions.text import normalize_label, trim_ws
from vendalytics.operators.schema_match import normalize_name

# Canonical text fields that are trimmed.
TEXT_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "region",
    "country",
    "city",
    "payment_method",
    "order_status",
    "return_status",
    "currency",
)
# Text fields that are also collapsed and title-cased.
LABEL_FIELDS = ("category", "region", "payment_method")
# Canonical numeric fields.
NUMERIC_FIELDS = ("quantity", "unit_price", "sales_amount", "discount", "cost", "profit")
# Numeric fields whose negative values are treated as invalid.
NON_NEGATIVE_FIELDS = ("quantity", "unit_price", "discount")
DATE_FIELDS = ("order_date",)


def row_hashes(columns: list[str]) -> dict[str, Column]:
    """A 128-bit hash of whole rows, as the columns ``h1`` and ``h2``.

    Hash functions pass over nulls, so the places of the nulls are hashed too.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return {"h1": F.xxhash64(nulls, *columns), "h2": F.xxhash64(F.lit(1), nulls, *columns)}


# Tasks for each core that count copies: hashes are so short that Spark would give a task many millions of them.
COPY_TASKS = 16


def count_copies(df: DataFrame) -> DataFrame:
    """The number of copies ``n`` of each distinct row (nulls equal).

    A hash stands for each row, so that no task has to hold the rows themselves.
    Hashes are dealt out before they are counted: tasks that read the table hold none.
    """
    hashes = df.select(*[h.alias(n) for n, h in row_hashes(df.columns).items()])
    tasks = COPY_TASKS * df.sparkSession.sparkContext.defaultParallelism
    return hashes.repartition(tasks, "h1", "h2").groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"))


def drop_exact_repeats(raw: DataFrame) -> DataFrame:
    """Keep one row of each group of identical rows (nulls equal).

    Spark de-duplicates with a partial aggregate before the shuffle, so a
    group of copies holding a large share of all rows collapses map-side.
    """
    return raw.dropDuplicates()


def clean_exprs(df: DataFrame) -> dict[str, Column]:
    """Cleaned expression of every column of ``df``, by column name, in column order."""
    exprs = {}
    for field in df.schema.fields:
        name, is_text = field.name, field.dataType.simpleString() == "string"
        c = F.col(name)
        if name in LABEL_FIELDS and is_text:
            out = normalize_label(c)
        elif name in TEXT_FIELDS and is_text:
            out = trim_ws(c)
        elif name in DATE_FIELDS:
            out = parse_date(c) if is_text else c.cast("timestamp_ntz")
        elif name in NUMERIC_FIELDS:
            if is_text:
                out = parse_non_negative(c) if name in NON_NEGATIVE_FIELDS else parse_number(c)
            else:
                num = c.cast("double")
                out = F.when(num >= 0, num) if name in NON_NEGATIVE_FIELDS else num
        else:
            out = c
        exprs[name] = out
    return exprs


def clean_values(df: DataFrame) -> DataFrame:
    """Clean every canonical field present in ``df`` (one projection, column order kept)."""
    return df.select(*[e.alias(n) for n, e in clean_exprs(df).items()])


def clean_feed(raw: DataFrame) -> DataFrame:
    """Drop exact repeats, then clean values."""
    return clean_values(drop_exact_repeats(raw))


def cleaning_report(raw: DataFrame) -> DataFrame:
    """One row describing what cleaning changes, computed without writing anything.

    rows_before/rows_after/duplicates_removed, per-field counts of negative
    values nulled, order dates that did not parse, and null cells after
    cleaning.
    """
    kept = drop_exact_repeats(raw)
    cols = set(raw.columns)
    cleaned = clean_exprs(kept)
    measures = [F.count(F.lit(1)).alias("rows_after")]
    for field in NON_NEGATIVE_FIELDS:
        if field in cols:
            parsed = parse_number(F.col(field))
            measures.append(F.sum(F.when(parsed < 0, 1).otherwise(0)).cast("long").alias(f"{field}_nulled"))
        else:
            measures.append(F.lit(0).cast("long").alias(f"{field}_nulled"))
    if "order_date" in cols:
        bad_date = F.col("order_date").isNotNull() & parse_date(F.col("order_date")).isNull()
        measures.append(F.sum(F.when(bad_date, 1).otherwise(0)).cast("long").alias("unparsed_dates"))
    else:
        measures.append(F.lit(0).cast("long").alias("unparsed_dates"))
    after_nulls = None
    for expr in cleaned.values():
        term = F.when(expr.isNull(), 1).otherwise(0)
        after_nulls = term if after_nulls is None else after_nulls + term
    measures.append(F.sum(after_nulls).cast("long").alias("missing_after"))
    stats = kept.agg(*measures)
    before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
    return before.crossJoin(stats).select(
        "rows_before",
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        (F.col("rows_before") - F.coalesce("rows_after", F.lit(0))).alias("duplicates_removed"),
        *[F.coalesce(f"{f}_nulled", F.lit(0)).alias(f"{f}_nulled") for f in NON_NEGATIVE_FIELDS],
        F.coalesce("unparsed_dates", F.lit(0)).alias("unparsed_dates"),
        F.coalesce("missing_after", F.lit(0)).alias("missing_after"),
        F.lit(len(raw.columns)).alias("columns"),
    )


class ColumnNameCollision(ValueError):
    """Two or more headers become the same name after cleaning."""


def clean_column_name(name: str) -> str:
    """Snake-case form of a header, in which any run of white space counts as one blank."""
    return normalize_name(" ".join(name.split()))


def usable_names(headers: Sequence[str]) -> list[tuple[str, bool, str]]:
    """For each header its cleaned name, whether another header shares that, and a name of its own.

    An empty cleaned name becomes ``column_`` and the position. A name that an
    earlier column has taken gets the first free number from 2 on.
    """
    cleaned = [clean_column_name(h) for h in headers]
    out, taken = [], set()
    for position, name in enumerate(cleaned, start=1):
        unique = base = name or f"column_{position}"
        if unique in taken:
            unique = next(u for n in count(2) if (u := f"{base}_{n}") not in taken and u not in cleaned)
        taken.add(unique)
        out.append((name, cleaned.count(name) > 1, unique))
    return out


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned form; raise when cleaned names collide.

    Spark cannot address two columns of the same name, so a collision is an
    error listing the colliding headers rather than a silent rename.
    """
    cleaned = [clean_column_name(c) for c in df.columns]
    groups: dict[str, list[str]] = {}
    for original, new in zip(df.columns, cleaned):
        groups.setdefault(new, []).append(original)
    clashes = {k: v for k, v in groups.items() if len(v) > 1 or not k}
    if clashes:
        raise ColumnNameCollision(f"headers that clean to the same or an empty name: {clashes}")
    return df.toDF(*cleaned)
