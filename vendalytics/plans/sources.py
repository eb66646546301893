"""Loads of exports without a sound header mapping, and one line table over all exports.

A seller's upload comes with unknown headers, so its mapping is detected. The
legacy export has a confirmed but faulty mapping, which is corrected first.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.operators import clean
from vendalytics.operators.mapping import (
    MappingError,
    apply_mapping,
    check_mapping,
    corrected_mapping,
    feed_mapping,
    validate_mapping,
)
from vendalytics.operators.schema_match import Field, claim_fields, load_vocabulary, normalize_name, value_signals
from vendalytics.operators.validate import PRICE_FIELDS
from vendalytics.plans.feed import MAIN_FEED, run_load_main_feed, validation
from vendalytics.plans.mapping import PARTNER_FEED, run_map_partner_feed
from vendalytics.session import TASK_INPUT, settings, work_dir
from vendalytics.sources.sinks import write_table
from vendalytics.sources.tables import read_table, spread

LEGACY_FEED = "legacy_feed"
SELLER_UPLOAD = "seller_upload"
# Fields of the unified line table, and their types where these are not text.
LINE_FIELDS = (
    "order_id", "order_date", "customer_id", "product_id", "product_name", "category", "quantity", "unit_price",
    "sales_amount", "discount", "cost", "profit", "region", "country", "city", "payment_method", "order_status",
    "return_status", "currency",
)
LINE_TYPES = dict.fromkeys(clean.NUMERIC_FIELDS, "double") | dict.fromkeys(clean.DATE_FIELDS, "timestamp_ntz")


def clean_mapped(raw: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Drop exact repeats, rename mapped columns to their fields and clean those; other columns keep their text.

    Another column that already bears the name of a field gets the next free name.
    """
    taken, aside = {*raw.columns, *mapping.values()}, {}
    for column in raw.columns:
        if column in mapping.values() and column not in mapping:
            aside[column] = next(name for n in count(2) if (name := f"{column}_{n}") not in taken)
            taken.add(aside[column])
    named = apply_mapping(clean.drop_exact_repeats(raw).withColumnsRenamed(aside), mapping)
    cleaned, fields = clean.clean_exprs(named), set(mapping.values())
    return named.select(*[(cleaned[c] if c in fields else F.col(c)).alias(c) for c in named.columns])


def load_unknown_upload(upload: DataFrame, headers: dict[int, str], vocab: list[Field], table_path: str,
                        report_path: str) -> None:
    """Detect what the columns c1, c2, ... of an upload mean, clean them and write the table.

    ``headers`` gives the header at each position, starting from 1. The detected
    mapping is written to ``report_path`` first. MappingError, with no table
    written, when a required field has no column, or when no column gives a
    price or an amount.
    """
    spark, names = upload.sparkSession, [headers[int(c[1:])] for c in upload.columns]
    signals = {r["source_column"]: r.asDict() for r in value_signals(upload).collect()}
    claims = claim_fields([signals[c] | {"source_column": n} for c, n in zip(upload.columns, names)], vocab)
    unique = [u for _, _, u in clean.usable_names(names)]
    write_table(spark.createDataFrame(
        [(int(c[1:]), n, *claim) for c, n, claim in zip(upload.columns, names, claims)],
        "position int, source_column string, detected_field string, confidence double, accepted boolean"), report_path)
    mapping = {u: field for u, (field, _, accepted) in zip(unique, claims) if accepted}
    missing = [f.name for f in vocab if f.required and f.name not in mapping.values()]
    if missing or not set(PRICE_FIELDS) & set(mapping.values()):
        raise MappingError(f"no column found for {missing or ' or '.join(PRICE_FIELDS)}")
    with settings(spark, TASK_INPUT):
        write_table(clean_mapped(upload.toDF(*unique), mapping), table_path)


def run_load_seller_upload(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seller's upload under detected field names, one row per distinct raw row."""
    # One row per column of the upload.
    headers = {r["position"]: r["header"] for r in read_table(spark, base_dir, "seller_headers").collect()}
    out = work_dir(spark, "seller-lines")
    load_unknown_upload(spread(read_table(spark, base_dir, SELLER_UPLOAD)), headers,
                        load_vocabulary(read_table(spark, base_dir, "field_vocab")), out, work_dir(spark, "seller-mapping"))
    return spark.read.parquet(out)


def load_with_faulty_mapping(raw: DataFrame, header_map: DataFrame, field_vocab: DataFrame, feed: str, table_path: str,
                             report_path: str) -> None:
    """Correct a feed's confirmed mapping, clean the feed by it and write the table.

    Writes under ``report_path`` the faults found, the corrected mapping and the
    issues of the raw values. MappingError, with no table written, when the
    corrected mapping still has an error.
    """
    vocab = load_vocabulary(field_vocab)
    own = header_map.where(F.col("feed") == feed)
    write_table(validate_mapping(own, field_vocab), f"{report_path}/faults")
    corrected = corrected_mapping(own, vocab)
    write_table(corrected, f"{report_path}/mapping")
    check_mapping(corrected, field_vocab, feed)
    mapping = {normalize_name(source): field for source, field in feed_mapping(corrected, feed).items()}
    required = [f.name for f in vocab if f.required]
    write_table(validation(raw.sparkSession, raw, mapping, required, clean.NUMERIC_FIELDS)["issues"], f"{report_path}/issues")
    with settings(raw.sparkSession, TASK_INPUT):
        write_table(clean_mapped(raw, mapping), table_path)


def run_load_legacy_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy export under canonical field names, one row per distinct raw row."""
    out = work_dir(spark, "legacy-lines")
    load_with_faulty_mapping(spread(read_table(spark, base_dir, LEGACY_FEED)), read_table(spark, base_dir, "header_map"),
                             read_table(spark, base_dir, "field_vocab"), LEGACY_FEED, out, work_dir(spark, "legacy-report"))
    return spark.read.parquet(out)


def unify_lines(loads: dict[str, DataFrame]) -> DataFrame:
    """Rows of all cleaned feeds with the same fields; a field that a feed lacks is null.

    A feed without an amount gets quantity times unit price.
    """
    def lines(feed: str, df: DataFrame) -> DataFrame:
        if "sales_amount" not in df.columns:
            df = df.withColumn("sales_amount", F.col("quantity") * F.col("unit_price"))
        return df.select(F.lit(feed).alias("feed"), *[
            (F.col(f) if f in df.columns else F.lit(None)).cast(LINE_TYPES.get(f, "string")).alias(f) for f in LINE_FIELDS])

    return reduce(DataFrame.unionByName, [lines(feed, df) for feed, df in loads.items()])


def run_unify_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of all four exports in one table; it is only replaced once every export has been loaded."""
    lines = unify_lines({
        MAIN_FEED: run_load_main_feed(spark, base_dir),
        PARTNER_FEED: run_map_partner_feed(spark, base_dir),
        LEGACY_FEED: run_load_legacy_feed(spark, base_dir),
        SELLER_UPLOAD: run_load_seller_upload(spark, base_dir),
    })
    out = work_dir(spark, "unified-lines")
    write_table(lines, out)
    unified = spark.read.parquet(out)
    write_table(unified.groupBy("feed").count(), work_dir(spark, "rows-per-feed"))
    return unified
