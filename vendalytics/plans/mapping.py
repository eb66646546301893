"""Header mapping of foreign exports: normalisation, value evidence, candidate
fields, schema detection, mapping validation, and the partner-feed load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendalytics.operators import clean, schema_match
from vendalytics.operators.mapping import (
    apply_mapping,
    check_mapping,
    feed_mapping,
    header_names,
    validate_mapping,
)
from vendalytics.plans.feed import (
    date_sql,
    label_sql,
    number_sql,
    trim_sql,
    validation,
    validation_report,
    validation_sql,
)
from vendalytics.session import TASK_INPUT, settings, stage_table, work_dir
from vendalytics.sources.sinks import write_table
from vendalytics.sources.tables import read_table, spread

PARTNER_FEED = "partner_feed"
# Numeric canonical fields of the partner export that feed the quality score.
PARTNER_NUMERIC_FIELDS = ("quantity", "unit_price", "sales_amount", "discount", "cost", "profit")


def run_header_name_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return header_names(read_table(spark, base_dir, "header_map"))


def read_partner_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, PARTNER_FEED))


def run_value_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_match.value_signals(read_partner_feed(spark, base_dir))


def _signals_and_vocab(spark: SparkSession, base_dir: str):
    signals = schema_match.value_signals(read_partner_feed(spark, base_dir))
    vocab = schema_match.load_vocabulary(read_table(spark, base_dir, "field_vocab"))
    return signals, vocab


def run_match_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    signals, vocab = _signals_and_vocab(spark, base_dir)
    return schema_match.match_candidates(spark, signals, vocab)


def run_detect_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    signals, vocab = _signals_and_vocab(spark, base_dir)
    return schema_match.detect_schema(spark, signals, vocab)


def run_initial_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_match.initial_mapping(run_detect_schema(spark, base_dir))


def run_low_confidence_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_match.low_confidence(run_detect_schema(spark, base_dir))


def run_validate_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_mapping(read_table(spark, base_dir, "header_map"), read_table(spark, base_dir, "field_vocab"))


def map_feed(spark: SparkSession, raw: DataFrame, header_map: DataFrame, field_vocab: DataFrame, feed: str) -> DataFrame:
    """Validate the feed's confirmed mapping (raising on errors), drop exact repeats,
    rename mapped columns and clean them like the main export."""
    check_mapping(header_map, field_vocab, feed)
    mapping = feed_mapping(header_map, feed)
    deduped = clean.drop_exact_repeats(raw)
    return clean.clean_values(apply_mapping(deduped, mapping))


def load_partner_feed(spark: SparkSession, base_dir: str, output_path: str) -> int:
    """Map, clean and write the partner export; returns the rows written. Writes nothing on mapping errors."""
    cleaned = map_feed(
        spark,
        read_partner_feed(spark, base_dir),
        read_table(spark, base_dir, "header_map"),
        read_table(spark, base_dir, "field_vocab"),
        PARTNER_FEED,
    )
    with settings(spark, TASK_INPUT):
        return write_table(cleaned, output_path, mode="overwrite")


def run_map_partner_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "partner-lines")
    load_partner_feed(spark, base_dir, out)
    return spark.read.parquet(out)


def validate_partner_feed(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Validation results of the partner export after header mapping (values still raw)."""
    header_map = read_table(spark, base_dir, "header_map")
    vocab = schema_match.load_vocabulary(read_table(spark, base_dir, "field_vocab"))
    mapping = feed_mapping(header_map, PARTNER_FEED)
    raw = read_partner_feed(spark, base_dir)
    required = [f.name for f in vocab if f.required]
    return validation(spark, raw, mapping, required, PARTNER_NUMERIC_FIELDS)


def run_partner_quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_partner_feed(spark, base_dir)["quality_score"]


def run_partner_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every issue of the partner export; validity, counts by severity and the score are stored beside the list."""
    result = validate_partner_feed(spark, base_dir)
    issues = stage_table(result["issues"], "partner-issues")
    write_table(validation_report(issues, result["quality_score"]), work_dir(spark, "partner-report"))
    return issues.drop("explanation")


def store_under_usable_names(upload: DataFrame, headers: dict[int, str], path: str) -> DataFrame:
    """Store an upload with columns c1, c2, ... under names made from its headers; returns how each was named.

    ``headers`` gives the header at each position, starting from 1.
    """
    names = clean.usable_names([headers[int(c[1:])] for c in upload.columns])
    write_table(upload.toDF(*[unique for _, _, unique in names]), path)
    return upload.sparkSession.createDataFrame(
        [(int(c[1:]), headers[int(c[1:])], *name) for c, name in zip(upload.columns, names)],
        "position int, source_column string, clean_name string, collides boolean, unique_name string")


def run_clean_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    # One row per column of the upload.
    headers = {r["position"]: r["header"] for r in read_table(spark, base_dir, "seller_headers").collect()}
    return store_under_usable_names(read_table(spark, base_dir, "seller_upload"), headers, work_dir(spark, "seller-upload"))


HEADER_NAME_NORMALIZE_SQL = (
    "WITH h AS (SELECT DISTINCT source_column FROM header_map), "
    "n AS (SELECT source_column, trim(regexp_replace(regexp_replace(regexp_replace("
    "replace(replace(lower(trim(source_column)), '-', '_'), ' ', '_'), '[^a-z0-9_]', '', 'g'), "
    "'_+', '_', 'g'), '^_+|_+$', '', 'g')) AS normalized_name FROM h)\n"
    "SELECT source_column, normalized_name, replace(normalized_name, '_', '') AS compact_name "
    "FROM n ORDER BY source_column"
)


VALIDATE_MAPPING_SQL = (
    "WITH h AS (SELECT DISTINCT * FROM header_map), f AS (SELECT DISTINCT feed FROM h), "
    "m AS (SELECT feed, source_column, trim(canonical_field) AS target FROM h WHERE canonical_field IS NOT NULL), "
    "req AS (SELECT field FROM field_vocab WHERE required), "
    "miss AS (SELECT f.feed, list_sort(list(req.field)) AS l FROM f, req WHERE NOT EXISTS "
    "(SELECT 1 FROM m WHERE m.feed = f.feed AND m.target = req.field) GROUP BY f.feed), "
    "bl AS (SELECT feed, list_sort(list(source_column)) AS l FROM m WHERE target = '' GROUP BY feed), "
    "du AS (SELECT feed, list_sort(list(target)) AS l FROM (SELECT feed, target FROM m WHERE target <> '' "
    "GROUP BY feed, target HAVING COUNT(*) > 1) GROUP BY feed), "
    "r AS (SELECT f.feed, COALESCE(miss.l, []::VARCHAR[]) AS missing_required, "
    "CASE WHEN len(COALESCE(miss.l, []::VARCHAR[])) > 0 THEN []::VARCHAR[] ELSE COALESCE(bl.l, []::VARCHAR[]) END "
    "AS blank_targets, CASE WHEN len(COALESCE(miss.l, []::VARCHAR[])) > 0 THEN []::VARCHAR[] "
    "ELSE COALESCE(du.l, []::VARCHAR[]) END AS duplicate_targets "
    "FROM f LEFT JOIN miss USING (feed) LEFT JOIN bl USING (feed) LEFT JOIN du USING (feed))\n"
    "SELECT feed, len(missing_required) = 0 AND len(blank_targets) = 0 AND len(duplicate_targets) = 0 "
    "AS is_valid, missing_required, blank_targets, duplicate_targets FROM r ORDER BY feed"
)


def _partner_select_sql() -> str:
    def nonneg(c: str) -> str:
        return f"CASE WHEN {number_sql(c)} >= 0 THEN {number_sql(c)} END"

    return (
        f"SELECT source_file, loaded_at, {trim_sql('order_no')} AS order_id, {date_sql('txn_date')} AS order_date, "
        f"{trim_sql('cust_ref')} AS customer_id, {trim_sql('sku')} AS product_id, "
        f"{trim_sql('item_description')} AS product_name, {label_sql('product_category')} AS category, "
        f"{nonneg('qty')} AS quantity, {nonneg('selling_price')} AS unit_price, {nonneg('disc')} AS discount, "
        f"{number_sql('gross_amount')} AS sales_amount, {number_sql('line_cost')} AS cost, {number_sql('profit')} AS profit, "
        f"{label_sql('sales_region')} AS region, {trim_sql('ship_country')} AS country, "
        f"{trim_sql('ship_city')} AS city, {label_sql('payment_type')} AS payment_method, "
        f"{trim_sql('status')} AS order_status, {trim_sql('returned')} AS return_status, "
        f"{trim_sql('curr')} AS currency, sales_rep, notes FROM d"
    )


# The partner export cleaned through its confirmed mapping (header_map rows of partner_feed).
MAP_PARTNER_FEED_SQL = "WITH d AS (SELECT DISTINCT * FROM partner_feed)\n" + _partner_select_sql()


_PARTNER_COLUMNS = [
    "source_file", "loaded_at", "order_no", "txn_date", "cust_ref", "sku", "item_description",
    "product_category", "qty", "selling_price", "disc", "gross_amount", "line_cost", "profit",
    "sales_region", "ship_country", "ship_city", "payment_type", "status", "returned", "curr",
    "sales_rep", "notes",
]


def _signal_sql(position: int, name: str) -> str:
    text = f"strftime({name}, '%Y-%m-%d %H:%M:%S')" if name == "loaded_at" else name
    t = trim_sql(text)
    nn = f"COUNT({name})"

    def share(cond: str) -> str:
        return f"CASE WHEN {nn} > 0 THEN COUNT(*) FILTER (WHERE {name} IS NOT NULL AND {cond}) / {nn} ELSE 0.0 END"

    date_ok = f"{date_sql(text)} IS NOT NULL"
    num_ok = f"regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')"
    id_ok = f"regexp_full_match(lower({t}), '[a-z]+[_-]?[0-9]+')"
    if name == "loaded_at":
        detected = "'date-like'"
    else:
        present = f"{name} IS NOT NULL AND {t} <> ''"
        m = f"COUNT(*) FILTER (WHERE {present})"
        b = f"COUNT(*) FILTER (WHERE {present} AND lower({t}) IN ('true', 'false'))"
        n = f"COUNT(*) FILTER (WHERE {present} AND {num_ok})"
        d = f"COUNT(*) FILTER (WHERE {present} AND {date_ok})"
        detected = (
            f"CASE WHEN {m} = 0 THEN 'categorical' WHEN {b} = {m} THEN 'boolean' WHEN {n} = {m} THEN 'numeric' "
            f"WHEN {d} >= {m} * 0.8 THEN 'date-like' ELSE 'categorical' END"
        )
    return (
        f"SELECT {position} AS position, '{name}' AS source_column, {nn} AS non_null, "
        f"{share(date_ok)} AS date_share, {share(num_ok)} AS numeric_share, {share(id_ok)} AS id_share, "
        f"{detected} AS detected_type FROM partner_feed"
    )


VALUE_SIGNALS_SQL = (
    "SELECT source_column, non_null, date_share, numeric_share, id_share, detected_type FROM ("
    + " UNION ALL ".join(_signal_sql(i, c) for i, c in enumerate(_PARTNER_COLUMNS))
    + ") ORDER BY position"
)

# Raw partner columns of the canonical fields, as the confirmed partner mapping names them.
_PARTNER_SOURCES = {
    "order_id": "order_no", "order_date": "txn_date", "customer_id": "cust_ref", "product_id": "sku",
    "quantity": "qty", "unit_price": "selling_price", "discount": "disc", "sales_amount": "gross_amount",
    "cost": "line_cost", "profit": "profit",
}
PARTNER_QUALITY_SCORE_SQL = validation_sql(
    "partner_feed", "partner_feed", _PARTNER_COLUMNS, _PARTNER_SOURCES, list(PARTNER_NUMERIC_FIELDS)
)["quality_score"]
