"""Jobs and checks over the raw main export (``txn_feed``): cleaning, validation,
quality score and profiles.

The raw export is all text (plus the arrival time); validation runs on the
mapped but uncleaned table, cleaning produces the typed line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.operators import clean, profile, validate
from vendalytics.operators.mapping import feed_mapping
from vendalytics.operators.schema_match import load_vocabulary
from vendalytics.session import TASK_INPUT, settings, work_dir
from vendalytics.sources.tables import read_table, spread
from vendalytics.sources.sinks import write_table

MAIN_FEED = "txn_feed"
# Fixed all-text layout of the main export (arrival time typed by the loader).
MAIN_FEED_SCHEMA = (
    "batch_file string, ingested_at timestamp_ntz, order_id string, line_no string, order_date string, "
    "customer_id string, product_id string, product_name string, category string, quantity string, "
    "unit_price string, discount string, cost string, region string, payment_method string, "
    "order_status string, return_status string, currency string"
)


def read_main_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw main export with its fixed all-text schema."""
    raw = read_table(spark, base_dir, MAIN_FEED)
    fields = [f.strip().split(" ") for f in MAIN_FEED_SCHEMA.split(",")]
    return spread(raw.select(*[F.col(n).cast(t).alias(n) for n, t in fields]))


# --- cleaning ----------------------------------------------------------------------------


def load_main_feed(raw: DataFrame, output_path: str) -> DataFrame:
    """Clean the raw export and write the cleaned line table to ``output_path``, replacing it.

    Returns the cleaning report (one row). Row counts of the write are
    observed during the write itself, so the raw table is read once for the
    table and once for the small report aggregate.
    """
    cleaned = clean.clean_feed(raw)
    with settings(raw.sparkSession, TASK_INPUT):
        write_table(cleaned, output_path, mode="overwrite")
    return clean.cleaning_report(raw)


def run_load_main_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    out = work_dir(spark, "cleaned-lines")
    load_main_feed(read_main_feed(spark, base_dir), out)
    return spark.read.parquet(out)


def run_cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.cleaning_report(read_main_feed(spark, base_dir))


# --- validation ----------------------------------------------------------------------------


def _context(spark: SparkSession, base_dir: str, feed: str = MAIN_FEED):
    mapping = feed_mapping(read_table(spark, base_dir, "header_map"), feed)
    vocab = load_vocabulary(read_table(spark, base_dir, "field_vocab"))
    required = [f.name for f in vocab if f.required]
    return mapping, required


def _mapped(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """The raw table with mapped columns renamed (the table validation looks at)."""
    return df.withColumnsRenamed({s: t for s, t in mapping.items() if s in df.columns and t})


def validation(
    spark: SparkSession,
    raw: DataFrame,
    mapping: dict[str, str],
    required: list[str],
    numeric_fields: tuple[str, ...] | None = None,
) -> dict[str, DataFrame]:
    """All validation results of a raw table: issues by kind, counts, quality score and penalties."""
    mapped = _mapped(raw, mapping)
    n_cols = len(raw.columns)
    values = validate.value_counts(mapped, numeric_fields)
    dups = validate.duplicate_counts(mapped)
    schema = validate.schema_issues(spark, raw, mapping, required, row_count=values.select("rows"))
    value_rows = validate.value_issues(values, n_cols)
    score = validate.quality_score(
        values, dups, n_cols, validate.schema_penalty_points(raw, mapping, required)
    )
    issues = schema.unionByName(value_rows).unionByName(validate.duplicate_issue_rows(dups))
    return {
        "schema_issues": schema,
        "value_issues": value_rows.drop("explanation"),
        "duplicate_issues": validate.duplicate_issues(dups),
        "issues": issues,
        "quality_score": score,
        "quality_penalties": validate.quality_penalties(score),
    }


def validation_report(issues: DataFrame, score: DataFrame) -> DataFrame:
    """One row: issue counts by severity, validity and quality score."""
    counts = issues.agg(
        F.sum(F.when(F.col("severity") == "ERROR", 1).otherwise(0)).cast("long").alias("error_count"),
        F.sum(F.when(F.col("severity") == "WARNING", 1).otherwise(0)).cast("long").alias("warning_count"),
        F.sum(F.when(F.col("severity") == "INFO", 1).otherwise(0)).cast("long").alias("info_count"),
    ).select(*[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
               for c in ("error_count", "warning_count", "info_count")])
    return counts.crossJoin(score.select("quality_score")).select(
        (F.col("error_count") == 0).alias("is_valid"),
        "error_count",
        "warning_count",
        "info_count",
        "quality_score",
    )


def validate_main_feed(spark: SparkSession, base_dir: str, issues_path: str | None = None) -> dict[str, DataFrame]:
    """Validate the raw main export; optionally write the issue list as a side output."""
    mapping, required = _context(spark, base_dir)
    result = validation(spark, read_main_feed(spark, base_dir), mapping, required)
    if issues_path:
        write_table(result["issues"], issues_path, mode="overwrite")
    result["validation_report"] = validation_report(result["issues"], result["quality_score"])
    return result


def run_schema_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_main_feed(spark, base_dir)["schema_issues"]


def run_value_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_main_feed(spark, base_dir)["value_issues"]


def run_duplicate_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_main_feed(spark, base_dir)["duplicate_issues"]


def run_quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_main_feed(spark, base_dir)["quality_score"]


def run_quality_penalties(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_main_feed(spark, base_dir)["quality_penalties"]


def run_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    result = validate_main_feed(spark, base_dir, issues_path=work_dir(spark, "validation-issues"))
    return result["validation_report"]


def quarantine_invalid_rows(raw: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write rows without errors to one table, and the others with the names of their ``problems`` to another."""
    checked = raw.withColumn("problems", validate.row_errors(raw))
    write_table(checked.where(F.size("problems") == 0).drop("problems"), accepted_path)
    write_table(checked.where(F.size("problems") > 0), quarantine_path)


def run_quarantine_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    quarantine = work_dir(spark, "quarantined-rows")
    quarantine_invalid_rows(read_main_feed(spark, base_dir), work_dir(spark, "accepted-rows"), quarantine)
    return spark.read.parquet(quarantine)


# --- profiles ------------------------------------------------------------------------------


def run_profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_columns(read_main_feed(spark, base_dir))


def run_profile_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_dataset(read_main_feed(spark, base_dir))


def run_profile_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_bytes(read_main_feed(spark, base_dir))


def run_dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.dataset_summary(read_main_feed(spark, base_dir))


DATASET_SUMMARY_SQL = "SELECT COUNT(*) AS rows, 18 AS columns FROM txn_feed"


def run_approx_column_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_column_distinct(read_main_feed(spark, base_dir))


# --- reference SQL (DuckDB) for the cleaning and check rules -------------------------------

# White space in the Unicode sense, as a character class for RE2.
_WS = r"[\s\v\x{85}\p{Z}]"
_NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATE_FORMATS_SQL = ["%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y/%m/%d", "%m/%d/%Y", "%d-%b-%Y", "%b %d, %Y"]


def trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def label_sql(c: str) -> str:
    collapsed = f"regexp_replace({trim_sql(c)}, '{_WS}+', ' ', 'g')"
    return (
        f"array_to_string(list_transform(regexp_extract_all(lower({collapsed}), "
        r"'\p{L}+|[^\p{L}]+'), lambda s : upper(s[1]) || s[2:]), '')"
    )


def number_sql(c: str) -> str:
    t = trim_sql(c)
    v = f"CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isinf({v}) OR isnan({v}) THEN NULL ELSE {v} END"


def date_sql(c: str) -> str:
    t = trim_sql(c)
    tries = ", ".join(
        f"CASE WHEN regexp_full_match({t}, '{rx}') THEN try_strptime({t}, '{f}') END"
        for f, rx in zip(_DATE_FORMATS_SQL, _DATE_SHAPES_SQL)
    )
    return f"coalesce({tries})"


# Whole-text shapes of the accepted date formats (strptime alone accepts trailing text).
_DATE_SHAPES_SQL = [
    r"\d{4}-\d{1,2}-\d{1,2}",
    r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}",
    r"\d{4}/\d{1,2}/\d{1,2}",
    r"\d{1,2}/\d{1,2}/\d{4}",
    r"\d{1,2}-[A-Za-z]{3}-\d{4}",
    r"[A-Za-z]{3} \d{1,2}, \d{4}",
]


def _cleaned_select_sql(src: str) -> str:
    def nonneg(c: str) -> str:
        return f"CASE WHEN {number_sql(c)} >= 0 THEN {number_sql(c)} END"

    return (
        f"SELECT batch_file, ingested_at, {trim_sql('order_id')} AS order_id, line_no, "
        f"{date_sql('order_date')} AS order_date, {trim_sql('customer_id')} AS customer_id, "
        f"{trim_sql('product_id')} AS product_id, {trim_sql('product_name')} AS product_name, "
        f"{label_sql('category')} AS category, {nonneg('quantity')} AS quantity, "
        f"{nonneg('unit_price')} AS unit_price, {nonneg('discount')} AS discount, {number_sql('cost')} AS cost, "
        f"{label_sql('region')} AS region, {label_sql('payment_method')} AS payment_method, "
        f"{trim_sql('order_status')} AS order_status, {trim_sql('return_status')} AS return_status, "
        f"{trim_sql('currency')} AS currency FROM {src}"
    )


LOAD_MAIN_FEED_SQL = "WITH d AS (SELECT DISTINCT * FROM txn_feed)\n" + _cleaned_select_sql("d")

_FEED_COLUMNS = [f.strip().split(" ")[0] for f in MAIN_FEED_SCHEMA.split(",")]
_NULL_CELLS_SQL = " + ".join(f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in _FEED_COLUMNS)

CLEANING_REPORT_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM txn_feed), c AS (" + _cleaned_select_sql("d") + ")\n"
    "SELECT (SELECT COUNT(*) FROM txn_feed) AS rows_before, (SELECT COUNT(*) FROM d) AS rows_after, "
    "(SELECT COUNT(*) FROM txn_feed) - (SELECT COUNT(*) FROM d) AS duplicates_removed, "
    f"(SELECT COUNT(*) FROM d WHERE {number_sql('quantity')} < 0) AS quantity_nulled, "
    f"(SELECT COUNT(*) FROM d WHERE {number_sql('unit_price')} < 0) AS unit_price_nulled, "
    f"(SELECT COUNT(*) FROM d WHERE {number_sql('discount')} < 0) AS discount_nulled, "
    f"(SELECT COUNT(*) FROM d WHERE order_date IS NOT NULL AND {date_sql('order_date')} IS NULL) "
    "AS unparsed_dates, "
    f"(SELECT COALESCE(SUM({_NULL_CELLS_SQL}), 0) FROM c) AS missing_after, 18 AS columns"
)

_NUMERIC_FEED = ["quantity", "unit_price", "discount", "cost"]
_VALUE_COUNTS_SQL = (
    "v AS (SELECT COUNT(*) AS rows, COALESCE(SUM(" + _NULL_CELLS_SQL + "), 0) AS null_cells, "
    "COUNT(order_date) AS dates_non_null, "
    f"COALESCE(SUM(CASE WHEN order_date IS NOT NULL AND {date_sql('order_date')} IS NULL THEN 1 ELSE 0 END), 0) "
    "AS dates_invalid, COALESCE(SUM("
    + " + ".join(f"(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END)" for c in _NUMERIC_FEED)
    + "), 0) AS numeric_non_null, COALESCE(SUM("
    + " + ".join(f"(CASE WHEN {c} IS NOT NULL AND {number_sql(c)} IS NULL THEN 1 ELSE 0 END)" for c in _NUMERIC_FEED)
    + "), 0) AS numeric_invalid, "
    + ", ".join(
        f"COALESCE(SUM(CASE WHEN {number_sql(c)} < 0 THEN 1 ELSE 0 END), 0) AS negative_{c}"
        for c in ("quantity", "unit_price", "discount")
    )
    + " FROM txn_feed)"
)


def _issue_sql(category, issue, severity, count, den):
    return (
        f"SELECT '{category}' AS category, '{issue}' AS issue, '{severity}' AS severity, "
        f"{count} AS count, CASE WHEN ({den}) > 0 THEN round(100.0 * {count} / ({den}), 2) ELSE 0.0 END "
        f"AS percentage FROM v WHERE {count} > 0"
    )


VALUE_ISSUES_SQL = "WITH " + _VALUE_COUNTS_SQL + "\n" + " UNION ALL ".join(
    [
        _issue_sql("MISSING", "missing_values", "WARNING", "null_cells", "rows * 18"),
        _issue_sql("VALUE", "invalid_dates", "ERROR", "dates_invalid", "dates_non_null"),
        _issue_sql("VALUE", "invalid_numerics", "ERROR", "numeric_invalid", "numeric_non_null"),
        _issue_sql("BUSINESS_RULE", "negative_quantity", "ERROR", "negative_quantity", "rows"),
        _issue_sql("BUSINESS_RULE", "negative_unit_price", "ERROR", "negative_unit_price", "rows"),
        _issue_sql("BUSINESS_RULE", "negative_discount", "WARNING", "negative_discount", "rows"),
    ]
)

_DUP_COUNTS_SQL = (
    "g AS (SELECT COUNT(*) AS n FROM txn_feed GROUP BY ALL_COLUMNS), "
    "s AS (SELECT COUNT(*) AS n FROM txn_feed GROUP BY order_id, customer_id, product_id, order_date "
    "HAVING COUNT(*) > 1), "
    "dc AS (SELECT (SELECT COUNT(*) FROM g WHERE n > 1) AS exact_groups, "
    "(SELECT COALESCE(SUM(n - 1), 0) FROM g) AS exact_rows, (SELECT COUNT(*) FROM txn_feed) AS rows, "
    "(SELECT COUNT(*) FROM s) AS suspicious_groups, (SELECT COALESCE(SUM(n), 0) FROM s) AS suspicious_rows)"
).replace("ALL_COLUMNS", ", ".join(_FEED_COLUMNS))

DUPLICATE_ISSUES_SQL = (
    "WITH " + _DUP_COUNTS_SQL + "\n"
    "SELECT 'exact_duplicates' AS issue, 'WARNING' AS severity, exact_groups AS groups, exact_rows AS rows, "
    "CASE WHEN rows > 0 THEN round(100.0 * exact_rows / rows, 2) ELSE 0.0 END AS percentage "
    "FROM dc WHERE exact_rows > 0 UNION ALL "
    "SELECT 'suspicious_duplicates', 'INFO', suspicious_groups, suspicious_rows, "
    "CASE WHEN rows > 0 THEN round(100.0 * suspicious_rows / rows, 2) ELSE 0.0 END FROM dc "
    "WHERE suspicious_rows > 0"
)

_SCHEMA_POINTS_SQL = (
    "sp AS (SELECT LEAST(60, 30 * (SELECT COUNT(*) FROM field_vocab f WHERE f.required AND f.field NOT IN "
    "(SELECT trim(canonical_field) FROM header_map WHERE feed = 'txn_feed' AND canonical_field IS NOT NULL)))"
    " + CASE WHEN (SELECT COUNT(*) FROM header_map WHERE feed = 'txn_feed' "
    "AND trim(canonical_field) IN ('unit_price', 'sales_amount')) = 0 THEN 30 ELSE 0 END AS pts)"
)


def _pen_sql(count: str, den: str, cap: float) -> str:
    return f"LEAST({cap}, ({count}) * 1.0 / GREATEST({den}, 1) * {cap})"


_PENALTIES_SQL = (
    "p AS (SELECT "
    + _pen_sql("null_cells", "v.rows * 18", 20.0) + " AS missing_penalty, "
    + _pen_sql("exact_rows", "v.rows", 15.0) + " AS duplicate_penalty, "
    + _pen_sql("dates_invalid", "dates_non_null", 20.0) + " AS date_penalty, "
    + _pen_sql("numeric_invalid", "numeric_non_null", 20.0) + " AS numeric_penalty, "
    + _pen_sql("negative_quantity + negative_unit_price + negative_discount", "v.rows", 25.0)
    + " AS business_penalty, CAST(sp.pts AS DOUBLE) AS schema_penalty FROM v, dc, sp)"
)

QUALITY_SCORE_SQL = (
    "WITH " + _VALUE_COUNTS_SQL + ", " + _DUP_COUNTS_SQL + ", " + _SCHEMA_POINTS_SQL + ", " + _PENALTIES_SQL + "\n"
    "SELECT round(LEAST(GREATEST(100 - (missing_penalty + duplicate_penalty + date_penalty + numeric_penalty "
    "+ business_penalty + schema_penalty), 0), 100), 2) AS quality_score, round(missing_penalty, 2) AS "
    "missing_penalty, round(duplicate_penalty, 2) AS duplicate_penalty, round(date_penalty, 2) AS date_penalty, "
    "round(numeric_penalty, 2) AS numeric_penalty, round(business_penalty, 2) AS business_penalty, "
    "round(schema_penalty, 2) AS schema_penalty FROM p"
)

QUALITY_PENALTIES_SQL = (
    "WITH q AS (" + QUALITY_SCORE_SQL + ")\n"
    + " UNION ALL ".join(
        f"SELECT '{n}' AS reason, {n}_penalty AS penalty FROM q WHERE {n}_penalty > 0"
        for n in ("missing", "duplicate", "date", "numeric", "business", "schema")
    )
)



def _profile_column_sql(position: int, name: str, dtype: str, table: str) -> str:
    missing = f"COUNT(*) - COUNT({name})"
    pct = f"CASE WHEN COUNT(*) > 0 THEN round(100.0 * ({missing}) / COUNT(*), 2) ELSE 0.0 END"
    if dtype == "timestamp":
        detected = "'date-like'"
    else:
        t = trim_sql(name)
        present = f"{name} IS NOT NULL AND {t} <> ''"
        m = f"COUNT(*) FILTER (WHERE {present})"
        b = f"COUNT(*) FILTER (WHERE {present} AND lower({t}) IN ('true', 'false'))"
        n = f"COUNT(*) FILTER (WHERE {present} AND regexp_full_match({t}, '{_NUM}'))"
        d = f"COUNT(*) FILTER (WHERE {present} AND {date_sql(name)} IS NOT NULL)"
        detected = (
            f"CASE WHEN {m} = 0 THEN 'categorical' WHEN {b} = {m} THEN 'boolean' WHEN {n} = {m} THEN 'numeric' "
            f"WHEN {d} >= {m} * 0.8 THEN 'date-like' ELSE 'categorical' END"
        )
    return (
        f"SELECT {position} AS position, '{name}' AS column_name, '{dtype}' AS dtype, {missing} AS missing_count, "
        f"{pct} AS missing_percent, COUNT(DISTINCT {name}) AS distinct_count, {detected} AS detected_type "
        f"FROM {table}"
    )


_PROFILE_UNION_SQL = " UNION ALL ".join(
    _profile_column_sql(i, c, "timestamp" if c == "ingested_at" else "string", "txn_feed")
    for i, c in enumerate(_FEED_COLUMNS)
)
PROFILE_COLUMNS_SQL = (
    "SELECT column_name, dtype, missing_count, missing_percent, distinct_count, detected_type FROM ("
    + _PROFILE_UNION_SQL + ") ORDER BY position"
)
PROFILE_DATASET_SQL = (
    "WITH p AS (" + _PROFILE_UNION_SQL + "), g AS (SELECT COUNT(*) AS n FROM txn_feed GROUP BY "
    + ", ".join(_FEED_COLUMNS) + ")\n"
    "SELECT (SELECT COUNT(*) FROM txn_feed) AS rows, 18 AS columns, "
    "(SELECT SUM(missing_count) FROM p) AS missing_cells, (SELECT COALESCE(SUM(n - 1), 0) FROM g) AS duplicate_rows, "
    + ", ".join(
        f"(SELECT COALESCE(list(column_name ORDER BY position) FILTER (WHERE detected_type = '{t}'), []::VARCHAR[]) "
        f"FROM p) AS {name}"
        for t, name in (("numeric", "numeric_columns"), ("date-like", "date_columns"),
                        ("categorical", "categorical_columns"), ("boolean", "boolean_columns"))
    )
)


def validation_sql(table: str, feed: str, columns: list[str], source_of: dict[str, str], numeric: list[str]) -> dict[str, str]:
    """Reference SQL of the validation results of a raw table.

    ``source_of`` maps canonical fields to the table's raw column names (the
    confirmed mapping), ``numeric`` lists the canonical numeric fields checked.
    """
    def raw(field: str) -> str:
        return source_of[field]

    nulls = " + ".join(f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in columns)
    nums = [raw(f) for f in numeric if f in source_of]
    date = raw("order_date")
    values = (
        f"v AS (SELECT COUNT(*) AS rows, COALESCE(SUM({nulls}), 0) AS null_cells, COUNT({date}) AS dates_non_null, "
        f"COALESCE(SUM(CASE WHEN {date} IS NOT NULL AND {date_sql(date)} IS NULL THEN 1 ELSE 0 END), 0) AS dates_invalid, "
        "COALESCE(SUM(" + " + ".join(f"(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END)" for c in nums)
        + "), 0) AS numeric_non_null, COALESCE(SUM("
        + " + ".join(f"(CASE WHEN {c} IS NOT NULL AND {number_sql(c)} IS NULL THEN 1 ELSE 0 END)" for c in nums)
        + "), 0) AS numeric_invalid, "
        + ", ".join(
            f"COALESCE(SUM(CASE WHEN {number_sql(raw(f))} < 0 THEN 1 ELSE 0 END), 0) AS negative_{f}"
            for f in ("quantity", "unit_price", "discount")
        )
        + f" FROM {table})"
    )
    keys = ", ".join(raw(k) for k in ("order_id", "customer_id", "product_id", "order_date"))
    dups = (
        f"g AS (SELECT COUNT(*) AS n FROM {table} GROUP BY {', '.join(columns)}), "
        f"s AS (SELECT COUNT(*) AS n FROM {table} GROUP BY {keys} HAVING COUNT(*) > 1), "
        "dc AS (SELECT (SELECT COALESCE(SUM(n - 1), 0) FROM g) AS exact_rows, "
        "(SELECT COALESCE(SUM(n), 0) FROM s) AS suspicious_rows)"
    )
    schema = (
        f"cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = '{table}'), "
        "mp AS (SELECT DISTINCT source_column AS src, trim(canonical_field) AS tgt FROM header_map "
        f"WHERE feed = '{feed}' AND canonical_field IS NOT NULL), "
        "nm AS (SELECT COALESCE(mp.tgt, cols.column_name) AS name, mp.tgt IS NULL AS unmapped "
        "FROM cols LEFT JOIN mp ON cols.column_name = mp.src), "
        "sc AS (SELECT (SELECT COUNT(*) FROM (SELECT name FROM nm GROUP BY name HAVING COUNT(*) > 1)) AS dup_cols, "
        "(SELECT COUNT(*) FROM field_vocab WHERE required AND field NOT IN (SELECT name FROM nm)) AS missing_req, "
        "CASE WHEN (SELECT COUNT(*) FROM nm WHERE name IN ('unit_price', 'sales_amount')) = 0 THEN 1 ELSE 0 END "
        "AS no_price, (SELECT COUNT(*) FROM nm WHERE unmapped) AS unmapped)"
    )
    n_cols = len(columns)

    def pen(count: str, den: str, cap: float) -> str:
        return f"LEAST({cap}, ({count}) * 1.0 / GREATEST({den}, 1) * {cap})"

    penalties = (
        "p AS (SELECT "
        + pen("null_cells", f"v.rows * {n_cols}", 20.0) + " AS missing_penalty, "
        + pen("exact_rows", "v.rows", 15.0) + " AS duplicate_penalty, "
        + pen("dates_invalid", "dates_non_null", 20.0) + " AS date_penalty, "
        + pen("numeric_invalid", "numeric_non_null", 20.0) + " AS numeric_penalty, "
        + pen("negative_quantity + negative_unit_price + negative_discount", "v.rows", 25.0)
        + " AS business_penalty, CAST(LEAST(60, 30 * missing_req) + 30 * no_price AS DOUBLE) AS schema_penalty "
        "FROM v, dc, sc)"
    )
    score = (
        "q AS (SELECT round(LEAST(GREATEST(100 - (missing_penalty + duplicate_penalty + date_penalty + "
        "numeric_penalty + business_penalty + schema_penalty), 0), 100), 2) AS quality_score, "
        "round(missing_penalty, 2) AS missing_penalty, round(duplicate_penalty, 2) AS duplicate_penalty, "
        "round(date_penalty, 2) AS date_penalty, round(numeric_penalty, 2) AS numeric_penalty, "
        "round(business_penalty, 2) AS business_penalty, round(schema_penalty, 2) AS schema_penalty FROM p)"
    )
    head = "WITH " + ", ".join([values, dups, schema, penalties, score]) + "\n"
    errors = (
        "(CASE WHEN v.rows = 0 THEN 1 ELSE 0 END) + (CASE WHEN dup_cols > 0 THEN 1 ELSE 0 END) + "
        "(CASE WHEN missing_req > 0 THEN 1 ELSE 0 END) + no_price + (CASE WHEN dates_invalid > 0 THEN 1 ELSE 0 END) + "
        "(CASE WHEN numeric_invalid > 0 THEN 1 ELSE 0 END) + (CASE WHEN negative_quantity > 0 THEN 1 ELSE 0 END) + "
        "(CASE WHEN negative_unit_price > 0 THEN 1 ELSE 0 END)"
    )
    warnings = (
        "(CASE WHEN null_cells > 0 THEN 1 ELSE 0 END) + (CASE WHEN negative_discount > 0 THEN 1 ELSE 0 END) + "
        "(CASE WHEN exact_rows > 0 THEN 1 ELSE 0 END)"
    )
    infos = "(CASE WHEN unmapped > 0 THEN 1 ELSE 0 END) + (CASE WHEN suspicious_rows > 0 THEN 1 ELSE 0 END)"
    return {
        "quality_score": head + "SELECT * FROM q",
        "validation_report": head
        + f"SELECT ({errors}) = 0 AS is_valid, CAST({errors} AS BIGINT) AS error_count, "
        f"CAST({warnings} AS BIGINT) AS warning_count, CAST({infos} AS BIGINT) AS info_count, q.quality_score "
        "FROM v, dc, sc, q",
    }


_MAIN_SOURCES = {f: f for f in ("order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
                                "discount", "cost")}
VALIDATION_REPORT_SQL = validation_sql(
    "txn_feed", "txn_feed", _FEED_COLUMNS, _MAIN_SOURCES, ["quantity", "unit_price", "sales_amount", "discount",
                                                            "cost", "profit"]
)["validation_report"]
