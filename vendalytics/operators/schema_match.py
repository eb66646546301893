"""Matching source columns of a foreign export to the canonical field vocabulary.

Two kinds of evidence:

* value evidence - how a column's values look (dates, plain numbers,
  identifier patterns) - is data work: one aggregate pass over the whole
  table, no sampling;
* name evidence - similarity of the header to the field's aliases and
  keywords - is metadata work on a few dozen names and runs on the driver
  once the value evidence (a handful of numbers per column) is collected.
"""

from __future__ import annotations

import difflib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.functions.parse import is_boolean_text, is_plain_number, parse_date
from vendalytics.functions.text import trim_ws

# Identifier shape: letters, an optional '_' or '-', digits (lower-cased, trimmed text).
ID_PATTERN = r"^[a-z]+[_-]?[0-9]+$"
NUMERIC_VALUE_FIELDS = ("quantity", "unit_price", "sales_amount", "discount", "cost", "profit")
ID_VALUE_FIELDS = ("order_id", "customer_id", "product_id")
# Weights of the evidence in a candidate's confidence, and its bounds.
W_NAME, W_KEYWORD, W_TYPE, W_VALUE = 0.55, 0.20, 0.15, 0.10
ALIAS_CONFIDENCE = 0.99
MAX_CONFIDENCE = 0.98
HIGH, MEDIUM = 0.90, 0.70


# --- names ---------------------------------------------------------------------------------


def normalize_name(name: str) -> str:
    """Snake-case form of a header: 'Order No' -> 'order_no', 'Disc %' -> 'disc'."""
    v = str(name).strip().lower().replace("-", "_").replace(" ", "_")
    v = re.sub(r"[^a-z0-9_]", "", v)
    v = re.sub(r"_+", "_", v)
    return v.strip("_")


def compact_name(name: str) -> str:
    """Snake-case form without underscores, for fuzzy comparison."""
    return normalize_name(name).replace("_", "")


def normalize_name_col(c: Column) -> Column:
    """Column version of :func:`normalize_name`."""
    v = F.lower(trim_ws(c))
    v = F.translate(v, "- ", "__")
    v = F.regexp_replace(v, "[^a-z0-9_]", "")
    v = F.regexp_replace(v, "_+", "_")
    return F.regexp_replace(v, "^_+|_+$", "")


def name_similarity(a: str, b: str) -> float:
    """Ratcliff-Obershelp ratio 2M/T of two compact names; 0 if either is empty, 1 if equal."""
    if not a or not b:
        return 0.0
    if a == b:
        return 1.0
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def keyword_score(compact_column: str, keywords: list[str]) -> float:
    if not compact_column or not keywords:
        return 0.0
    hits = sum(1 for k in keywords if compact_name(k) and compact_name(k) in compact_column)
    return min(hits / len(keywords), 1.0)


# --- values ----------------------------------------------------------------------------------


def _as_text(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def value_signals(df: DataFrame) -> DataFrame:
    """Per column: non-null count, date / numeric / identifier shares and detected type.

    One aggregate pass over the whole table.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    measures = []
    for name, dtype in fields:
        raw = F.col(name)
        t = _as_text(raw, dtype)
        nn = raw.isNotNull()
        present = nn & (trim_ws(t) != "")
        measures += [
            F.sum(nn.cast("long")).alias(f"{name}__nn"),
            F.sum((nn & parse_date(t).isNotNull()).cast("long")).alias(f"{name}__date"),
            F.sum((nn & is_plain_number(t)).cast("long")).alias(f"{name}__num"),
            F.sum((nn & F.lower(trim_ws(t)).rlike(ID_PATTERN)).cast("long")).alias(f"{name}__id"),
            F.sum(present.cast("long")).alias(f"{name}__m"),
            F.sum((present & is_boolean_text(t)).cast("long")).alias(f"{name}__b"),
        ]
    agg = df.agg(*measures)

    def share(name, k):
        nn = F.coalesce(F.col(f"{name}__nn"), F.lit(0))
        return F.when(nn > 0, F.col(f"{name}__{k}") / nn).otherwise(F.lit(0.0))

    def detected(name, dtype):
        if dtype.startswith("timestamp") or dtype == "date":
            return F.lit("date-like")
        m, b = F.coalesce(F.col(f"{name}__m"), F.lit(0)), F.col(f"{name}__b")
        # A number in a plain-number cell of a present value means the trimmed
        # text is a number, so the numeric count over present cells is __num.
        n, d = F.col(f"{name}__num"), F.col(f"{name}__date")
        return (
            F.when(m == 0, "categorical")
            .when(b == m, "boolean")
            .when(n == m, "numeric")
            .when(d >= m * 0.8, "date-like")
            .otherwise("categorical")
        )

    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.lit(name).alias("source_column"),
                        F.coalesce(F.col(f"{name}__nn"), F.lit(0)).cast("long").alias("non_null"),
                        share(name, "date").cast("double").alias("date_share"),
                        share(name, "num").cast("double").alias("numeric_share"),
                        share(name, "id").cast("double").alias("id_share"),
                        detected(name, dtype).alias("detected_type"),
                    )
                    for i, (name, dtype) in enumerate(fields)
                ]
            )
        ).alias("s")
    ).select("s.*").orderBy("position").drop("position")


# --- scoring ---------------------------------------------------------------------------------


@dataclass(frozen=True)
class Field:
    name: str
    ordinal: int
    expected_type: str
    required: bool
    aliases: tuple[str, ...]
    keywords: tuple[str, ...]


def load_vocabulary(field_vocab: DataFrame) -> list[Field]:
    """The canonical field dictionary (a small fixed table) as driver-side records."""
    rows = field_vocab.orderBy("ordinal").collect()
    return [
        Field(r["field"], int(r["ordinal"]), r["expected_type"], bool(r["required"]),
              tuple(r["aliases"] or ()), tuple(r["keywords"] or ()))
        for r in rows
    ]


def _level(conf: float) -> str:
    return "High" if conf >= HIGH else "Medium" if conf >= MEDIUM else "Low"


def score_candidate(column: str, signal: dict, field: Field) -> dict:
    """Confidence of ``column`` being ``field`` with its evidence."""
    norm = normalize_name(column)
    if norm and any(norm == normalize_name(a) for a in field.aliases):
        return {"confidence": ALIAS_CONFIDENCE, "raw": ALIAS_CONFIDENCE, "alias": True,
                "name": 1.0, "keyword": 0.0, "type": 0.0, "value": 0.0}
    compact = compact_name(column)
    name = max((name_similarity(compact, compact_name(a)) for a in field.aliases), default=0.0)
    kw = keyword_score(compact, list(field.keywords))
    expected = "date-like" if field.expected_type == "date" else field.expected_type
    typ = 1.0 if signal["detected_type"] == expected else 0.0
    if field.name == "order_date":
        val = signal["date_share"]
    elif field.name in NUMERIC_VALUE_FIELDS:
        val = signal["numeric_share"]
    elif field.name in ID_VALUE_FIELDS:
        val = signal["id_share"]
    else:
        val = 0.0
    raw = W_NAME * name + W_KEYWORD * kw + W_TYPE * typ + W_VALUE * val
    raw = min(max(raw, 0.0), MAX_CONFIDENCE)
    return {"confidence": round(raw, 4), "raw": raw, "alias": False,
            "name": name, "keyword": kw, "type": typ, "value": val}


def _reason(ev: dict) -> str:
    """The evidence by kind, such as 'name 82 %, value 100 %'; kinds that say nothing are left out."""
    if ev["alias"]:
        return "Exact alias match"
    shares = [f"{kind} {100 * ev[kind]:.0f} %" for kind in ("name", "keyword", "type", "value") if ev[kind] > 0]
    return ", ".join(shares) or "no evidence"


CANDIDATE_SCHEMA = "source_column string, rank int, field string, confidence double, confidence_level string"
DETECT_SCHEMA = (
    "source_column string, detected_field string, confidence double, confidence_percent string, "
    "confidence_level string, detected_type string, match_reason string"
)


def _ranked(signals: list[dict], vocab: list[Field]) -> list[tuple[dict, list[tuple[Field, dict]]]]:
    out = []
    for sig in signals:
        scored = [(f, score_candidate(sig["source_column"], sig, f)) for f in vocab]
        scored.sort(key=lambda fe: (-fe[1]["confidence"], fe[0].ordinal))
        out.append((sig, scored))
    return out


def match_candidates(
    spark: SparkSession, signals: DataFrame, vocab: list[Field], top_n: int = 3
) -> DataFrame:
    """Top-n candidate fields per column, by confidence then dictionary order."""
    rows = []
    for sig, scored in _ranked([r.asDict() for r in signals.collect()], vocab):
        for rank, (f, ev) in enumerate(scored[:top_n], start=1):
            rows.append((sig["source_column"], rank, f.name, float(ev["confidence"]), _level(float(ev["confidence"]))))
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def detect_schema(spark: SparkSession, signals: DataFrame, vocab: list[Field]) -> DataFrame:
    """One proposed field per column (its best candidate); several columns may get the same field."""
    rows = []
    for sig, scored in _ranked([r.asDict() for r in signals.collect()], vocab):
        f, ev = scored[0]
        conf = float(ev["confidence"])
        rows.append((sig["source_column"], f.name, conf, f"{conf * 100:.1f}%", _level(float(ev["confidence"])),
                     sig["detected_type"], _reason(ev)))
    return spark.createDataFrame(rows, DETECT_SCHEMA)


def claim_fields(signals: list[dict], vocab: list[Field], threshold: float = MEDIUM) -> list[tuple[str, float, bool]]:
    """For each column its best field, the confidence, and whether the column gets that field.

    Of columns with the same best field, the most confident gets it, and the leftmost of equals.
    """
    best = [(scored[0][0].name, float(scored[0][1]["confidence"])) for _, scored in _ranked(signals, vocab)]
    owner: dict[str, int] = {}
    for i, (field, confidence) in enumerate(best):
        if confidence >= threshold and (field not in owner or confidence > best[owner[field]][1]):
            owner[field] = i
    return [(field, confidence, owner.get(field) == i) for i, (field, confidence) in enumerate(best)]


def initial_mapping(detected: DataFrame) -> DataFrame:
    """The proposals of :func:`detect_schema` as a mapping for the user to edit, weak ones included."""
    return detected.withColumnRenamed("detected_field", "canonical_field").drop("detected_type")


def low_confidence(detected: DataFrame, threshold: float = 0.70) -> DataFrame:
    return detected.where(F.col("confidence") < threshold).select(
        "source_column", "detected_field", "confidence"
    )


def candidates_for(
    spark: SparkSession, signals: DataFrame, vocab: list[Field], column: str, top_n: int = 5
) -> DataFrame:
    """The top-n candidate fields of one source column; KeyError when the column is unknown."""
    names = [r["source_column"] for r in signals.select("source_column").collect()]
    if column not in names:
        raise KeyError(column)
    return match_candidates(spark, signals.where(F.col("source_column") == column), vocab, top_n)
