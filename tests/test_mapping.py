"""Header normalisation, value evidence, candidate scoring and mapping validation."""

import difflib
import os

import pytest

from tests.oracle import duck_rows, spark_rows
from vendalytics.operators import schema_match as sm
from vendalytics.operators.mapping import MappingError, apply_mapping, check_mapping, validate_mapping
from vendalytics.plans import mapping as mp


def test_header_names_match_reference_sql(spark, small_dir):
    got = spark_rows(mp.run_header_name_normalize(spark, small_dir))
    want = duck_rows(small_dir, mp.HEADER_NAME_NORMALIZE_SQL)
    assert got == want


@pytest.mark.parametrize(
    "name, norm",
    [("Disc %", "disc"), ("Order No", "order_no"), ("Returned?", "returned"), (" order-id ", "order_id"),
     ("OrderID", "orderid"), ("__x__y", "x_y"), ("%%", "")],
)
def test_normalize_name(name, norm):
    assert sm.normalize_name(name) == norm
    assert sm.compact_name(name) == norm.replace("_", "")


def test_similarity_is_ratcliff_obershelp():
    assert sm.name_similarity("", "abc") == 0.0
    assert sm.name_similarity("qty", "qty") == 1.0
    # 'orderno' vs 'ordernumber': the longest block 'ordern', then nothing else -> 2*6/18.
    assert sm.name_similarity("orderno", "ordernumber") == pytest.approx(12 / 18)
    assert sm.name_similarity("sku", "skucode") == difflib.SequenceMatcher(None, "sku", "skucode").ratio()


def test_value_signals_brute_force(spark, tiny_dir):
    import re

    df = spark.read.parquet(os.path.join(tiny_dir, "partner_feed.parquet"))
    got = {r["source_column"]: r for r in sm.value_signals(df).collect()}
    pdf = df.toPandas()
    for col in ("qty", "order_no", "txn_date", "disc"):
        vals = [str(v) for v in pdf[col] if v is not None]
        nums = [v for v in vals if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v.strip())]
        ids = [v for v in vals if re.fullmatch(r"[a-z]+[_-]?[0-9]+", v.strip().lower())]
        assert got[col]["non_null"] == len(vals)
        assert got[col]["numeric_share"] == pytest.approx(len(nums) / len(vals))
        assert got[col]["id_share"] == pytest.approx(len(ids) / len(vals))
    assert got["loaded_at"]["detected_type"] == "date-like"
    assert got["loaded_at"]["date_share"] == 1.0
    assert got["txn_date"]["detected_type"] in ("date-like", "categorical")


def test_detect_schema_of_partner_feed(spark, small_dir):
    det = {r["source_column"]: r for r in mp.run_detect_schema(spark, small_dir).collect()}
    assert len(det) == 23
    assert det["qty"]["detected_field"] == "quantity"
    assert det["qty"]["confidence"] == 0.99 and det["qty"]["match_reason"] == "Exact alias match"
    assert det["selling_price"]["detected_field"] == "unit_price"
    assert det["cust_ref"]["detected_field"] == "customer_id"
    for r in det.values():
        assert r["confidence_percent"] == f"{r['confidence'] * 100:.1f}%"
    low = {r["source_column"] for r in mp.run_low_confidence_mappings(spark, small_dir).collect()}
    assert low == {c for c, r in det.items() if r["confidence"] < 0.70}
    cands = mp.run_match_candidates(spark, small_dir).collect()
    assert len(cands) == 23 * 3
    firsts = {r["source_column"]: r["field"] for r in cands if r["rank"] == 1}
    assert firsts == {c: r["detected_field"] for c, r in det.items()}


def test_candidate_score_formula():
    field = sm.Field("quantity", 7, "numeric", True, ("quantity", "qty"), ("qty", "quantity", "units"))
    sig = {"detected_type": "numeric", "date_share": 0.0, "numeric_share": 0.5, "id_share": 0.0}
    ev = sm.score_candidate("Qty Sold", sig, field)
    name = max(sm.name_similarity("qtysold", a) for a in ("quantity", "qty"))
    want = round(min(0.98, 0.55 * name + 0.20 * (1 / 3) + 0.15 * 1 + 0.10 * 0.5), 4)
    assert ev["confidence"] == want


def test_validate_mapping_per_feed(spark, small_dir):
    rows = {r["feed"]: r for r in mp.run_validate_mapping(spark, small_dir).collect()}
    assert rows["txn_feed"]["is_valid"] and rows["partner_feed"]["is_valid"]
    legacy = rows["legacy_feed"]
    assert not legacy["is_valid"]
    assert legacy["missing_required"] == ["quantity"]
    assert legacy["blank_targets"] == [] and legacy["duplicate_targets"] == []


def test_validate_mapping_blank_and_duplicates(spark):
    hm = spark.createDataFrame(
        [
            ("f", 1, "A", "order_id"), ("f", 2, "B", "order_date"), ("f", 3, "C", "quantity"),
            ("f", 4, "D", " "), ("f", 5, "E", "region"), ("f", 6, "F", " region"), ("f", 7, "G", None),
            ("f", 7, "G", None),
        ],
        "feed string, position int, source_column string, canonical_field string",
    )
    vocab = spark.createDataFrame(
        [("order_id", True), ("order_date", True), ("quantity", True), ("region", False)],
        "field string, required boolean",
    )
    r = validate_mapping(hm, vocab).first()
    assert (r["is_valid"], r["missing_required"], r["blank_targets"], r["duplicate_targets"]) == (
        False, [], ["D"], ["region"])
    with pytest.raises(MappingError):
        check_mapping(hm, vocab, "f")


def test_apply_mapping_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(MappingError):
        apply_mapping(df, {"a": "x", "b": "x"})
    with pytest.raises(MappingError):
        apply_mapping(df, {"zz": "x"})
    assert apply_mapping(df, {"a": "x"}).columns == ["x", "b"]


def test_map_partner_feed_columns_and_rows(spark, small_dir):
    out = mp.run_map_partner_feed(spark, small_dir)
    assert out.columns == [
        "source_file", "loaded_at", "order_id", "order_date", "customer_id", "product_id", "product_name",
        "category", "quantity", "unit_price", "discount", "sales_amount", "cost", "profit", "region",
        "country", "city", "payment_method", "order_status", "return_status", "currency", "sales_rep", "notes",
    ]
    raw = spark.read.parquet(os.path.join(small_dir, "partner_feed.parquet"))
    assert out.count() == raw.distinct().count()
    neg = out.where("sales_amount < 0").count()
    assert neg > 0  # refunds keep their negative gross amount


def test_partner_quality_score(spark, small_dir):
    r = mp.run_partner_quality_score(spark, small_dir).first()
    pens = [r[c] for c in ("missing_penalty", "duplicate_penalty", "date_penalty", "numeric_penalty",
                           "business_penalty", "schema_penalty")]
    assert r["schema_penalty"] == 0.0
    assert abs(r["quality_score"] - max(0.0, 100 - sum(pens))) < 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", ["VALIDATE_MAPPING_SQL", "MAP_PARTNER_FEED_SQL", "VALUE_SIGNALS_SQL"],
)
def test_mapping_queries_match_reference_sql(spark, folder, name):
    from tests.conftest import rows_equal

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    run = {
        "VALIDATE_MAPPING_SQL": mp.run_validate_mapping,
        "MAP_PARTNER_FEED_SQL": mp.run_map_partner_feed,
        "VALUE_SIGNALS_SQL": mp.run_value_signals,
    }[name]
    got = sorted(spark_rows(run(spark, base)), key=repr)
    want = sorted(duck_rows(base, getattr(mp, name)), key=repr)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal([g], [w])]
    assert not bad, bad[:3]
