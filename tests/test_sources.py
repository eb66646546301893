"""Loads of exports with unknown or faulty headers, on small made-up rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vendalytics.operators.mapping import MappingError, corrected_mapping
from vendalytics.operators.schema_match import Field
from vendalytics.plans.sources import load_unknown_upload, load_with_faulty_mapping, unify_lines

FIELDS = [
    Field("order_id", 1, "categorical", True, ("order id", "invoice"), ()),
    Field("order_date", 2, "date", True, ("order date",), ()),
    Field("quantity", 3, "numeric", True, ("quantity", "qty"), ()),
    Field("sales_amount", 4, "numeric", False, ("amount", "line total"), ()),
]
MAP = "feed string, position int, source_column string, canonical_field string"


def vocabulary(spark):
    return spark.createDataFrame(
        [(f.name, f.ordinal, f.expected_type, f.required, list(f.aliases), list(f.keywords)) for f in FIELDS],
        "field string, ordinal int, expected_type string, required boolean, aliases array<string>, keywords array<string>")


def upload(spark):
    rows = [("A1", "2025-01-02", " 2 ", "10", "10 "), ("A1", "2025-01-02", " 2 ", "10", "10 "), ("A2", "junk", None, "-5", None)]
    return spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string")


def test_upload_columns_are_detected_and_the_loser_keeps_its_text(spark):
    out = tempfile.mkdtemp()
    load_unknown_upload(upload(spark), {1: "Invoice", 2: "Order-Date", 3: "QTY", 4: "Line  Total", 5: "Line-Total"}, FIELDS,
                        f"{out}/table", f"{out}/report")
    rows = spark.read.parquet(f"{out}/table").withColumn("order_date", F.col("order_date").cast("string"))
    assert rows.columns == ["order_id", "order_date", "quantity", "sales_amount", "line_total_2"]
    assert sorted(map(tuple, rows.collect())) == [("A1", "2025-01-02 00:00:00", 2.0, 10.0, "10 "), ("A2", None, None, -5.0, None)]
    assert [r.accepted for r in spark.read.parquet(f"{out}/report").orderBy("position").collect()] == [True] * 4 + [False]


def test_loser_that_bears_the_name_of_the_field_gets_another(spark):
    out = tempfile.mkdtemp()
    load_unknown_upload(upload(spark), {1: "Invoice", 2: "Order-Date", 3: "QTY", 4: "quantity", 5: "Line Total"}, FIELDS,
                        f"{out}/table", f"{out}/report")
    rows = spark.read.parquet(f"{out}/table").drop("order_date")
    assert sorted(rows.columns) == ["order_id", "quantity", "quantity_2", "sales_amount"]
    assert {str(v) for v in rows.where("order_id = 'A1'").first()} == {"A1", "2.0", "10", "10.0"}


def test_upload_without_a_required_field_writes_no_table(spark):
    out = tempfile.mkdtemp()
    with pytest.raises(MappingError):
        load_unknown_upload(upload(spark), {1: "Invoice", 2: "Order-Date", 3: "?", 4: "Line Total", 5: "!"}, FIELDS,
                            f"{out}/table", f"{out}/report")
    assert not os.path.exists(f"{out}/table")


def test_blank_and_doubled_targets_are_corrected(spark):
    rows = [("old", 1, "Invoice", " "), ("old", 2, "Sent", "order_date"), ("old", 3, "Order Date", "order_date"),
            ("old", 4, "Units", "quantity"), ("old", 5, "Pieces", "quantity"), ("old", 6, "Remarks", ""), ("old", 7, "Zone", None)]
    header_map = spark.createDataFrame(rows + rows[:2], MAP)
    assert [(r.source_column, r.canonical_field) for r in corrected_mapping(header_map, FIELDS).orderBy("position").collect()] == [
        ("Invoice", "order_id"), ("Order Date", "order_date"), ("Units", "quantity")]
    raw = spark.createDataFrame([("L1", "x", "2025-01-02", "3", " 4", None, "z ")] * 2,
                                "invoice string, sent string, order_date string, units string, pieces string, remarks string, zone string")
    out = tempfile.mkdtemp()
    # The repaired order date comes from the column of that name, so the raw column "sent" keeps its text.
    load_with_faulty_mapping(raw, header_map, vocabulary(spark), "old", f"{out}/table", f"{out}/report")
    row, = spark.read.parquet(f"{out}/table").drop("order_date").collect()
    assert row.asDict() == {"order_id": "L1", "sent": "x", "quantity": 3.0, "pieces": " 4", "remarks": None, "zone": "z "}
    assert not spark.read.parquet(f"{out}/report/faults").first().is_valid


def test_unified_lines_keep_every_row_and_missing_fields_are_null(spark):
    main = spark.createDataFrame([("A", 2.0, 5.0), ("B", None, 5.0)], "order_id string, quantity double, unit_price double")
    other = spark.createDataFrame([("A", None)] * 2, "order_id string, sales_amount double")
    rows = unify_lines({"main": main, "other": other}).select("feed", "order_id", "sales_amount", "city").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [("main", "A", 10.0, None), ("main", "B", None, None)] + [("other", "A", None, None)] * 2, key=repr)
