"""Header cleaning, single-column candidates, the insight engine summary and the command line."""

import os
import tempfile

import pytest

from vendalytics.operators.clean import ColumnNameCollision, clean_column_name, clean_column_names


@pytest.mark.parametrize(
    "raw, clean",
    [("Order ID", "order_id"), ("Product-Name", "product_name"), ("  Unit  Price ($) ", "unit_price"),
     ("__qty__", "qty"), ("Disc %", "disc")],
)
def test_clean_column_name(raw, clean):
    assert clean_column_name(raw) == clean


def test_clean_column_names_detects_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Order ID` int, `Unit Price` int, `Qty` int")
    assert clean_column_names(df).columns == ["order_id", "unit_price", "qty"]
    clash = spark.createDataFrame([(1, 2)], "`Order ID` int, `order-id` int")
    with pytest.raises(ColumnNameCollision):
        clean_column_names(clash)


def test_candidates_for_one_column(spark, small_dir):
    from vendalytics.operators import schema_match as sm

    df = spark.read.parquet(os.path.join(small_dir, "partner_feed.parquet"))
    vocab = sm.load_vocabulary(spark.read.parquet(os.path.join(small_dir, "field_vocab.parquet")))
    signals = sm.value_signals(df)
    rows = sm.candidates_for(spark, signals, vocab, "qty", top_n=5).collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5] and rows[0]["field"] == "quantity"
    with pytest.raises(KeyError):
        sm.candidates_for(spark, signals, vocab, "no_such_column")


def test_insight_engine_summary(spark, tiny_dir):
    from vendalytics.plans.common import measured_lines
    from vendalytics.plans.insights import insight_engine

    out = insight_engine(measured_lines(spark, tiny_dir))
    assert out["available"] and out["count"] == out["insights"].count() and out["reason"] is None


def test_command_line_validate(spark, tiny_dir):
    from vendalytics.__main__ import main

    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["validate", tiny_dir, out]) == 0
    assert os.path.isdir(os.path.join(out, "validation_report"))
