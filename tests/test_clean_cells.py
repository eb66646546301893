"""Cells of common form are read by cheap expressions, with the results that the general rules give."""

from datetime import datetime

from vendalytics.functions import parse, text

# Cells made up for the test, with white space, signs and spellings at the edge of the common forms.
NUMBERS = {"5": 5.0, "1.50": 1.5, " 7\u2028": 7.0, "5\u2028": 5.0, "0": 0.0, "-0": -0.0, "-3": None, "+2": 2.0, "1e999": None,
           "9" * 400: None, "5d": None, "": None, "1.2.3": None}
DATES = {"2024-02-29": datetime(2024, 2, 29), "2023-02-29": None, "2024-01-01 23:59:59": datetime(2024, 1, 1, 23, 59, 59),
         "2024-01-01 24:00:00": None, "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
         "2024-01-01\n": datetime(2024, 1, 1), "3/5/2024": datetime(2024, 3, 5), "2024-01-01T10:00:00": None}
LABELS = {"home & kitchen": "Home & Kitchen", " CREDIT  card ": "Credit Card", "t-shirt": "T-Shirt", "men's": "Men'S",
          "a&b": "A&B", "3d": "3D", "état": "État", "upi": "Upi", "": "", "a\u00a0b": "A B"}


def results(spark, cells, expression):
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", expression.alias("found")).collect()
    return {r.c: r.found for r in rows}


def test_cells_of_common_and_other_forms(spark):
    assert results(spark, NUMBERS, parse.parse_non_negative("c")) == NUMBERS
    assert results(spark, NUMBERS, parse.parse_number("c")) == NUMBERS | {"-3": -3.0}
    assert results(spark, DATES, parse.parse_date("c")) == DATES
    assert results(spark, LABELS, text.normalize_label("c")) == LABELS
    edges = {"a": "a", " a": "a", "a\u3000": "a", "\x1fa": "\x1fa", "\u00a0": "", "": "", "é ": "é"}
    assert results(spark, edges, text.trim_ws("c")) == edges
