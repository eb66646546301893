import tempfile

import pytest
from pyspark.sql import functions as F

from vendalytics.sources.csv_feed import read_csv_text
from vendalytics.sources.sinks import export_csv, plain_double_text


def test_doubles_are_written_without_exponent(spark):
    values = [1e-18, 1.2345e-4, 0.00012345678901234567, 1e38, -2.5e-20, 1.2345678e40, 644.0, 446.76]
    texts = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(
        plain_double_text(F.col("v"))).collect()]
    assert not any("E" in t for t in texts)
    assert [float(t) for t in texts] == values
    assert texts[-2:] == ["644.0", "446.76"]


def test_times_do_not_depend_on_the_session_zone(spark):
    out, zone = tempfile.mkdtemp() + "/out", spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        export_csv(spark.sql("select timestamp_ntz'2024-03-10 02:30:00' as t"), out)
        assert read_csv_text(spark, out).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_files_with_another_column_order_are_refused(spark):
    folder = tempfile.mkdtemp()
    for name, text in (("a.csv", "order_id,quantity\nA1,2\n"), ("b.csv", "quantity,order_id\n7,B1\n")):
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="header"):
        read_csv_text(spark, folder).collect()
