"""Loads and streams give their tasks small parts of an export, and leave the session's settings as they were."""

import tempfile

from vendalytics.operators import features
from vendalytics.operators.clean import clean_feed
from vendalytics.plans import feed, jobs, mapping, sources
from vendalytics.streaming import feed_stream, line_stream

SPLIT = "spark.sql.files.maxPartitionBytes"


def test_the_load_reads_small_parts(spark, tiny_dir, monkeypatch):
    seen, before, write = [], spark.conf.get(SPLIT), feed.write_table
    monkeypatch.setattr(feed, "write_table", lambda *a, **k: (seen.append(spark.conf.get(SPLIT)), write(*a, **k)))
    assert feed.run_load_main_feed(spark, tiny_dir).count() > 0
    assert seen == ["16m"] and spark.conf.get(SPLIT) == before


def test_batches_of_a_stream_read_small_parts(spark, tiny_dir, monkeypatch):
    seen, before, process = [], spark.conf.get(SPLIT), line_stream.pending_batch
    monkeypatch.setattr(line_stream, "pending_batch", lambda batch, *a: (
        seen.append(batch.sparkSession.conf.get(SPLIT)), process(batch, *a)))
    src, out, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("src-", "out-", "ckpt-"))
    feed.read_main_feed(spark, tiny_dir).write.mode("append").parquet(src)
    line_stream.stream_stuck_lines(spark, src, out, checkpoint).awaitTermination()
    assert seen == ["16m"] and spark.conf.get(SPLIT) == before


def test_only_rows_that_may_be_late_are_compared_with_all_arrivals(spark):
    rows = spark.sql("""SELECT name, CAST(at AS timestamp_ntz) AS ingested_at, CAST(day AS timestamp_ntz) AS order_date FROM VALUES
        ('first', '2024-05-01 08:00:00', '2024-03-01'), ('newest', '2024-05-01 09:00:00', '2024-05-01'),
        ('same time', '2024-05-01 09:00:00', '2024-03-02'), ('late', '2024-05-01 10:00:00', '2024-03-31'),
        ('on the limit', '2024-05-02 10:00:00', '2024-04-01'), ('undated', '2024-05-02 10:00:00', NULL)
        AS t(name, at, day)""")
    in_time, maybe = feed_stream.split_late_rows(rows, None)
    assert {r.name for r in in_time.collect()} == {"newest", "on the limit"}
    assert {r.name: (r.is_late, r.days_behind) for r in maybe.collect()} == {
        "first": (False, None), "same time": (False, -1), "late": (True, 31)}


def test_other_exports_are_read_in_small_parts(spark, tiny_dir, monkeypatch):
    seen, before = {}, spark.conf.get(SPLIT)
    for module in (mapping, sources):
        monkeypatch.setattr(module, "write_table", lambda df, path, *a, write=module.write_table, **k: (
            seen.update({path.split("/")[-2].rsplit("-", 1)[0]: spark.conf.get(SPLIT)}), write(df, path, *a, **k))[1])
    sources.run_load_seller_upload(spark, tiny_dir)
    sources.run_load_legacy_feed(spark, tiny_dir)
    mapping.run_map_partner_feed(spark, tiny_dir)
    assert {seen[name] for name in ("partner-lines", "legacy-lines", "seller-lines")} == {"16m"}
    assert spark.conf.get(SPLIT) == before


def test_derived_columns_are_not_stored_before_the_features(spark, tiny_dir, monkeypatch):
    staged, stage = {}, jobs.stage_table
    monkeypatch.setattr(jobs, "stage_table", lambda df, name: (staged.update({name: df.columns}), stage(df, name))[1])
    monkeypatch.setattr(features, "MOST_BROADCAST_ROWS", 0)
    cleaned = clean_feed(feed.read_main_feed(spark, tiny_dir))
    table, _ = jobs.featured_transactions(cleaned)
    assert staged["featured-base"] == cleaned.columns
    assert table.where("NOT order_value <=> net_sales OR NOT order_year <=> year(order_date)").isEmpty()
    assert table.count() == cleaned.count()
