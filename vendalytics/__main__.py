"""Command line: run a job over a dataset folder and write its results.

    python -m vendalytics load-main-feed    DATA_DIR OUT_DIR
    python -m vendalytics build-transactions DATA_DIR OUT_DIR
    python -m vendalytics load-partner-feed DATA_DIR OUT_DIR
    python -m vendalytics analytics         DATA_DIR OUT_DIR
    python -m vendalytics segments          DATA_DIR OUT_DIR
    python -m vendalytics validate          DATA_DIR OUT_DIR

DATA_DIR holds the Parquet tables (txn_feed, partner_feed, order_lines,
header_map, field_vocab); OUT_DIR receives the written tables. Spark settings
come from the usual spark-submit / SPARK_CONF options; set
spark.checkpoint.dir to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import json

from vendalytics.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vendalytics", description=__doc__.splitlines()[0])
    parser.add_argument(
        "job",
        choices=["load-main-feed", "build-transactions", "load-partner-feed", "analytics", "segments", "validate"],
    )
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    owned = SparkSession.getActiveSession() is None
    spark = build_session()
    from vendalytics.plans import feed, jobs, mapping
    from vendalytics.plans.common import order_lines
    from vendalytics.sources.sinks import write_table

    out = args.out_dir.rstrip("/")
    if args.job == "load-main-feed":
        report = feed.load_main_feed(feed.read_main_feed(spark, args.data_dir), f"{out}/cleaned_lines")
        write_table(report, f"{out}/cleaning_report")
    elif args.job == "build-transactions":
        report, _ = jobs.build_featured_transactions(spark, feed.read_main_feed(spark, args.data_dir), out)
        write_table(report, f"{out}/build_report")
    elif args.job == "load-partner-feed":
        mapping.load_partner_feed(spark, args.data_dir, f"{out}/partner_lines")
    elif args.job == "analytics":
        jobs.publish_analytics(order_lines(spark, args.data_dir), out)
    elif args.job == "segments":
        jobs.publish_segments_and_insights(order_lines(spark, args.data_dir), out)
    elif args.job == "validate":
        result = feed.validate_main_feed(spark, args.data_dir, issues_path=f"{out}/issues")
        write_table(result["validation_report"], f"{out}/validation_report")
        write_table(result["quality_penalties"], f"{out}/quality_penalties")
    print(json.dumps({"job": args.job, "output": out}))
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
