"""Buying sessions and stuck lines from arriving files, against brute force, with restarts."""

import random
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vendalytics.operators.clean import clean_feed
from vendalytics.plans.feed import MAIN_FEED_SCHEMA, read_main_feed
from vendalytics.streaming import line_stream

WEEK = timedelta(days=7)
START = datetime(2025, 1, 1)


def run(spark, start, arrivals, stops=(1, 3)):
    """Deliver tables one after the other, with a stopped and restarted stream in between."""
    source, out, checkpoint = (tempfile.mkdtemp() + "/x" for _ in range(3))
    for i, rows in enumerate(arrivals):
        rows.coalesce(1).write.mode("append").parquet(source)
        if i in stops or i == len(arrivals) - 1:
            start(spark, source, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    return out


def brute_sessions(rows):
    by_customer = defaultdict(list)
    for r in rows:
        if r.order_date and r.customer_id:
            by_customer[r.customer_id].append(r)
    found = set()
    for customer, own in by_customer.items():
        own.sort(key=lambda r: r.order_date)
        session = []
        for r in [*own, None]:
            if session and (r is None or r.order_date - session[-1].order_date > WEEK):
                found.add((customer, session[0].order_date, session[-1].order_date, len(session),
                           len({s.order_id for s in session if s.order_id}), round(sum(s.revenue or 0 for s in session), 2)))
                session = []
            session.append(r)
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_do_not_depend_on_arrival(spark, tiny_dir, seed):
    raw = read_main_feed(spark, tiny_dir)
    arrivals = [raw.where(F.pmod(F.xxhash64("ingested_at", F.lit(seed)), F.lit(4)) == i) for i in range(4)]
    arrivals.append(arrivals[0].limit(50))  # delivered again
    out = run(spark, line_stream.stream_buying_sessions, arrivals)
    found = {(*tuple(r)[:5], round(r.revenue, 2)) for r in line_stream.buying_sessions(spark, out).collect()}
    cleaned = clean_feed(raw)
    assert found == brute_sessions(cleaned.withColumn("revenue", line_stream.line_revenue(cleaned)).collect())


def brute_stuck(rows, clock):
    lines, found = defaultdict(dict), set()
    for order, line, at, status, customer in rows:
        if order and status:
            lines[order, line][at] = status.lower() == "pending", customer
    for (order, line), events in lines.items():
        since = None
        for at in [*sorted(events), None]:
            pending = at is not None and events[at][0]
            if since and not pending:
                if clock > since[0] + WEEK and (at is None or at > since[0] + WEEK):
                    found.add((order, line, *since))
                since = None
            elif pending and not since:
                since = at, events[at][1]
    return found


def test_stuck_lines_are_reported_once(spark):
    pick, rows = random.Random(5), []
    times = sorted({START + timedelta(hours=pick.randint(0, 50) * 21) for _ in range(40)})
    for at in times:
        for order in range(12):
            if pick.random() < 0.15:
                rows.append((f"O{order}", "1", at, pick.choice(["Pending", "pending", "PENDING", "Shipped", None, ""]), f"C{order}"))
    rows += [("O99", "1", START, "Pending", None), ("O99", "1", START + WEEK, "Completed", None),
             ("O98", "1", START, "Pending", ""), (None, "1", times[-1] + WEEK, "Pending", "C")]
    rows.sort(key=lambda r: r[2])
    columns = ["order_id", "line_no", "ingested_at", "order_status", "customer_id"]
    frame = spark.createDataFrame(rows, "order_id string, line_no string, ingested_at timestamp_ntz, order_status string, customer_id string")
    empty = spark.createDataFrame([], MAIN_FEED_SCHEMA)
    full = empty.drop(*columns[3:], "order_id", "line_no", "ingested_at").unionByName(frame, allowMissingColumns=True).select(
        *[F.col(f.name).cast(f.dataType) for f in empty.schema])
    cuts = [START - WEEK, *times[8::8], times[-1] + 2 * WEEK]
    arrivals = [full.where((F.col("ingested_at") > F.lit(a)) & (F.col("ingested_at") <= F.lit(b))) for a, b in zip(cuts, cuts[1:])]
    out = run(spark, line_stream.stream_stuck_lines, arrivals)
    found = [tuple(r) for r in line_stream.stuck_lines(spark, out).collect()]
    expected = brute_stuck(rows, max(r[2] for r in rows))
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 3
