"""Movement of customers between segments, checked by what has to add up."""

from collections import Counter

from pyspark.sql import functions as F

from vendalytics.plans.segments import customer_segments, segment_distribution, segment_migration, staged_customer_rfm


def test_quarters_add_up_and_continue_each_other(spark):
    # Orders made up for the test; no one orders in the second quarter.
    rows = [(f"C{i}", f"O{i}-{k}", f"2025-{month:02}-15", 10.0 * i + k)
            for i in range(12) for k, month in enumerate((1, 8, 11)) if (i + k) % 3 or k == 2 and i > 5]
    lines = spark.createDataFrame(rows + [("C1", "O", None, 5.0), (None, "O", "2025-12-01", 5.0)],
                                  "customer_id string, order_id string, order_date string, net_sales double"
                                  ).withColumn("order_date", F.col("order_date").cast("timestamp_ntz"))
    found = segment_migration(lines).collect()
    quarters = [f"2025-Q{n}" for n in range(1, 5)]
    ends = {q: Counter() for q in quarters}
    starts = {q: Counter() for q in quarters}
    for r in found:
        ends[r.quarter][r.to_segment] += r.customers
        if r.from_segment:
            starts[r.quarter][r.from_segment] += r.customers
    for month, quarter in zip((3, 6, 9, 12), quarters):
        assert sum(ends[quarter].values()) == len({c for c, _, day, _ in rows if int(day[5:7]) <= month})
    assert not starts[quarters[0]] and all(starts[b] == ends[a] for a, b in zip(quarters, quarters[1:]))
    last = segment_distribution(customer_segments(staged_customer_rfm(lines))).collect()
    assert ends[quarters[-1]] == {r.segment: r.customer_count for r in last}


def test_no_dated_line_gives_no_movement(spark):
    lines = spark.createDataFrame([("C", "O", None, 1.0)],
                                  "customer_id string, order_id string, order_date timestamp_ntz, net_sales double")
    assert segment_migration(lines).count() == 0
