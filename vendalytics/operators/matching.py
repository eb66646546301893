"""Comparing tables: pairs of rows close in time, and the difference of two deliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
# Rows of the left side that meet in one task at most, where many share a key and a stretch of time.
ROWS_PER_SPLIT = 50_000


def close_pairs(left: DataFrame, right: DataFrame, on: str, left_time: str, right_time: str, within: timedelta,
                rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """All pairs with equal ``on`` whose times are at most ``within`` apart, that limit included (an interval join).

    Time is cut into stretches as long as the limit. A left row stands in its own
    stretch, a right row in its own and both neighbours, so every pair meets in exactly
    one. Where many left rows share a key and a stretch, they are dealt to several
    tasks and the right rows are copied to each. Rows with a null key or time have no
    pairs. The tables may share no column name but ``on``; both are read more than once.
    """
    length = within // timedelta(microseconds=1)

    def micros(time: str):
        return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(time).cast("timestamp_ntz"))

    stretch = F.floor(micros(left_time) / length)
    crowds = left.where(F.col(on).isNotNull()).groupBy(on, stretch.alias("stretch")).agg(F.count("*").alias("n")).where(
        F.col("n") > rows_per_split).withColumn("parts", F.ceil(F.col("n") / rows_per_split)).drop("n")
    parts = F.coalesce("parts", F.lit(1))
    # A table of n rows has less than n / rows_per_split crowds.
    dealt = left.withColumn("stretch", stretch).join(F.broadcast(crowds), [on, "stretch"], "left").withColumn(
        "part", F.pmod(F.xxhash64(*left.columns), parts)).drop("parts")
    near = F.floor(micros(right_time) / length)
    copied = right.withColumn("stretch", F.explode(F.array(near - 1, near, near + 1))).join(
        F.broadcast(crowds), [on, "stretch"], "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    apart = micros(right_time) - micros(left_time)
    return dealt.join(copied, [on, "stretch", "part"]).where(F.abs(apart) <= length).drop("stretch", "part")


def count_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row of two tables with the same columns, with ``old_copies`` and ``new_copies``.

    Nulls equal each other. Copies are added up before rows are shuffled, so a row
    that is repeated very often is no burden for one task.
    """
    both = old.withColumns({"old_copies": F.lit(1), "new_copies": F.lit(0)}).unionByName(
        new.withColumns({"old_copies": F.lit(0), "new_copies": F.lit(1)}))
    return both.groupBy(*old.columns).agg(*[F.sum(c).cast("long").alias(c) for c in ("old_copies", "new_copies")])


def changed_rows(copies: DataFrame) -> DataFrame:
    """The rows that one table holds more often than the other."""
    return copies.where("old_copies <> new_copies")


def difference_summary(copies: DataFrame) -> DataFrame:
    """One row: how many rows were added, removed and kept, copies counted.

    Kept and removed rows add up to the old table, kept and added ones to the new.
    """
    def total(expression: str):
        return F.coalesce(F.sum(F.expr(expression)), F.lit(0)).cast("long")

    return copies.agg(total("greatest(new_copies - old_copies, 0)").alias("added"),
                      total("greatest(old_copies - new_copies, 0)").alias("removed"),
                      total("least(old_copies, new_copies)").alias("kept"))
