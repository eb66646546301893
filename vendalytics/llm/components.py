"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendalytics.session import stage_table


def _toward_minimum(pairs: DataFrame) -> DataFrame:
    """Add each node's smallest neighbour (or itself); ``pairs`` holds (node, other)."""
    least = pairs.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("n"), F.least("node", "low").alias("low"))
    return pairs.join(least.hint("merge"), pairs["node"] == least["n"]).select("node", "other", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (columns a, b: long), root being the smallest node reachable.

    Every round hangs neighbours below the smallest node seen so far, first the
    larger neighbours, then the smaller ones, and stores the links in the shared
    checkpoint folder. The number of rounds grows with the logarithm of the
    longest path. Only sums come to the driver: the joins are by sorting, never by broadcast. Links with a null end are ignored;
    an empty table gives an empty result.
    """
    edges = stage_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    before = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b"), F.col("a")))
        large = _toward_minimum(both).where("other > node").select(
            F.col("other").alias("node"), F.col("low").alias("other")).where("node <> other").distinct()
        small = _toward_minimum(large)
        edges = stage_table(
            small.select(F.explode(F.array("node", "other")).alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b"), F.col("b")).distinct())
