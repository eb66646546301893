"""Resampling of a corpus towards a target distribution, by importance weights of hashed word n-grams."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.llm.batches import plain_words, record_batch, steps
from vendalytics.session import stage_table
from vendalytics.sources.tables import read_table

BUCKETS = 10_000
LONGEST_NGRAM = 1
SEED = 2024
LEAST_WORDS = 20
PERCENT_DRAWN = 10


def ngram_buckets(texts: pa.Array, longest: int = LONGEST_NGRAM, buckets: int = BUCKETS) -> tuple[np.ndarray, ...]:
    """(text, bucket) of every run of 1 to ``longest`` words in a column of texts, and the words of each text.

    A bucket is the CRC-32 of the words, joined by a blank, modulo ``buckets``. A
    checksum can be continued: each distinct pair of a shorter run and its next
    word is hashed once, from the checksum of the shorter run on.
    """
    words, index, text = plain_words(texts)
    n_words = np.bincount(text, minlength=len(texts))
    spaced = [b" " + w.encode() for w in words]
    sums = np.array([zlib.crc32(w[1:]) for w in spaced], np.int64)
    run, found_in, found = index.astype(np.int64), [text], [sums[index]]
    for n in range(2, longest + 1):
        whole = text[n - 1:] == text[: len(text) - n + 1]
        pairs = (run[: len(whole)] * len(words) + index[n - 1:])
        distinct, run = np.unique(pairs, return_inverse=True)
        sums = np.array([zlib.crc32(spaced[p % len(words)], int(sums[p // len(words)])) for p in distinct.tolist()],
                        np.int64)
        found_in.append(text[n - 1:][whole])
        found.append(sums[run][whole] if len(run) else run[whole])
    return np.concatenate(found_in), np.concatenate(found) % buckets, n_words


def _count(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket and task."""
    total = np.zeros(buckets, np.int64)
    for batch in steps(batches):
        total += np.bincount(ngram_buckets(batch.column(0), longest, buckets)[1], minlength=buckets)
    met = np.flatnonzero(total)
    yield record_batch(bucket=met, n=total[met])


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = LONGEST_NGRAM,
                  buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket: one number per bucket, however many texts there are."""
    rows = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(
        lambda b: _count(b, longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares of the target and of the corpus, rounded down."""
    size, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], shared, longest: int) -> Iterator[pa.RecordBatch]:
    gains = shared.value
    for batch in steps(batches):
        text, bucket, n_words = ngram_buckets(batch.column(1), longest, len(gains))
        order = np.argsort(text, kind="stable")
        sums = np.concatenate(([0], np.cumsum(gains.take(bucket[order]))))
        n_features = np.bincount(text, minlength=batch.num_rows)
        ends = np.cumsum(n_features)
        yield record_batch(doc_id=batch.column(0), n_words=n_words, n_features=n_features,
                           weight=sums[ends] - sums[ends - n_features])


def importance_weights(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       longest: int = LONGEST_NGRAM, buckets: int = BUCKETS) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight) for every row of ``docs``.

    The weight sums the gains of a text's n-grams: it is high for texts that read
    like ``target``, whose texts stand in a column of the same name. Null and empty
    texts have no words and weight 0. Repeated rows and null ids are all returned;
    other columns are ignored. An empty target or corpus counts as one without words.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        lambda b: _weigh(b, shared, longest), "doc_id long, n_words long, n_features long, weight long")


def draw(weighted: DataFrame, percent: int = PERCENT_DRAWN, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score`` and ``rank`` to rows of (doc_id, n_words, weight): a draw by weight without replacement.

    The score is the weight plus Gumbel noise that follows from seed and id. The
    given percentage of the texts with enough words, rounded down, is drawn, highest
    scores first and ties to the smaller id; rows without an id come last among
    equals and share their noise. All others have a null rank. Rows are sorted over
    all tasks by score, and a row's rank is its place in its task after the rows of
    all tasks before, so no task sees more than its part.
    """
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                       256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scored = stage_table(
        weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise))))
        .withColumn("enough", F.col("n_words") >= least_words).withColumn("row", F.monotonically_increasing_id()), "scored")
    order = [F.desc("enough"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    # The id counts rows within a task from the task's number times 2^33 on.
    placed = stage_table(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "placed")
    task = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(task.alias("task")).agg(
        F.count("*").alias("rows"), F.count_if("enough").alias("enough")).collect())
    drawn = percent * sum(size.enough for size in sizes) // 100
    before = dict(zip((s.task for s in sizes), np.cumsum([0] + [s.rows for s in sizes]).tolist()))
    earlier = F.broadcast(placed.sparkSession.createDataFrame(list(before.items()), "task long, before long"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("task", task).join(earlier, "task").withColumn(
        "rank", F.when(F.col("enough") & (rank <= drawn), rank)).drop("task", "before", "place", "row", "enough")


def run_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of a tenth that reads like the benchmark texts."""
    weighted = importance_weights(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return draw(weighted).select("doc_id", "n_features", "weight", "score", "rank")
