"""Ranked lexical search with the roles reversed: the items are indexed, the documents are streamed through."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalytics.llm.batches import plain_words, record_batch, steps
from vendalytics.session import stage_table
from vendalytics.sources.tables import read_table

BEST = 10
# How much a document's length counts, in percent.
LENGTH_PERCENT = 75
# Items are answered in blocks of about this many bytes of text, so that the index of a block fits every worker.
BLOCK_BYTES = 16 << 20
NO_ID = 2**63 - 1


@dataclass(frozen=True)
class ItemIndex:
    """Inverted index of a block of items: the items of term t are ``items[starts[t]:starts[t + 1]]``."""

    terms: dict[str, int]
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    n_items: int


def index_items(texts: list[str | None]) -> ItemIndex:
    words, index, text = plain_words(pa.array(texts, pa.string()))
    pairs, repeats = np.unique(index.astype(np.int64) * len(texts) + text, return_counts=True)
    starts = np.searchsorted(pairs, np.arange(len(words) + 1) * len(texts))
    return ItemIndex({w: i for i, w in enumerate(words) if w}, starts, pairs % max(1, len(texts)), repeats, len(texts))


def _term_counts(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Each text's number of terms, and how often it holds each term of the index."""
    known, size = shared.value.terms, len(shared.value.starts)
    for batch in steps(batches):
        words, index, text = plain_words(batch.column(1))
        term = np.array([known.get(w, -1) for w in words], np.int64)[index]
        pairs, counts = np.unique(text[term >= 0] * size + term[term >= 0], return_counts=True)
        ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * size).astype(np.int32)
        yield record_batch(doc_id=batch.column(0), n_terms=np.bincount(text, minlength=batch.num_rows),
                           terms=pa.ListArray.from_arrays(ends, pa.array(pairs % size, pa.int32())),
                           counts=pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())))


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    return np.array([math.floor(1000 * math.log((2.0 * n_docs + 2) / (2.0 * df + 1))) for df in holding.tolist()], np.int64)


def _scores(batch: pa.RecordBatch, index: ItemIndex, weights: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Scores as (document, item)."""
    term, tf = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
    doc = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
    part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
    holders = index.starts[term + 1] - index.starts[term]
    at = np.repeat(index.starts[term] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
    scores = np.zeros(batch.num_rows * index.n_items, np.int64)
    np.add.at(scores, np.repeat(doc, holders) * index.n_items + index.items[at], np.repeat(part, holders) * index.repeats[at])
    return scores.reshape(batch.num_rows, index.n_items)


def _best(batches: Iterator[pa.RecordBatch], shared, weights, n_docs: int, all_terms: int, best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for every item, kept in one heap per item with the worst on top."""
    index, weights = shared.value, weights.value
    heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.n_items)]
    # Score and id that a document has to beat, item by item.
    least, last = np.zeros(index.n_items, np.int64), np.full(index.n_items, -1)
    # A score per document and item of a step: fewer documents at a time if there are many items.
    for batch in steps(batches, max(1, min(2048, (8 << 20) // max(1, index.n_items)))):
        ids = batch.column(0).fill_null(NO_ID).to_numpy()
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch.column(1).to_numpy() * n_docs // max(1, all_terms)
        scores = _scores(batch, index, weights, length)
        hits = np.nonzero((scores > least) | (scores == least) & (ids[:, None] < last))
        for doc, item, score in zip(ids[hits[0]].tolist(), hits[1].tolist(), scores[hits].tolist()):
            heap = heaps[item]
            if len(heap) < best:
                heapq.heappush(heap, (score, -doc))
            elif (score, -doc) > heap[0]:
                heapq.heapreplace(heap, (score, -doc))
            if len(heap) == best:
                least[item], last[item] = heap[0][0], -heap[0][1]
    rows = [(item, -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
    item, doc, score = np.array(rows, np.int64).reshape(-1, 3).T
    yield record_batch(item=item, doc_id=pa.array(doc, mask=doc == NO_ID), score=score)


def _search_block(docs: DataFrame, item_ids: list[int | None], texts: list[str | None], best: int) -> DataFrame:
    spark = docs.sparkSession
    index = index_items(texts)
    shared = spark.sparkContext.broadcast(index)
    counted = stage_table(docs.mapInArrow(
        lambda b: _term_counts(b, shared), "doc_id long, n_terms long, terms array<int>, counts array<int>"), "term-counts")
    n_docs, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # As many rows as the block has distinct terms.
    holding = np.zeros(len(index.starts), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    weights = spark.sparkContext.broadcast(term_weights(n_docs, holding))
    found = counted.mapInArrow(lambda b: _best(b, shared, weights, n_docs, all_terms, best), "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame(list(enumerate(item_ids)), "item long, item_id long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(
        F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return (item_id, rank, doc_id, score): for each item the documents that match its terms best.

    ``items`` holds (item_id, text), ``docs`` (doc_id, text); other columns are
    ignored. Scores weigh rare terms and many occurrences higher and long documents
    lower. Equal scores are ranked by id, documents without an id last. Null and empty
    texts match nothing. Rows that repeat an id count as documents, or are answered
    as items, of their own.

    A block of items is indexed and sent to all workers; each document's term counts
    then pass through that index. Every task returns its best documents for each
    item, and those are merged. Many items take several blocks, each with a pass
    over the documents.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Each item also takes some place in heaps and ids.
    size = items.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1000), F.lit(0))).first()[0]
    blocks = -(-size // block_bytes)
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            results.append(_search_block(docs, [r.item_id for r in rows], [r.text for r in rows], best))
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results) if results else empty


def run_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
