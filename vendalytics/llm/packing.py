"""Packing of tokenized documents into sequences of one length by multiway number partitioning."""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.llm.batches import record_batch, steps
from vendalytics.llm.bpe import PIECE, Encoder, Vocabulary, read_vocabulary
from vendalytics.session import stage_table
from vendalytics.sources.tables import read_table

CAPACITY = 1024
END_ID = 0
# What is left of a document after its full sequences is cut into parts of this many
# tokens: sequences then hold several parts each and come out nearly equal.
PART = 256
PARTS_PER_GROUP = 1024

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Karmarkar-Karp differencing: the window (0 to windows - 1) of each size.

    Every size starts as a partition of its own, with all other windows empty.
    The two partitions of the largest imbalance are merged, the fullest windows
    of one with the emptiest of the other, until one partition is left.
    """
    n = len(sizes)
    after = np.full(n, -1)
    empty = np.full(windows, -1)
    parts = {}
    for i, size in enumerate(sizes.tolist()):
        sums, first = np.zeros(windows, np.int64), empty.copy()
        sums[-1], first[-1] = size, i
        parts[i] = sums, first, first
    queue = [(-size, i) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, i = heapq.heappop(queue)
        _, j = heapq.heappop(queue)
        (sums, first, last), (sums2, first2, last2) = parts[i], parts.pop(j)
        sums, first2, last2 = sums + sums2[::-1], first2[::-1], last2[::-1]
        both = (first >= 0) & (first2 >= 0)
        after[last[both]] = first2[both]
        first, last = np.where(first >= 0, first, first2), np.where(last2 >= 0, last2, last)
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        parts[i] = sums, first[order], last[order]
        heapq.heappush(queue, (int(sums[0] - sums[-1]), i))
    window = np.zeros(n, np.int64)
    at = parts[queue[0][1]][1].copy()
    while (at >= 0).any():
        live = at >= 0
        window[at[live]] = np.flatnonzero(live)
        at[live] = after[at[live]]
    return window


def pack(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The window of each size, in as few windows as differencing fills without passing the capacity."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window
        windows += 1


# The pattern engine within the encoder gives up on longer runs of white space.
LONG_BLANK = re.compile(r"\s{100000}")


class TextEncoder:
    """Encodes texts of any length: those with very long blanks are cut into pieces first, which never merge."""

    def __init__(self, vocabulary: Vocabulary):
        self.texts, self.piece = _encoding(vocabulary, PIECE), _encoding(vocabulary, r"(?s).+")
        self.cut = Encoder(vocabulary)

    def encode(self, text: str) -> np.ndarray:
        if len(text) < 100_000 or not LONG_BLANK.search(text):
            return self.texts.encode_to_numpy(text, allowed_special="all")
        parts = self.cut.special.split(text) if self.cut.special else [text]
        found = [np.zeros(0, np.uint32)]
        for i, part in enumerate(parts):
            pieces = [part] if i % 2 else self.cut.pieces(part)
            found += [self.piece.encode_to_numpy(piece, allowed_special="all") for piece in pieces]
        return np.concatenate(found)


def _encoding(vocabulary: Vocabulary, pattern: str) -> tiktoken.Encoding:
    special = set(vocabulary.special.values())
    made = [merged for _, merged in vocabulary.merges.values()]
    if made != sorted(made):
        raise ValueError("token ids have to follow the order of the merges")
    return tiktoken.Encoding("packing", pat_str=pattern, special_tokens=vocabulary.special,
                             mergeable_ranks={t: i for i, t in vocabulary.tokens.items() if i not in special})


def _pieces(batches: Iterator[pa.RecordBatch], shared, capacity: int, part: int) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(shared.value)
    for batch in steps(batches):
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = np.append(encoder.encode(text or ""), END_ID).astype("<u4")
            full = len(ids) // capacity * capacity
            for start in [*range(0, full, capacity), *range(full, len(ids), part)]:
                piece = ids[start:min(start + (capacity if start < full else part), len(ids))]
                rows.append((doc, start, len(piece), zlib.crc32(piece), len(ids)))
        columns = zip(*rows)
        yield record_batch(**{name: pa.array(c, pa.int64()) for name, c in zip(
            ("doc_id", "start", "length", "ids_crc32", "doc_tokens"), columns)})


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    sizes = group.column("length").to_numpy()
    window = pack(sizes, capacity)
    order = np.argsort(window, kind="stable")
    window, before = window[order], np.cumsum(sizes[order]) - sizes[order]
    starts = np.flatnonzero(np.diff(window, prepend=-1))
    offset = before - np.repeat(before[starts], np.diff([*starts, len(window)]))
    bucket = group.column("bucket").to_numpy()[0]
    return (group.drop_columns(["bucket"]).take(order)
            .append_column("sequence_id", pa.array(((bucket << 20) + window) * 2))
            .append_column("offset", pa.array(offset)))


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, part: int = PART) -> DataFrame:
    """Return one row per piece of a document with its place in a sequence of at most ``capacity`` tokens.

    A document is its ids and an end id; a null or empty text is the end id alone.
    Full sequences are cut off first; what is left is dealt into groups of about a
    thousand parts, and each group is packed by itself. Every row of the input is
    packed, repeated and null ids included; other columns are ignored. An empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    pieces = stage_table(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            lambda b: _pieces(b, shared, capacity, part), PIECES),
        "pieces").withColumn("row", F.monotonically_increasing_id())
    full = pieces.where(F.col("length") == capacity).select(
        *[c for c in pieces.columns if c != "row"], (F.col("row") * 2 + 1).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    parts = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-parts.count() // PARTS_PER_GROUP))
    packed = parts.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(groups))).drop("row").groupBy(
        "bucket").applyInArrow(lambda t: _pack_group(t, capacity), PIECES + ", sequence_id long, offset long")
    return full.union(packed)


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_vocabulary())
