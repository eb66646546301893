"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.llm.batches import record_batch, steps, utf8, word_bounds
from vendalytics.llm.components import connected_components
from vendalytics.session import stage_table
from vendalytics.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
SHINGLES_PER_STEP = 100_000

# The binary Golay code of length 23: 12 data bits, 11 check bits, corrects 3 errors.
GOLAY_POLYNOMIAL = 0b101011100011
# Buckets of one key with more fingerprints than this are split by the words one bit away.
BUCKET_ROWS = 16
# A 64-bit fingerprint as (shift, width) of three segments, each at most 23 bits.
SEGMENTS = ((42, 22), (21, 21), (0, 21))


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text as an unsigned number; 0 without words."""
    joined, starts, ends = word_bounds((text or b"").lower())
    if not len(starts):
        return 0
    k = min(shingle_words, len(starts))
    starts, ends = starts[: len(starts) - k + 1].tolist(), ends[k - 1:].tolist()
    digest, set_bits = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_PER_STEP):
        hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in zip(
            starts[i:i + SHINGLES_PER_STEP], ends[i:i + SHINGLES_PER_STEP])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(set_bits * 2 > len(starts)).tobytes(), "big")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        prints = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
        carried = dict(zip(batch.schema.names[2:], batch.columns[2:]))
        yield record_batch(doc_id=batch.column(0), simhash=prints.view(np.int64), **carried)


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of every 12-bit half word, and the error pattern of every syndrome."""
    single = []
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= GOLAY_POLYNOMIAL << (high - 11)
        single.append(value)
    halves = np.zeros((2, 4096), np.int64)
    for half in range(2):
        for bit in range(12):
            if half * 12 + bit < 23:
                halves[half] ^= np.where(np.arange(4096) >> bit & 1, single[half * 12 + bit], 0)
    errors = np.zeros(2048, np.int64)
    for i in range(23):
        errors[single[i]] = 1 << i
        for j in range(i):
            errors[single[i] ^ single[j]] = 1 << i | 1 << j
            for k in range(j):
                errors[single[i] ^ single[j] ^ single[k]] = 1 << i | 1 << j | 1 << k
    return halves, errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the Golay codeword nearest to each 23-bit word."""
    halves, errors = _golay_tables()
    return (words ^ errors[halves[0][words & 4095] ^ halves[1][words >> 12]]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, as (position of the fingerprint, key) without repeats.

    Two fingerprints that differ in two bits at most agree on one of three
    segments, and differ in one bit at most on one of the other two. The key
    joins the equal segment with the index of a codeword near the other: the
    codewords next to a word and its one-bit neighbours (six at most) include
    the one nearest to any word one bit away.
    """
    prints = prints.view(np.uint64)
    parts = [(prints >> np.uint64(s) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in SEGMENTS]
    rows, keys = [], []
    for j, (_, width) in enumerate(SEGMENTS):
        flips = np.array([0] + [1 << b for b in range(width)], np.int64)
        near = np.sort(codeword_index(parts[j][:, None] ^ flips[None, :]), axis=1)
        row, col = np.nonzero(np.diff(near, axis=1, prepend=-1))
        for i in range(len(SEGMENTS)):
            if i != j:
                rows.append(row)
                keys.append(((i * 3 + j) << 34) | (parts[i][row] << 12) | near[row, col])
    return np.concatenate(rows), np.concatenate(keys)


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches, 4096):
        prints = batch.column(0).to_numpy()
        rows, keys = fuzzy_keys(prints)
        yield record_batch(simhash=prints[rows], key=keys)


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column simhash, distinct) at two or fewer differing bits.

    Fingerprints at that distance share a Golay key, so links are looked for in each
    key's bucket only. Small buckets, nearly all, are compared directly. In larger
    ones every fingerprint goes to each word at most one bit away from it: two of
    them meet at a word exactly if they differ in two bits or fewer. At most 65
    meet at one word, so large groups of near copies never become all their pairs.
    Keys are many times the fingerprints they come from, which size estimates miss:
    hints keep them from being collected for a broadcast.
    """
    keys = prints.select("simhash").mapInArrow(_key_batches, "simhash long, key long")
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stage_table(keys.join(sizes.hint("merge"), "key"), "simhash-buckets")
    near = F.expr("flatten(transform(near, a -> transform("
                  "filter(near, b -> b < a and bit_count(a ^ b) <= 2), b -> struct(a as a, b as b))))")
    small = (buckets.where(F.col("size") <= BUCKET_ROWS).groupBy("key").agg(F.collect_list("simhash").alias("near"))
             .select(F.explode(near).alias("link")).select("link.a", "link.b"))
    middles = F.expr("concat(array(simhash), transform(sequence(0, 63), i -> simhash ^ shiftleft(1L, i)))")
    large = (
        buckets.where(F.col("size") > BUCKET_ROWS).select("simhash").distinct()
        .select("simhash", F.explode(middles).alias("middle"))
        .groupBy("middle").agg(F.collect_set("simhash").alias("near"))
        .where(F.size("near") > 1)
        .select(F.explode("near").alias("a"), F.array_min("near").alias("b"))
        .where("a <> b")
    )
    return small.union(large).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Return (doc_id, simhash, component_id, component) for every row: component_id is the smallest id reachable over links.

    Documents link when their fingerprints differ in two bits or fewer. A null,
    empty or blank text has fingerprint 0, which links like any other. Repeated
    rows are all returned. A null id is returned with the component of its text,
    and is never the smallest. ``component`` is a fingerprint that stands for the
    component, also if none of its rows has an id. Numbers in the columns named in
    ``carry`` are returned too; other columns are ignored. An empty table gives an
    empty result.
    """
    numbers = "".join(f", {c} long" for c in carry)
    prints = stage_table(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *carry).mapInArrow(
            lambda batches: _fingerprint_batches(batches, shingle_words), f"doc_id long, simhash long{numbers}"),
        "simhash")
    classes = stage_table(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    roots = connected_components(close_fingerprints(classes))
    rooted = classes.join(roots.withColumnRenamed("node", "simhash").hint("merge"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(least.hint("merge"), "root").select("simhash", "component_id", F.col("root").alias("component"))
    return prints.join(members.hint("merge"), "simhash").select("doc_id", "simhash", "component_id", "component", *carry)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def _with_address(docs: DataFrame) -> DataFrame:
    """Add each row's place in the Parquet files that hold it, as ``file`` (a hash of the path) and ``line``.

    Only rows read straight from files have a place; any other table is stored first.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        docs = stage_table(docs, "documents")
    return docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("line"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate component: the one with the smallest id.

    Exactly one row stays, also where ids repeat; a document without an id stays
    only if no other of its component has one. Documents without words, null and
    empty ones included, all share fingerprint 0, so one of them stays.
    """
    placed = _with_address(docs)
    found = near_duplicates(placed.select("row.doc_id", "row.text", "file", "line"), carry=("file", "line"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "file", "line")
    kept = found.groupBy("component").agg(F.min_by(F.struct("file", "line"), order).alias("of")).select("of.file", "of.line")
    return placed.join(kept.hint("merge"), ["file", "line"], "left_semi").select("row.*")
