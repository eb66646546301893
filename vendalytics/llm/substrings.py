"""Removal of long passages that repeat across documents, found through difference-cover anchors."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendalytics.llm.batches import record_batch, steps, utf8, word_bounds
from vendalytics.session import stage_table
from vendalytics.sources.tables import read_table

WINDOW_WORDS = 50
# Every difference modulo 31 is the difference of two of these residues.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ROWS_PER_STEP = 2048
# The place that stands for all of a text.
EVERYWHERE = 0xFFFFFFFF


def anchor_starts(n_words: int, window: int) -> np.ndarray:
    """Word positions of the anchors of a text: all positions whose residue is in the cover.

    An anchor spans ``window - PERIOD + 1`` words. Two equal windows, wherever
    they start, have an anchor at the same distance from both starts.
    """
    places = np.arange(max(0, n_words - (window - PERIOD)))
    return places[np.isin(places % PERIOD, COVER)]


def _spans(bounds, places: np.ndarray, words: int, digest=xxhash.xxh3_128_digest) -> list[bytes]:
    """Hash of the ``words`` words from each place on."""
    joined, starts, ends = bounds
    return [digest(joined[s:e]) for s, e in zip(starts[places].tolist(), ends[places + words - 1].tolist())]


def _asks(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """What the rest of the corpus has to be asked about, after comparing the texts of one step.

    keys: 128-bit hashes as two columns. Rows come back once per hash and
    text. Of each hash only the row of the smallest document keeps its key;
    for the others the answer is known here (``known``), so they travel under
    keys of their own. A passage that is common everywhere thus puts one row a
    step under its key.
    """
    order = np.lexsort((places, docs, keys[:, 1], keys[:, 0]))
    keys, docs, places = keys[order], docs[order], places[order]
    new_key = np.ones(len(keys), bool)
    new_key[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    new_doc = new_key.copy()
    new_doc[1:] |= (docs[1:] != docs[:-1]) | (places[1:] >> 32 != places[:-1] >> 32)
    first = np.flatnonzero(new_key)
    lowest = docs[first][np.cumsum(new_key) - 1] if len(keys) else docs
    known = docs > lowest
    # The lowest document of a hash met in two documents has a partner as well.
    several = np.add.reduceat(new_doc, first) > 1 if len(keys) else new_key
    met = several[np.cumsum(new_key) - 1] if len(keys) else new_key
    own = np.where(known, keys[:, 0] ^ (docs * 0x5851F42D4C957F2D + places), keys[:, 0])
    return record_batch(k1=own[new_doc], k2=keys[new_doc, 1], doc=docs[new_doc], place=places[new_doc],
                        known=known[new_doc], met=met[new_doc])


ASKS = "k1 long, k2 long, doc long, place long, known boolean, met boolean"


def _gathered(hashes: list[bytes], docs: list[np.ndarray], places: list[np.ndarray]) -> pa.RecordBatch:
    """One step's asks; 64-bit hashes get an empty second column."""
    keys = np.frombuffer(b"".join(hashes), np.int64)
    keys = np.stack((keys, np.zeros_like(keys)), axis=1) if hashes and len(hashes[0]) == 8 else keys.reshape(-1, 2)
    with np.errstate(over="ignore"):
        return _asks(keys, np.concatenate([*docs, np.zeros(0, np.int64)]).astype(np.int64),
                     np.concatenate([*places, np.zeros(0, np.int64)]).astype(np.int64))


def _mark(text: bytes) -> int:
    """A checksum in the upper half of a place, which tells texts under one id apart."""
    return (zlib.crc32(text) & 0x7FFFFFFF) << 32


def _copied(text: bytes) -> int:
    return _mark(text) | EVERYWHERE


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """64-bit anchor hashes of all texts but exact copies of a smaller document."""
    for batch in steps(batches, ROWS_PER_STEP):
        hashes, docs, places = [], [], []
        for doc, text, copies in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
            if doc is None or copies and _copied(text or b"") in copies:
                continue
            bounds = word_bounds(text or b"")
            if len(bounds[1]) >= window:
                at = anchor_starts(len(bounds[1]), window)
                hashes += _spans(bounds, at, window - PERIOD + 1, xxhash.xxh3_64_digest)
                docs.append(np.full(len(at), doc))
                places.append(at | _mark(text))
        yield _gathered(hashes, docs, places)


def _candidate_windows(bounds, shared: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that hold an anchor equal to one of the shared ones."""
    n = len(bounds[1])
    at = anchor_starts(n, window)
    hashes = _spans(bounds, at, window - PERIOD + 1, xxhash.xxh3_64_digest)
    of = dict(zip(at.tolist(), hashes))
    wanted = {of.get(place) for place in (shared & 0xFFFFFFFF).tolist()}
    hit = at[np.fromiter((h in wanted for h in hashes), bool, len(hashes))]
    change = np.zeros(n + 2, np.int64)
    np.add.at(change, np.maximum(hit - PERIOD + 1, 0), 1)
    np.add.at(change, hit + 1, -1)
    return np.flatnonzero(np.cumsum(change)[: n - window + 1] > 0)


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Extend shared anchors to whole windows; a place also carries a checksum of its text."""
    for batch in steps(batches, ROWS_PER_STEP):
        hashes, docs, places = [], [], []
        for doc, text, shared in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2)):
            if not shared.is_valid:
                continue
            bounds = word_bounds(text or b"")
            if len(bounds[1]) >= window:
                at = _candidate_windows(bounds, shared.values.to_numpy(), window)
                hashes += _spans(bounds, at, window)
                docs.append(np.full(len(at), doc))
                places.append(at | _mark(text))
        yield _gathered(hashes, docs, places)


def cut_words(text: bytes, repeated: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """Words, removed words and remaining text, given the first start of each window to remove.

    ``EVERYWHERE`` stands for all windows. Equal windows further on in the text go too. Kept words keep the blanks between them.
    """
    bounds = word_bounds(text)
    n = len(bounds[1])
    if EVERYWHERE in repeated:
        return (n, n, b"") if n >= window else (n, 0, text)
    hashes = _spans(bounds, np.arange(n - window + 1), window)
    wanted = {hashes[place] for place in repeated.tolist()}
    change = np.zeros(n + 1, np.int64)
    for place, found in enumerate(hashes):
        if found in wanted:
            change[place] += 1
            change[place + window] -= 1
    gone = np.cumsum(change)[:n] > 0
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    kept, at = [], 0
    for start, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at:starts[start]])
        at = starts[end]
    return n, int(gone.sum()), b"".join([*kept, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        rows = []
        for text, places in zip(utf8(batch.column(1)), batch.column(2)):
            own = np.zeros(0, np.int64)
            if text is not None and places.is_valid:
                places = places.values.to_numpy()
                own = places[places >> 32 == _mark(text) >> 32] & 0xFFFFFFFF
            rows.append(cut_words(text, own, window) if len(own) else (len((text or b"").split()), 0, text))
        counts = np.array([r[:2] for r in rows], np.int64).reshape(-1, 2)
        yield record_batch(doc_id=batch.column(0), n_words=counts[:, 0], n_removed=counts[:, 1],
                           kept_text=pa.array([r[2] for r in rows], pa.binary()).cast(pa.string()),
                           rest=batch.column(3))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept_text, rest): each text without passages that a smaller id holds too.

    A window is ``window`` (over 31) consecutive words of one document; every word
    of a window whose words also stand, in sequence, in a document with a smaller
    id is removed. Windows are judged on the input, so chains of copies all go
    back to the first. A null text stays null and has no words; texts shorter than
    a window, and rows with a null id, are kept whole and take no part. Rows that
    repeat an id are never compared with each other. ``rest`` holds the columns
    named in ``carry``; others are ignored, whatever their names.
    """
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       (F.struct(*carry) if carry else F.lit(None).cast("struct<none: boolean>")).alias("rest"))
    places = stage_table(rows.select(
        F.col("doc_id").alias("doc"), F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2"),
        (F.shiftleft(F.crc32("text").bitwiseAND(0x7FFFFFFF), 32) + F.lit(EVERYWHERE)).alias("place"),
    ).where("doc is not null and place is not null"), "text-places")
    firsts = places.groupBy("t1", "t2").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    copies = places.join(firsts, ["t1", "t2"]).where("low < doc").select("doc", "place")

    def with_places(found: DataFrame) -> DataFrame:
        """Texts with the places found for their id. All joins read one shuffle of the texts."""
        lists = found.groupBy(F.col("doc").alias("id")).agg(F.collect_list("place").alias("places"))
        return rows.join(lists.hint("shuffle_hash"), rows["doc_id"] == lists["id"], "left").select(
            "doc_id", "text", "places", "rest")

    of_key = Window.partitionBy("k1", "k2")
    shared = (
        with_places(copies).mapInArrow(lambda b: _anchors(b, window), ASKS)
        .withColumn("low", F.min("doc").over(of_key)).withColumn("high", F.max("doc").over(of_key))
        .where("known or met or low <> high")
    )
    repeated = (
        with_places(shared).mapInArrow(lambda b: _windows(b, window), ASKS)
        .withColumn("low", F.min("doc").over(of_key)).where("known or low < doc")
    )
    schema = (StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long")
              .add("kept_text", "string").add("rest", rows.schema["rest"].dataType))
    return with_places(repeated.select("doc", "place").union(copies)).mapInArrow(lambda b: _cut(b, window), schema)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and the digest of what stays of it."""
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; those left without a word by it are dropped.

    ``n_chars`` follows the new text where a passage was cut. Texts that had no words before stay.
    """
    others = tuple(c for c in docs.columns if c != "text")
    cut = remove_repeated_passages(docs, carry=others).where("n_removed = 0 or n_removed < n_words")
    new = {"text": F.col("kept_text"),
           "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("rest.n_chars"))}
    return cut.select(*[(new[c] if c in new else F.col("rest").getField(c)).cast(docs.schema[c].dataType).alias(c)
                        for c in docs.columns])
