"""WARC archives: writing page records, and reading them back by verified record boundaries."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalytics.llm.batches import record_batch, utf8
from vendalytics.session import small_side, stage_table, work_dir
from vendalytics.sources.tables import read_table

MAGIC = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
# Payloads below this many bytes are always stored in full.
LEAST_REVISIT_BYTES = 0


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of a text: twenty bits (five hex digits) make four letters."""
    def letters(sha1: Column) -> Column:
        groups = [F.lpad(F.conv(F.substring(sha1, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
        return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                           "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    # Within transform the hash is computed once, not once for each group.
    return F.transform(F.array(F.sha1(payload)), letters)[0]


def _one_line(value: Column) -> Column:
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"[\r\n]+", " ")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Write one record per row of (page_id, url, html) into WARC files below ``folder``.

    Of records with equal payloads of at least ``least_bytes`` the one with the
    smallest id holds the payload; the others are revisits that refer to it. A null
    html is an empty payload, a null url an empty address, and a null id is written
    as an empty one, always in full. Rows that repeat a smallest id are all stored in full.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), _one_line(F.col("url")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", payload_digest(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    firsts = (
        rows.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull()).groupBy(F.col("digest").alias("of"))
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where("first_id < last_id").drop("last_id")
    )
    joined = rows.join(small_side(stage_table(firsts, "first-pages")), rows["digest"] == F.col("of"), "left")
    revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    payload = F.when(revisit, "").otherwise(F.col("html"))

    def header(name: str, value) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    record = F.concat(
        F.lit(MAGIC), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                          F.lit(">"))),
        F.when(revisit, header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id"), F.lit(">"))))
        .otherwise(""),
        header("WARC-Target-URI", F.col("url")), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Payload-Length", F.col("bytes").cast("string")), header("Content-Type", F.lit("text/html")),
        header("Content-Length", F.octet_length(payload).cast("string")), F.lit("\r\n"), payload)
    joined.select(record.alias("value")).write.option("lineSep", RECORD_END).text(folder)


FRAGMENTS = ("file string, block long, place int, bytes long, step long, record_type string, page_id string, "
             "refers_to string, payload_bytes long, payload_digest string")


def _length(fields: dict[bytes, bytes], name: bytes) -> int | None:
    """A length of up to 15 digits; what stands in a payload may claim anything."""
    value = fields.get(name, b"")
    return int(value) if value.isdigit() and len(value) <= 15 else None


def read_record(text: bytes) -> tuple:
    """Fields of a record given from behind its magic on, and how far it reaches from there.

    (step, type, page id, page referred to, payload bytes, payload digest); the step
    counts bytes from the magic to the next record, and is 0 without a valid header.
    Size and digest of a payload are null when the text ends before the record does.
    """
    head, blank, payload = text.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n") if b": " in line)
    length, full = _length(fields, b"Content-Length"), _length(fields, b"WARC-Payload-Length")
    if not blank or length is None or full is None and fields.get(b"WARC-Type") == b"revisit":
        return 0, None, None, None, None, None
    ids = [fields.get(name, b"").decode("utf-8", "replace").removeprefix("<urn:page:").removesuffix(">") or None
           for name in (b"WARC-Record-ID", b"WARC-Refers-To")]
    kind, size, digest = fields.get(b"WARC-Type", b"").decode("utf-8", "replace"), None, None
    if kind == "revisit":
        size = full
        digest = fields.get(b"WARC-Payload-Digest", b"").decode("utf-8", "replace").removeprefix("sha1:")
    elif len(payload) >= length:
        size = length
        digest = base64.b32encode(hashlib.sha1(payload[:size]).digest()).decode()
    return len(MAGIC) + len(head) + 4 + length + 4, kind, *ids, size, digest


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the stretches between magics within each block of a file, and read each as if it were a record."""
    at, place = None, 0
    for batch in batches:
        rows = []
        for file, block, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
            place = place + 1 if (file, block) == at else 0
            at = file, block
            rows.append((file, block, place, len(text), *read_record(text)))
        yield pa.RecordBatch.from_pandas(
            pd.DataFrame(rows, columns=[f.split()[0] for f in FRAGMENTS.split(", ")]), preserve_index=False,
            schema=pa.schema([(n, {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[t])
                              for n, t in (f.split() for f in FRAGMENTS.split(", "))]))


def _with_offsets(fragments: DataFrame) -> DataFrame:
    """Add ``start``, the offset of each fragment's magic in its file, from the bytes of all earlier fragments."""
    size = F.col("bytes") + len(MAGIC)
    blocks = fragments.groupBy(F.col("file").alias("f"), F.col("block").alias("b")).agg(F.sum(size).alias("size"))
    blocks = blocks.withColumn("before", F.sum("size").over(Window.partitionBy("f").orderBy("b")) - F.col("size"))
    inside = Window.partitionBy("file", "block").orderBy("place")
    # What stands before the first magic of a file starts at -len(MAGIC) and is no candidate.
    return fragments.join(blocks, (F.col("file") == F.col("f")) & (F.col("block") == F.col("b"))).withColumn(
        "start", F.col("before") + F.sum(size).over(inside) - size - len(MAGIC)).drop("f", "b", "size", "before")


def _leave_block(rows: pd.DataFrame) -> pd.DataFrame:
    """For every candidate of a block, the first successor that is not a candidate of the same block."""
    leave: dict[int, int] = {}
    for start, step in sorted(zip(rows["start"].tolist(), rows["step"].tolist()), reverse=True):
        leave[start] = leave.get(start + step, start + step)
    return pd.DataFrame({"file": rows["file"].iloc[0], "start": list(leave), "leave": list(leave.values())})


def _walk_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The candidates of a block on the chain from the one where the chain enters."""
    steps, found = dict(zip(rows["start"], rows["step"])), []
    at = rows.loc[rows["entry"], "start"].min()
    while at in steps:
        found.append(at)
        at += steps[at]
    return pd.DataFrame({"file": rows["file"].iloc[0], "record": np.array(found, np.int64)})


def reachable_records(candidates: DataFrame) -> DataFrame:
    """Return (file, record) for candidates (file, block, start, step) on the chain from their file's start.

    Each block is contracted to its ways out. Pointer jumping then doubles the
    distance covered with every round, over the few candidates at which blocks
    can be entered, until no new entry is reached.
    """
    ways = stage_table(candidates.groupBy("file", "block").applyInPandas(
        _leave_block, "file string, start long, leave long"), "ways-out")
    doors = ways.select("file", F.col("leave").alias("start")).distinct()
    jumps = stage_table(ways.join(doors, ["file", "start"], "left_semi").union(ways.where("start = 0")).distinct(), "jumps")
    reached = stage_table(ways.where("start = 0").select("file", "start").distinct(), "entries")
    known = -1
    while (count := reached.count()) != known:
        known = count
        reached = stage_table(reached.union(reached.join(jumps, ["file", "start"]).select("file", "leave")
                                            .join(ways.select("file", F.col("start").alias("leave")), ["file", "leave"],
                                                  "left_semi")).distinct(), "entries")
        further = jumps.select("file", F.col("start").alias("leave"), F.col("leave").alias("further"))
        jumps = stage_table(jumps.join(further, ["file", "leave"], "left").select(
            "file", "start", F.coalesce("further", "leave").alias("leave")), "jumps")
    entries = reached.withColumn("entry", F.lit(True))
    return candidates.join(entries, ["file", "start"], "left").withColumn("entry", F.coalesce("entry", F.lit(False))).groupBy(
        "file", "block").applyInPandas(_walk_block, "file string, record long")


def _join_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    text = MAGIC.encode().join(rows.sort_values("start")["text"])
    return pd.DataFrame([(rows["file"].iloc[0], rows["record"].iloc[0], *read_record(text)[4:])],
                        columns=["file", "record", "whole_bytes", "whole_digest"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) of every record below ``folder``.

    Files are split at the magic that starts a record, so large ones are read by
    several tasks. A magic inside a payload looks like a record too; only those
    on the chain of record lengths from the start of the file count. Payloads cut
    by such a magic are put together again. What follows a damaged record in its
    file is not reachable and not returned.
    """
    source = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    fragments = stage_table(_with_offsets(stage_table(source.mapInArrow(_fragments, FRAGMENTS), "fragments")), "offsets")
    records = stage_table(reachable_records(fragments.where("step > 0").select("file", "block", "start", "step")), "records")
    found = fragments.join(records.withColumnRenamed("record", "start"), ["file", "start"])
    # Fragments up to the next record belong to the one before them.
    cut = found.where("payload_digest is null").select("file", F.col("start").alias("record"), "step")
    pieces = stage_table(fragments.join(cut.withColumnRenamed("step", "reach").withColumnRenamed("file", "f"), (
        F.col("file") == F.col("f")) & F.col("start").between(F.col("record"), F.col("record") + F.col("reach") - 1)
    ).select("file", "block", "place", "start", "record"), "pieces")
    numbered = source.mapInArrow(_numbered, "file string, block long, place int, text binary")
    whole = numbered.join(small_side(pieces), ["file", "block", "place"]).groupBy("file", "record").applyInPandas(
        _join_pieces, "file string, record long, whole_bytes long, whole_digest string")
    return found.join(whole.withColumnRenamed("record", "start"), ["file", "start"], "left").select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("payload_bytes", "whole_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "whole_digest").alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, place = None, 0
    for batch in batches:
        places = []
        for key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            place = place + 1 if key == at else 0
            at = key
            places.append(place)
        yield record_batch(file=batch.column(0), block=batch.column(1), place=pa.array(places, pa.int32()),
                           text=batch.column(2).cast(pa.binary()))


def run_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page as a WARC record and return what the archives hold."""
    archives = work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives)
