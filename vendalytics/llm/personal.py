"""Personal data in texts: patterns with checks, and a character tagger that finds what the patterns miss."""

from __future__ import annotations

import heapq
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.llm.batches import record_batch, steps
from vendalytics.llm.tagger import STRIDE, WINDOW, Tagger, symbols
from vendalytics.sources.tables import read_table

# A match starts where a run of its first characters does, so long runs are read once.
PATTERNS = {
    "email": regex.compile(r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = tuple(PATTERNS)
# Every kind has a digit or this sign; what has neither is no personal data.
SIGN = re.compile("[0-9@]")
NO_DIGITS = re.compile("[^0-9]+")
# The tagger learns from at most this many windows.
MOST_EXAMPLES = 1000
# A match that fails its check with fewer digits is plain text; with more, nobody knows.
DOUBTFUL_DIGITS = 8
SPANS = "array<struct<kind: string, start: bigint, end: bigint, learned: boolean>>"


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a text of a kind's shape passes the kind's check."""
    if kind == "email":
        return "@" in text and "." in text[text.index("@"):]
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p and not NO_DIGITS.search(p) and int(p[-4:]) <= 255 and not p[:-3].strip("0")
                                       for p in parts)
    digits = NO_DIGITS.sub("", text)
    return 8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and _luhn(digits)


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Spans (kind, start, end) by pattern, and where matches failed that may yet be personal data.

    Matches of a kind are leftmost and do not overlap. One that fails its check is not tried again in part.
    """
    found, doubtful = [], []
    for kind, pattern in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text) if kind or "@" in text else ():
            if is_valid(KINDS[kind], match.group()):
                found.append((kind, *match.span()))
            elif len(NO_DIGITS.sub("", match.group())) >= DOUBTFUL_DIGITS:
                doubtful.append(match.span())
    return found, doubtful


def window_starts(text: str) -> np.ndarray:
    """Starts of the overlapping windows that hold a digit or an at sign."""
    signs = np.fromiter((m.start() for m in SIGN.finditer(text)), np.int64)
    last = np.unique(signs // STRIDE)
    return np.unique(np.concatenate((last, np.maximum(last - 1, 0)))) * STRIDE


def _windows(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.append(text, np.zeros(WINDOW, text.dtype))[starts[:, None] + np.arange(WINDOW)]


def _tags(length: int, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """0 outside, and an odd tag for the first character of a span, the next even one for the others."""
    tags = np.zeros(length, np.uint8)
    for kind, start, end in spans:
        tags[start], tags[start + 1:end] = 2 * kind + 1, 2 * kind + 2
    return tags


def _examples(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Windows with the tags that the patterns give, without doubtful ones: those of the smallest hashes in a task."""
    kept: dict[int, tuple[str, bytes]] = {}
    for batch in steps(batches):
        for text in batch.column(0).to_pylist():
            if not text or not SIGN.search(text):
                continue
            spans, doubtful = pattern_spans(text)
            tags, unknown = _tags(len(text), spans), _tags(len(text), [(0, *d) for d in doubtful])
            for start in window_starts(text).tolist():
                part, own = text[start:start + WINDOW], tags[start:start + WINDOW].tobytes()
                if not unknown[start:start + WINDOW].any():
                    # Windows with a span come first, one without in eight of them.
                    order = xxhash.xxh64_intdigest(part.encode()) >> (4 if any(own) else 1)
                    kept[order] = part, own
        if len(kept) > 4 * most:
            kept = {k: kept[k] for k in heapq.nsmallest(most, kept)}
    chosen = heapq.nsmallest(most, kept)
    yield record_batch(place=pa.array(chosen, pa.int64()), text=pa.array([kept[k][0] for k in chosen], pa.string()),
                       tags=pa.array([kept[k][1] for k in chosen], pa.binary()))


def labelled_windows(docs: DataFrame, most: int = MOST_EXAMPLES) -> list[tuple[str, bytes]]:
    """At most ``most`` distinct windows (text, tags) of all documents, in the order of a hash."""
    rows = docs.select(F.col("text").cast("string")).mapInArrow(
        lambda b: _examples(b, most), "place long, text string, tags binary").dropDuplicates(["place"]).orderBy("place").limit(most)
    return [(r.text, bytes(r.tags)) for r in rows.collect()]


def _whole_spans(text: str, tags: bytes) -> list[tuple[int, int]]:
    starts = [i for i, t in enumerate(tags) if t % 2]
    ends = [next((j for j in range(i + 1, len(tags)) if tags[j] != tags[i] + 1), len(tags)) for i in starts]
    return [(i, j) for i, j in zip(starts, ends) if j < len(text)]


def rewritten(examples: list[tuple[str, bytes]], seed: int = 0) -> list[tuple[str, bytes]]:
    """The examples, and variants that the patterns miss: spans side by side, and phone numbers without a country."""
    pick, variants = random.Random(seed), []
    spans = [(text[i:j], tags[i:j]) for text, tags in examples for i, j in _whole_spans(text, tags)]
    phone = 2 * KINDS.index("phone") + 1
    for text, tags in examples:
        for i, j in _whole_spans(text, tags)[:1]:
            other, own = pick.choice(spans)
            variants.append((f"{text[:j]} {other}{text[j:]}"[:WINDOW], (tags[:j] + b"\0" + own + tags[j:])[:WINDOW]))
            blank = text.find(" ", i, j)
            if tags[i] == phone and blank > 0:
                variants.append((text[:i] + text[blank + 1:], tags[:i] + bytes([phone]) + tags[blank + 2:]))
    return examples + variants


def train_tagger(examples: list[tuple[str, bytes]]) -> Tagger | None:
    """A tagger fitted to windows (text, tags); none without a span to learn from."""
    if not any(any(tags) for _, tags in examples):
        return None
    tagger = Tagger(2 * len(KINDS) + 1)
    text, tags = np.zeros((2, len(examples), WINDOW), np.uint8)
    for i, (part, own) in enumerate(examples):
        text[i, :len(part)], tags[i, :len(own)] = symbols(part), np.frombuffer(own, np.uint8)
    tagger.train(text, tags)
    return tagger


def stitched(length: int, starts: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Tags of a whole text: each character takes that of the window whose middle is nearest."""
    whole = np.zeros(length + WINDOW, np.uint8)
    quarter = STRIDE // 2
    for start, own in zip(starts.tolist(), tags):
        first = quarter if start else 0
        whole[start + first:start + WINDOW - quarter] = own[first:WINDOW - quarter]
    return whole[:length]


def learned_spans(text: str, tags: np.ndarray, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans read from the tags of a text that stand free, pass their kind's check and overlap no known span."""
    kind = (tags.astype(np.int64) + 1) // 2
    starts = np.flatnonzero((np.diff(kind, prepend=0) != 0) | (tags % 2 == 1))
    found = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(text)]):
        around = text[max(0, start - 1):start] + text[end:end + 1]
        if kind[start] and not any(c.isalnum() for c in around) and is_valid(KINDS[kind[start] - 1], text[start:end]) and all(
                end <= s or e <= start for _, s, e in known):
            found.append((int(kind[start]) - 1, start, end))
    return found


def _find(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    tagger = shared.value
    for batch in steps(batches):
        texts, rows = batch.column(1).to_pylist(), [[] for _ in range(batch.num_rows)]
        signed = [i for i, text in enumerate(texts) if text and SIGN.search(text)]
        known = {i: pattern_spans(texts[i])[0] for i in signed}
        starts = [window_starts(texts[i]) for i in signed] if tagger else []
        tags = tagger.tag(np.concatenate([_windows(symbols(texts[i]), s) for i, s in zip(signed, starts)])) if starts else None
        at = 0
        for i, own in zip(signed, starts):
            whole = stitched(len(texts[i]), own, tags[at:at + len(own)])
            at += len(own)
            rows[i] = [(*span, True) for span in learned_spans(texts[i], whole, known[i])]
        for i in signed:
            rows[i] = [{"kind": KINDS[k], "start": s, "end": e, "learned": learned} for k, s, e, learned in sorted(
                [*rows[i], *((*span, False) for span in known[i])])]
        yield record_batch(doc_id=batch.column(0), spans=pa.array(rows, pa.list_(pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "learned": pa.bool_()}))))


def personal_data(docs: DataFrame, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """Return (doc_id, spans) for every row of (doc_id, text): e-mail addresses, IP addresses, card and phone numbers.

    Spans count code points, the end being exclusive, and are sorted by kind and
    start. Those of the patterns are always there. ``learned`` spans come from a
    tagger trained on what the patterns find in a bounded sample of windows of all
    texts; it reads overlapping windows around every digit and at sign, and its
    spans pass the same checks. Null and empty texts have no spans. Repeated rows
    and null ids are all returned; other columns are ignored.
    """
    tagger = train_tagger(rewritten(labelled_windows(docs, most_examples)))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda b: _find(b, shared), f"doc_id long, spans {SPANS}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    by_pattern = F.filter("spans", lambda s: ~s["learned"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(_joined(by_pattern), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"))
