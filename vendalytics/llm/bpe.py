"""Byte-level BPE: encoding by a queue of merge ranks, decoding by joining vocabulary strings."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.llm.batches import record_batch, steps
from vendalytics.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
# How byte-level vocabularies cut a text into pieces that never merge with each other.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces each worker remembers before it starts afresh.
MAX_KNOWN_PIECES = 200_000
# Pieces of up to this many bytes are searched for the lowest rank anew after each merge, as they are faster without a queue.
SHORT_PIECE = 24
NO_MERGE = 1 << 62


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character; others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, merge results by pair of ids as (rank, merged id), and special tokens by text."""

    tokens: dict[int, bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library.

    Without a path, the file is taken from the folder in TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        spec = json.load(f)
    vocab, as_byte = spec["model"]["vocab"], _byte_of_character()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {i: bytes(as_byte[c] for c in t) for t, i in vocab.items() if t not in special}
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocab[left], vocab[right]] = rank, vocab[left + right]
    return Vocabulary(tokens | {i: t.encode() for t, i in special.items()}, merges, special)


class Encoder(dict):
    """Encodes texts with a vocabulary; as a dictionary it holds the ids of pieces met before."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.merges = vocabulary.merges
        # The rank above the merged id, in one number.
        self.ranked = {pair: rank << 32 | merged for pair, (rank, merged) in vocabulary.merges.items()}
        self.byte_ids = {t[0]: i for i, t in vocabulary.tokens.items() if len(t) == 1}
        self.pieces = regex.compile(PIECE).findall
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def __missing__(self, piece: str) -> list[int]:
        symbols = [self.byte_ids[b] for b in piece.encode()]
        ids = self[piece] = self.merge_short(symbols) if len(symbols) <= SHORT_PIECE else self.merge(symbols)
        return ids

    def merge_short(self, symbols: list[int]) -> list[int]:
        """The same as :meth:`merge`, in time that grows with the square of the length."""
        merge_of = self.ranked.get
        found = [merge_of(pair, NO_MERGE) for pair in zip(symbols, symbols[1:])]
        while found and (best := min(found)) != NO_MERGE:
            i = found.index(best)
            symbols[i] = best & 0xFFFFFFFF
            del symbols[i + 1], found[i]
            if i < len(found):
                found[i] = merge_of((symbols[i], symbols[i + 1]), NO_MERGE)
            if i:
                found[i - 1] = merge_of((symbols[i - 1], symbols[i]), NO_MERGE)
        return symbols

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is left.

        The symbols form a doubly linked list. The queue keeps pairs that have
        changed since; they are skipped when their turn comes.
        """
        n, merge_of = len(symbols), self.merges.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is one number, the rank above the place of the left symbol, as numbers compare faster than tuples.
        queue = [found[0] << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := merge_of(pair))]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            left = entry & 0xFFFFFFFF
            right = after[left]
            found = merge_of((symbols[left], symbols[right])) if right < n else None
            if found is None or found[0] != entry >> 32:
                continue
            symbols[left], symbols[right] = found[1], -1
            end = after[left] = after[right]
            if end < n:
                before[end] = left
                if found := merge_of((symbols[left], symbols[end])):
                    heapq.heappush(queue, found[0] << 32 | left)
            start = before[left]
            if start >= 0 and (found := merge_of((symbols[start], symbols[left]))):
                heapq.heappush(queue, found[0] << 32 | start)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> list[int]:
        if self.special is None or not self.special.search(text):
            return list(chain.from_iterable(map(self.__getitem__, self.pieces(text))))
        ids = []
        for i, part in enumerate(self.special.split(text)):
            ids += [self.vocabulary.special[part]] if i % 2 else chain.from_iterable(
                map(self.__getitem__, self.pieces(part)))
        return ids


def _encode(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(shared.value)
    for batch in steps(batches):
        if len(encoder) > MAX_KNOWN_PIECES:
            encoder.clear()
        ids = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))
        yield record_batch(doc_id=batch.column(0), ids=pa.ListArray.from_arrays(ends, flat))


def _decode(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    token = shared.value.tokens.__getitem__
    for batch in steps(batches):
        # Lists are cut from one flat list of numbers: reading them one by one from Arrow takes ten times as long.
        column = batch.column(1)
        flat = column.flatten().to_numpy().tolist()
        ends = np.cumsum([0, *column.value_lengths().fill_null(0).to_pylist()]).tolist()
        texts = [b"".join(map(token, flat[a:b])).decode("utf-8", "replace") if known else None
                 for a, b, known in zip(ends, ends[1:], column.is_valid().to_pylist())]
        yield record_batch(doc_id=batch.column(0), ids=batch.column(1), text=pa.array(texts, pa.string()))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, ids) for every row; a null or empty text has no ids.

    Special tokens written out in a text become their own id. Ids of documents may
    be null or repeat; other columns are ignored. The vocabulary, whose size does
    not depend on the data, is sent to every worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        lambda b: _encode(b, shared), "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (doc_id, ids, text) for rows of (doc_id, ids); bytes that are no UTF-8 become U+FFFD, null ids a null."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda b: _decode(b, shared), "doc_id long, ids array<int>, text string")


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    return decode_ids(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
