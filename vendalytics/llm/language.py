"""Language identification by compression with one dictionary per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vendalytics.llm.batches import record_batch, steps
from vendalytics.sources.tables import read_table

UNKNOWN = "und"
# The bounded sample a dictionary is made of: so many labelled texts of each
# language, and so many characters from the start of each.
TEXTS_PER_LANGUAGE = 400
# A language has several dictionaries, each from another stretch of the sampled
# texts. The next ones are asked only while the margin is narrow.
DICTIONARIES = 4
CHARS_PER_DICTIONARY = 800
# Texts are encoded in blocks, or else a long one would soon be its own dictionary.
BLOCK_CHARS = 1000
PARAMETERS = zstandard.ZstdCompressionParameters.from_level(
    9, min_match=3, write_content_size=False, write_checksum=False)
# Bytes by which the best language has to beat the next to settle the matter.
WIDE_MARGIN = 3
# A language is accepted if the next one needs this much more, as a share of the compressed size ...
CLEAR_SHARE = 0.05
# ... or at least this much more, and its dictionaries save this share over compression without any.
# Of 3358 labelled texts kept from training these reject two more than exact ties do, none of them
# labelled good. Long texts in other languages and random letters reached 0.018 and 0.019.
LEAST_SHARE = 0.01
LEAST_GAIN = 0.03
LETTER = regex.compile(r"\p{L}").search
OTHERS = regex.compile(r"[^\p{L}]+")


def letters(text: str) -> str:
    """The text in lower case, with one blank for whatever stands between letters."""
    return OTHERS.sub(" ", text.lower())


def sample_texts(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, list[str]]:
    """Up to ``per_language`` text starts of every language, chosen by a hash of the text."""
    texts = labelled.where("lang is not null and text is not null").withColumn(
        "pick", F.pmod(F.xxhash64("text"), F.lit(1 << 32)))
    counts = texts.groupBy("lang").count().collect()
    # Rows below this share of the hash range are about twice as many as needed; the window then sees only those.
    share = F.coalesce(*[F.when(F.col("lang") == c["lang"], min(1.0, 2 * per_language / c["count"])) for c in counts],
                       F.lit(0.0)) if counts else F.lit(0.0)
    order = Window.partitionBy("lang").orderBy("pick", "text")
    rows = (
        texts.where(F.col("pick") <= share * (1 << 32))
        .select("lang", "pick", F.substring("text", 1, DICTIONARIES * CHARS_PER_DICTIONARY).alias("text")).distinct()
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
        .orderBy("lang", "rank").collect()
    )
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(row["text"])
    return samples


class CompressionClassifier:
    """Names the language whose dictionaries shorten a text most."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        texts = [[letters(text) for text in samples[language]] for language in self.languages]
        self.plain = zstandard.ZstdCompressor(compression_params=PARAMETERS).compress
        self.rounds = []
        for start in range(0, DICTIONARIES * CHARS_PER_DICTIONARY, CHARS_PER_DICTIONARY):
            parts = ["\n".join(t[start:start + CHARS_PER_DICTIONARY] for t in of if len(t) > start) for of in texts]
            if start == 0 or all(parts):
                self.rounds.append([self.encoder(part) for part in parts])

    @staticmethod
    def encoder(content: str):
        """Compression with ``content`` as what came before (zstd needs 8 bytes of it at least)."""
        shared = zstandard.ZstdCompressionDict(content.encode().ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(compression_params=PARAMETERS)
        return zstandard.ZstdCompressor(dict_data=shared, compression_params=PARAMETERS).compress

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, certainty from 0 to 1, and whether the text is close enough to it to accept it."""
        if not self.languages or not text or not LETTER(text):
            return UNKNOWN, 0.0, False
        text = letters(text)
        blocks = [text[i:i + BLOCK_CHARS].encode() for i in range(0, len(text), BLOCK_CHARS)]
        sizes = np.zeros(len(self.languages), np.int64)
        for asked, encoders in enumerate(self.rounds, 1):
            sizes += [sum([len(encode(block)) for block in blocks]) for encode in encoders]
            least = np.sort(sizes)[:2]
            margin = int(least[1] - least[0]) if len(least) > 1 else WIDE_MARGIN
            if margin >= WIDE_MARGIN:
                break
        # A single language has no next one; its gain alone decides.
        share = margin / least[0] if len(least) > 1 else LEAST_SHARE
        accepted = share >= CLEAR_SHARE or share >= LEAST_SHARE and (
            least[0] <= (1 - LEAST_GAIN) * asked * sum([len(self.plain(block)) for block in blocks]))
        return self.languages[int(sizes.argmin())], 1 - 0.5 ** (1 + margin), bool(accepted)


def _predict(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    classifier = CompressionClassifier(shared.value)
    for batch in steps(batches):
        found = [classifier.predict(t) for t in batch.column(0).to_pylist()]
        yield record_batch(lang_pred=pa.array([f[0] for f in found], pa.string()),
                           score=pa.array([f[1] for f in found], pa.float64()),
                           accepted=pa.array([f[2] for f in found], pa.bool_()), rest=batch.column(1))


def identify_language(docs: DataFrame, labelled: DataFrame, text_col: str = "text",
                      carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return (lang_pred, score, accepted, rest) for every row of ``docs``.

    ``labelled`` holds text and lang; the dictionaries come from a bounded sample of
    it. A null text, and one without a letter, is ``und`` and not accepted; so is
    every text if nothing is labelled. A text that no language shortens clearly more
    than the others, such as one in a language that is not labelled, gets the best
    one (of equal ones the first by name) and is not accepted. ``rest`` holds the columns named in
    ``carry``, which never influence the answer; others are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sample_texts(labelled.select("text", "lang")))
    rows = docs.select(F.col(text_col).alias("text"), F.struct(*carry).alias("rest"))
    return rows.mapInArrow(lambda b: _predict(b, shared), StructType().add("lang_pred", "string").add(
        "score", "double").add("accepted", "boolean").add("rest", rows.schema["rest"].dataType))


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def run_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(docs.select("doc_id", "text", held_out().alias("held_out")),
                              docs.where(~held_out()), carry=("doc_id", "held_out"))
    return found.select("rest.doc_id", "rest.held_out", "lang_pred", "score", "accepted")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language could be told; the dictionaries are made of the labelled ones.

    Null and empty texts, and those without a letter, are dropped.
    """
    found = identify_language(docs, docs, carry=tuple(docs.columns)).where("accepted")
    return found.select(*[F.col("rest").getField(c).alias(c) for c in docs.columns])
