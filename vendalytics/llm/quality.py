"""Text quality: counting rules, then robust outliers by minimum covariance determinant."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.llm.batches import steps, utf8, word_bounds
from vendalytics.session import small_side, stage_table
from vendalytics.sources.tables import read_table

REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
HASHES_PER_STEP = 100_000
# Texts with fewer words, or a larger share of repeated words, fail before any estimate.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# The statistic vector of a text, each with the least deviation it is measured by:
# most texts have no symbols or repeats at all, and a covariance of zero has no inverse.
# A few average words are added to each text, so that short ones do not stand out by chance.
LEAST_DEVIATION = {"word_length": 0.05, "symbols": 0.1, "repeated_lines": 0.1, "repeated_words": 0.15}
# Share of a group that the estimate is based on, and the factor that makes the
# covariance of that inner part of a normal distribution (4 dimensions) the whole's.
# Half of a group holds out against any junk that is not the larger half.
INNER_SHARE = 0.5
INNER_FACTOR = 2.109
# Squared distance that one in 100,000 texts of a normal distribution passes.
MOST_DISTANCE = 28.5
# A group with fewer distinct texts has no estimate of its own: five for each dimension.
LEAST_GROUP = 20
ROWS_PER_BLOCK = 2000
STARTS = 10
FULL_STEPS = 2
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(bounds: tuple[bytes, np.ndarray, np.ndarray]) -> int:
    """Words in windows of five words that the text holds twice or more."""
    joined, starts, ends = bounds
    n = len(starts) - REPEAT_WORDS + 1
    if n < 2:
        return 0
    starts, ends, digest = starts[:n].tolist(), ends[REPEAT_WORDS - 1:].tolist(), xxhash.xxh3_64_digest
    hashes = np.frombuffer(b"".join([b"".join([digest(joined[s:e]) for s, e in zip(
        starts[i:i + HASHES_PER_STEP], ends[i:i + HASHES_PER_STEP])]) for i in range(0, n, HASHES_PER_STEP)]), np.int64)
    order = np.argsort(hashes, kind="stable")
    equal = np.diff(hashes[order]) == 0
    if not equal.any():
        return 0
    twice = np.zeros(n, np.int64)
    twice[order] = np.append(equal, False) | np.append(False, equal)
    return int((np.convolve(twice, np.ones(REPEAT_WORDS, np.int64)) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a text; all zero for a null one."""
    if not text:
        return 0, 0, 0, 0, 0
    bounds = word_bounds(text)
    # In UTF-8, bytes 0x80 to 0xBF continue a character.
    of_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = int(of_byte.sum() - of_byte[0x80:0xC0].sum() - of_byte[list(BLANKS)].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(bounds[1]), characters, int(of_byte[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
            _repeated_words(bounds))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        counts = np.array([text_counts(t) for t in utf8(batch.column(0))], np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays([*map(pa.array, counts.T.copy()), batch.column(1)], names=[*COUNTS, "rest"])


def _statistics() -> list[Column]:
    words = F.col("n_words")
    rates = [F.sqrt(F.col(c) / (words + 5)) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")]
    return [c.alias(n) for c, n in zip(
        [F.log((F.col("word_chars") + 20 * 5) / (words + 20)), *rates], LEAST_DEVIATION)]


def _precision(covariance: np.ndarray) -> tuple[np.ndarray, float]:
    """Inverse and determinant of the covariance, widened by the least deviations."""
    wide = covariance * INNER_FACTOR + np.diag(np.square(list(LEAST_DEVIATION.values())))
    return np.linalg.inv(wide), float(np.linalg.det(wide))


def minimum_determinant(points: np.ndarray, starts: int = STARTS) -> tuple[np.ndarray, np.ndarray, float]:
    """Mean, inverse covariance and determinant of the tightest inner share of the points.

    Starts from the medians and from random small subsets; each is improved by
    taking the nearest points under the last estimate until the determinant stays.
    """
    n, width = points.shape
    inner = max(1, int(np.ceil(n * INNER_SHARE)))
    random, best = np.random.default_rng(n), None
    for start in range(starts):
        if start == 0:
            mean, (precision, last) = np.median(points, axis=0), _precision(np.zeros((width, width)))
        else:
            some = points[random.choice(n, min(n, width + 1), replace=False)]
            mean, (precision, last) = some.mean(axis=0), _precision(np.cov(some.T, bias=True))
        last = np.inf
        while True:
            away = points - mean
            near = points[np.argpartition(np.einsum("ni,ij,nj->n", away, precision, away), inner - 1)[:inner]]
            mean, (precision, size) = near.mean(axis=0), _precision(np.cov(near.T, bias=True))
            if size >= last * (1 - 1e-9):
                break
            last = size
        if best is None or size < best[2]:
            best = mean, precision, size
    return best


ESTIMATE = "group string, mean array<double>, precision array<double>, size double"


def _block_estimate(rows: pd.DataFrame) -> pd.DataFrame:
    mean, precision, size = minimum_determinant(rows[list(LEAST_DEVIATION)].to_numpy())
    return pd.DataFrame({"group": rows["group"].iloc[:1], "mean": [mean], "precision": [precision.ravel()], "size": [size]})


def _from_moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    width = len(LEAST_DEVIATION)
    for rows in frames:
        out = []
        for group, mean, products in zip(rows["group"], rows["mean"], rows["products"]):
            mean = np.asarray(mean)
            precision, size = _precision(np.reshape(products, (width, width)) - np.outer(mean, mean))
            out.append((group, mean, precision.ravel(), size))
        yield pd.DataFrame(out, columns=["group", "mean", "precision", "size"])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each row from the estimate of its group."""
    names = list(LEAST_DEVIATION)
    away = [F.col(n) - F.col("mean")[i] for i, n in enumerate(names)]
    distance = sum((away[i] * away[j] * F.col("precision")[i * len(names) + j]
                    for i in range(len(names)) for j in range(len(names))), F.lit(0.0))
    return rows.join(small_side(estimates), "group", "left").withColumn("distance", distance).drop(
        "mean", "precision", "size")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group: (group, mean, precision, size).

    Each distinct text should have one row, or else many copies of one would be the
    bulk of their group. Groups are first cut into blocks of about 2000 rows, each
    with an estimate of its own. The tightest one of a group is then improved on all
    rows of the group.
    """
    names = list(LEAST_DEVIATION)
    counts = stage_table(rows.groupBy("group").count(), "group-sizes")
    blocks = rows.withColumn("row", F.monotonically_increasing_id()).join(small_side(counts), "group").withColumn(
        "block", F.pmod(F.xxhash64("row"), F.ceil(F.col("count") / ROWS_PER_BLOCK)))
    best = F.min_by(F.struct("mean", "precision", "size"), "size").alias("best")
    estimates = stage_table(
        blocks.groupBy("group", "block").applyInPandas(_block_estimate, ESTIMATE).groupBy("group").agg(best)
        .select("group", "best.*"), "estimates")
    for _ in range(FULL_STEPS):
        measured = _with_distance(rows, estimates)
        inner = stage_table(measured.groupBy("group").agg(
            F.percentile_approx("distance", INNER_SHARE, 10_000).alias("limit")), "inner-distances")
        moments = measured.join(small_side(inner), "group").where("distance <= limit").groupBy("group").agg(
            F.array(*[F.avg(n) for n in names]).alias("mean"),
            F.array(*[F.avg(F.col(a) * F.col(b)) for a in names for b in names]).alias("products"))
        estimates = stage_table(moments.mapInPandas(_from_moments, ESTIMATE), "estimates")
    return estimates


def _nested_groups(columns: tuple[str, ...]) -> Column:
    """Names of the groups a text belongs to: by all columns, by all but the last, and so on up to all texts."""
    return F.array(*[F.to_json(F.struct(F.lit(n).alias("by"), *columns[:n])) for n in range(len(columns), -1, -1)])


def judging_groups(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """For each row of ``groups`` (own, groups), the smallest of its groups that is large enough: (own, group).

    ``texts`` holds the distinct texts of every group. If none is large enough, all
    texts are the group.
    """
    sizes = texts.groupBy("group").count()
    levels = groups.select("own", F.posexplode("groups").alias("level", "group")).join(sizes, "group", "left")
    rank = F.when(F.col("count") >= LEAST_GROUP, F.col("level")).otherwise(1000 - F.col("level"))
    return levels.groupBy("own").agg(F.min_by("group", rank).alias("group"))


def judge_quality(docs: DataFrame, text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source"),
                  carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the counts of every text with base_failed, distance, kept and ``rest`` (the columns in ``carry``).

    Texts that fail the counting rules take no part in the estimates. The others
    are kept unless their statistic vector lies far from the bulk of their
    language and source. A null language or source is a group like any other. Texts
    of a group too small for an estimate are judged by the bulk of their language,
    or of all texts if that is small too. A null or empty text has counts of zero
    and fails.
    """
    rest = F.struct(_nested_groups(group_cols).alias("groups"), F.xxhash64(text_col).alias("digest"),
                    F.struct(*carry).alias("own"))
    rows = docs.select(F.col(text_col).alias("text"), rest.alias("rest"))
    counted = rows.mapInArrow(
        _count, ", ".join(f"{c} long" for c in COUNTS) + f", rest {rows.schema['rest'].dataType.simpleString()}")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    stored = stage_table(counted.select(
        *COUNTS, "rest.groups", "rest.digest", F.col("rest.own").alias("rest"), failed.alias("base_failed"),
        *_statistics()), "text-statistics")
    texts = stage_table(stored.where("not base_failed").select(
        F.explode("groups").alias("group"), "digest", *LEAST_DEVIATION).distinct(), "distinct-texts")
    own = F.col("groups")[0].alias("own")
    chosen = stage_table(judging_groups(stored.select(own, "groups").distinct(), texts), "judging-groups")
    judging = stage_table(chosen.select("group").distinct(), "groups-with-estimate")
    estimates = robust_estimates(texts.join(small_side(judging), "group", "left_semi"))
    grouped = stored.withColumn("own", own).join(small_side(chosen), "own").drop("own", "groups", "digest")
    return _with_distance(grouped, estimates).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= MOST_DISTANCE)).drop("group", *LEAST_DEVIATION)


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "rest.doc_id", *COUNTS, "base_failed", "kept", "distance")
