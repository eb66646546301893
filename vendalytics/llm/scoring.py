"""Log-bilinear language model: trained with noise-contrastive estimation, scoring whole texts."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalytics.llm.batches import record_batch, steps, utf8
from vendalytics.session import stage_table
from vendalytics.sources.tables import read_table

# Stands after the last word of every text; no word is empty.
END = b""
# Tokens whose counts every worker holds, or all with vectors of their own if those are more.
# The counts of rarer tokens are joined.
HEAD_TOKENS = 200_000
# The model predicts symbols: the most frequent tokens, and for all others the
# class that their last bytes fall into. Inside a class, tokens go by their counts.
# The tokens with vectors of their own grow with the root of the vocabulary: this many
# times the root, so 25,000 for ten million distinct tokens.
OWN_VECTORS = 8
# Of the tokens before a word, the most frequent count as themselves, others by their class.
CONTEXT_TOKENS = 1024
ENDINGS = 512
ENDING_BYTES = 3
DIMENSIONS = 16
# Each round trains on its share of the texts, in every task from the same
# parameters, and then takes the average.
ROUNDS = 3
POSITIONS_PER_STEP = 512
NOISE_SAMPLES = 256
# Steps shrink with the root of the squared gradients met so far, starting from this sum.
LEARNING_RATE = 0.07
SLOPE_START = 1.0
MAX_PENDING_TOKENS = 500_000
SYMBOLS_PER_STEP = 8192


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, then the end."""
    return [*(text or b"").lower().split(), END]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out() -> pa.RecordBatch:
        return record_batch(token=pa.array(list(counts), pa.binary()), n=pa.array(list(counts.values()), pa.int64()))

    counts: Counter = Counter()
    for batch in steps(batches):
        for text in utf8(batch.column(0)):
            counts.update(tokens(text))
        if len(counts) > MAX_PENDING_TOKENS:
            yield out()
            counts.clear()
    yield out()


def ending(token: bytes) -> int:
    return zlib.crc32(token[-ENDING_BYTES:]) % ENDINGS


@dataclass
class TokenTable:
    """Corpus counts: totals, the frequent tokens with their symbols, and the classes of the others.

    Symbols below ``own`` are tokens, the others classes. ``contexts`` holds what
    each symbol counts as when it stands before a word.
    """

    total: int
    distinct: int
    own: int
    index: dict[bytes, int]
    counts: np.ndarray
    symbols: np.ndarray
    symbol_counts: np.ndarray
    contexts: np.ndarray
    class_sizes: np.ndarray

    def symbols_of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of every token, and its place among the head tokens or -1."""
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        symbols = self.symbols[at]
        for i in np.flatnonzero(at < 0).tolist():
            symbols[i] = self.own + ending(words[i])
        return symbols, at


def count_tokens(texts: DataFrame) -> DataFrame:
    """Stored table (token, n) of all tokens of the texts (column text)."""
    return stage_table(texts.select("text").mapInArrow(_count_tokens, "token binary, n long").groupBy("token").agg(
        F.sum("n").alias("n")), "token-counts")


def token_table(vocabulary: DataFrame) -> TokenTable:
    """Bring the head of the vocabulary and class sums to the driver.

    The head has at most ``HEAD_TOKENS`` rows, or as many as have vectors of their own.
    """
    level = F.floor(F.log2("n") * 16)
    levels = vocabulary.groupBy(level.alias("level")).agg(F.count("*").alias("tokens"), F.sum("n").alias("n")).collect()
    levels.sort(key=lambda r: -r["level"])
    distinct_tokens = sum(r["tokens"] for r in levels)
    own = max(CONTEXT_TOKENS, int(OWN_VECTORS * distinct_tokens ** 0.5))
    lowest, held = float("inf"), 0
    for row in levels:
        held += row["tokens"]
        if held > max(HEAD_TOKENS, own):
            break
        lowest = row["level"]
    head = sorted(((r["n"], bytes(r["token"])) for r in vocabulary.where(level >= lowest).collect()), reverse=True)
    own = max(CONTEXT_TOKENS, min(own, len(head)))
    frequent = [t for _, t in head[:own]]
    of_class = F.crc32(F.substring("token", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS
    classes = vocabulary.groupBy(of_class.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("tokens")).collect()
    counts, distinct = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for row in classes:
        counts[row["class"]], distinct[row["class"]] = row["n"], row["tokens"]
    for n, token in head[:own]:
        counts[ending(token)] -= n
        distinct[ending(token)] -= 1
    ranks = np.zeros(own, np.int64)
    ranks[:len(frequent)] = [n for n, _ in head[:own]]
    symbols = [i if i < own else own + ending(t) for i, (_, t) in enumerate(head)]
    contexts = np.concatenate((np.arange(own), CONTEXT_TOKENS + np.arange(ENDINGS)))
    contexts[CONTEXT_TOKENS:len(frequent)] = [CONTEXT_TOKENS + ending(t) for t in frequent[CONTEXT_TOKENS:]]
    return TokenTable(
        total=sum(r["n"] for r in levels), distinct=distinct_tokens, own=own,
        index={t: i for i, (_, t) in enumerate(head)},
        counts=np.array([*(n for n, _ in head), 0]), symbols=np.array([*symbols, 0]),
        symbol_counts=np.concatenate((ranks, counts)), contexts=contexts, class_sizes=counts + distinct + 1)


class LogBilinear:
    """log p(w | u, v) is proportional to b[w] + (c0 * Q[v] + c1 * Q[u]) . R[w], for the two symbols u, v before w.

    Q has a row for each context, that is what a symbol counts as before a word.
    """

    def __init__(self, symbol_counts: np.ndarray, contexts: np.ndarray, parameters: np.ndarray | None = None):
        self.size, self.context_of = len(symbol_counts), contexts
        self.noise = (symbol_counts + 1) / (symbol_counts + 1).sum()
        if parameters is None:
            rows = self.size + int(contexts.max()) + 3
            parameters = np.random.default_rng(1).normal(0, 0.1, (rows, DIMENSIONS + 1))
            parameters[:self.size, -1] = np.log(self.noise)
            parameters[-2:] = 1
        # Rows: R with b as last column, Q, then the position weights c0 and c1.
        self.parameters = parameters.astype(np.float32)

    def parts(self) -> tuple[np.ndarray, ...]:
        p, n = self.parameters, self.size
        return p[:n, :-1], p[:n, -1], p[n:-2, :-1], p[-2:, :-1]

    def train(self, sequences: Iterator[np.ndarray]) -> int:
        """One pass of noise-contrastive estimation over symbol sequences; returns the positions seen."""
        ends, bias, contexts, weights = self.parts()
        cumulative, log_noise = np.cumsum(self.noise), np.log(NOISE_SAMPLES * self.noise).astype(np.float32)
        random, slopes, seen = np.random.default_rng(7), np.full(len(self.parameters), SLOPE_START, np.float32), 0

        def climb(first: int, rows: np.ndarray, gradient: np.ndarray) -> None:
            """Add up gradients of equal rows and step with a rate that falls for often-met rows."""
            order = np.argsort(rows, kind="stable")
            rows = rows[order]
            at = np.flatnonzero(np.diff(rows, prepend=-1))
            gradient, unique = np.add.reduceat(gradient[order], at), rows[at] + first
            slopes[unique] += np.square(gradient).mean(axis=1)
            self.parameters[unique, :gradient.shape[1]] += (
                LEARNING_RATE * gradient / np.sqrt(slopes[unique])[:, None])

        for before2, before1, target in _positions(sequences):
            before2, before1 = self.context_of[before2], self.context_of[before1]
            noise = np.minimum(np.searchsorted(cumulative, random.random(NOISE_SAMPLES)), self.size - 1)
            q1, q2 = contexts[before1], contexts[before2]
            query = weights[0] * q1 + weights[1] * q2
            real = bias[target] + np.einsum("bd,bd->b", query, ends[target]) - log_noise[target]
            false = query @ ends[noise].T
            false += bias[noise] - log_noise[noise]
            # Logistic functions of -real and of false, by the hyperbolic tangent of half the value.
            up, down = 0.5 - 0.5 * np.tanh(0.5 * real), np.tanh(np.multiply(false, 0.5, out=false), out=false)
            down *= -0.5
            down -= 0.5
            back = up[:, None] * ends[target] + down @ ends[noise]
            climb(0, np.concatenate((target, noise)), np.concatenate((
                np.column_stack((up[:, None] * query, up)), np.column_stack((down.T @ query, down.sum(axis=0))))))
            climb(self.size, np.concatenate((before1, before2)), np.concatenate((weights[0] * back, weights[1] * back)))
            climb(len(self.parameters) - 2, np.arange(2), np.stack(((back * q1).mean(axis=0), (back * q2).mean(axis=0))))
            seen += len(target)
        return seen

    def log_sums(self) -> np.ndarray:
        """Log of the sum over all symbols of their unnormalised probabilities, for each pair of contexts (v, u).

        The sum over w of exp(b[w] + near[v, w] + far[u, w]) is one matrix product for
        all pairs, taken over a bounded number of symbols at a time.
        """
        ends, bias, contexts, weights = self.parts()
        total = np.full((len(contexts),) * 2, -np.inf, np.float32)
        for i in range(0, self.size, SYMBOLS_PER_STEP):
            some = slice(i, i + SYMBOLS_PER_STEP)
            near = (contexts * weights[0]) @ ends[some].T + bias[some]
            far = (contexts * weights[1]) @ ends[some].T
            top_near, top_far = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
            sums = np.log(np.exp(near - top_near) @ np.exp(far - top_far).T) + top_near + top_far.T
            total = np.logaddexp(total, sums)
        return total

    def log_probabilities(self, symbols: np.ndarray, log_sums: np.ndarray) -> np.ndarray:
        """Natural log probability of every symbol of one text, given those before it."""
        ends, bias, contexts, weights = self.parts()
        before = self.context_of[np.concatenate((symbols[-1:], symbols[-1:], symbols[:-1]))]
        v, u = before[1:], before[:-1]
        query = weights[0] * contexts[v] + weights[1] * contexts[u]
        return np.einsum("bd,bd->b", query, ends[symbols]) + bias[symbols] - log_sums[v, u]


def _positions(sequences: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """(symbol two before, one before, symbol) for all positions, in steps; the end stands before every start."""
    held = np.zeros((3, 0), np.int64)
    for symbols in sequences:
        before = np.concatenate(([symbols[-1]] * 2, symbols))
        held = np.concatenate((held, np.stack((before[:-2], before[1:-1], symbols))), axis=1)
        while held.shape[1] >= POSITIONS_PER_STEP:
            yield held[:, :POSITIONS_PER_STEP]
            held = held[:, POSITIONS_PER_STEP:]
    if held.shape[1]:
        yield held


def _train(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    table, parameters = shared.value
    model = LogBilinear(table.symbol_counts, table.contexts, parameters)
    texts = (text for batch in steps(batches) for text in utf8(batch.column(0)))
    seen = model.train(table.symbols_of(tokens(text))[0] for text in texts)
    changed = np.flatnonzero((model.parameters != parameters).any(axis=1))
    if seen:
        values = model.parameters[changed].astype(np.float64) * seen
        yield record_batch(row=changed, seen=np.full(len(values), float(seen)),
                           **{f"v{i}": v for i, v in enumerate(values.T.copy())})


def train_model(texts: DataFrame, table: TokenTable) -> LogBilinear:
    """Train on all texts (columns text and share, the latter 0 to ``ROUNDS`` - 1).

    Each row of the parameters becomes its average over the tasks that changed it.
    """
    names, context = [f"v{i}" for i in range(DIMENSIONS + 1)], texts.sparkSession.sparkContext
    model = LogBilinear(table.symbol_counts, table.contexts)
    for i in range(ROUNDS):
        shared = context.broadcast((table, model.parameters))
        rows = texts.where(F.col("share") == i).select("text").mapInArrow(
            lambda b, shared=shared: _train(b, shared), "row long, seen double, " + ", ".join(f"{n} double" for n in names)
        ).groupBy("row").agg(*[(F.sum(n) / F.sum("seen")).alias(n) for n in names]).collect()
        if rows:
            model.parameters[[r.row for r in rows]] = np.array([r[1:] for r in rows])
    return model


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Scores without the counts of tokens outside the head, which come back as lists."""
    table, model, log_sums = shared.value
    log_counts = np.log10(table.counts + 1.0)
    for batch in steps(batches):
        rows, rare, times = [], [], []
        for text in utf8(batch.column(0)):
            words = tokens(text)
            symbols, at = table.symbols_of(words)
            log_p = model.log_probabilities(symbols, log_sums).sum(dtype=np.float64) / np.log(10)
            classed = symbols[symbols >= table.own] - table.own
            known = at >= 0
            counts = Counter([words[i] for i in np.flatnonzero(~known).tolist()])
            rows.append((len(words), int(known.sum()), log_counts[at[known]].sum(),
                         log_p + log_counts[at[known & (symbols >= table.own)]].sum()
                         - np.log10(table.class_sizes[classed]).sum()))
            rare.append(list(counts))
            times.append(list(counts.values()))
        n_tokens, n_known, base, score = zip(*rows)
        yield record_batch(n_tokens=pa.array(n_tokens, pa.int64()), n_known=pa.array(n_known, pa.int64()),
                           base=pa.array(base, pa.float64()), model=pa.array(score, pa.float64()),
                           rare=pa.array(rare, pa.list_(pa.binary())), times=pa.array(times, pa.list_(pa.int64())),
                           rest=batch.column(1))


def score_texts(docs: DataFrame, in_training: Column, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return (n_tokens, n_known, train_tokens, base_score, score, rest) for every row of ``docs``.

    The rows that ``in_training`` selects are counted and train the model; all are
    scored, in log10. ``base_score`` is the add-one unigram score, ``score`` that of
    the model, whose probabilities sum to one over all tokens seen and one unseen
    token per class. A null text is an empty one, whose only token is the end.
    ``rest`` holds the columns named in ``carry``; others are ignored. Without a
    training text every token is unknown.
    """
    training = docs.where(in_training).select(F.col(text_col).alias("text"))
    vocabulary = count_tokens(training)
    table = token_table(vocabulary)
    model = train_model(training.withColumn("share", F.pmod(F.xxhash64("text"), F.lit(ROUNDS))), table)
    shared = docs.sparkSession.sparkContext.broadcast((table, model, model.log_sums()))
    rows = docs.select(F.col(text_col).alias("text"), F.struct(*carry).alias("rest"))
    scored = stage_table(rows.mapInArrow(
        lambda b: _score(b, shared), "n_tokens long, n_known long, base double, model double, rare array<binary>, "
        f"times array<bigint>, rest {rows.schema['rest'].dataType.simpleString()}"
    ).withColumn("id", F.monotonically_increasing_id()), "scores")
    rare = scored.select("id", F.explode(F.arrays_zip("rare", "times")).alias("of")).select(
        "id", F.col("of.rare").alias("token"), "of.times")
    found = rare.join(vocabulary, "token").groupBy("id").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    more = F.coalesce("logs", F.lit(0.0))
    return scored.join(found, "id", "left").select(
        "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(table.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(table.total + table.distinct + 1))).alias("base_score"),
        (F.col("model") + more).alias("score"), "rest")


def run_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and unigram score of every document; a seventh of them, by a checksum of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out"), carry=("doc_id", "held_out")).select(
        "rest.doc_id", "rest.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
