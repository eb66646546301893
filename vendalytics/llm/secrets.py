"""Incremental scans for secrets over content-addressed texts, in DataFrame operations only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalytics.session import work_dir
from vendalytics.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has ``least`` characters.

    ``sign`` is a cheap pattern that every match contains. ``secret`` finds what to mask,
    with an optional first group that stays. Raise ``version`` when a pattern changes:
    blobs scanned with the earlier version are then scanned again.
    """

    kind: str
    pattern: str
    sign: str
    secret: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def tag(self) -> str:
        return f"{self.kind}@{self.version}"


_KEY = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# A private key goes from its first to its last line, whatever stands between (headers, written-out
# line breaks); without a last line it goes to the end of the text.
_PRIVATE_KEY = r"(?s)-----BEGIN [A-Z ]*PRIVATE KEY-----.*?(?:-----END [A-Z ]*PRIVATE KEY-----|\z)"
# The first three kinds, in this order, are the base set.
RULES = (
    Rule("assign", f"(?i){_KEY}([A-Za-z0-9+/_.=-]+)", "(?i)(?:passw|secret|token|api_?key)",
         f"(?i)({_KEY})[A-Za-z0-9+/_.=-]{{6,}}", group=2, least=6),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16}", "()AKIA[A-Z0-9]{16,}", least=20),
    # Runs are matched whole, so a length in the pattern finds the same ones.
    Rule("hex", "[0-9a-f]{24,}", "[0-9a-f]{24}", "()[0-9a-f]{24,}"),
    Rule("private_key", _PRIVATE_KEY, "PRIVATE KEY-----", f"(){_PRIVATE_KEY}", version=2),
    # A label before the label ("token: token: ...") takes the place of the value for the assign rule.
    Rule("labelled_twice", f"(?i){_KEY}(?:{_KEY})+[A-Za-z0-9+/_.=-]{{6,}}", "(?i)(?:passw|secret|token|api_?key)",
         f"(?i)({_KEY}(?:{_KEY})+)[A-Za-z0-9+/_.=-]{{6,}}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}", "gh[pousr]_", "()gh[pousr]_[A-Za-z0-9]{36,}"),
)
BASE_KINDS = ("assign", "access", "hex")
# These are masked first: the assign rule could mask a part by which they are found.
MASKED_FIRST = ("private_key", "labelled_twice")
MASKING_ORDER = sorted(RULES, key=lambda rule: rule.kind not in MASKED_FIRST)


def blob_id(text: Column) -> Column:
    """Content address of a text; null for a null text."""
    return F.sha2(text, 256)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _cuts(rule: Rule, order: int) -> Column:
    """Lengths of the stretches between matches, of the matches, and of the parts that count."""
    text = F.col("text")
    lengths = [F.transform(array, F.length) for array in (
        F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)))]
    wanted = ~F.array_contains("done", rule.tag) & text.rlike(rule.sign)
    cuts = F.arrays_zip(*[a.alias(n) for a, n in zip(lengths, ("before", "size", "part"))])
    return F.when(wanted, F.struct(F.lit(order).alias("rule"), cuts.alias("cuts")))


def find_secrets(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return (blob, tag, kind, rule, start, end) for texts given as (blob, text, done).

    Matches of a kind are leftmost and do not overlap; start and end count code
    points, the end being exclusive. ``done`` lists the rule tags to leave out.
    """
    found = blobs.select("blob", F.explode(F.array_compact(F.array(*[_cuts(r, i) for i, r in enumerate(rules)]))))
    cuts = found.select("blob", "col.rule", F.posexplode("col.cuts").alias("i", "cut"))
    before = Window.partitionBy("blob", "rule").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit(r.least) for r in rules]), F.col("rule") + 1)
    name = {n: F.element_at(F.array(*[F.lit(getattr(r, n)) for r in rules]), F.col("rule") + 1) for n in ("tag", "kind")}
    return (
        cuts.withColumn("end", F.sum(F.col("cut.before") + F.coalesce("cut.size", F.lit(0))).over(before))
        .where(F.col("cut.part") >= least)
        .select("blob", name["tag"].alias("tag"), name["kind"].alias("kind"), "rule",
                (F.col("end") - F.col("cut.size")).alias("start"), "end")
    )


FINDINGS = "blob string, tag string, kind string, rule int, start long, end long"


def scan_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Scan what the ledger has not seen, record it, and return (blob, findings) of the given rules.

    The ledger is a folder that Spark can write to. It remembers each pair of
    content and rule version, so copies, texts met in earlier calls and unchanged
    rules cost nothing. Findings are stored before the pairs: a run that breaks off
    in between is repeated, and repeats are dropped on reading. Null texts are no
    content; an empty text is scanned and has no findings.
    """
    spark, tags = docs.sparkSession, [r.tag for r in rules]
    seen = _stored(spark, f"{ledger}/scanned", "blob string, tags array<string>").groupBy("blob").agg(
        F.flatten(F.collect_set("tags")).alias("done"))
    texts = docs.select(blob_id(F.col(text_col)).alias("blob"), F.col(text_col).alias("text")).where("text is not null")

    def unseen(blobs: DataFrame) -> DataFrame:
        return blobs.join(seen, "blob", "left").withColumn(
            "done", F.coalesce("done", F.array().cast("array<string>"))).where(
            F.size(F.array_except(F.array(*map(F.lit, tags)), "done")) > 0)

    find_secrets(unseen(texts.dropDuplicates(["blob"])), rules).write.mode("append").parquet(f"{ledger}/findings")
    unseen(texts.select("blob").distinct()).select("blob", F.array(*map(F.lit, tags)).alias("tags")).write.mode(
        "append").parquet(f"{ledger}/scanned")
    span = F.struct("start", "rule", "end", "kind")
    return (
        _stored(spark, f"{ledger}/findings", FINDINGS).where(F.col("tag").isin(tags)).distinct()
        .groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("findings"))
    )


def _joined(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_spans(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, findings) for every row, findings being sorted by start and rule; none give an empty list.

    Repeated rows and ids are all returned; other columns are ignored.
    """
    found = scan_ledger(docs, ledger, text_col=text_col)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), blob_id(F.col(text_col)).alias("blob")).join(
        found, "blob", "left").select("doc_id", F.coalesce("findings", F.expr("cast(array() as "
            "array<struct<start:bigint,rule:int,end:bigint,kind:string>>)")).alias("findings"))


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with a new ledger in the checkpoint folder."""
    def of(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    return secret_spans(read_table(spark, folder, "documents"), work_dir(spark, "secrets")).select(
        "doc_id", *map(of, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("findings")).alias("spans"))


def mask_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """The documents with every secret found replaced by a mark; ``n_chars`` follows the new text.

    Null and empty texts stay as they are.
    """
    found = scan_ledger(docs, ledger).select("blob")
    masked = F.col("text")
    for rule in MASKING_ORDER:
        masked = F.regexp_replace(masked, rule.secret, "$1[secret]")
    rest = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rest.withColumn("address", blob_id(F.col("row.text"))).join(
        found, F.col("address") == found["blob"], "left").select("row", "blob", F.col("row.text").alias("text"))
    changed = joined.withColumn("masked", F.when(F.col("blob").isNotNull(), masked).otherwise(F.col("text")))
    new = {"text": F.col("masked"),
           "n_chars": F.when(F.col("blob").isNotNull(), F.length("masked")).otherwise(F.col("row.n_chars"))}
    return changed.select(*[new.get(c, F.col("row").getField(c)).cast(docs.schema[c].dataType).alias(c)
                            for c in docs.columns])
