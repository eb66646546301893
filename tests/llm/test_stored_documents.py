"""Every operator on a small stored corpus, against the same rules written out for one text at a time."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from vendalytics.llm import language, packing, quality, scoring, secrets, simhash, substrings
from vendalytics.llm.bpe import read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, tiny_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages(spark, tiny_dir, texts):
    first, expected = {}, {}
    words = {doc: WORD.findall(texts[doc]) for doc in sorted(texts)}
    for doc, of in words.items():
        for i in range(len(of) - 49):
            first.setdefault(tuple(of[i:i + 50]), doc)
    for doc, of in words.items():
        gone = {j for i in range(len(of) - 49) if first[tuple(of[i:i + 50])] < doc for j in range(i, i + 50)}
        expected[doc] = len(of), len(gone), sha(" ".join(w for i, w in enumerate(of) if i not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in substrings.run_repeated_passages(spark, tiny_dir).collect()} == expected
    assert any(gone for _, gone, _ in expected.values())


def test_fingerprints(spark, tiny_dir, texts):
    def fingerprint(text):
        words = WORD.findall(lowered(text))
        if not words:
            return 0
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {doc: fingerprint(text) for doc, text in texts.items()}
    component = {doc: doc for doc in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a], changed = component[b], True
    found = simhash.run_near_duplicates(spark, tiny_dir).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {
        doc: (prints[doc], component[doc]) for doc in texts}


def test_unigram_scores(spark, tiny_dir, texts):
    def tokens(text):
        return WORD.findall(lowered(text)) + [None]

    held_out = {doc: zlib.crc32(str(doc).encode()) % 7 == 2 for doc in texts}
    counts = Counter(t for doc, text in texts.items() if not held_out[doc] for t in tokens(text))
    total = counts.total()
    for row in scoring.run_scores(spark, tiny_dir).collect():
        own = [counts[t] for t in tokens(texts[row.doc_id])]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out[row.doc_id], len(own), sum(c > 0 for c in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in own))


def test_counting_rules(spark, tiny_dir, texts):
    for row in quality.run_quality(spark, tiny_dir).collect():
        text = texts[row.doc_id]
        words, lines, at = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], defaultdict(list)
        for i in range(len(words) - 4):
            at[tuple(words[i:i + 5])].append(i)
        repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_secrets(spark, tiny_dir, texts):
    rules = [("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    for row in secrets.run_secrets(spark, tiny_dir).collect():
        spans = [(m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(rules)
                 for m in re.finditer(pattern, texts[row.doc_id]) if len(m.group(group)) >= least]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == i for s in spans) for i in range(3))
        assert row.base_sha256 == sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))


def test_packed_pieces(spark, tiny_dir, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.run_packed_sequences(spark, tiny_dir).toPandas()
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.array(library.encode(texts[doc], add_special_tokens=False).ids + [0], "<u4")
        assert list(pieces.start) == [0, *np.cumsum(pieces.length)[:-1]] and set(pieces.doc_tokens) == {len(ids)}
        assert [zlib.crc32(ids[s:s + n]) for s, n in zip(pieces.start, pieces.length)] == list(pieces.ids_crc32)
    assert set(rows.doc_id) == set(texts) and rows.groupby("sequence_id").length.sum().max() <= 1024


def test_very_long_blanks_are_packed():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = packing.TextEncoder(read_vocabulary())
    for text in (" " * 1_500_000 + "a", "\n" * 1_500_000, "b<|endoftext|>c" + " \n" * 300_000 + "x  y"):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_held_out_languages(spark, tiny_dir):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    found = [r for r in language.run_language(spark, tiny_dir).collect() if r.held_out and labels[r.doc_id]]
    assert sum(r.lang_pred == labels[r.doc_id] for r in found) >= 0.95 * len(found) > 0


def test_pipeline_keeps_clean_texts_and_places_each_once(spark, tiny_dir, texts):
    clashing = spark.read.parquet(f"{tiny_dir}/documents.parquet").withColumns({
        "row": F.lit(1), "component": F.lit("x"), "places": F.lit(2.5), "file": F.lit(None).cast("string")})
    # A credential and odd rows made up for the test.
    odd = [(9001, "token: token: abcdef1234 " + texts[min(texts)][:300]), (9002, None), (9003, ""), (None, "né " * 30)]
    odd += [(9004, texts[max(texts)]), (9004, texts[max(texts)])]
    added = spark.createDataFrame(odd, "doc_id long, text string")
    docs = corpus_pipeline.stage_table(clashing.unionByName(added, allowMissingColumns=True), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stage_table(stage(spark, docs, tiny_dir), name)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        docs = left
    assert docs.where("doc_id = 9004").count() <= 1
    assert docs.where(F.col("text").contains("abcdef1234")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir)
    ends = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert ends.where("n <> all and doc_id is not null").count() == 0 and ends.count() == docs.select("doc_id").distinct().count()


def test_operators_on_no_rows(spark, tiny_dir):
    none = corpus_pipeline.stage_table(spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(0), "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tiny_dir).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert scoring.score_texts(none, F.lit(True)).count() == 0
