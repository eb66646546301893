import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendalytics.llm import language, neighbours, packing, quality, scoring, secrets, simhash, substrings
from vendalytics.llm.bpe import Encoder, decode_ids, encode_texts, read_vocabulary

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    return " ".join(random.Random(seed).choices([a + b for a in "bdfgklmnprst" for b in "aeiou"], k=n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in texts], DOCS)


def test_passages_of_a_smaller_id_are_removed(spark):
    shared = words(1, 60)
    texts = [(1, words(2, 5) + " " + shared), (2, words(3, 7) + "\n" + shared + " end"), (3, words(2, 5) + " " + shared),
             (4, None), (5, ""), (None, shared), (2, shared)]
    found = {(r.doc_id, r.n_words): (r.n_removed, r.kept_text)
             for r in substrings.remove_repeated_passages(docs(spark, texts)).collect()}
    assert found == {(1, 65): (0, texts[0][1]), (2, 68): (60, words(3, 7) + "\nend"), (3, 65): (65, ""),
                     (4, 0): (0, None), (5, 0): (0, ""), (None, 60): (0, shared), (2, 60): (60, "")}


def test_cover_holds_every_difference():
    assert {(a - b) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER} == set(range(substrings.PERIOD))


def test_close_fingerprints_are_all_connected(spark):
    random_ = np.random.default_rng(3)
    base = random_.integers(0, 2**63, 40, dtype=np.uint64)
    prints = {int(x) for x in base} | {0}
    for x in base[:20]:
        for _ in range(4):
            x = int(x) ^ (1 << int(random_.integers(64))) ^ (1 << int(random_.integers(64)))
            prints.add(x)
    # All two bits or fewer apart, so that they share large buckets.
    prints |= {int(base[30]) ^ (1 << b) for b in range(64)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = {(r.a, r.b) for r in simhash.close_fingerprints(
        spark.createDataFrame([(x,) for x in signed], "simhash long")).collect()}

    def groups(pairs):
        root = {x: x for x in signed}
        def top(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            root[top(a)] = top(b)
        members = {}
        for x in signed:
            members.setdefault(top(x), set()).add(x)
        return {frozenset(m) for m in members.values()}

    wanted = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert groups(links) == groups(wanted) and wanted


def test_near_duplicates_are_joined_without_broadcasts(spark, monkeypatch):
    """Keys are many times the size that Spark estimates from the fingerprints' files."""
    plans, stage = [], simhash.stage_table

    def kept(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, name)

    monkeypatch.setattr(simhash, "stage_table", kept)
    monkeypatch.setattr("vendalytics.llm.components.stage_table", kept)
    rows = simhash.drop_near_duplicates(docs(spark, [(1, words(1, 40)), (2, words(1, 40)), (3, words(2, 40))]))
    kept(rows, "kept")
    assert sorted(r.doc_id for r in rows.collect()) == [1, 3]
    assert any("SortMergeJoin" in p for p in plans) and not any("BroadcastHashJoin" in p for p in plans)


def test_vocabulary_round_trip_matches_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    vocabulary, texts = read_vocabulary(), ["", "a  b\n\n c\t", "it's 12345 naïve 日本 \x1c x y", "<|endoftext|>hi", "z" * 3000]
    encoder = Encoder(vocabulary)
    assert [encoder.encode(t) for t in texts] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    rows = decode_ids(encode_texts(docs(spark, [*enumerate(texts), (9, None)]), vocabulary), vocabulary).collect()
    assert {r.doc_id: r.text for r in rows} == {**dict(enumerate(texts)), 9: ""}


def test_short_pieces_merge_as_with_a_queue():
    encoder, pick = Encoder(read_vocabulary()), random.Random(4)
    for length in range(25):
        for letters in ("ab", "etaoinshr", " .,!?=-"):
            symbols = [encoder.byte_ids[ord(pick.choice(letters))] for _ in range(length)]
            assert encoder.merge_short(symbols[:]) == encoder.merge(symbols[:])


def test_packing_places_every_token_once(spark):
    texts = [(i, words(i, 40 * i)) for i in range(60)] + [(7, "again"), (None, None)]
    rows = packing.pack_documents(docs(spark, texts), read_vocabulary()).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 1024
    assert rows[rows.doc_id == 59].length.sum() == rows[rows.doc_id == 59].doc_tokens.iloc[0]
    assert packing.pack_documents(docs(spark, []), read_vocabulary()).count() == 0


def test_ledger_scans_content_once(spark):
    # Credentials made up for the test.
    texts = [(1, "é token = 'abcdef123' x"), (2, "é token = 'abcdef123' x"), (3, "AKIA" + "Z" * 16), (4, None), (5, "pw")]
    ledger = tempfile.mkdtemp() + "/ledger"
    for _ in range(2):
        found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings]
                 for r in secrets.secret_spans(docs(spark, texts), ledger).collect()}
        assert found == {1: [("assign", 2, 20)], 2: [("assign", 2, 20)], 3: [("access", 0, 20)], 4: [], 5: []}
    assert spark.read.parquet(ledger + "/findings").count() == 2
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs(spark, texts), ledger).collect()}
    assert masked[1] == "é token = '[secret]' x" and masked[3] == "[secret]" and masked[4] is None


def test_private_keys_are_found_and_masked_whole(spark):
    # Keys made up for the test.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    keys = [begin + r"\nMIIabc+/=\nxyz\n" + end, f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A\n\nMIIabc\n{end}",
            f"{begin}\nMIIabc\n{end}"]
    texts = [(i, f"secret: {key} after") for i, key in enumerate(keys)] + [(9, f"é {begin}\nMIIabc: cut")]
    ledger = tempfile.mkdtemp() + "/ledger"
    found = {r.doc_id: [(f.start, f.end) for f in r.findings if f.kind == "private_key"]
             for r in secrets.secret_spans(docs(spark, texts), ledger).collect()}
    assert found == {**{i: [(8, 8 + len(key))] for i, key in enumerate(keys)}, 9: [(2, len(texts[-1][1]))]}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs(spark, texts), ledger).collect()}
    assert masked == {**dict.fromkeys(range(3), "secret: [secret] after"), 9: "é [secret]"}


def test_one_document_of_each_component_stays(spark):
    texts = [(None, words(1, 80)), (None, words(2, 80)), (4, words(2, 80)), (5, words(3, 80)), (5, words(3, 80)),
             (5, words(4, 80)), (3, words(4, 80)), (None, words(6, 80)), (None, words(6, 80))]
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs(spark, texts)).collect()]
    assert sorted(kept, key=str) == sorted([texts[0], texts[2], texts[3], texts[6], texts[7]], key=str)


def test_languages_and_texts_without_letters(spark):
    rows = [(i, f"{w} " * 30, lang, "s", 0) for i, (w, lang) in enumerate([("hello there", "en"), ("guten tag", "de")] * 4)]
    labelled = spark.createDataFrame(rows, DOCS)
    asked = docs(spark, [(1, "hello there"), (2, "guten tag"), (3, "123"), (4, None)])
    found = {r.rest.doc_id: r.lang_pred for r in language.identify_language(asked, labelled).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert {r.lang_pred for r in language.identify_language(asked, labelled.limit(0)).collect()} == {"und"}


def test_long_texts_in_no_labelled_language_are_not_accepted():
    # Languages made up for the test: each has 300 words of random letters.
    pick = random.Random(4)
    lists = {lang: ["".join(pick.choices("abcdefghijklmnoprstuvwz", k=pick.randint(2, 9))) for _ in range(300)]
             for lang in ("one", "two", "other")}
    texts = {lang: [" ".join(pick.choices(of, k=120)) for _ in range(40)] for lang, of in lists.items()}
    classifier = language.CompressionClassifier({lang: texts[lang][:30] for lang in ("one", "two")})
    for lang in ("one", "two"):
        for text in texts[lang][30:]:
            assert [classifier.predict(t)[::2] for t in (text, text[:40])] == [(lang, True)] * 2
    assert not any(classifier.predict(" ".join(texts["other"][i:i + 10]))[2] for i in range(30))
    single = language.CompressionClassifier({"one": texts["one"][:30]})
    assert single.predict(texts["one"][35])[2] and not single.predict(texts["other"][0])[2]


def test_neighbours_match_brute_force_with_ties_and_bad_vectors(spark):
    points = np.random.default_rng(5).normal(size=(600, 8)).round(3)
    points[100:140] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                          F.col("vec_id") % 100 == 0, shard_rows=250).toPandas()
    hits = 0
    for query in range(0, 600, 100):
        away = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        nearest = [i for i in np.lexsort((np.arange(600), away)) if i != query][:10]
        hits += len(set(nearest) & set(found[found.query_id == query].vec_id))
    assert hits >= 54
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(100, 110))


def test_outliers_fail_and_plain_texts_stay(spark):
    texts = [(i, words(i, 80)) for i in range(60)] + [(100, words(5, 80).replace(" ", "### ")), (101, None), (102, "a b " * 40)]
    kept = {r.rest.doc_id: r.kept for r in quality.judge_quality(docs(spark, texts)).collect()}
    assert all(kept[i] for i in range(60)) and not kept[100] and not kept[101] and not kept[102]


def test_copies_of_one_junk_text_are_not_the_bulk_of_a_source(spark):
    # Junk made up for the test: copies of one text are two thirds of the source, other junk a quarter of the texts.
    copies = [(i, words(5, 80).replace(" ", "### ")) for i in range(100, 220)]
    others = [(i, words(i, 80).replace(" ", "#*# ")) for i in range(300, 320)]
    texts = [(i, words(i, 80)) for i in range(60)] + copies + others
    kept = {r.rest.doc_id for r in quality.judge_quality(docs(spark, texts)).where("kept").collect()}
    assert kept == set(range(60))


def test_texts_of_small_sources_are_judged_by_their_language(spark):
    # Junk made up for the test, alone in its source, or in its language too.
    junk = words(5, 80).replace(" ", "### ")
    rows = [(i, words(i, 80), "en", f"s{i % 30}", 0) for i in range(60)] + [
        (100, junk, "en", "alone", 0), (101, junk, "fr", "alone", 0), (102, junk, None, None, 0), (103, junk, "en", None, 0)]
    kept = {r.rest.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == set(range(60))


def test_model_probabilities_sum_to_one():
    # Symbols from 40 on count as one of ten classes when they stand before a word.
    model = scoring.LogBilinear(np.arange(50), np.minimum(np.arange(50), 40 + np.arange(50) % 10))
    model.train(iter([np.random.default_rng(1).integers(0, 50, 3000)]))
    log_sums = model.log_sums()
    last = [model.log_probabilities(np.array([7, 3, w, 5]), log_sums)[2] for w in range(50)]
    assert np.exp(last).sum() == pytest.approx(1, abs=1e-4)
