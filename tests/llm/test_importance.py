import hashlib
import math
import random
import re
import zlib
from collections import Counter

from vendalytics.llm import importance

SHORT = ["the cat", "A-b c1 ñandú İ", "", None, " ,;", "x" * 5000, "tail word ", "Ünder_score 12.5"]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def table(spark, texts, first=0):
    rows = [(first + i, t, i % 3, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, rank string")


def random_texts(seed, n):
    pick = random.Random(seed)
    return [" ".join(pick.choices(["a", "bb", "Cc", "dé", "e9", "f", "g"], k=pick.randint(0, 60))) for _ in range(n)]


def features(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return words, [zlib.crc32(r.encode()) % importance.BUCKETS for r in runs]


def brute_force(docs, target, longest):
    s = Counter(b for _, t in docs for b in features(t, longest)[1])
    t = Counter(b for x in target for b in features(x, longest)[1])
    size, s_all, t_all = importance.BUCKETS, s.total(), t.total()
    rows = []
    for doc, text in docs:
        words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s_all + size) / ((s[b] + 1) * (t_all + size)))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(found), weight, score, None, len(words)])
    enough = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(enough[: 10 * len(enough) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def drawn(spark, docs, target, longest=1):
    found = importance.draw(importance.importance_weights(docs, target, longest=longest))
    return sorted((tuple(r) for r in found.select("doc_id", "n_features", "weight", "score", "rank").collect()), key=str)


def test_weights_scores_and_ranks_equal_brute_force(spark):
    texts, target = SHORT + random_texts(1, 300), random_texts(2, 30) + [None]
    for longest in (1, 3):
        assert drawn(spark, table(spark, texts).repartition(5), table(spark, target), longest) == brute_force(
            list(enumerate(texts)), target, longest)


def test_repeated_rows_and_missing_ids_are_all_weighed(spark):
    text = " ".join(["word"] * 25)
    docs = spark.createDataFrame([(7, text)] * 30 + [(None, text)] * 10, "doc_id long, text string")
    found = importance.draw(importance.importance_weights(docs, table(spark, ["word"]))).collect()
    assert len(found) == 40 and sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4]


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    assert drawn(spark, none, none) == []
    assert drawn(spark, table(spark, SHORT), none) == brute_force(list(enumerate(SHORT)), [], 1)
