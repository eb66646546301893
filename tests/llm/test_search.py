import math
from collections import Counter

import pytest

from tests.llm.test_importance import SHORT, features, random_texts, table
from vendalytics.llm import search


def items(spark, texts):
    return table(spark, texts).withColumnRenamed("doc_id", "item_id")


def brute_force(docs, asked):
    terms = [(doc, Counter(features(text, 1)[0])) for doc, text in docs]
    n_docs, all_terms = sum(1 for _, t in terms if t), sum(t.total() for _, t in terms)
    holding = Counter(w for _, t in terms for w in t)
    found = []
    for item, text in enumerate(asked):
        scores = []
        for doc, of in terms:
            m = 25 + 75 * of.total() * n_docs // max(1, all_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (10**9 * of[w] // (1000 * of[w] + 8 * m)) for w in features(text, 1)[0] if of[w])
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return found


@pytest.mark.parametrize("block_bytes", [search.BLOCK_BYTES, 3000])
def test_ranks_equal_brute_force(spark, block_bytes):
    texts = SHORT + random_texts(3, 200) + random_texts(3, 40)  # the last are copies, so scores tie
    asked = ["bb bb f", "Cc dé", None, "", "the tail", "unknown", " ".join(random_texts(4, 3))]
    found = search.search(table(spark, texts).repartition(4), items(spark, asked), block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == brute_force(list(enumerate(texts)), asked)


def test_documents_and_items_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (6, None)], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "item_id long, text string")
    found = sorted(map(tuple, search.search(docs, asked).select("item_id", "rank", "doc_id").collect()), key=str)
    one = [(1, 1, 5), (1, 2, 5), (1, 3, None)]
    assert found == sorted(one * 2 + [(None, r, d) for _, r, d in one], key=str)
    assert search.search(docs.limit(0), asked).count() == 0 and search.search(docs, asked.limit(0)).count() == 0
