"""Search results equal a scan of all documents."""

import collections
import math
import random
import re

from martkit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def scan(docs, queries, results):
    counted = {i: collections.Counter(TERM.findall((text or "").translate(LOWER))) for i, text in docs}
    held, total = sum(map(bool, counted.values())), sum(c.total() for c in counted.values())
    found = []
    for item, text in queries:
        scores = collections.Counter()
        for term in TERM.findall((text or "").translate(LOWER)):
            holders = [i for i, c in counted.items() if term in c]
            weight = math.floor(1000 * math.log((2 * held + 2) / (2 * len(holders) + 1)))
            for i in holders:
                norm = 25 + 75 * counted[i].total() * held // total
                scores[i] += weight * (10**9 * counted[i][term] // (1000 * counted[i][term] + 8 * norm))
        best = sorted((-score, i) for i, score in scores.items() if score > 0)[:results]
        found += [(item, k + 1, i, -score) for k, (score, i) in enumerate(best)]
    return sorted(found)


def test_search_equals_a_scan(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_DOCS", 60)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 7)
    rng = random.Random(4)
    # Words made up for the test, the first ones much more frequent; Ä stays as it is, É and é differ.
    words = ["The", "of", "x1", "Ä", "É", "é", *(f"w{k}" for k in range(60))]

    def text(length):
        return "".join(words[min(int(rng.expovariate(0.08)), 65)] + rng.choice([" ", ", ", "\n", "_"]) for _ in range(length))

    docs = [(k * 7 % 401, text(rng.choice([1, 5, 40, 300]))) for k in range(390)]
    docs += [(1000 + k, docs[3][1]) for k in range(30)] + [(2000, None), (2001, ""), (2002, " -- ")]
    queries = [(k, text(rng.choice([1, 3, 30]))) for k in range(20)] + [(50, None), (51, "unknown"), (52, docs[3][1]), (53, "of of OF")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    got = lexical_search.search(frame, spark.createDataFrame(queries, "item_id long, text string"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == scan(docs, queries, 10)


def test_without_documents_or_queries(spark):
    docs, queries = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b"), (None, "a")], "item_id long, text string")
    assert lexical_search.search(docs, some).count() == 0
    found = lexical_search.search(some.withColumnRenamed("item_id", "doc_id"), queries)
    assert found.count() == 0
    repeated = some.withColumnRenamed("item_id", "doc_id").union(some)
    assert [r["doc_id"] for r in lexical_search.search(repeated, some.where("item_id = 1")).collect()] == [1, 1]


def test_a_long_text_is_split_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "TEXT_PIECE", 10)
    text = "Alpha beta, gamma " * 9 + "z" * 50 + " end"
    assert [t.decode() for part in lexical_search.split_terms(text) for t in part] == TERM.findall(text.lower())
