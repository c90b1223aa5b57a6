"""The merged prefix tree equals one built from all conversations at once."""

import collections
import hashlib
import random

from martkit.llm import conversation_trie

SCHEMA = "turn int, conv_id long, role string, text string, depth string"


def tree(conversations):
    members = collections.defaultdict(list)
    for i, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(i)
    children = collections.Counter(path[:-1] for path in members if path)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(path))))
        rows.append((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path],
            sum(p not in children for p in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(map(str, rows))


def test_tree(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD", 16)
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 50)
    rng = random.Random(6)
    # Chat turns made up for the test: few different ones, so that many beginnings are shared; one conversation is long.
    turns = [("user", "hi"), ("user", ""), ("", "hi"), ("assistant", "é" * 7)]
    conversations = {k * 3 - 30: [rng.choice(turns) for _ in range(rng.randint(0, 5))] for k in range(120)}
    conversations[500] = [turns[0]] * 70
    conversations |= {1000 + k: [turns[0], turns[3]] for k in range(200)}
    rows = [(k or None, i, role or None, text or None, "x") for i, found in conversations.items() for k, (role, text) in enumerate(found)]
    rng.shuffle(rows)
    members = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = conversation_trie.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(4), members)
    assert sorted(str(tuple(r)) for r in got.collect()) == tree(conversations)


def test_repeated_rows_and_no_rows(spark):
    turn = spark.createDataFrame([(1, 5, "user", "hi", None)], SCHEMA)
    twice = conversation_trie.prefix_tree(turn.union(turn), turn.select("conv_id").limit(0))
    assert sorted((r["depth"], r["n_convs"]) for r in twice.collect()) == [(0, 1), (1, 1), (2, 1)]
    assert conversation_trie.prefix_tree(turn.limit(0), turn.select("conv_id").limit(0)).count() == 0
