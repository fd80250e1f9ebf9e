"""The prefix trie equals one built node by node."""

from __future__ import annotations

import hashlib
import random

from logweave.llm import prefix_trie as module
from logweave.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, key string"


def brute_force(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(talks[i]) == len(node)))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                     saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_made_up_conversations_with_shared_beginnings(spark, monkeypatch):
    monkeypatch.setattr(module, "LIST_BITS", 3)  # lists of several parts
    rng = random.Random(11)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["", "a", "a b", "é \t c d", "x" * 50_000]))
    talks = {rng.randrange(-500, 5000): [say() for _ in range(rng.choice([1, 2, 3, 6]))] for _ in range(150)}
    talks |= {c: talks[rng.choice(list(talks))][:rng.randrange(1, 5)] for c in range(6000, 6100)}
    talks |= {c: [("user", "hello there")] for c in range(7000, 7100)}
    rows = [(c, t, *turn, None, "x") for c, turns in talks.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    talks |= {-1000: [], 9000: []}
    named = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    assert rows_of(prefix_trie(spark.createDataFrame(rows, SCHEMA), named)) == brute_force(talks)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, "assistant", None), (1, 2, None, "b"), (1, 2, None, "b"), (2, None, "assistant", ""), (None, 1, "user", "z")]
    found = prefix_trie(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA))
    assert rows_of(found) == brute_force({1: [("assistant", ""), ("", "b"), ("", "b")], 2: [("assistant", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_role_does_not_run_into_its_text(spark):
    rows = [(1, 0, "ab", "c", None, None), (2, 0, "a", "bc", None, None)]
    assert prefix_trie(spark.createDataFrame(rows, SCHEMA)).filter("depth = 1").count() == 2
