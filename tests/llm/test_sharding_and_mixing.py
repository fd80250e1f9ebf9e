"""Shards hold every row once in equal counts; mixes meet their targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from logweave.llm.mixing import mix_sources, plan_mix, stream_end
from logweave.llm.sharding import shuffle_into_shards, write_shards

SCHEMA = "doc_id bigint, text string, source string, slot string, size string"


def documents(spark, n):
    return spark.createDataFrame([(i, "w " * (i % 37) if i % 11 else None, None, "old", "s") for i in range(n)], SCHEMA)


@pytest.mark.parametrize("n", [0, 3, 8, 1001])
def test_shards_hold_every_row_once(spark, n):
    out = shuffle_into_shards(documents(spark, n), shards=8, bucket_bytes=2000)
    assert out.columns == ["doc_id", "text", "source", "size", "shard", "slot"]
    slots = defaultdict(list)
    rows = out.collect()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == list(range(n))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(8)]
    assert max(counts) - min(counts) <= 1
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in rows} == {
        (r["doc_id"], r["shard"], r["slot"]) for r in shuffle_into_shards(documents(spark, n), 8, bucket_bytes=2000).collect()}


def test_shuffle_leaves_no_order(spark):
    rows = sorted(shuffle_into_shards(documents(spark, 2000), shards=1).collect(), key=lambda r: r["slot"])
    rising = sum(a["doc_id"] < b["doc_id"] for a, b in zip(rows, rows[1:]))
    assert 850 < rising < 1150


def test_copies_of_a_row_are_scattered(spark):
    docs = documents(spark, 3000)
    shards = defaultdict(set)
    for r in shuffle_into_shards(docs.union(docs).union(docs), shards=8, bucket_bytes=5000).collect():
        shards[r["doc_id"]].add(r["shard"])
    assert 15 < sum(len(found) == 1 for found in shards.values()) < 90  # 1 in 64


def test_written_shards_read_back(spark, tmp_path):
    write_shards(shuffle_into_shards(documents(spark, 50), shards=4), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(r["shard"] for r in back.collect()) == {0: 13, 1: 13, 2: 12, 3: 12}


def targets_by_hand(sizes: dict, weights=(1, 2, 3), repeats=3) -> dict:
    """Share the total by weight, stop sources at their limit, and share the rest again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    stopped: dict = {}
    while True:
        free = [s for s in order if s not in stopped]
        left = sum(sizes.values()) - sum(stopped.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > repeats * sizes[s]]
        if not over:
            return {**stopped, **share}
        stopped |= {s: repeats * sizes[s] for s in over}


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr("logweave.llm.mixing.STRETCH_ROWS", 200)
    sources = ["a", "a", "a", "b", "b", "c", None, "é"]
    rows = [(i, "w " * (1 + i % 9), sources[i % 8] if i % 50 else "tiny", None, None) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in plan:
        source = r["row"]["source"]
        sizes[source] += r["size"]
        taken[source] += r["size"] * len(r["finishes"])
        target[source] = r["target"]
    assert len(plan) == len(rows) and all(len(r["finishes"]) <= 3 for r in plan)
    assert target == pytest.approx(targets_by_hand(dict(sizes)))
    assert all(abs(taken[s] - target[s]) <= 9 for s in target)
    mixed = mix_sources(docs).collect()
    assert Counter(r["doc_id"] for r in mixed) == +Counter({r["row"]["doc_id"]: len(r["finishes"]) for r in plan})
    half = Counter(r["source"] for r in mixed[:len(mixed) // 2])
    whole = Counter(r["source"] for r in mixed)
    assert all(abs(half[s] / whole[s] - 0.5) < 0.05 for s in whole if whole[s] > 200)


def test_stream_ends_at_its_budget(spark):
    rng = random.Random(4)
    copies = [(rng.randrange(4000) / 1000, rng.randrange(1, 60)) for _ in range(3000)]
    df = spark.createDataFrame(copies, "finish double, size bigint")
    total = sum(size for _, size in copies)
    for budget in (1, total // 3, total - 1, total):
        end = stream_end(df, budget)
        kept = sum(size for finish, size in copies if finish < end)
        assert abs(kept - budget) <= 240  # copies that finish at the same time go together
    assert stream_end(df.limit(0), 0) == float("inf")


def test_repeated_rows_and_long_texts_are_mixed(spark):
    rows = [(i // 2, "w " * (1 + i % 7), "ab"[i % 4 // 2], None, None) for i in range(800)]
    rows += [(9000, "long " * 200_000, "c", None, None), (None, "no id", None, None, None)]
    plan = plan_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(plan) == len(rows) and all(len(r["finishes"]) <= 3 for r in plan)
    assert [len(r["finishes"]) for r in plan if r["size"] == 200_000] == [1]


def test_mix_of_texts_without_words_and_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, "a", None, None), (2, " ", "b", None, None)], SCHEMA)
    assert mix_sources(docs).count() == 2
    assert mix_sources(docs.limit(0)).count() == 0
