"""Shards: whole groups, nearly equal sizes and gapless places, on made-up documents."""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import numpy as np

from jsonstrata.llm.sharding import deal_into_shards, longest_first
from tests.conftest import spark


def check(rows, docs, shards):
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in rows) == sorted(
        (str(d), len((t or "").encode()) + 1, crc32((t or "").encode())) for d, t in docs
    )
    of_text, slots, loads = defaultdict(set), defaultdict(list), [0] * shards
    texts = {d: t or "" for d, t in docs}
    for r in rows:
        of_text[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(len(s) == 1 for s in of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return loads


def test_largest_items_first():
    assert longest_first({"a": 7, "b": 5, "c": 4, "d": 3, "e": 1}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_shards_are_balanced_and_whole(spark):
    rng = np.random.default_rng(3)
    docs = [(i, "x" * int(rng.integers(0, 400)) + str(i % 900)) for i in range(3000)]
    docs += [(5000 + i, "a copy") for i in range(700)] + [(6000, None), (6001, ""), (6001, ""), (6002, "日本")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, slot int")
    for parcels in (1024, 40):  # with few parcels most groups travel in one with others
        loads = check(deal_into_shards(df, 8, parcels).collect(), docs, 8)
        assert max(loads) - min(loads) <= 3 * sum(loads) / (8 * parcels) + 450


def test_no_documents(spark):
    assert deal_into_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
