"""Shards: balance, gapless slots, whole results under skew, and written folders."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from quillmap.llm.shards import assign_shards, write_shards
from tests.llm.conftest import ODD_TEXTS


def check(rows, texts, shards):
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_though_half_of_the_rows_are_copies(documents, words):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(1500)] + [" ".join(words[:40])] * 1500
    rng.shuffle(texts)
    rows = assign_shards(documents(texts), 8).collect()
    check(rows, texts, 8)
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) < 1.01 * min(sizes.values())


def test_equal_texts_share_a_shard(documents, words):
    texts = [" ".join(words[i: i + 20]) for i in range(1000)] * 3
    found = defaultdict(set)
    for r in assign_shards(documents(texts), 5).collect():
        found[texts[r["doc_id"]]].add(r["shard"])
    assert all(len(s) == 1 for s in found.values())


def test_odd_texts_and_empty_table(documents):
    check(assign_shards(documents(ODD_TEXTS), 4).collect(), ODD_TEXTS, 4)
    assert assign_shards(documents(ODD_TEXTS).limit(0)).count() == 0
    repeated = documents([(1, "a"), (1, "a"), (None, "b"), (None, None)])
    assert sorted((r["shard"], r["slot"]) for r in assign_shards(repeated, 1).collect()) == [(0, i) for i in range(4)]


def test_written_shards_hold_all_columns(spark, documents, tmp_path):
    table = documents(ODD_TEXTS).selectExpr("*", "doc_id * 2 AS row", "'old' AS shard", "text AS size")
    write_shards(table, str(tmp_path / "shards"), 3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted((r["doc_id"], r["text"], r["row"], r["size"]) for r in back.collect() if r["text"]) == sorted(
        (i, t, 2 * i, t) for i, t in enumerate(ODD_TEXTS) if t)
    assert back.count() == len(ODD_TEXTS) and back.select("shard").distinct().count() == 3
