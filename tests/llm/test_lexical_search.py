"""Ranked search against a plain scorer of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from quillmap.llm import lexical_search
from tests.llm.conftest import ODD_TEXTS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_search(texts, items, limit=10):
    bags = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in texts}
    filled = [b for b in bags.values() if b]
    n_docs, length = len(filled), sum(b.total() for b in filled)
    df = Counter(t for b in filled for t in b)
    out = []
    for item, text in items:
        terms = set(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for i, bag in bags.items():
            m = 10 + 90 * bag.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms if bag[t])
            scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:limit])]
    return sorted(out)


def found(spark, documents, texts, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, lexical_search.search(lexical_search.build_index(documents(texts)), table).collect()))


def test_equals_plain_scores(spark, documents, words, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(words[: rng.choice([20, 300, 3000])], k=rng.randint(1, 120))) for _ in range(2500)]
    texts += [texts[0]] * 30 + [t.upper() for t in texts[:20]]
    items = [(i, rng.choice(texts)[:200]) for i in range(40)] + [(90, "not there"), (91, None), (92, "?!")]
    want = plain_search(list(enumerate(texts)), items)
    assert found(spark, documents, texts, items) == want
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 7)
    assert found(spark, documents, texts, items) == want


def test_odd_texts_and_empty_tables(spark, documents):
    texts = ODD_TEXTS + ["İstanbul naïve-word", "ONE, two; one", "x" * 50_000]
    items = [(i, t) for i, t in enumerate(texts)]
    assert found(spark, documents, texts, items) == plain_search(items, items)
    assert found(spark, documents, [(None, "one"), (5, "one"), (5, "one")], [(1, "one"), (1, "one")]) == [
        (1, 1, 5, 182 * 555555), (1, 2, 5, 182 * 555555)]
    nothing = documents(["one"]).limit(0)
    assert lexical_search.search(lexical_search.build_index(nothing), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    index = lexical_search.build_index(documents(texts))
    assert lexical_search.search(index, spark.createDataFrame([], "item_id long, text string")).count() == 0
