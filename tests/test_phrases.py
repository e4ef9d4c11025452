"""Phrase hits against counting every phrase by itself."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quillmap.functions.phrases import phrase_hits


def test_ten_thousand_phrases_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = [("".join(rng.choices("ab é", k=rng.randint(0, 80))), rng.choice([None, "aaaa", "b+(a"])) for _ in range(60)]
    phrases = list({"".join(rng.choices("ab é+(", k=rng.randint(1, 12))) for _ in range(10_000)} | {"", "aa", "aba"})
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id long, x string, y string").repartition(3)
    got = {(r["id"], r["phrase"]): r["hits"] for r in phrase_hits(rows, ["id"], F.array("x", "y"), phrases).collect()}
    want = {(i, p): n for i, t in enumerate(texts) for p in phrases if p and (n := sum((f or "").count(p) for f in t))}
    assert got == want
    assert phrase_hits(rows, ["id"], F.array("x"), [""]).count() == 0
