"""Repeated passages."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from quillmap.llm.passages import cut_out, cut_out_all, cuts, place, remove_repeated_passages
from tests.llm.conftest import ODD_TEXTS


def test_cuts_survive_insertions(words):
    text = " ".join(random.Random(1).choices(words, k=2000)).encode()
    before, after = set(cuts(text).tolist()), {c - 7 for c in cuts(b"insert " + text).tolist()}
    assert len(before - after) <= 3 and len(before) > 200


def test_passage_stays_once_and_own_text_stays(documents, words):
    rng = random.Random(2)
    own = [" ".join(rng.choices(words, k=200)) for _ in range(40)]
    passages = [" ".join(rng.choices(words, k=60)) for _ in range(10)]
    texts = [f"{t[:500]} {passages[i % 10]} {t[500:]}" for i, t in enumerate(own)]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents([*texts, *ODD_TEXTS])).collect()}
    for p in passages:
        assert sum(p in r.text for r in rows.values() if r.text) == 1
        assert sum(p[100:-100] in r.text for r in rows.values() if r.text) == 1
    for i, text in enumerate(texts):
        assert own[i][:490] in rows[i].text and own[i][510:] in rows[i].text
        left, end = "", 0
        for s in rows[i].removed:
            left, end = left + text[end:s.start], s.start + s.length
        assert left + text[end:] == rows[i].text
    for i, text in enumerate(ODD_TEXTS):
        if i != 8:
            assert rows[len(texts) + i].text == text and not rows[len(texts) + i].removed


def test_empty_table_other_columns_and_repeated_rows(spark):
    schema = "removed string, doc_id long, text string, digest string, `a.b` int"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    row = ("x", 1, "one two three " * 20 + " ".join(map(str, range(60))), "d", 5)
    got = remove_repeated_passages(spark.createDataFrame([row, row, ("x", None, None, "d", None)], schema)).collect()
    assert len(got) == 3 and got[0]["digest"] == "d" and len({r.text for r in got}) == 2


def test_own_text_made_of_common_phrases_stays(documents, words):
    """Made-up texts that arrange the same short phrases, each in an order of its own."""
    rng = random.Random(6)
    phrases = [" ".join(rng.choices(words, k=8)) for _ in range(40)]
    texts = [" ".join(rng.sample(phrases, 30)) for _ in range(60)]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(texts)).collect()}
    seen = Counter(" ".join(w[i:i + 16]) for w in map(str.split, texts) for i in range(len(w) - 15))
    for i, text in enumerate(texts):
        for span in rows[i].removed or []:
            cut = text[span.start: span.start + span.length].split()
            assert len(cut) >= 16 and all(seen[" ".join(cut[k:k + 16])] > 1 for k in (0, len(cut) - 16))
    assert sum(len(r.text) for r in rows.values()) > 0.9 * sum(map(len, texts))


def test_every_sequence_of_a_very_long_text_has_its_own_place(spark):
    rows = [(row, n) for row in (-(1 << 63), -5_000_000_000, 0, (1 << 63) - 1) for n in (0, 1, 1 << 20, (1 << 31) - 1)]
    got = spark.createDataFrame(rows, "row long, sequence int").select(place(F.col("row"), F.col("sequence"))).collect()
    assert [r[0] for r in got] == sorted({r[0] for r in got})


def test_texts_are_cleaned_a_few_at_a_time(words):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(4000)]
    copied = [[i % 3] if i % 2 else [] for i in range(len(texts))]
    columns = pa.array(texts), pa.array(copied, pa.list_(pa.int32()))
    tracemalloc.start()
    cleaned = cut_out_all(*columns, 16)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(map(len, texts)) / 2
    for i in (0, 1, 499, 500, 501, 3999):
        text, removed = cut_out(texts[i], copied[i], 16)
        assert cleaned[i].as_py() == {"text": text, "removed": removed}
    assert len(cleaned) == len(texts) and not len(cut_out_all(columns[0][:0], columns[1][:0], 16))
