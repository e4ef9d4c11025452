"""Text measures against plain Python, and rules learned from made-up labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from quillmap.llm.quality_rules import judge_texts, learn_rules, measure_texts
from tests.llm.conftest import ODD_TEXTS


def plain_measures(text: str) -> tuple:
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    seen = Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len({j for i, x in enumerate(windows) if seen[x] > 1 for j in (i, i + 1, i + 2)}))


def test_measures_equal_plain_python(documents, words):
    rng = random.Random(7)
    texts = [*ODD_TEXTS, *(rng.choice([" ", "\n"]).join(rng.choices(words[:n] + ["|", "a#b"], k=n)) for n in range(1, 120))]
    for r in measure_texts(documents(texts)).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain_measures(texts[r.doc_id] or ""), texts[r.doc_id]


def test_rules_find_held_out_junk(spark, documents, words):
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(900):
        w = rng.choices(words, k=rng.randint(60, 200))
        bad = i % 3 == 0
        if bad:
            w = [x + "***" for x in w] if i % 2 else [x.upper() for x in w]
        texts.append(" ".join(w))
        labels.append((i, int(not bad)))
    known = spark.createDataFrame([x for x in labels if x[0] % 4], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_texts(documents(texts), known).collect()}
    assert sum(kept[i] == bool(q) for i, q in labels if i % 4 == 0) >= 0.98 * 225


def test_without_labels_only_base_rules_apply(spark, documents):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    table = documents([*ODD_TEXTS, " ".join(map(str, range(50)))])
    assert learn_rules(measure_texts(table), none) == []
    assert [r.doc_id for r in judge_texts(table, none).where("kept").collect()] == [len(ODD_TEXTS)]
    assert judge_texts(documents([]), none).count() == 0
