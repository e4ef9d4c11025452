"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from quillmap.llm.near_duplicates import near_duplicates
from tests.llm.conftest import ODD_TEXTS


def brute_force(texts: list, k: int, percent: int) -> dict:
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("k", [2, 5])
def test_groups_equal_brute_force(documents, words, k):
    rng = random.Random(k)
    texts = list(ODD_TEXTS)
    for size in (1, 2, 3, 60):
        for _ in range(6 if size < 60 else 1):
            base = rng.choices(words, k=rng.randint(40, 300))
            for _ in range(size):
                copy = base[:]
                for _ in range(rng.randint(0, len(base) // 40)):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                texts.append(" ".join(copy))
    texts += [texts[-1].upper(), texts[-1] + "\n", texts[20]]
    want = brute_force(texts, k, 80)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(texts), k, 80).collect()}
    assert got == want


def test_empty_table_and_null_ids(documents):
    assert near_duplicates(documents([])).count() == 0
    rows = near_duplicates(documents([(None, "a b"), (3, "a b"), (3, "c d")])).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in rows if r.doc_id) == [(3, 3, True)] * 2
    assert [r.kept for r in rows if r.doc_id is None] == [True]


def test_links_among_many_texts_with_the_same_boilerplate(documents, words):
    """Made-up pages that are all just too different, but for pairs that are just similar enough."""
    rng = random.Random(7)
    shared = rng.choices(words, k=260)
    texts = []
    for i in range(3000):
        own = rng.choices(words, k=40)
        texts.append(" ".join(shared + own))
        if i % 10 == 0:
            texts.append(" ".join(shared + own[:10] + rng.choices(words, k=30)))
    want = brute_force(texts[:2], 5, 80)
    assert want[1][1] == 0 and brute_force([texts[0], texts[2]], 5, 80)[1][1] == 1
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(texts)).collect()}
    assert got == {i: i - (i % 11 == 1) for i in range(len(texts))}
