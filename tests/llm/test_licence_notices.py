"""Licence notices in made-up texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quillmap.llm.licence_notices import NAMES, PATTERNS, UNSEEN, find_notices, fit_notices, word_pairs
from tests.llm.conftest import ODD_TEXTS

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC BY-NC",
    "licensed under cc by-sa 4.0": "CC BY-SA",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:": "BSD",
}
ORDINARY = ["He lost his driving license.", "The work is licensed to nobody.", "Under the bridge, version 3 of the plan was released."]


def test_families_and_ordinary_lines(documents, words):
    rng = random.Random(9)

    def prose() -> str:
        return "\n".join(" ".join(rng.choices(words + ["the", "under", "of", "is"] * 200, k=60)) for _ in range(4))

    texts = [f"{prose()}\n{n}\n{prose()}" for n in NOTICES] + [f"{prose()}\n{o}\n{prose()}" for o in ORDINARY] + ODD_TEXTS
    texts.append("\n".join([prose(), *NOTICES]))
    first = len(texts)
    texts.append(" ".join(n.replace("\n", " ") for n in NOTICES if n[-1] == "."))
    texts.append("Licensed under the MIT license or the Apache License, Version 2.0.")
    got = [(r.doc_id, r.line, r.family) for r in find_notices(documents(texts)).collect()]
    assert sorted(g for g in got if g[0] < first - 1) == [(i, 4, f) for i, f in enumerate(NOTICES.values())]
    assert sorted(g[1:] for g in got if g[0] == first - 1) == [(i + 4, f) for i, f in enumerate(NOTICES.values())]
    assert sorted(g[2] for g in got if g[0] == first) == ["Apache", "CC BY-NC", "GPL", "MIT"]
    assert sorted(g[2] for g in got if g[0] == first + 1) == ["Apache", "MIT"]
    assert find_notices(documents([])).count() == 0


#: Sentences that are not among those learned from.
UNSEEN_PATTERNS = ["Use of this code is governed by the {}.", "We publish our data under the {}", "You may copy it according to the {}!", "Terms of use: {} (see LICENSE)"]
USUAL = {
    "MIT licensed.": "MIT", "You may use it under the terms of the MIT licence": "MIT", "It is available under GPLv3": "GPL", "Apache-2.0": "Apache",
    "GNU Affero General Public License version 3": "AGPL", "Eclipse Public License 2.0": "EPL", "Boost Software License - Version 1.0": "Boost",
    "This is free and unencumbered software released into the public domain.": "Unlicense", "ISC License": "ISC", "License: BSD-3-Clause": "BSD",
}


def test_names_in_unseen_sentences(documents, words):
    assert not set(UNSEEN_PATTERNS) & set(PATTERNS)
    rng = random.Random(3)
    wanted = [(p.format(n), f) for p in UNSEEN_PATTERNS for f, names in NAMES.items() for n in names] + list(USUAL.items())
    prose = [" ".join(rng.choices(words + ["the", "under", "of", "is", "to", "see"] * 200, k=80)) for _ in range(200)]
    texts = [t for t, _ in wanted] + UNSEEN + prose
    found = {}
    for r in find_notices(documents(texts)).collect():
        found.setdefault(r.doc_id, set()).add(r.family)
    right = [found.get(i) == {f} for i, (_, f) in enumerate(wanted)]
    missed = [(*wanted[i], found.get(i)) for i, ok in enumerate(right) if not ok]
    assert sum(right) >= 0.9 * len(right), missed
    assert all(right[-len(USUAL):]), missed[-5:]
    assert not [texts[i] for i in found if i >= len(wanted)]


def test_every_ordinary_text_counts(documents):
    """Word pairs that only the last of 1,000 texts hold, in order of the hash of their ids, are ordinary too."""
    table = documents([""] * 1000)
    late = {r.doc_id for r in table.orderBy(F.xxhash64("doc_id").desc()).limit(100).collect()}
    table = documents(["It was agreed to in writing" if i in late else "It rains in the hills" for i in range(1000)])
    pairs = table.select(F.explode(word_pairs(F.lit("agreed to in"))).alias("pair")).distinct()
    assert fit_notices(table)[0].join(pairs, "pair").count() == 0
    assert fit_notices(documents([]))[0].join(pairs, "pair").count() == 2
