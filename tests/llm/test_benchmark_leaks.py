"""Benchmark items in documents, against a plain distance table."""

from __future__ import annotations

import random

from quillmap.llm.benchmark_leaks import best_match, find_leaks
from tests.llm.conftest import ODD_TEXTS


def table_distance(item: str, text: str) -> int:
    column = list(range(len(item) + 1))
    best = column[-1]
    for c in text:
        last, column = column, [0]
        for i, d in enumerate(item):
            column.append(min(last[i] + (c != d), last[i + 1] + 1, column[i] + 1))
        best = min(best, column[-1])
    return best


def test_distance_equals_table():
    rng = random.Random(3)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc ", k=rng.randint(1, n))) for n in (90, 200))
        assert best_match(item, text)[0] == table_distance(item, text)


def test_edited_items_are_found_and_others_are_not(spark, documents, words):
    rng = random.Random(4)
    items = [" ".join(rng.choices(words, k=rng.randint(8, 50))) for _ in range(30)]
    texts = []
    for i, item in enumerate(items):
        edited = list(item.upper() if i % 3 else item.replace(" ", "\n\t"))
        for _ in range(len(item) // 25):
            edited[rng.randrange(len(edited))] = rng.choice("xyz")
        texts.append(" ".join(rng.choices(words, k=100)) + " " + "".join(edited) + " " + " ".join(rng.choices(words, k=50)))
    clean = [" ".join(rng.choices(words, k=200)) for _ in range(30)]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (90, None), (91, ""), (92, "the"), (None, items[0]), (0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(documents([*texts, *clean, *ODD_TEXTS]), benchmark).collect()}
    assert got == {(i, i) for i in range(30)} | {(0, None)}
    assert find_leaks(documents([]), benchmark).count() == 0
    assert find_leaks(documents(texts), benchmark.limit(0)).count() == 0


def test_items_without_white_space_are_found(spark, documents):
    """Made-up questions in scripts that do not part words."""
    items = ["水の沸点は標高が高くなるとどう変わりますか", "哪一条河流经过这座城市的北部", "日本語"]
    texts = [f"前の文です。{item}。後の文です。" for item in items]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(documents(texts), benchmark).collect()}
    assert got == {(0, 0), (1, 1)}


def test_short_items_count_as_whole_lines_only(spark, documents):
    """Made-up short questions."""
    benchmark = spark.createDataFrame([(0, "Who  was first?"), (1, "name\ntwo rivers"), (2, " "), (3, "who was first?")], "item_id long, text string")
    texts = ["Quiz\n who was First? \nwho was first?\nNobody knows.", "They asked who was first? Nobody knew.", "Name two rivers", "", None]
    got = sorted(map(tuple, find_leaks(documents(texts), benchmark).collect()))
    assert got == [(0, 0, 0), (0, 3, 0), (2, 1, 0)]
