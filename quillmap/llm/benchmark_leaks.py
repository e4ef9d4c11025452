"""Finding benchmark items in documents, small edits included.

An item that occurs with at most k edits and is split into k + 1 pieces has at
least one piece left untouched.  All pieces are searched for at once with an
Aho-Corasick automaton, and where one is found, a bit-parallel edit distance
over the surrounding text confirms or rejects the item.  Short items are common
phrases within a text, so they are looked for as whole lines.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Shorter items are phrases that any text may hold, and only count as a whole line.
MIN_WORDS = 5
#: Characters of scripts written without white space, of which about two and four make a word.
IDEOGRAPHS = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
LETTERS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]")
#: Benchmark characters searched for in one pass over the documents, which bounds the automaton.
PASS_CHARS = 5_000_000


def plain(text: str | None) -> str:
    """Lower case, with single spaces for white space."""
    return " ".join((text or "").lower().split())


def n_words(text: str) -> int:
    """About how many words a text has, where white space does not tell; eight characters of any script count as one."""
    unspaced = len(IDEOGRAPHS.findall(text)) // 2 + len(LETTERS.findall(text)) // 4
    return max(len(text.split()), unspaced, len(text) // 8)


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between `item` and any part of `text`, and where the first such part ends.

    Myers' algorithm: the differences between neighbouring cells of a column
    of the distance table are bits of two integers.
    """
    size = len(item)
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    where = dict(where)
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        equal = where.get(c, 0)
        vertical = equal | minus
        horizontal = (((equal & plus) + plus) ^ plus) | equal
        up = minus | ~(horizontal | plus) & full
        down = plus & horizontal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best[0]:
                best = (score, end)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(vertical | up) & full
        minus = up & vertical
    return best


class Items:
    """Benchmark items that are searched for together."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_words: int):
        self.items = [(i, t, int(len(t) * error_rate)) for i, t in items if n_words(t) >= min_words]
        self.lines: dict[str, list[int]] = defaultdict(list)
        for i, t in items:
            if n_words(t) < min_words:
                self.lines[t].append(i)
        self.pieces = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text, edits) in enumerate(self.items):
            for p in range(edits + 1):
                low, high = len(text) * p // (edits + 1), len(text) * (p + 1) // (edits + 1)
                places[text[low:high]].append((n, high))
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int]]:
        """(item id, distance) of each item in a text."""
        lines = {plain(line) for line in (text or "").splitlines()} if self.lines else set()
        text = plain(text)
        for line in lines | {text}:
            for item_id in self.lines.get(line, ()):
                yield item_id, 0
        windows: dict[int, list[list[int]]] = defaultdict(list)
        for end, found in self.pieces.iter(text) if self.items else ():
            for n, high in found:
                _, item, edits = self.items[n]
                low = end + 1 - high - edits
                spans = windows[n]
                if spans and low <= spans[-1][1]:
                    spans[-1] = [min(low, spans[-1][0]), max(low + len(item) + 2 * edits, spans[-1][1])]
                else:
                    spans.append([low, low + len(item) + 2 * edits])
        for n, spans in windows.items():
            item_id, item, edits = self.items[n]
            distance = min(best_match(item, text[max(low, 0): high])[0] for low, high in spans)
            if distance <= edits:
                yield item_id, distance


@lru_cache(maxsize=1)
def prepared(items: Broadcast, error_rate: float, min_words: int) -> Items:
    """`Items` of a broadcast list, built once in each Python worker and not in each of its tasks."""
    return Items(items.value, error_rate, min_words)


def find_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
               min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, item_id, distance) for every benchmark item that a document's text holds.

    Both sides are compared in lower case with white space folded; `distance`
    counts edits, at most `error_rate` per character of the item.  Items with
    fewer than `min_words` words, as `n_words` counts them, are found where they
    are a whole line or the whole text, without edits.  Null and empty items are
    in no text, and null or empty texts hold none.  A benchmark of any size is
    searched for in passes of bounded size.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + size // PASS_CHARS
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id long, distance int"
    found = spark.createDataFrame([], schema)
    for n in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).distinct().collect()
        texts = [(r["item_id"], t) for r in rows if (t := plain(r["text"]))]
        if not texts:
            continue
        shared = spark.sparkContext.broadcast(texts)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            wanted = prepared(shared, error_rate, min_words)
            for batch in batches:
                hits = [(row, *hit) for row, text in enumerate(batch.column(1)) for hit in wanted.find(text.as_py())]
                rows, ids, distances = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(distances, pa.int32())],
                    ["doc_id", "item_id", "distance"])

        found = found.unionByName(documents.mapInArrow(search, schema))
    return found
