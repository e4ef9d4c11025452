"""Counting many phrases in one pass over texts, with one automaton for all of them."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python workers get the functions below by value and need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def phrase_hits(rows: DataFrame, keys: Sequence[str], texts: Column, phrases: Sequence[str]) -> DataFrame:
    """(*keys, phrase, hits) for every row and each of `phrases` that one of its texts holds.

    `texts` is an array of strings; hits in each are counted separately, from
    left to right without overlaps, and added up.  Case counts.  Null texts and
    empty phrases have no hits.  The work for a row depends on its length and
    hits, not on the number of phrases.
    """
    known = rows.sparkSession.sparkContext.broadcast(sorted({p for p in phrases if p}))
    kept = rows.select(*keys, texts.alias("_texts"))
    schema = ", ".join(f"`{k}` {kept.schema[k].dataType.simpleString()}" for k in keys) + ", phrase string, hits int"
    if not known.value:
        return rows.sparkSession.createDataFrame([], schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for n, phrase in enumerate(known.value):
            automaton.add_word(phrase, (n, len(phrase)))
        automaton.make_automaton()
        for batch in batches:
            found: dict[tuple[int, int], int] = {}
            for row, fields in enumerate(batch.column(len(keys)).to_pylist()):
                for text in fields or ():
                    free: dict[int, int] = {}  # where the next hit of a phrase may begin
                    for end, (n, length) in automaton.iter(text or ""):
                        if end + 1 - length >= free.get(n, 0):
                            free[n] = end + 1
                            found[row, n] = found.get((row, n), 0) + 1
            at = pa.array([row for row, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(at) for i in range(len(keys))), pa.array([known.value[n] for _, n in found], pa.string()),
                 pa.array(list(found.values()), pa.int32())], [*keys, "phrase", "hits"])

    return kept.mapInArrow(count, schema)
