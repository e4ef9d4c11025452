"""Ranked search for words over an index of hashed max-sketches.

The index keeps each document's distinct terms with their counts and, folded
from them, a sketch: terms share a fixed number of slots by hash, and a slot
holds the largest count of its terms.  Queries are looked up in the sketches of
many documents at once, which gives an upper bound for every score.  Documents
are then scored exactly by descending bound, until no bound reaches the lowest
score that still ranks.

Scores are whole numbers and depend on the whole collection: the number of
documents, the length of their texts and how many of them hold a term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmap.llm.shingles import LOWER, span_hashes, text_buffer, word_spans
from quillmap.operators.ranking import top_n_per_group
from quillmap.sources.storage import stored

SLOT_BITS = 12  # leading bits of a term's hash that choose its slot
QUERIES_AT_ONCE = 500
ROWS_AT_ONCE = 1000

#: ASCII characters that separate terms: all but digits and letters.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

INDEX = "doc_id long, length long, slots binary, most binary, terms binary, counts binary"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in reading order, and the n + 1 term offsets of the texts."""
    data, offsets = text_buffer(texts)
    starts, ends = word_spans(data, offsets, SEPARATORS)
    return span_hashes(data, starts, ends, LOWER), np.searchsorted(starts, offsets, "left")


def build_index(documents: DataFrame) -> DataFrame:
    """The index of all rows with a `doc_id` and a `text`, written to the shared folder.

    A row without a doc_id can't be named in a result and is left out; a null
    text has no terms.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(low, ROWS_AT_ONCE)
                hashes, offsets = term_hashes(batch.column(1))
                columns = []
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    terms, counts = np.unique(hashes[a:b], return_counts=True)
                    slots = (terms >> np.uint64(64 - SLOT_BITS)).astype("u2")
                    at = np.flatnonzero(np.diff(slots, prepend=-1))
                    most = np.maximum.reduceat(counts, at) if len(at) else counts
                    columns.append((slots[at].tobytes(), most.astype("u4").tobytes(), terms.tobytes(), counts.astype("u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(offsets)), *(pa.array(c, pa.binary()) for c in zip(*columns, strict=True))],
                    ["doc_id", "length", "slots", "most", "terms", "counts"])

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(read, INDEX), "lexical-index")


def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term's count in a document contributes for each unit of the term's weight; it grows with the count."""
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def _joined(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows of a binary column, end to end, and the row of each."""
    values = [np.frombuffer(v.as_buffer(), dtype=kind) for v in column]
    return np.concatenate([np.zeros(0, kind), *values]), np.repeat(np.arange(len(values)), [len(v) for v in values])


def _found(hashes: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in `hashes` that hold one of the sorted `terms`, and which one."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hits = np.flatnonzero(terms[at] == hashes)
    return hits, at[hits]


@dataclass
class Queries:
    """A block of queries over one list of terms; all terms of all queries stand end to end."""

    terms: np.ndarray  # distinct hashes, ascending
    weights: np.ndarray  # one for each term
    members: np.ndarray  # positions in `terms`, query by query
    starts: np.ndarray  # where each query's members begin, and the end
    documents: int
    length: int

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        return 10 + 90 * lengths * self.documents // self.length


class Ranking:
    """The best documents of each query so far."""

    def __init__(self, queries: Queries, limit: int):
        self.queries, self.limit = queries, limit
        self.query = self.score = self.document = np.zeros(0, dtype=np.int64)
        self.least = np.ones(len(queries.starts) - 1, dtype=np.int64)  # a score that still ranks
        slots = (queries.terms >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        used, place = np.unique(slots, return_inverse=True)
        self.column = np.full(1 << SLOT_BITS, -1)
        self.column[used] = np.arange(len(used))
        self.by_slot = np.zeros((len(used), len(self.least)))
        owner = np.repeat(np.arange(len(self.least)), np.diff(queries.starts))
        np.add.at(self.by_slot, (place[queries.members], owner), queries.weights[queries.members])

    def bounds(self, batch: pa.RecordBatch, norms: np.ndarray) -> np.ndarray:
        """Upper bounds of all scores, documents by queries; whole numbers below 2**53, which doubles hold exactly."""
        slots, row = _joined(batch.column("slots"), "u2")
        most, _ = _joined(batch.column("most"), "u4")
        column = self.column[slots]
        used = column >= 0
        sketch = np.zeros((batch.num_rows, len(self.by_slot)))
        sketch[row[used], column[used]] = impact(most[used].astype(np.int64), norms[row[used]])
        return sketch @ self.by_slot

    def add(self, batch: pa.RecordBatch) -> None:
        """Rank a batch of index rows."""
        norms, ids = self.queries.norms(batch.column("length").to_numpy()), batch.column("doc_id").to_numpy()
        bounds = self.bounds(batch, norms)
        needed = np.flatnonzero((bounds >= self.least).any(axis=1))
        if not len(needed):
            return
        chosen = batch.take(pa.array(needed))
        bounds, norms, ids = bounds[needed], norms[needed], ids[needed]
        hashes, row = _joined(chosen.column("terms"), "u8")
        counts, _ = _joined(chosen.column("counts"), "u4")
        hits, term = _found(hashes, self.queries.terms)
        keys = row[hits] * len(self.queries.terms) + term
        impacts = impact(counts[hits].astype(np.int64), norms[row[hits]])
        order = np.argsort(-bounds, axis=0, kind="stable")
        low, step = 0, self.limit
        while low < len(needed):
            documents = order[low: low + step]
            reach, query = np.nonzero(np.take_along_axis(bounds, documents, axis=0) >= self.least)
            if not len(query):
                return
            document = documents[reach, query]
            self.merge(query, self.scores(document, query, keys, impacts), ids[document])
            low, step = low + step, 2 * step

    def scores(self, document: np.ndarray, query: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Exact scores of pairs; `keys` numbers the terms that documents hold, ascending."""
        if not len(keys):
            return np.zeros(len(query), dtype=np.int64)
        q = self.queries
        sizes = np.diff(q.starts)[query]
        starts = np.cumsum(sizes) - sizes
        member = q.members[np.arange(sizes.sum()) + np.repeat(q.starts[query] - starts, sizes)]
        wanted = np.repeat(document, sizes) * len(q.terms) + member
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.add.reduceat(np.where(keys[at] == wanted, q.weights[member] * impacts[at], 0), starts)

    def merge(self, query: np.ndarray, score: np.ndarray, document: np.ndarray) -> None:
        held = np.flatnonzero(score > 0)
        query, score, document = (
            np.concatenate(x) for x in ((self.query, query[held]), (self.score, score[held]), (self.document, document[held])))
        order = np.lexsort((document, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order], "left")
        order, rank = order[rank < self.limit], rank[rank < self.limit]
        self.query, self.score, self.document = query[order], score[order], document[order]
        last = rank == self.limit - 1
        self.least[self.query[last]] = self.score[last]


def _frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the sorted terms."""
    known = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), dtype=np.int64)
        for whole in batches:
            for low in range(0, whole.num_rows, ROWS_AT_ONCE):
                hashes, _ = _joined(whole.column(0).slice(low, ROWS_AT_ONCE), "u8")
                total += np.bincount(_found(hashes, known.value)[1], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    counted = index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(terms), dtype=np.int64)
    frequencies[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    return frequencies


def search(index: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the `limit` best documents of the index for each item's text.

    An item's terms count once each.  Only scores above 0 rank; equal ones rank
    by ascending doc_id.  Rows that share an item_id, a null one too, are one
    item with the terms of all their texts; an item without terms finds nothing.
    Items are searched for in blocks, so their number isn't bounded.
    """
    spark = index.sparkSession
    size = index.where("length > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("length").alias("length")).first()
    texts = items.groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_set("text"))).alias("text"))
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for block in batched(texts.orderBy("item_id").toLocalIterator(), QUERIES_AT_ONCE) if size["documents"] else ():
        hashes, offsets = term_hashes(pa.array([r["text"] for r in block], pa.string()))
        own = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        names = [r["item_id"] for r, terms in zip(block, own, strict=True) if len(terms)]
        own = [terms for terms in own if len(terms)]
        if own:
            found = found.unionByName(_best(index, names, own, size["documents"], size["length"], limit, schema))
    ranked = top_n_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], limit)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _best(index: DataFrame, names: list, own: list[np.ndarray], documents: int, length: int, limit: int, schema: str) -> DataFrame:
    """The best documents of each task for each query; `own` holds the queries' terms."""
    terms = np.unique(np.concatenate(own))
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * _frequencies(index, terms) + 1))).astype(np.int64)
    queries = index.sparkSession.sparkContext.broadcast(Queries(
        terms, weights, np.searchsorted(terms, np.concatenate(own)), np.cumsum([0, *map(len, own)]), documents, length))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Ranking(queries.value, limit)
        for whole in batches:
            for low in range(0, whole.num_rows, ROWS_AT_ONCE):
                best.add(whole.slice(low, ROWS_AT_ONCE))
        yield pa.RecordBatch.from_arrays([pa.array(best.query), pa.array(best.document), pa.array(best.score)], ["query", "doc_id", "score"])

    numbered = index.sparkSession.createDataFrame(list(enumerate(names)), f"query long, {schema.split(',')[0]}")
    return index.mapInArrow(rank, "query long, doc_id long, score long").join(F.broadcast(numbered), "query").select(
        "item_id", "doc_id", "score")
