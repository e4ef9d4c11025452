"""Removing passages that occur again in other documents or further on in the same one.

A gear hash rolls over a text's bytes, and where it falls into a fixed range at a
word's end, the text is cut.  A cut depends on the 16 bytes before it alone, so
an insertion moves only the cuts beside it and a shared passage is cut alike in
every document.  Single chunks are too short to tell a copy from a common phrase,
so sequences of chunks that are just long enough to be a passage are compared as
a whole, by digest.  Each sequence stays in one place, and further copies are
removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmap.llm.shingles import BLOCK_BYTES, SPACE, mix
from quillmap.sources.storage import stored

GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
WINDOW = 16  # bytes that a 16-bit gear hash depends on
CUT_AT = 65536 // 5  # one word end in five
CUT_AT_IDEOGRAPH = 65536 // 16
MIN_WORDS = 16
MAP_BITS = 1 << 27  # of the map that tells which sequences occur again
ROWS_AT_ONCE = 500
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
CLEANED = "struct<text: string, removed: array<struct<start: int, length: int>>>"


def cuts(text: bytes) -> np.ndarray:
    """Byte positions where chunks begin, and the text's length at the end.

    Cuts lie behind white space; scripts written without it are also cut before
    characters from U+3000 on.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    found = [np.zeros(1, dtype=np.int64)]
    for low in range(0, len(data), BLOCK_BYTES):
        lead = min(low, WINDOW - 1)
        block = data[low - lead: low + BLOCK_BYTES]
        rolled = GEAR[block]
        for shift in (1, 2, 4, 8):
            rolled[shift:] += rolled[:-shift].copy() << np.uint16(shift)
        after = np.flatnonzero(SPACE[block] & (rolled < CUT_AT)) + 1
        before = np.flatnonzero((block >= 0xE3) & (rolled < CUT_AT_IDEOGRAPH))
        at = np.union1d(after, before) if len(before) else after
        found.append(at[at > lead] + (low - lead))
    found = np.concatenate([*found, [len(data)]])
    return np.unique(found)


def sequences(data: bytes, at: np.ndarray, min_words: int) -> np.ndarray:
    """(first chunk, chunk after the last) of the shortest sequences of chunks with `min_words` words, in reading order.

    There is one from every chunk on and one up to every chunk, as far as the
    text goes, so that together they cover all of a longer passage.  Eight
    characters for each word do as well, for scripts without white space.  Only
    the sequence's own text counts, not what stands around it.
    """
    values = np.frombuffer(data, dtype=np.uint8)
    space = SPACE[values]
    begins = ~space & np.concatenate(([True], space[:-1]))[: len(values)]
    words = np.concatenate(([0], np.cumsum(begins)))[at]
    characters = np.concatenate(([0], np.cumsum(~space & (values & 0xC0 != 0x80))))[at]
    inside = np.append(~space[at[:-1]] & ~begins[at[:-1]], False).astype(np.int64)  # chunks that begin within a word
    words_from = words - inside  # a word cut in two counts for the sequence that begins there
    last = len(at) - 1
    ends = np.minimum(np.searchsorted(words, words_from + min_words), np.searchsorted(characters, characters + 8 * min_words))
    onward = np.stack([np.arange(last + 1), ends], axis=1)[ends <= last]
    starts = np.searchsorted(ends, np.arange(last + 1), "right") - 1
    backward = np.stack([starts, np.arange(last + 1)], axis=1)[starts >= 0]
    return np.unique(np.concatenate([onward, backward]), axis=0)


def _digests(text: str | None, min_words: int) -> np.ndarray:
    """A digest of each of the text's `sequences`."""
    data = (text or "").encode()
    at = cuts(data)
    found = sequences(data, at, min_words) if data else np.zeros((0, 2), dtype=np.int64)
    if not len(found):
        return np.zeros(0, dtype=np.int64)
    places, digest = at.tolist(), xxhash.xxh3_64_intdigest
    chunks = np.array([digest(data[i:j].rstrip()) for i, j in zip(places[:-1], places[1:], strict=True)], dtype=np.uint64).tobytes()
    return np.array([digest(chunks[8 * i: 8 * j]) for i, j in found.tolist()], dtype=np.uint64).view(np.int64)


def cut_out(text: str, copies: list[int], min_words: int) -> tuple[str, list[dict]]:
    """The text without those of its `sequences` that `copies` numbers, and the character spans cut out."""
    data = text.encode()
    if not len(copies):
        return text, []
    at = cuts(data)
    marked = np.zeros(len(at) + 1, dtype=np.int64)
    found = sequences(data, at, min_words)[np.array(copies, dtype=np.int64)]
    np.add.at(marked, found[:, 0], 1)
    np.add.at(marked, found[:, 1], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(marked) > 0, prepend=False))
    kept, spans, end, position = [], [], 0, 0
    for i, j in zip(at[edges[::2]].tolist(), at[edges[1::2]].tolist(), strict=True):
        before, run = data[end:i].decode(), data[i:j].decode()
        kept.append(before)
        spans.append({"start": position + len(before), "length": len(run)})
        position, end = position + len(before) + len(run), j
    return "".join(kept) + data[end:].decode(), spans


def cut_out_all(texts: pa.Array, copied: pa.Array, min_words: int) -> pa.Array:
    """`cut_out` of every text, with few texts as Python strings at a time."""
    done = []
    for low in range(0, max(len(texts), 1), ROWS_AT_ONCE):
        pairs = zip(texts.slice(low, ROWS_AT_ONCE), copied.slice(low, ROWS_AT_ONCE), strict=True)
        cleaned = [cut_out(t.as_py(), c.as_py(), min_words) for t, c in pairs]
        done.append(pa.StructArray.from_arrays(
            [pa.array([text for text, _ in cleaned], pa.string()), pa.array([spans for _, spans in cleaned], SPANS)], ["text", "removed"]))
    return pa.concat_arrays(done)


def _repeated(sequences: DataFrame, digests: DataFrame) -> DataFrame:
    """The (row, sequence, digest) of `sequences` (row, digests) whose digest is in `digests`, and few others.

    A bit map of fixed size tells them, so that the many sequences that occur
    once are not shuffled again.
    """
    slots = digests.select(F.pmod("digest", F.lit(MAP_BITS)).alias("slot"))
    bits = slots.groupBy((F.shiftright("slot", 6)).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")).toArrow()
    wanted = np.zeros(MAP_BITS // 64, dtype=np.int64)
    wanted[bits.column(0).to_numpy()] = bits.column(1).to_numpy()
    wanted = digests.sparkSession.sparkContext.broadcast(wanted)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()
            ends = ends - ends[0]
            slots = values & (MAP_BITS - 1)
            found = np.flatnonzero((wanted.value[slots >> 6] >> (slots & 63)) & 1)
            rows = np.searchsorted(ends, found, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array((found - ends[rows]).astype(np.int32)), pa.array(values[found])],
                ["row", "sequence", "digest"])

    return sequences.select("row", "digests").mapInArrow(choose, "row long, sequence int, digest long")


def place(row: Column, sequence: Column) -> Column:
    """One number for a sequence's place: by row, then in reading order.

    Rows are 64-bit hashes, so the room between two of them is far larger than any text's number of sequences.
    """
    return F.shiftright(row, 1) + sequence


def remove_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated passages cut from `text`, and their `removed` spans.

    All columns are kept, `removed` (array of start and length in characters of
    the text as it was) is added or replaced.  Text is cut only as part
    of a passage of `min_words` words or more that occurs as a whole elsewhere,
    and the passage stays in one of its places.  Null and empty texts stay
    as they are; rows equal in doc_id and text count as one document, and both
    keep what it keeps.  Two different sequences share a 64-bit digest by
    chance about once in 10**19 pairs.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns if c != "removed"]
    documents = documents.withColumn("_row", F.xxhash64("doc_id", "text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                digests = [_digests(t.as_py(), min_words) for t in batch.column(1)]
                ends = np.cumsum([0, *map(len, digests)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(digests)))],
                    ["row", "digests"])

    found = stored(documents.select("_row", "text").mapInArrow(digest, "row long, digests array<long>"), "sequences")
    at = place(F.col("row"), F.col("sequence"))
    places = found.select("row", F.posexplode("digests").alias("sequence", "digest"))
    first = places.groupBy("digest").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
    first = stored(first.select("digest", "first"), "first-places")
    copies = _repeated(found, first).join(first, "digest").where(at != F.col("first"))
    copies = copies.groupBy("row").agg(F.collect_set("sequence").alias("_copies"))

    @F.arrow_udf(CLEANED)
    def clean(texts: pa.Array, copied: pa.Array) -> pa.Array:
        return cut_out_all(texts, copied, min_words)

    joined = documents.join(copies.withColumnRenamed("row", "_row"), "_row", "left")
    touched = F.col("_copies").isNotNull() & F.col("text").isNotNull()
    cleaned = joined.withColumn("_clean", clean(
        F.when(touched, F.col("text")).otherwise(F.lit("")), F.when(touched, F.col("_copies")).otherwise(F.array().cast("array<int>"))))
    text = F.when(touched, F.col("_clean.text")).otherwise(F.col("text"))
    return cleaned.withColumn("text", text).select(*columns, F.col("_clean.removed").alias("removed"))
