"""Packing token sequences into as few training sequences of one length as possible.

Only lengths matter to a packing, and there are at most `capacity` of them.  The
plan is therefore made from the number of pieces of each length: combinations
that exactly fill a sequence are found by looking up the complement of a length,
of a pair and of a triple, and are used as often as the counts allow; what is
left is packed best-fit.  The plan says which ranks among the pieces of a length
go where, and Spark gives every piece its rank and its place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmap.llm.tokens import encoded_words
from quillmap.sources.storage import stored

CAPACITY = 2048


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document's tokens, cut only where they exceed `capacity`.

    A document's tokens are those of its whole text (a null text counts as
    empty) and `end_id`.  `ids` holds them as little-endian unsigned 32-bit
    integers.  The tokenizer must be one that drops white space.
    """
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoded_words(tokenizer_path)
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                rows, starts, ids = [], [], []
                for row, text in enumerate(batch.column(1)):
                    found = words.encode(text.as_py() or "") + end
                    for at in range(0, len(found), step):
                        rows.append(row)
                        starts.append(at // 4)
                        ids.append(found[at: at + step])
                starts = np.array(starts, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts // capacity, pa.int32()),
                     pa.array(starts), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return documents.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """(times, lengths) of the sequences to make from `counts[length]` pieces of each length.

    Every step uses up at least one length, so the plan has a few entries per
    length however many pieces there are.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[int, tuple[int, ...]]] = []

    def use(*lengths: int) -> bool:
        sizes, times = np.unique(lengths, return_counts=True)
        most = int((left[sizes] // times).min())
        if most:
            left[sizes] -= most * times
            plan.append((most, tuple(sorted(lengths, reverse=True))))
        return most > 0

    use(capacity)
    for a in range(capacity - 1, capacity // 2 - 1, -1):
        if left[a]:
            use(a, capacity - a)
    for parts in (3, 4):
        for a in range(capacity - 2, capacity // parts, -1):
            while left[a] and (found := _complement(left, a, capacity - a, parts - 1)) and use(a, *found):
                pass
    for a in range(capacity, 0, -1):
        while left[a]:
            use(*_best_fit(left, a, capacity))
    return plan


def _complement(left: np.ndarray, used: int, gap: int, parts: int) -> tuple[int, ...] | None:
    """Lengths, two or three and not above `used`, that sum to `gap` and are left besides one of `used`; the longest first piece wins."""
    rest = left.copy()
    rest[used] -= 1
    firsts = np.flatnonzero(rest[: min(used, gap - 1) + 1])[::-1]
    firsts = firsts[parts * firsts >= gap]
    if parts == 2:
        fits = firsts[rest[gap - firsts] > (2 * firsts == gap)]
        return (int(fits[0]), gap - int(fits[0])) if len(fits) else None
    lengths = int.from_bytes(np.packbits(rest[:gap] > 0, bitorder="little").tobytes(), "little")
    sums = 0  # bit n tells whether two lengths sum to n
    for length in np.flatnonzero(rest[:gap]).tolist():
        sums |= lengths << length
    for b in firsts.tolist():
        if sums >> (gap - b) & 1 and (found := _complement(rest, b, gap - b, 2)):
            return b, *found
    return None


def _best_fit(left: np.ndarray, first: int, capacity: int) -> list[int]:
    """The piece `first` and, again and again, the longest other piece that still fits."""
    chosen, gap, rest = [first], capacity - first, left.copy()
    rest[first] -= 1
    while gap and len(fits := np.flatnonzero(rest[: gap + 1])):
        size = int(fits[-1])
        times = min(int(rest[size]), gap // size)
        chosen += [size] * times
        rest[size] -= times
        gap -= size * times
    return chosen


def _slots(plan: Sequence[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Runs of ranks by length: from rank `first` on, `each` pieces go to one sequence, from `offset` on."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in plan:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            first = taken.get(length, 0)
            rows.append((length, first, each, sequence, offset))
            taken[length] = first + times * each
            offset += each * length
        sequence += times
    rows.sort()
    columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "first", "each", "sequence", "offset"), columns, strict=True))


def pack(pieces: DataFrame, capacity: int = CAPACITY, keys: Sequence[str] = ("doc_id", "piece")) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `length` from 1 to `capacity`.

    The pieces of a sequence follow one another from offset 0 without gaps.
    `keys` tell the pieces apart; pieces with equal keys and length are
    interchangeable.  `pieces` should be a stored table, as it is read twice.
    Other columns are kept, but for earlier ones named `sequence_id` or `offset`.
    """
    spark = pieces.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    pieces = pieces.drop("sequence_id", "offset").withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets)))
    counts = pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "length-counts")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.sparkContext.broadcast(_slots(plan_packing(total, capacity)))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        s, length, rank = slots.value, lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        stride = max(int(s["first"].max(initial=0)), int(rank.max(initial=0))) + 1
        at = np.searchsorted(s["length"] * stride + s["first"], length * stride + rank, "right") - 1
        turn, nth = np.divmod(rank - s["first"][at], s["each"][at])
        found = (s["sequence"][at] + turn, s["offset"][at] + nth * length)
        return pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in found], ["sequence_id", "offset"])

    in_bucket = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*keys)) - 1
    ranked = pieces.withColumn("_in_bucket", in_bucket).join(counts.drop("_n"), ["length", "_bucket"])
    placed = ranked.withColumn("_place", place("length", F.col("_before") + F.col("_in_bucket")))
    columns = [c for c in pieces.columns if c != "_bucket"]
    return placed.select(*columns, "_place.sequence_id", "_place.offset")
