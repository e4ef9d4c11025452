"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with equal shingle sets form a class and are represented by one of
them.  The representatives' signatures are sorted in several orders, each led by
other hash values.  In every order a document's candidates are its neighbours,
the documents with which it shares the longest signature prefix: a long one
where many documents are alike, a short one elsewhere.  Candidates are confirmed
on their full shingle sets, and confirmed links are joined into groups.

The nearest neighbours come first and link most copies.  A second, wider search
then pairs only documents whose groups still differ, so that a large group costs
little and a rare link into it is found all the same.  An order is dealt out by
ranges, which split large groups.

Where more documents share a hash value than the second search compares, as
pages with the same boilerplate do, a link can lie outside its reach in every
order.  Links that such documents still miss are found exactly: two sets that
are similar enough share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmap.llm.components import connected_components
from quillmap.llm.shingles import mix, shingle_sets
from quillmap.sources.storage import stored

VALUES = 64  # hash functions of a signature
ORDERS = 16  # each starts at another value
DEPTH = 8  # values that an order compares
NEAREST = 1  # neighbours on each side that the first search compares
REACH = 40  # the same for the search between groups
#: Of 64 one-bit digests, documents with a similarity of 0.8 differ in 6.4 on average, 2.4 being the standard deviation.
MOST_BITS = 22
PARITIES = 256  # bits that tell whether a set has an odd number of shingles in each of as many parts
PART_BITS = 12  # leading bits of a shingle that choose its part where candidates are looked at once more, in 4,096 parts

MULTIPLIERS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
ROWS_AT_ONCE = 500
MAP_BITS = 1 << 24  # of the map that tells which documents have candidates
MISSED = 1e-6  # chance of a link to be missed, above which a document's links are searched for exactly
COUNTER_BITS = 22  # leading bits of a shingle that choose the counter of its frequency
HOLDERS = 1000  # about as many documents with a frequent shingle are compared in one place


def _sketches(texts: pa.Array, words: int) -> Iterator[tuple[int, int, int, bytes, bytes]]:
    """Per text: set size, two checksums of the set, signature (16 bits a value) and digest (a bit a value, then parities)."""
    values, offsets = shingle_sets(texts, words)
    sizes = np.diff(offsets)
    full = np.flatnonzero(sizes)
    if len(full):
        at = offsets[:-1][full]
        sums = np.add.reduceat(values, at).view(np.int64)
        mixed = np.add.reduceat(mix(values ^ np.uint64(0x5555555555555555)), at).view(np.int64)
        least = mix(np.stack([np.minimum.reduceat(values * m, at) for m in MULTIPLIERS], axis=1))
        signatures = (least >> np.uint64(48)).astype(">u2")
        part = np.repeat(np.arange(len(full)), sizes[full]) * PARITIES + (values >> np.uint64(56)).astype(np.int64)
        odd = np.bincount(part, minlength=len(full) * PARITIES).reshape(-1, PARITIES) & 1
        digests = np.packbits(np.concatenate([least & np.uint64(1), odd.astype(np.uint64)], axis=1).astype(np.uint8), axis=1)
    found = {int(r): i for i, r in enumerate(full)}
    for row, size in enumerate(sizes.tolist()):
        i = found.get(row)
        yield (0, 0, 0, b"", b"") if i is None else (size, int(sums[i]), int(mixed[i]), signatures[i].tobytes(), digests[i].tobytes())


def _signatures(documents: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(low, ROWS_AT_ONCE)
                columns = zip(*_sketches(batch.column(1), words), strict=True)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                    ["doc_id", "n_shingles", "sum1", "sum2", "signature", "digest"])

    return documents.mapInArrow(
        sign, "doc_id long, n_shingles long, sum1 long, sum2 long, signature binary, digest binary")


ROW = np.dtype([("part", "i4"), ("nth", "i8"), ("run", "i8"), ("id", "i8"), ("component", "i8"), ("n_shingles", "i8"),
                ("digest", "u8", (VALUES + PARITIES) // 64)])
ROW_TYPE = "part int, nth long, run long, id long, component long, n_shingles long, digest binary"


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    rows = np.zeros(batch.num_rows, dtype=ROW)
    for name in batch.schema.names:
        column = batch.column(name)
        rows[name] = np.frombuffer(b"".join(column.to_pylist()), dtype="u8").reshape(len(rows), -1) if name == "digest" else column.to_numpy()
    return rows


def _may_link(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of rows can be similar enough, by their digests.

    Every shingle that only one of two sets has changes one parity, so sets
    differ in at least as many shingles as in parities.
    """
    differing = np.bitwise_count(x["digest"] ^ y["digest"]).astype(np.int64)
    odd = differing[:, 1:].sum(axis=1)
    sizes = np.sort(np.stack([x["n_shingles"], y["n_shingles"]]), axis=0)
    return (100 * sizes[0] >= percent * sizes[1]) & (differing[:, 0] <= MOST_BITS) & ((100 + percent) * odd <= (100 - percent) * (x["n_shingles"] + y["n_shingles"]))


def _pairs(rows: np.ndarray, reach: int, percent: int, known: int = 0, across: bool = False) -> np.ndarray:
    """Pairs (a, b), a < b, of likely links among ordered rows that lie at most `reach` apart.

    Both rows have the same first value and different components.  Pairs within
    the first `known` rows are left out.  `across` tells whether the rows come
    from different partitions or from the same one.
    """
    found = [np.zeros((0, 2), dtype=np.int64)]
    for apart in range(1, min(reach, len(rows) - 1) + 1):
        at = max(apart, known)
        x, y = rows[at - apart: len(rows) - apart], rows[at:]
        near = np.flatnonzero((x["run"] == y["run"]) & (x["component"] != y["component"]) & ((x["part"] != y["part"]) == across))
        near = near[_may_link(x[near], y[near], percent)]
        found.append(np.sort(np.stack([x["id"][near], y["id"][near]], axis=1), axis=1))
    return np.concatenate(found)


def candidates(signatures: DataFrame, reach: int, percent: int) -> DataFrame:
    """(a, b): pairs of ids, a < b, of different components that are neighbours in one of the orders.

    `signatures` has id, component, n_shingles, signature and digest.
    Neighbours on both sides of a partition's edge are found from the few rows
    next to each edge.
    """
    doubled = F.concat("signature", "signature")
    carried = ["id", "component", "n_shingles", "digest"]
    orders = signatures.select(*carried, doubled.alias("s"), F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"))
    rows = orders.select(
        "tree", F.expr(f"substring(s, tree * {2 * VALUES // ORDERS} + 1, {2 * DEPTH})").alias("key"),
        F.xxhash64("id", "tree").alias("tie"), *carried)
    ordered = rows.repartitionByRange("tree", "key", "tie").sortWithinPartitions("tree", "key", "tie")
    first_value = F.conv(F.hex(F.substring("key", 1, 2)), 16, 10).cast("long")
    ordered = ordered.select((F.col("tree") * 65536 + first_value).alias("run"), *carried)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, n = TaskContext.get().partitionId(), 0
        edge = last = np.zeros(0, dtype=ROW)
        for batch in batches:
            rows = _rows(batch)
            rows["part"], rows["nth"] = part, np.arange(n, n + len(rows))
            n += len(rows)
            edge = np.concatenate([edge, rows[: reach - len(edge)]])
            rows = np.concatenate([last, rows])
            yield _pair_batch(_pairs(rows, reach, percent, known=len(last)), edge[:0])
            last = rows[-reach:]
        yield _pair_batch(np.zeros((0, 2), dtype=np.int64), np.concatenate([edge, last[last["nth"] >= len(edge)]]))

    found = stored(ordered.mapInArrow(within, f"a long, b long, edge struct<{ROW_TYPE}>"), "neighbours")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate([np.zeros(0, dtype=ROW), *map(_rows, batches)])
        yield _pair_batch(_pairs(rows, reach, percent, across=True), rows[:0]).select(["a", "b"])

    edges = found.where("edge is not null").select("edge.*").coalesce(1).sortWithinPartitions("part", "nth")
    return found.where("edge is null").select("a", "b").unionByName(edges.mapInArrow(across, "a long, b long")).distinct()


def _pair_batch(pairs: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """A batch of pairs without an edge row, then of edge rows without a pair."""
    a, b = (pa.concat_arrays([pa.array(pairs[:, i]), pa.nulls(len(edges), pa.int64())]) for i in (0, 1))
    numbers = [pa.array(np.ascontiguousarray(edges[n])) for n in ROW.names[:-1]]
    rows = pa.StructArray.from_arrays([*numbers, pa.array([d.tobytes() for d in edges["digest"]], pa.binary())], ROW.names)
    return pa.RecordBatch.from_arrays([a, b, pa.concat_arrays([pa.nulls(len(pairs), rows.type), rows])], ["a", "b", "edge"])


def shingle_table(documents: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """(id, size, odd, shingles) of all documents in `pairs`, and of few others; `odd` has the parities of many parts.

    A bit map of the ids' hashes, of a fixed size, tells which texts to read, so
    that texts are not shuffled.  The more ids it holds, the more other
    documents pass.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(MAP_BITS))

    slots = pairs.select(F.explode(F.array(slot("a"), slot("b"))).alias("slot"))
    bits = slots.groupBy((F.col("slot") / 64).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")).toArrow()
    wanted = np.zeros(MAP_BITS // 64, dtype=np.int64)
    wanted[bits.column(0).to_numpy()] = bits.column(1).to_numpy()
    wanted = documents.sparkSession.sparkContext.broadcast(wanted)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            slots = whole.column(2).to_numpy()
            found = pa.array((wanted.value[slots >> 6] >> (slots & 63)) & 1 == 1)
            whole = whole.filter(found)
            for low in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(low, ROWS_AT_ONCE)
                values, offsets = shingle_sets(batch.column(1), words)
                sets = [values[i:j] for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
                odd = [np.packbits(np.bincount((v >> np.uint64(64 - PART_BITS)).astype(np.int64), minlength=1 << PART_BITS) & 1).tobytes() for v in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(offsets)), pa.array(odd, pa.binary()), pa.array([v.tobytes() for v in sets], pa.binary())],
                    ["id", "size", "odd", "shingles"])

    table = documents.select("doc_id", "text", slot("doc_id").alias("slot")).mapInArrow(
        build, "id long, size long, odd binary, shingles binary")
    return stored(table, "shingles")


def confirmed(shingles: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets have 100 * intersection >= percent * union.

    Whole sets are read only for pairs that the parities of their parts leave
    open.  All joins are merge joins at every size, so that a run's needs grow
    evenly with its input.
    """
    def numbers(batch: pa.RecordBatch, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            yield np.frombuffer(x.as_buffer(), dtype=kind), np.frombuffer(y.as_buffer(), dtype=kind)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd = np.array([int(np.bitwise_count(x ^ y).sum()) for x, y in numbers(batch, "u8")], dtype=np.int64)
            sizes = batch.column("size_x").to_numpy() + batch.column("size_y").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * odd <= (100 - percent) * sizes))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in numbers(batch, "u8"):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def sided(pairs: DataFrame, column: str) -> DataFrame:
        for name, side in (("a", "x"), ("b", "y")):
            one = shingles.select(F.col("id").alias(name), F.col("size").alias(f"size_{side}"), F.col(column).alias(side))
            pairs = pairs.join(one.hint("merge"), name)
        return pairs

    left = sided(pairs, "odd").mapInArrow(possible, "a long, b long")
    return sided(left, "shingles").mapInArrow(compare, "a long, b long")


def crowded(signatures: DataFrame, reach: int, percent: int) -> DataFrame:
    """(id, component) of the documents of which the search with `reach` may have missed a link.

    An order is clear for a document down to a prefix of its values if at most
    `reach` others share that prefix, as all of them are compared, or if all that
    share it are of its own component.  Similar documents share a prefix of d
    values with a probability of their similarity to the power of d.  A link is
    missed only if its documents share no clear prefix in any order.
    """
    step = VALUES // ORDERS
    holders = [F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")]
    unclear = (F.col("n") > reach + 1) & (F.col("low") != F.col("high"))
    firsts = [F.conv(F.hex(F.substring("signature", 2 * step * tree + 1, 2)), 16, 10).cast("int") + 65536 * tree for tree in range(ORDERS)]
    runs = signatures.select("component", F.explode(F.array(*firsts)).alias("run")).groupBy("run").agg(*holders).where(unclear)
    full = np.zeros(65536 * ORDERS, dtype=bool)
    full[runs.select("run").toArrow().column(0).to_numpy()] = True
    full = signatures.sparkSession.sparkContext.broadcast(full)

    def deeper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=">u8").reshape(-1, ORDERS).astype(np.uint64)
            crowd = full.value[(prefixes >> np.uint64(48)).astype(np.int64) + 65536 * np.arange(ORDERS)]
            row, tree = np.nonzero(crowd)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(ORDERS - crowd.sum(axis=1)[row]),
                 pa.array(tree), pa.array(prefixes[row, tree].view(np.int64))], ["id", "component", "clear", "tree", "prefix"])

    rows = stored(signatures.select("id", "component", "signature").mapInArrow(
        deeper, "id long, component long, clear long, tree long, prefix long"), "crowded-orders")
    found, depth = rows, F.lit(None)
    for values in range(step, 1, -1):
        start = F.shiftright("prefix", 64 - 16 * values).alias(f"start{values}")
        shared = rows.groupBy("tree", start).agg(*holders).where(unclear)
        found = found.withColumn(f"start{values}", start).join(
            shared.select("tree", f"start{values}", F.lit(True).alias(f"full{values}")), ["tree", f"start{values}"], "left")
        depth = F.when(F.col(f"full{values}").isNull(), values).otherwise(depth)
    missed = F.coalesce(F.log(1 - F.pow(F.lit(percent / 100), depth)), F.lit(0.0))
    return found.groupBy("id", "component", "clear").agg(F.sum(missed).alias("missed")).where(
        F.col("missed") + F.col("clear") * float(np.log(1 - percent / 100)) > float(np.log(MISSED))).select("id", "component")


def _sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in batch.column("shingles")]


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How many documents hold the shingles of each counter; negative if all of them are of one component."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _sets(batch)
            if not values:
                continue
            slots = (np.concatenate(values) >> np.uint64(64 - COUNTER_BITS)).astype(np.int32)
            components = np.repeat(batch.column("component").to_numpy(), [len(v) for v in values])
            order = np.argsort(slots, kind="stable")
            slots, components = slots[order], components[order]
            at = np.flatnonzero(np.diff(slots, prepend=-1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots[at]), pa.array(np.diff(at, append=len(slots))), pa.array(np.minimum.reduceat(components, at)),
                 pa.array(np.maximum.reduceat(components, at))], ["slot", "n", "low", "high"])

    counts = sets.select("component", "shingles").mapInArrow(count, "slot int, n long, low long, high long").groupBy("slot").agg(
        F.least(F.sum("n"), F.lit(2**31 - 1)).cast("int").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    counts = counts.where("n > 1").select("slot", F.when(F.col("low") == F.col("high"), -F.col("n")).otherwise(F.col("n")).alias("n")).toArrow()
    frequencies = np.full(1 << COUNTER_BITS, -1, dtype=np.int32)
    frequencies[counts.column(0).to_numpy()] = counts.column(1).to_numpy()
    return frequencies


def rare_shingle_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): all pairs of ids, a < b, of different components that can be similar enough, and few others.

    `sets` has id, component and shingles.  All sets are put in the same order,
    rare shingles first.  If x and y, x not the larger, have the least
    intersection that `percent` asks for, their first common shingle comes so
    early that the rest of both sets can still hold that many: in x within the
    first `early` places, in y within the first `late` ones.
    """
    frequencies = sets.sparkSession.sparkContext.broadcast(_frequencies(sets))
    parities = [f"parity{i}" for i in range(PARITIES // 64)]
    names = ["shingle", "id", "component", "size", "place", "early", "parts", *parities]

    def first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch, found = whole.slice(low, ROWS_AT_ONCE), []
                for id_, component, v in zip(batch.column("id").to_pylist(), batch.column("component").to_pylist(), _sets(batch), strict=True):
                    n = len(v)
                    counts = frequencies.value[v >> np.uint64(64 - COUNTER_BITS)]
                    early, late = n + 1 + -2 * percent * n // (100 + percent), n + 1 + -percent * n // 100
                    order = np.lexsort((v, np.abs(counts)))[:late]
                    places = np.flatnonzero(counts[order] > 0)
                    rows = np.empty((len(places), len(names)), dtype=np.int64)
                    rows[:, 0] = v[order[places]].view(np.int64)
                    rows[:, 1:4] = id_, component, n
                    rows[:, 4], rows[:, 5], rows[:, 6] = places, places < early, 1 + counts[order[places]] // HOLDERS
                    odd = np.bincount((v >> np.uint64(56)).astype(np.int64), minlength=PARITIES) & 1
                    rows[:, 7:] = np.packbits(odd.astype(np.uint8)).view(np.int64)
                    found.append(rows)
                if found:
                    rows = np.concatenate(found)
                    yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names)

    places = stored(sets.select("id", "component", "shingles").mapInArrow(
        first_places, ", ".join(f"{n} long" for n in names)), "rare-shingles")
    x = places.where("early = 1").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("x")
    y = places.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).hint("merge").alias("y")
    odd = " + ".join(f"bit_count(x.{p} ^ y.{p})" for p in parities)
    pairs = x.join(y, F.expr(f"""
        x.shingle = y.shingle AND x.part = y.part AND x.component != y.component
        AND (x.size < y.size OR x.size = y.size AND x.id < y.id) AND 100 * x.size >= {percent} * y.size
        AND {100 + percent} * least(x.size - x.place, y.size - y.place) >= {percent} * (x.size + y.size)
        AND {100 + percent} * ({odd}) <= {100 - percent} * (x.size + y.size)"""))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document with a `doc_id` and a `text`.

    Texts are compared by their distinct shingles of `words` words, letter case
    of A-Z aside; two are linked if the sets' intersection holds at least
    `percent` of their union.  `component_id` is the smallest doc_id that links
    reach, and the document with that id is kept.  A shorter text counts as one
    shingle; a null text or one without words has none and is linked with
    nothing.  Rows that share a doc_id count as linked.  A row without a doc_id
    is kept, without a component.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signatures(documents, words), "signatures")
    known = signed.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "sum1", "sum2"]
    classes = stored(known.groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.min("signature").alias("signature"), F.min("digest").alias("digest")), "classes")

    def linked(signatures: DataFrame, reach: int) -> DataFrame:
        pairs = stored(candidates(signatures, reach, percent), "candidates")
        shingles = shingle_table(documents.where("doc_id is not null"), pairs, words)
        return stored(confirmed(shingles, pairs, percent), "links")

    def grouped(groups: DataFrame) -> DataFrame:
        return classes.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))

    def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
        return connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(links))

    groups = connected_components(linked(classes.withColumn("component", F.col("id")), NEAREST))
    groups = joined(groups, linked(grouped(groups), REACH))
    left = stored(crowded(grouped(groups), REACH, percent), "crowded")
    if not left.isEmpty():
        shingles = shingle_table(documents.where("doc_id is not null"), left.select(F.col("id").alias("a"), F.col("id").alias("b")), words)
        pairs = stored(rare_shingle_pairs(shingles.join(left, "id"), percent), "candidates")
        groups = joined(groups, stored(confirmed(shingles, pairs, percent), "links"))
    named = classes.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    result = signed.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
