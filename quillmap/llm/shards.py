"""Documents dealt to shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, so that equal texts stand together.
Keys drawn in proportion to size give the splitters of many more ranges than
there are shards.  Each range is then measured exactly; an overfull one, such as
the copies of a frequent text, is subdivided by record.  The ranges go to the
shards one by one, the largest first, each to the shard that holds least so far.

Only splitters and range sizes reach the driver, a fixed number for each shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quillmap.sources.storage import stored

RANGES = 100  # ranges for each shard
DRAWS = 20  # keys drawn for each range
LARGEST = 4  # a range with more than a shard's size or rows divided by this is subdivided
RECORD_BYTES = 16  # what a record takes besides its text


def _records(documents: DataFrame, row: Column) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"), row.alias("row"))


def _splitters(records: DataFrame, ranges: int, size: int, rows: int) -> list[int]:
    """Quantiles of keys drawn by size; half of the draws go by number, so that no range holds too many small records."""
    draws = F.lit(DRAWS * ranges / 2) * (F.col("size") / size + F.lit(1 / rows))
    times = (F.floor(draws) + (F.rand(11) < draws - F.floor(draws)).cast("int")).cast("int")
    drawn = records.select(F.explode(F.array_repeat("key", times)).alias("key"))
    quantiles = F.percentile_approx("key", [i / ranges for i in range(1, ranges)], DRAWS * ranges)
    return sorted(set(drawn.agg(quantiles).first()[0] or []))


def _range_of(key: Column, splitters: Sequence[int]) -> Column:
    """How many of the sorted splitters are not above the key, by binary search."""
    known = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= key, at + step).otherwise(at))


def _place(ranges: Sequence[Row], shards: int) -> list[tuple[int, int, int, int]]:
    """(range, part, shard, first slot) of every range, the largest placed first."""
    held, slots, placed = [(0, shard) for shard in range(shards)], [0] * shards, []
    for r in sorted(ranges, key=lambda r: (-r["size"], r["range"], r["part"])):
        size, shard = heapq.heappop(held)
        placed.append((r["range"], r["part"], shard, slots[shard]))
        slots[shard] += r["rows"]
        heapq.heappush(held, (size + r["size"], shard))
    return placed


def _dealt(records: DataFrame, shards: int) -> DataFrame:
    """`records` with `shard` and `slot`."""
    spark = records.sparkSession
    measures = [F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")]
    whole = records.agg(*measures).first()
    if not whole["rows"]:
        return records.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    splitters = _splitters(records, RANGES * shards, whole["size"], whole["rows"])
    ranged = records.withColumn("range", _range_of(F.col("key"), splitters))
    parts = F.ceil(LARGEST * shards * F.greatest(F.col("size") / whole["size"], F.col("rows") / whole["rows"])).cast("int")
    overfull = ranged.groupBy("range").agg(*measures).select("range", parts.alias("parts")).where("parts > 1").collect()
    overfull = spark.createDataFrame(overfull, "range int, parts int")
    split = ranged.join(F.broadcast(overfull), "range", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0)).cast("int"))
    placed = _place(split.groupBy("range", "part").agg(*measures).collect(), shards)
    placed = spark.createDataFrame(placed, "range int, part int, shard int, first long")
    within = F.expr("row_number() OVER (PARTITION BY range, part ORDER BY key, row)")
    return split.withColumn("nth", within).join(F.broadcast(placed), ["range", "part"]).withColumn(
        "slot", F.col("first") + F.col("nth") - 1)


def assign_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row with a `doc_id` and a `text`.

    `size` is the text's UTF-8 bytes plus 16; a null text counts as empty.
    Shards are numbered from 0 and so are the slots in each shard, without gaps.
    Shards differ in size by no more than their smallest ranges, unless single
    texts are larger than that.  Equal texts share a shard if they take less
    than a quarter of one.  Null and repeated ids give a row each, and an empty
    table gives none.
    """
    records = stored(_records(documents, F.monotonically_increasing_id()), "records")
    return _dealt(records, shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(documents: DataFrame, path: str, shards: int = 40) -> None:
    """Write all documents to a new folder `path`, one subfolder for each shard, in the order of their slots.

    Columns named `shard` and `slot` are replaced.
    """
    documents = stored(documents.drop("shard", "slot").select(
        F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "documents")
    records = stored(_records(documents.select("document.doc_id", "document.text", "row"), F.col("row")), "records")
    dealt = documents.join(_dealt(records, shards).select("row", "shard", "slot"), "row")
    dealt = dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    dealt.select("document.*", "slot", "shard").write.partitionBy("shard").parquet(path)
