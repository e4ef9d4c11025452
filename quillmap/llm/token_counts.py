"""Token counts of whole texts without materialising token ids.

Each document is reduced to its pre-token frequencies.  The pieces of a distinct
pre-token are counted once and multiplied by its frequency.  A pre-token is here
a word with the white space before it, the smallest unit whose pieces do not
depend on its surroundings.

Frequent pre-tokens come from a bounded sample of the texts and are looked up in
the task that reads a document; all others meet their piece counts in one
shuffle on the pre-token.  The sample decides only which way a pre-token takes,
never a count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmap.llm.tokens import word_ids
from quillmap.sources.storage import stored

#: Bounds of the table of frequent pre-tokens: texts sampled for it, entries, and characters of an entry.
SAMPLED_TEXTS = 20_000
FREQUENT = 400_000
FREQUENT_CHARS = 40

#: Tasks that share the rows of a pre-token; each measures it once.
UNIT_PARTS = 16

#: Unicode white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: White space other than single spaces and single newlines between words; the null character marks exact units.
UNUSUAL = re.compile(f"[^\\S \n]|[ \n][ \n]|^[ \n]|[ \n]$|[\0\x85\xa0]")


def pre_tokens(text: str) -> list[str]:
    """The text's units.

    One that starts with a null character is taken as it stands after it, one
    that starts with a newline likewise, and any other has a space before it.
    """
    if not text:
        return []
    if UNUSUAL.search(text):
        return ["\0" + u for u in UNIT.findall(text)]
    units = text.replace("\n", " \n").split(" ")
    units[0] = "\0" + units[0]
    return units


def pieces(path: str, unit: str) -> int:
    """How many tokens a unit from `pre_tokens` gives."""
    source = word_ids(path)
    if unit[0] == "\0":
        return len(source.ids(unit[1:]))
    if unit[0] == "\n":
        return len(source.ids("\n")) + len(source.ids(unit[1:]))
    return len(source.ids(" " + unit))


def _frequent(texts: DataFrame, path: str) -> dict[str, int]:
    """Piece counts of the pre-tokens that a bounded sample of the texts repeats most."""
    total = texts.count()
    if total > SAMPLED_TEXTS:
        texts = texts.sample(fraction=SAMPLED_TEXTS / total, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                found.update(pre_tokens(text or ""))
            found = {u: n for u, n in found.items() if len(u) <= FREQUENT_CHARS}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["unit", "n"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [pieces(path, u) for u in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int32())], ["unit", "pieces"])

    repeated = texts.mapInArrow(count, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n")).where("n > 2")
    most = repeated.orderBy(F.desc("n"), "unit").limit(FREQUENT).select("unit")
    table = most.repartition(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        measure, "unit string, pieces int").toArrow()
    return dict(zip(table.column(0).to_pylist(), table.column(1).to_pylist(), strict=True))


def count_tokens(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row: UTF-8 bytes and tokens of its whole text.

    Special strings inside a text count as the tokenizer file treats them; no
    begin or end token is added.  A null text counts as empty: 0 and 0.  Ids are
    only carried along, so null and repeated ids give a row each.
    """
    documents = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent(documents.select("text"), tokenizer_path))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value.get
        for batch in batches:
            n_bytes, sums, ends, units, times = [], [], [0], [], []
            for text in batch.column(1).to_pylist():
                total = 0
                for unit, n in Counter(pre_tokens(text or "")).items():
                    count = known(unit)
                    if count is None:
                        units.append(unit)
                        times.append(n)
                    else:
                        total += n * count
                n_bytes.append(len((text or "").encode()))
                sums.append(total)
                ends.append(len(units))
            rare = pa.StructArray.from_arrays([pa.array(units, pa.string()), pa.array(times, pa.int32())], ["unit", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)],
                ["doc_id", "n_bytes", "n_tokens", "rare"])

    def measure_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, count = None, 0
        for batch in batches:
            tokens: Counter[int] = Counter()
            for unit, row, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if unit != last:
                    last, count = unit, pieces(tokenizer_path, unit)
                tokens[row] += n * count
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(tokens), pa.int64()), pa.array(list(tokens.values()), pa.int64())], ["row", "n_tokens"])

    reduced = stored(documents.mapInArrow(
        reduce_texts, f"doc_id {id_type}, n_bytes long, n_tokens long, rare array<struct<unit: string, n: int>>"
    ).withColumn("row", F.monotonically_increasing_id()), "token-frequencies")
    rare = reduced.select("row", F.explode("rare").alias("r")).select("r.unit", "row", "r.n")
    dealt = rare.repartition("unit", F.pmod("row", F.lit(UNIT_PARTS)))  # so that one task never gets all rows of a unit
    counted = dealt.sortWithinPartitions("unit").mapInArrow(measure_once, "row long, n_tokens long")
    parts = reduced.select("row", F.struct("doc_id", "n_bytes").alias("document"), "n_tokens").unionByName(
        counted.withColumn("document", F.lit(None)))
    return parts.groupBy("row").agg(
        F.max("document").alias("document"), F.sum("n_tokens").alias("n_tokens")
    ).select("document.doc_id", "document.n_bytes", "n_tokens")
