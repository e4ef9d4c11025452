"""Quality rules learned as a decision list.

Texts are measured with column expressions.  From labelled texts, sequential
covering learns rules for bad texts: each is grown one threshold at a time on
two thirds of the texts, pruned on the rest, and the texts it covers are set
aside before the next.  The learner works on counts of labelled texts by binned
measures, and its rules become one conditional column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmap.llm.columns import let

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Labelled texts to learn from, bins per measure, and what a rule must reach on texts it was not grown on.
LABELLED_TEXTS = 20_000
BINS = 12
LEAST_PRECISION = 0.9
LEAST_COVERED = 5
MOST_RULES = 12

#: Measures of a text that rules may test, from the columns of `measure_texts`.
MEASURES: dict[str, Callable[[], Column]] = {
    "n_words": lambda: F.col("n_words"),
    "word_length": lambda: F.col("word_chars") / F.col("n_words"),
    "symbols_per_word": lambda: F.col("n_symbols") / F.col("n_words"),
    "repeated_lines_per_word": lambda: F.col("n_dup_lines") / F.col("n_words"),
    "repeated_words": lambda: F.col("n_repeat_words") / F.col("n_words"),
    "capitals": lambda: F.col("n_capitals") / F.col("word_chars"),
}


def _repeat_words(words: Column) -> Column:
    """Number of words in 3-word windows that occur twice or more."""
    last = F.greatest(F.size(words) - 2, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, last), F.slice(words, 2, last), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice(words, 3, last), lambda ab, c: F.xxhash64(ab, c))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.transform(F.filter(
            F.transform(s, lambda e, k: F.struct(e["i"].alias("i"), (
                F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False))
            ).alias("twice"))), lambda e: e["twice"]), lambda e: e["i"]))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda i: F.array(i, i + 1, i + 2)))))

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def measure_texts(documents: DataFrame) -> DataFrame:
    """doc_id and counts of each text: words, their characters, symbols, repeated lines and words, capitals.

    Words are runs of characters other than space and the control characters 9
    to 13.  A null text counts as empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split("text", SPACE), "")
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))
    return texts.select(
        "doc_id", counts.alias("c"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}", ""))).cast("long").alias("n_capitals"),
    ).select("doc_id", "c.n_words", "c.word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words", "n_capitals")


@dataclass(frozen=True)
class Condition:
    """A measure at or above a threshold, or below it."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = MEASURES[self.measure]()
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _chosen(labels: DataFrame) -> DataFrame:
    """(doc_id, quality) of the labels that rules are learned from."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS))


def learn_rules(measured: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules for texts labelled 0 in `quality`, in the order they were learned.

    `measured` comes from `measure_texts`.  At most LABELLED_TEXTS labels are
    used, chosen by a hash of doc_id.  Without labels of both kinds there are no
    rules.
    """
    table = measured.where("n_words > 0").join(_chosen(labels), "doc_id").select(
        "quality", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("held_back"), *(m().alias(n) for n, m in MEASURES.items())
    ).persist()
    shares = [i / BINS for i in range(1, BINS)]
    spread = table.groupBy("quality").agg(*(F.percentile_approx(n, shares, 1000).alias(n) for n in MEASURES)).collect()
    thresholds = {n: sorted({t for row in spread for t in row[n]}) for n in MEASURES}
    bins = [sum(((F.col(n) >= t).cast("int") for t in ts), F.lit(0)).alias(n) for n, ts in thresholds.items()]
    cells = table.groupBy("held_back", *bins).agg(F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") != 0).alias("good")).collect()
    table.unpersist()
    grow, prune = ([(tuple(c[n] for n in MEASURES), c["bad"], c["good"]) for c in cells if c["held_back"] is part] for part in (False, True))
    rules: list[Rule] = []
    while len(rules) < MOST_RULES and sum(b for _, b, _ in grow):
        tests = _prune(_grow(grow), prune)
        bad, good = _covered(prune, tests)
        if not tests or bad < LEAST_COVERED or bad < LEAST_PRECISION * (bad + good):
            break
        names = list(MEASURES)
        rules.append(tuple(Condition(names[m], above, thresholds[names[m]][k - 1]) for m, above, k in tests))
        grow, prune = ([c for c in part if not _holds(c[0], tests)] for part in (grow, prune))
    return rules


Cell = tuple[tuple[int, ...], int, int]
Test = tuple[int, bool, int]  # measure, at or above, bin


def _holds(bins: tuple[int, ...], tests: list[Test]) -> bool:
    return all((bins[m] >= k) == above for m, above, k in tests)


def _covered(cells: list[Cell], tests: list[Test]) -> tuple[int, int]:
    held = [c for c in cells if _holds(c[0], tests)]
    return sum(c[1] for c in held), sum(c[2] for c in held)


def _grow(cells: list[Cell]) -> list[Test]:
    """Add the test with the best information gain until no good text is covered."""
    tests: list[Test] = []
    while True:
        bad, good = sum(c[1] for c in cells), sum(c[2] for c in cells)
        if not good or not bad:
            return tests
        best: tuple[float, Test] | None = None
        for m in range(len(MEASURES)):
            by_bin: dict[int, list[int]] = defaultdict(lambda: [0, 0])
            for bins, b, g in cells:
                by_bin[bins[m]][0] += b
                by_bin[bins[m]][1] += g
            below = [0, 0]
            for k in sorted(by_bin):
                for above, (b, g) in ((True, (bad - below[0], good - below[1])), (False, tuple(below))):
                    if b and k:
                        gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good)))
                        if gain > 1e-9 and (best is None or gain > best[0]):
                            best = gain, (m, above, k)
                below = [below[0] + by_bin[k][0], below[1] + by_bin[k][1]]
        if best is None:
            return tests
        tests.append(best[1])
        cells = [c for c in cells if _holds(c[0], tests[-1:])]


def _prune(tests: list[Test], cells: list[Cell]) -> list[Test]:
    """The first tests of a rule that do best on texts it was not grown on; fewer tests win ties."""
    def worth(n: int) -> float:
        bad, good = _covered(cells, tests[:n])
        return (bad - good) / (bad + good) if bad + good else -1.0

    return tests[: max(range(1, len(tests) + 1), key=lambda n: (worth(n), -n))] if tests else []


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that a measured text meets, counted from 1; 0 if it meets none."""
    column = F.lit(0)
    for n, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for condition in rule:
            held = held & condition.column()
        column = F.when(held, F.lit(n)).otherwise(column)
    return column


def judge_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of every text with base_failed, rule and kept.

    `base_failed`: fewer than 50 words, or more than half of them in repeated
    3-word windows.  `rule` is the learned rule that rejects the text, 0 if
    none.  `kept`: neither applies.
    """
    rules = learn_rules(measure_texts(documents.join(_chosen(labels), "doc_id", "left_semi")), labels)
    measured = measure_texts(documents)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn(
        "rule", F.when(F.col("n_words") > 0, verdict(rules)).otherwise(F.lit(0)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
