"""Exact quantiles of a column without bringing its values together.

Each pass counts the values of a range in equal steps and keeps the step that
holds the wanted rank, until that step has a single value.  Spark returns at
most a few thousand counts per pass, however many rows there are, and values
that repeat any number of times end a search at once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 2048


def exact_quantiles(df: DataFrame, column: str, shares: Sequence[float]) -> list[float] | None:
    """Quantiles of the non-null, finite values, interpolated between neighbours; None if there are none."""
    values = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, low, high = values.agg(F.count(F.lit(1)), F.min("v"), F.max("v")).first()
        if not n:
            return None
        places = [share * (n - 1) for share in shares]
        found = _at_ranks(values, {r for p in places for r in (math.floor(p), math.ceil(p))}, low, high)
    finally:
        values.unpersist()
    out = []
    for p in places:
        below, above = math.floor(p), math.ceil(p)
        out.append(found[below] if found[below] == found[above]
                   else (above - p) * found[below] + (p - below) * found[above])
    return out


def _at_ranks(values: DataFrame, ranks: set[int], low: float, high: float) -> dict[int, float]:
    """The values at ranks counted from 0 in ascending order."""
    search = {r: (low, high, 0) for r in ranks}  # range that holds the rank, and how many values lie below it
    while ranges := sorted({s for s in search.values() if s[0] < s[1]}):
        step = F.lit(None).cast("struct<range:int,step:long>")
        for i, (lo, hi, _) in enumerate(ranges):
            at = F.least(F.floor((F.col("v") - lo) / (hi - lo) * STEPS), F.lit(STEPS - 1))
            step = F.when(F.col("v").between(lo, hi), F.struct(F.lit(i).alias("range"), at.alias("step"))).otherwise(step)
        counts = values.select("v", step.alias("at")).where("at IS NOT NULL").groupBy("at").agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
        for i, held in enumerate(ranges):
            below = held[2]
            for row in sorted((c for c in counts if c["at"]["range"] == i), key=lambda c: c["lo"]):
                for rank in [r for r, s in search.items() if s == held and below <= r < below + row["n"]]:
                    search[rank] = (row["lo"], row["hi"], below)
                below += row["n"]
    return {r: s[0] for r, s in search.items()}
