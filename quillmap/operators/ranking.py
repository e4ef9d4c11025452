"""Exact, skew-safe ranking: first row per key, top-n per group, positions.

Three strategies, chosen by the size of the cut:

* a literal cut of at most `WINDOW_LIMIT_MAX` rows per group uses
  `row_number()` with a filter, which Catalyst plans as a partial
  `WindowGroupLimit` before the shuffle: every map task sends at most n rows
  of a group, so a group holding a third of the data costs no more than any
  other;
* a data-dependent cut first reads its largest value (one scalar) and takes the
  same path when that is small;
* otherwise ranks come from one global sort: range partitioning splits hot
  groups over many tasks, each row gets its global position from per-partition
  counts, and a group's rank is its position minus the group's first position.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmap.sources.storage import checkpointed

# Largest literal cut planned as a partial top-n window (Spark's own default
# for `spark.sql.optimizer.windowGroupLimitThreshold`).
WINDOW_LIMIT_MAX = 1000

_PART_BITS = 33


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per distinct `keys`: the first in `order` (a partial top-1 per map task)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first `n` rows of each group in `order`, with their 1-based rank."""
    if n > WINDOW_LIMIT_MAX:
        ranked = rank_within_groups(df, by, order, rank_col=rank_col, limit=F.lit(n), limit_max=n)
        return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def global_positions(df: DataFrame, order: Sequence[Column | str], pos_col: str = "position") -> DataFrame:
    """Every row with its exact 1-based position in `order`, computed in parallel.

    One range-partitioned sort, then a running offset per partition (one count
    per partition reaches the driver).  The sorted rows are checkpointed so a
    recomputed partition cannot renumber rows.
    """
    tagged = df.orderBy(*_cols(order)).withColumn("_mid", F.monotonically_increasing_id())
    tagged = checkpointed(tagged)
    part = F.shiftright(F.col("_mid"), _PART_BITS)
    counts = sorted(
        (r["_part"], r["n"]) for r in tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("n")).collect()
    )
    before = accumulate((n for _, n in counts), initial=0)
    offsets = df.sparkSession.createDataFrame(
        [(p, offset) for (p, _), offset in zip(counts, before)], "_part long, _before long")
    placed = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    pos = F.col("_before") + (F.col("_mid") - F.shiftleft("_part", _PART_BITS)) + F.lit(1)
    return placed.withColumn(pos_col, pos.cast("long")).drop("_mid", "_part", "_before")


def rank_within_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    rank_col: str = "rank",
    limit: Column | None = None,
    limit_max: int | None = None,
) -> DataFrame:
    """Rows with their 1-based rank inside each group, cut at `limit` if given.

    `limit` may differ per row (for example a request's quota).  Ranks are
    exact at any skew: small cuts go through a partial top-n window, large or
    absent cuts through one global sort.  `limit_max`, when the caller knows
    it, saves the scan that finds the largest cut.
    """
    if limit is not None:
        top = limit_max if limit_max is not None else df.agg(F.max(limit).alias("m")).first()["m"]
        if top is None or top <= 0:
            return df.withColumn(rank_col, F.lit(None).cast("long")).limit(0)
        if top <= WINDOW_LIMIT_MAX:
            w = Window.partitionBy(*by).orderBy(*_cols(order))
            ranked = df.withColumn(rank_col, F.row_number().over(w).cast("long"))
            return ranked.filter(F.col(rank_col) <= int(top)).filter(F.col(rank_col) <= limit)
    keys = [F.col(c) for c in by]
    pos = global_positions(df, [*keys, *_cols(order)], pos_col="_pos")
    firsts = pos.groupBy(*by).agg(F.min("_pos").alias("_first"))
    for c in by:
        firsts = firsts.withColumnRenamed(c, f"_g_{c}")
    cond = [pos[c].eqNullSafe(firsts[f"_g_{c}"]) for c in by]
    ranked = pos.join(firsts, on=cond, how="inner")
    ranked = ranked.withColumn(rank_col, F.col("_pos") - F.col("_first") + 1)
    ranked = ranked.drop("_pos", "_first", *[f"_g_{c}" for c in by])
    if limit is not None:
        ranked = ranked.filter(F.col(rank_col) <= limit)
    return ranked
