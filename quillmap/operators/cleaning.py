"""Corpus preparation: clean text, keep the first record per title, validate.

The order matters and is kept: cleaning, then de-duplication by title, then
validation, so a title whose first record is invalid disappears even when a
later copy would have been valid.  `rejected_records` returns exactly the rows
that `prepare_corpus` drops, each with the first rule that dropped it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmap.functions.text import clean, is_blank
from quillmap.operators.ranking import first_per_key

MIN_SUMMARY_CHARS = 100


def clean_text(df: DataFrame, cols: Sequence[str] = ("title", "summary")) -> DataFrame:
    """Replace each of `cols` by its cleaned form (see `functions.text.clean`)."""
    return df.withColumns({c: clean(c) for c in cols})


def record_order(df: DataFrame, first: Sequence[str] = ("id",)) -> list[Column]:
    """'First' order: the `first` columns, then every other column in table order.

    Ascending with nulls first, so two rows tie only when they are identical.
    """
    rest = [c for c in df.columns if c not in first]
    return [F.col(c).asc_nulls_first() for c in [*first, *rest]]


def dedup_titles(df: DataFrame, key: str = "title", first: Sequence[str] = ("id",)) -> DataFrame:
    """One row per exact `key` value: the first by `first`, then all columns.

    Planned as a top-1 window with a partial limit before the shuffle, so a
    title repeated across a third of the rows sends one row per map task.
    """
    return first_per_key(df, [key], record_order(df, first))


def is_valid(min_summary_chars: int = MIN_SUMMARY_CHARS) -> Column:
    """True for a non-blank title and a summary of at least `min_summary_chars`."""
    return ~is_blank("title") & ~is_blank("summary") & (F.length("summary") >= min_summary_chars)


def filter_valid(df: DataFrame, min_summary_chars: int = MIN_SUMMARY_CHARS) -> DataFrame:
    """Keep rows with a non-blank title and a summary of at least `min_summary_chars`."""
    return df.filter(is_valid(min_summary_chars))


def prepare_corpus(df: DataFrame, key: str = "title", first: Sequence[str] = ("id",)) -> DataFrame:
    """Clean, de-duplicate by title, then validate: the clustering corpus."""
    return filter_valid(dedup_titles(clean_text(df), key=key, first=first))


def rejection_reason(min_summary_chars: int = MIN_SUMMARY_CHARS) -> Column:
    """Why a first-of-its-title row fails validation (null when it passes)."""
    return (
        F.when(is_blank("title"), F.lit("missing title"))
        .when(is_blank("summary"), F.lit("missing summary"))
        .when(F.length("summary") < min_summary_chars, F.lit("short summary"))
    )


def rejected_records(df: DataFrame, key: str = "title", first: Sequence[str] = ("id",)) -> DataFrame:
    """Every input row that `prepare_corpus` drops, with its cleaned text and reason.

    Together with `prepare_corpus` the output accounts for every input row.
    """
    cleaned = clean_text(df)
    return dropped_records(cleaned, dedup_titles(cleaned, key=key, first=first))


def dropped_records(cleaned: DataFrame, firsts: DataFrame) -> DataFrame:
    """Every cleaned row that isn't the first of its title in `firsts`, or is but fails validation, with the reason.

    Exact repeats are first folded into one row with a copy count (a partial
    aggregation, so a repeated row costs one row per map task), then matched
    with `firsts` by two hashes of all columns, so that only numbers are joined
    to the rows; all copies but one of the first row, and all copies of every
    other row, are duplicates.
    """
    cols = cleaned.columns
    hashes = {"_h1": F.xxhash64(*cols), "_h2": F.xxhash64(F.lit(1), *cols)}
    folded = cleaned.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumns(hashes)
    marks = firsts.select(*[h.alias(name) for name, h in hashes.items()], F.lit(1).alias("_first"))
    is_first = F.coalesce("_first", F.lit(0))
    kinds = F.array(
        F.struct(F.lit("duplicate title").alias("reason"), (F.col("_copies") - is_first).alias("n")),
        F.struct(rejection_reason().alias("reason"), is_first.cast("long").alias("n")),
    )
    marked = folded.join(marks, ["_h1", "_h2"], "left").select(*cols, F.explode(kinds).alias("_kind"))
    dropped = marked.where(F.col("_kind.reason").isNotNull() & (F.col("_kind.n") > 0))
    return dropped.select(*cols, "_kind.reason", F.explode(F.sequence(F.lit(1), F.col("_kind.n").cast("int"))).alias("_copy")).drop("_copy")
