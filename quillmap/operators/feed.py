"""Landed feed entries: flat paper records and the newest version of each paper."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmap.operators.ranking import first_per_key

# An entry id ends in 'v' and the version digits; not even a newline may follow.
VERSION_SUFFIX = r"v([0-9]+)\z"

FLAT_COLUMNS = [
    "id", "title", "summary", "authors", "published", "updated", "categories",
    "primary_category", "pdf_url", "doi",
]


def author_names(authors: Column) -> Column:
    """Non-null author names in list order joined by ', ' ('' for none, null for a null list)."""
    names = F.filter(F.transform(authors, lambda a: a["name"]), lambda n: n.isNotNull())
    return F.array_join(names, ", ")


def flat_columns() -> list[Column]:
    """The flat ten-column paper record of an entry."""
    return [
        F.col("entry_id").alias("id"),
        F.col("title"),
        F.col("summary"),
        author_names(F.col("authors")).alias("authors"),
        F.col("published"),
        F.col("updated"),
        F.array_join(F.col("categories"), ", ").alias("categories"),
        F.col("primary_category"),
        F.col("pdf_url"),
        F.col("doi"),
    ]


def flatten_entries(entries: DataFrame) -> DataFrame:
    """The flat ten-column paper record of each entry (no cleaning)."""
    return entries.select(*flat_columns())


def paper_id(entry_id: Column) -> Column:
    """The entry id without its trailing version."""
    return F.regexp_replace(entry_id, VERSION_SUFFIX, "")


def version(entry_id: Column) -> Column:
    """The trailing version number, or null when the id has none."""
    digits = F.regexp_extract(entry_id, VERSION_SUFFIX, 1)
    return F.when(digits == "", F.lit(None)).otherwise(digits.try_cast("int"))


def newest_first() -> list[Column]:
    """Order that puts the newest landed version of a paper first.

    Highest version, latest update, latest landing, largest harvest (nulls
    lowest), then the smallest title and summary, then the remaining fields so
    that only identical rows tie.
    """
    return [
        F.col("version").desc_nulls_last(),
        F.col("updated").desc_nulls_last(),
        F.col("fetched_at").desc_nulls_last(),
        F.col("harvest_id").desc_nulls_last(),
        F.col("title").asc_nulls_first(),
        F.col("summary").asc_nulls_first(),
        F.col("entry_id").asc_nulls_first(),
        F.col("query_category").asc_nulls_first(),
        F.col("published").asc_nulls_first(),
        F.col("primary_category").asc_nulls_first(),
        F.col("pdf_url").asc_nulls_first(),
        F.col("doi").asc_nulls_first(),
        F.col("categories").asc_nulls_first(),
        F.col("authors").asc_nulls_first(),
    ]


def with_version(entries: DataFrame) -> DataFrame:
    """Add paper_id and version in front of the entry columns."""
    return entries.select(
        paper_id(F.col("entry_id")).alias("paper_id"), version(F.col("entry_id")).alias("version"), *entries.columns
    )


def latest_entries(entries: DataFrame) -> DataFrame:
    """One row per paper: its newest landed version (exact repeats collapse).

    A top-1 window per paper with a partial limit before the shuffle, so a
    paper landed many times sends one row per map task.
    """
    return first_per_key(with_version(entries), ["paper_id"], newest_first())
