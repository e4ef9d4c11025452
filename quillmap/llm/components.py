"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmap.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in `links` (a, b); a component is named by its smallest id.

    Each round hangs the larger neighbours of every id on its smallest
    neighbour, then the smaller ones, until only stars are left, which takes
    about the logarithm of the longest path in rounds.  Rounds are written to
    the shared folder; only a row count and a checksum reach the driver.
    """
    links = stored(_directed(links.select("a", "b")), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _directed(_hang(both, larger=True))
        links = stored(_directed(_hang(links, larger=False)), "links")
    members = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller id."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours b of each a (those above a, or those below and a itself) to a's smallest neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
