"""Corpus selection over the landed listing: allow-list, category and keyword picks.

A collection request names categories (or phrases) and a corpus size.  Each
requested code gets quota q = max(10, max_results // n); the category
collector scans the newest 2q entries listed in the code, the primary-category
collector the newest min(3q, 500), keeps those whose primary category is
allowed, and takes the first q.

Ranks are computed once per code, independent of the requests: the rank of an
entry among all entries of its code and among the allowed ones.  A request
position then picks entries with rank <= its scan window and allowed rank <=
its quota.  Ranking only reaches as deep as the largest window asked of a
code, and hot codes are ranked with skew-safe ranks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmap.functions.phrases import phrase_hits
from quillmap.operators.feed import author_names
from quillmap.operators.ranking import rank_within_groups

MIN_QUOTA = 10
PRIMARY_LOOK_AHEAD_MAX = 500


def filter_categories(records: DataFrame, allowed: DataFrame, category_col: str = "primary_category") -> DataFrame:
    """Rows whose primary category is exactly on the allow-list (a semi join)."""
    codes = allowed.select(F.col("code").alias("_code")).distinct()
    return records.join(codes, records[category_col] == codes["_code"], "left_semi")


def category_quota(max_results: Column, n: Column) -> Column:
    """max(10, floor(max_results / n))."""
    return F.greatest(F.lit(MIN_QUOTA), F.floor(max_results / n).cast("long"))


def category_window(q: Column) -> Column:
    """Scan window of the any-listing collector: 2q."""
    return q * 2


def primary_window(q: Column) -> Column:
    """Scan window of the primary-category collector: min(3q, 500)."""
    return F.least(q * 3, F.lit(PRIMARY_LOOK_AHEAD_MAX))


def request_positions(requests: DataFrame, mode: str, window: Callable[[Column], Column]) -> DataFrame:
    """(request_id, position, category, quota, window) per code of each valid request of `mode`.

    Positions are 1-based and repeated codes keep their own positions.
    """
    valid = requests.where(F.col("valid") & (F.col("mode") == F.lit(mode)))
    n = F.size("categories")
    q = category_quota(F.col("max_results"), n)
    return valid.select(
        "request_id", q.alias("quota"), F.posexplode("categories").alias("_pos", "category")
    ).select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("position"), "category",
        "quota", window(F.col("quota")).alias("window"),
    )


def _deepest(positions: DataFrame, col: str) -> int:
    """The largest `col` of the request positions, a scan of the requests alone."""
    return positions.agg(F.max(col)).first()[0] or 0


def _with_entries(picked: DataFrame, listing: DataFrame) -> DataFrame:
    """Picks with every listing column; texts join only the rows that were picked."""
    return picked.join(listing.withColumnRenamed("paper_id", "_paper"), F.col("_id").eqNullSafe(F.col("_paper"))).select(
        *picked.drop("_id").columns, *[F.col("_paper").alias(c) if c == "paper_id" else F.col(c) for c in listing.columns]
    )


def newest_first() -> list[Column]:
    """Listing order: newest published first, then the smaller paper id."""
    return [F.desc_nulls_last("published"), F.asc_nulls_first("paper_id")]


def select_by_listing(listing: DataFrame, positions: DataFrame, allowed: DataFrame) -> DataFrame:
    """Listing rows picked for each (request, position), with their 1-based rank.

    Output: request_id, position, category, rank, then every listing column.
    """
    depth = positions.groupBy("category").agg(F.max("window").alias("_depth"), F.max("quota").alias("_quota"))
    listed = listing.select(
        "paper_id", "published", "primary_category", F.explode(F.array_distinct(F.col("categories"))).alias("category")
    ).join(depth, "category")
    ranked = rank_within_groups(listed, ["category"], newest_first(), "_rank", F.col("_depth"), _deepest(positions, "window"))
    kept = filter_categories(ranked, allowed)
    kept = rank_within_groups(kept, ["category"], newest_first(), "_arank", F.col("_quota"), _deepest(positions, "quota"))
    picked = kept.select("category", "_rank", "_arank", F.col("paper_id").alias("_id")).join(positions, "category").where(
        (F.col("_rank") <= F.col("window")) & (F.col("_arank") <= F.col("quota"))
    ).select("request_id", "position", "category", F.col("_arank").cast("int").alias("rank"), "_id")
    return _with_entries(picked, listing)


def select_strict_primary(listing: DataFrame, requests: DataFrame, allowed: DataFrame) -> DataFrame:
    """Picks for valid 'primary' requests whose primary category is the requested code itself.

    Each code takes the newest entries up to its quota from the whole listing.
    """
    positions = request_positions(requests, "primary", primary_window)
    quotas = positions.groupBy("category").agg(F.max("quota").alias("_quota"))
    listed = filter_categories(listing.select("paper_id", "published", "primary_category"), allowed).join(
        quotas, F.col("primary_category") == F.col("category")
    )
    ranked = rank_within_groups(listed, ["category"], newest_first(), "rank", F.col("_quota"), _deepest(positions, "quota"))
    picked = ranked.select("category", "rank", F.col("paper_id").alias("_id")).join(positions, "category").where(
        F.col("rank") <= F.col("quota")
    ).select("request_id", "position", "category", F.col("rank").cast("int"), "_id")
    return _with_entries(picked, listing)


def select_by_category(listing: DataFrame, requests: DataFrame, allowed: DataFrame) -> DataFrame:
    """Picks of the any-listing collector (window 2q) for valid 'category' requests."""
    return select_by_listing(listing, request_positions(requests, "category", category_window), allowed)


def select_by_primary_category(listing: DataFrame, requests: DataFrame, allowed: DataFrame) -> DataFrame:
    """Picks of the primary-category collector (window min(3q, 500)) for 'primary' requests.

    The primary category is checked against the allow-list only, not against
    the requested code.
    """
    return select_by_listing(listing, request_positions(requests, "primary", primary_window), allowed)


def select_by_keywords(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, position, search_keyword, rank, paper_id, hits) for keyword requests.

    Quota q = floor(max_results / n) with no minimum; entries with hits are
    ranked by hits, newest first, then paper id.  All distinct phrases of the
    requests, letter case aside, are counted in one pass over the listing, then
    matches are equi-joined to the request positions.
    """
    valid = requests.where(F.col("valid") & (F.col("mode") == F.lit("keywords")))
    n = F.size("keywords")
    positions = valid.select(
        "request_id", F.floor(F.col("max_results") / n).cast("long").alias("quota"),
        F.posexplode("keywords").alias("_pos", "search_keyword"),
    ).select("request_id", (F.col("_pos") + 1).cast("int").alias("position"), "search_keyword", "quota",
             F.lower("search_keyword").alias("phrase"))
    depth = positions.groupBy("phrase").agg(F.max("quota").alias("_depth"))
    phrases = [r["phrase"] for r in depth.where(F.col("phrase").isNotNull()).select("phrase").collect()]
    fields = F.array(*[F.lower(f) for f in (F.col("title"), F.col("summary"), author_names(F.col("authors")))])
    matched = phrase_hits(listing, ["paper_id", "published"], fields, phrases).join(depth, "phrase")
    order = [F.col("hits").desc(), F.col("published").desc_nulls_last(), F.col("paper_id").asc_nulls_first()]
    ranked = rank_within_groups(matched, ["phrase"], order, "rank", F.col("_depth"), _deepest(positions, "quota"))
    return ranked.join(positions, "phrase").where(F.col("rank") <= F.col("quota")).select(
        "request_id", "position", "search_keyword", F.col("rank").cast("int"), "paper_id", "hits"
    )
