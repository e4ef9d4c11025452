"""Collection requests and harvest batches: validation and resumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmap.operators.feed import paper_id
from quillmap.operators.ranking import first_per_key, rank_within_groups
from quillmap.operators.selection import newest_first

MAX_CATEGORIES = 35
LIST_MODES = ("category", "primary")
KEYWORD_MODE = "keywords"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (retried submissions are identical copies)."""
    order = [F.col(c).asc_nulls_first() for c in requests.columns if c != "request_id"]
    return first_per_key(requests, ["request_id"], order)


def validate_collection_requests(requests: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Add n_items, valid and reason (the first failing rule) to each distinct request.

    Codes and phrases are taken as given: no trimming, case folding or
    allow-list check happens here.
    """
    mode = F.col("mode")
    n_cats = F.greatest(F.size("categories"), F.lit(0))
    n_kws = F.greatest(F.size("keywords"), F.lit(0))
    is_list = mode.isin(*LIST_MODES)
    is_kw = mode == F.lit(KEYWORD_MODE)
    bad_max = F.col("max_results").isNull() | (F.col("max_results") <= 0)
    reason = (
        F.when(is_list & (n_cats == 0), F.lit("no categories"))
        .when(is_list & (n_cats > max_categories), F.lit("too many categories"))
        .when(is_kw & (n_kws == 0), F.lit("no keywords"))
        .when(~(is_list | is_kw) | mode.isNull(), F.lit("unknown mode"))
        .when(bad_max, F.lit("bad max_results"))
    )
    return distinct_requests(requests).withColumns({
        "n_items": F.when(is_kw, n_kws).otherwise(n_cats).cast("int"),
        "reason": reason,
    }).withColumn("valid", F.col("reason").isNull())


def pending_harvests(batches: DataFrame) -> DataFrame:
    """Harvest groups (request, category) whose last batch did not complete.

    The last batch has the latest start, then the largest id; one grouped
    aggregation with map-side partial results, however many attempts a
    group has.
    """
    last = F.max(F.struct("started_at", "harvest_id", "status", "error"))
    groups = batches.groupBy("request_id", "category").agg(
        last.alias("_last"),
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.sum(F.coalesce(F.col("entries_landed"), F.lit(0))).cast("long").alias("landed"),
    )
    return groups.where(F.coalesce(F.col("_last.status"), F.lit("")) != F.lit("completed")).select(
        "request_id",
        "category",
        F.col("_last.harvest_id").alias("last_harvest_id"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.error").alias("last_error"),
        "attempts",
        "landed",
    )


def resumed_papers(batches: DataFrame, entries: DataFrame, newest: DataFrame) -> DataFrame:
    """(request_id, category, paper_id, entry_id, kept) for every pending harvest.

    Papers that any batch of the harvest had landed are kept; the others are
    the first `look_ahead` entries of the category in `newest`, which stands
    for the source. A look-ahead that isn't positive finds nothing.
    """
    harvest = ["request_id", "category"]
    pending = pending_harvests(batches).select(*harvest, "last_harvest_id")
    of_harvest = batches.join(pending.select(*harvest), harvest).select(*harvest, "harvest_id")
    landed = entries.select("harvest_id", paper_id(F.col("entry_id")).alias("paper_id")).join(of_harvest, "harvest_id")
    depth = pending.join(
        batches.select(F.col("harvest_id").alias("last_harvest_id"), "look_ahead"), "last_harvest_id"
    ).where(F.col("look_ahead") > 0).select(*harvest, "look_ahead")
    deepest = depth.groupBy("category").agg(F.max("look_ahead").alias("_deepest"))
    listed = newest.select("paper_id", "published", F.explode(F.array_distinct("categories")).alias("category"))
    ranked = rank_within_groups(
        listed.join(deepest, "category"), ["category"], newest_first(), "_rank", F.col("_deepest"),
        depth.agg(F.max("look_ahead")).first()[0] or 0)
    again = ranked.join(depth, "category").where(F.col("_rank") <= F.col("look_ahead"))
    found = landed.select(*harvest, "paper_id", F.lit(True).alias("kept")).unionByName(
        again.select(*harvest, "paper_id", F.lit(False).alias("kept")))
    papers = found.groupBy(*harvest, "paper_id").agg(F.max("kept").alias("kept"))
    return papers.join(newest.select("paper_id", "entry_id"), "paper_id").select(*harvest, "paper_id", "entry_id", "kept")


def completed_batches(batches: DataFrame, papers: DataFrame) -> DataFrame:
    """One completed batch, with a new harvest id, for every pending harvest and its `resumed_papers`.

    It starts after the harvest's last batch, so it is the last one from then on.
    """
    harvest = ["request_id", "category"]
    largest = batches.agg(F.max("harvest_id")).first()[0] or 0
    last = batches.select(F.col("harvest_id").alias("last_harvest_id"), "look_ahead", F.col("started_at").alias("_last"))
    landed = papers.groupBy(*harvest).agg(F.count_if(~F.col("kept")).cast("int").alias("_landed"))
    pending = rank_within_groups(pending_harvests(batches).withColumn("_all", F.lit(0)), ["_all"], harvest, "_number")
    started = F.greatest(F.current_timestamp(), F.col("_last") + F.expr("INTERVAL 1 SECOND"))
    return pending.join(last, "last_harvest_id").join(landed, harvest, "left").select(
        (F.lit(largest) + F.col("_number")).alias("harvest_id"), *harvest, "look_ahead", started.alias("started_at"),
        started.alias("finished_at"), F.lit("completed").alias("status"),
        F.coalesce("_landed", F.lit(0)).alias("entries_landed"), F.lit(None).cast("string").alias("error"),
    )
