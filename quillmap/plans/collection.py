"""Collection jobs: requests, harvests, the landed feed, selection and corpora.

`collect_corpus` is the whole job: validate the requests, pick papers from the
newest landed version of each feed entry, keep (for the any-listing mode) only
papers whose primary category was requested, flatten, prepare each request's
corpus, and write it with the request statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillmap.functions.text import is_blank
from quillmap.operators import cleaning, feed, requests, selection
from quillmap.operators.ranking import first_per_key
from quillmap.sources import papers
from quillmap.sources.schemas import FEED_ARRIVALS, PAPER_RECORDS
from quillmap.sources.storage import stored, work_folder
from quillmap.sources.tables import read_table, table_path
from quillmap.streaming import feed_stream

CORPUS_COLUMNS = ["request_id", *feed.FLAT_COLUMNS]

#: Rows of a request's corpus from which it is written in several files.
FILE_ROWS = 8_192
TASK_ROWS = 200_000  # written by one task, about


def validated_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.validate_collection_requests(read_table(spark, folder, "collection_requests"))


def validate_collection_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the valid and the rejected requests; return (request_id, mode, n_items, valid, reason) of all."""
    paths = write_requests(validated_requests(spark, folder), out or work_folder(spark, "requests"))
    return spark.read.parquet(*paths.values()).select("request_id", "mode", "n_items", "valid", "reason")


def write_requests(reqs: DataFrame, out: str) -> dict[str, str]:
    """Write validated requests under `out`: `valid` ones, and `rejected` ones with their reason."""
    paths = {"valid_requests": f"{out}/valid", "rejected_requests": f"{out}/rejected"}
    papers.write_records(reqs.where(F.col("valid")), paths["valid_requests"], mode="overwrite")
    papers.write_records(reqs.where(~F.col("valid")), paths["rejected_requests"], mode="overwrite")
    return paths


def pending_harvests(spark: SparkSession, folder: str) -> DataFrame:
    """Harvest groups to run again after a stop."""
    return requests.pending_harvests(read_table(spark, folder, "harvest_batches"))


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """The newest landed version of every paper."""
    return feed.latest_entries(read_table(spark, folder, "feed_entries"))


def latest_entries(spark: SparkSession, folder: str) -> DataFrame:
    return listing(spark, folder)


def flatten_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The flat ten-column record of every landed entry."""
    return feed.flatten_entries(read_table(spark, folder, "feed_entries"))


_PICK_COLUMNS = ["request_id", "position", "category", "rank", "paper_id", "entry_id", "title", "summary",
                 "published", "primary_category"]


def select_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Picks of the any-listing collector for every valid category request."""
    picks = selection.select_by_category(
        listing(spark, folder), validated_requests(spark, folder), read_table(spark, folder, "allowed_categories")
    )
    return picks.select(*_PICK_COLUMNS)


def select_by_primary_category(spark: SparkSession, folder: str) -> DataFrame:
    """Picks of the primary-category collector for every valid primary request."""
    picks = selection.select_by_primary_category(
        listing(spark, folder), validated_requests(spark, folder), read_table(spark, folder, "allowed_categories")
    )
    return picks.select(*_PICK_COLUMNS)


def select_by_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Picks for every valid keyword request."""
    return selection.select_by_keywords(listing(spark, folder), validated_requests(spark, folder))


def collected(listing_rows: DataFrame, reqs: DataFrame, allowed: DataFrame, shared: bool = True) -> DataFrame:
    """Each valid category or primary request's prepared corpus, with request_id.

    Category mode keeps only picks whose primary category the request listed.
    `shared` tells whether there are many requests, which share texts.
    """
    entries = stored(listing_rows, "listing")
    by_cat = selection.select_by_category(entries, reqs, allowed)
    own = reqs.where(F.col("valid")).select(
        F.col("request_id").alias("_rid"), F.col("categories").alias("_requested")
    )
    by_cat = by_cat.join(own, by_cat["request_id"] == own["_rid"]).where(
        F.array_contains(F.col("_requested"), F.col("primary_category"))
    ).drop("_rid", "_requested")
    by_primary = selection.select_by_primary_category(entries, reqs, allowed)
    picks = by_cat.unionByName(by_primary)
    return shared_picks(picks, entries) if shared else prepared_picks(picks, entries).hint("rebalance", F.col("request_id"))


def prepared_picks(picks: DataFrame, entries: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Flat, clean and valid records of the picks, one per request and title, with the `extra` columns.

    Selection order (position, then rank) decides which record of a title
    comes first.  `entries` is the stored listing that the picks are from: only
    titles are compared, and the other texts join the records that are left.
    """
    records = cleaning.clean_text(entries.select(F.col("paper_id").alias("_paper"), *feed.flat_columns()))
    titles = records.select("_paper", "title", cleaning.is_valid().alias("_valid"))
    same = F.col("paper_id").eqNullSafe(F.col("_paper"))
    titled = picks.select("request_id", "position", "rank", "paper_id", *extra).join(titles, same)
    first = first_per_key(titled, ["request_id", "title"], ["position", "rank"]).where("_valid")
    return first.select("request_id", "paper_id", *extra).join(records, same).select(*CORPUS_COLUMNS, *extra)


def shared_picks(picks: DataFrame, entries: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The rows of `prepared_picks` for many requests, which ask for many of the same papers.

    A title is stood for by the smallest id of its papers, so that only ids are
    compared for each request.
    """
    records = cleaning.clean_text(entries.select(F.col("paper_id").alias("_paper"), *feed.flat_columns()))
    titles = records.select("_paper", "title").where(~is_blank("title"))
    titles = titles.join(titles.groupBy("title").agg(F.min("_paper").alias("_title")), "title").select("_paper", "_title")
    titled = picks.select("request_id", "position", "rank", "paper_id", *extra).join(
        titles, F.col("paper_id").eqNullSafe(F.col("_paper")))
    first = first_per_key(titled, ["request_id", "_title"], ["position", "rank"])
    links = stored(first.select("request_id", "paper_id", *extra), "picked")
    return dealt_to_requests(links, cleaning.filter_valid(records), extra).select(*CORPUS_COLUMNS, *extra)


def dealt_to_requests(links: DataFrame, records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The records of each request's links, every request in few partitions.

    Requests ask for many of the same papers.  They are dealt to groups of
    about `TASK_ROWS` rows for each partition, and a text is sent once to a
    group, not once to each request.  The papers of a large request are spread
    over several partitions, and a group holds requests spread alike.  Every
    part of a group has a partition of its own, so that none has to sort more
    rows than fit its memory.
    """
    rows = F.count(F.lit(1))
    spread = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(rows / FILE_ROWS, F.lit(1.0))))).cast("int")
    sizes = links.groupBy("request_id").agg(spread.alias("_spread"), rows.alias("_rows"))
    groups = {r["_spread"]: -(-r["n"] // (r["_spread"] * TASK_ROWS)) for r in sizes.groupBy("_spread").agg(F.sum("_rows").alias("n")).collect()}
    if not groups:
        return links.join(records, F.col("paper_id") == F.col("_paper"))
    *firsts, partitions = accumulate((spread * n for spread, n in groups.items()), initial=0)
    of_spread = F.create_map(*[F.lit(n) for pair in groups.items() for n in pair])[F.col("_spread")]
    first = F.create_map(*[F.lit(n) for pair in zip(groups, firsts, strict=True) for n in pair])[F.col("_spread")]
    group = F.pmod(F.xxhash64("request_id"), of_spread)
    homes = sizes.select("request_id", "_spread", (first + group * F.col("_spread")).alias("_first"))
    home = (F.col("_first") + F.pmod(F.xxhash64("paper_id"), F.col("_spread"))).cast("int")
    wanted = links.join(homes, "request_id").withColumn("_home", home).groupBy("paper_id", "_home").agg(
        F.collect_list(F.struct("request_id", *extra)).alias("_links"))
    texts = wanted.join(records, F.col("paper_id").eqNullSafe(F.col("_paper")))
    dealt = texts.repartitionById(partitions, "_home")
    return dealt.select(F.explode("_links").alias("_link"), *feed.FLAT_COLUMNS).select("_link.*", *feed.FLAT_COLUMNS)


def collect_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the collection job and return the written corpora: request_id and the ten-column record."""
    paths = collect_corpus_job(spark, folder, out or work_folder(spark, "collection"))
    return read_corpora(spark, paths["corpus"])


def read_corpora(spark: SparkSession, path: str, extra: Sequence[str] = ()) -> DataFrame:
    """The corpora of all requests, one folder for each; no rows if no request found a paper."""
    fields = [PAPER_RECORDS[c] for c in (*feed.FLAT_COLUMNS, *extra)]
    schema = T.StructType([T.StructField("request_id", T.LongType()), *fields])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_collection(reqs: DataFrame, corpus_rows: DataFrame, out: str, extra: Sequence[str] = ()) -> dict[str, str]:
    """Write validated requests and their corpora under `out`, replacing earlier contents.

    Writes valid and rejected requests, one corpus folder per request, and the
    run log, in which requests with an empty corpus are marked failed.
    """
    paths = write_requests(reqs, f"{out}/requests") | {"corpus": f"{out}/corpus", "run_log": f"{out}/run_log"}
    papers.write_records(corpus_rows, paths["corpus"], mode="overwrite", partition_by=("request_id",))
    counts = read_corpora(reqs.sparkSession, paths["corpus"], extra).groupBy("request_id").agg(
        F.count(F.lit(1)).cast("long").alias("papers"))
    log = reqs.where(F.col("valid")).select("request_id").join(counts, "request_id", "left").select(
        "request_id", F.coalesce("papers", F.lit(0)).alias("papers"),
        F.when(F.col("papers") > 0, F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
    )
    papers.write_records(log, paths["run_log"], mode="overwrite")
    return paths


def collect_strict_primary_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Collect, per primary request, only papers whose primary category it asked for, and return the written corpora."""
    reqs = validated_requests(spark, folder).where(F.col("mode") == "primary")
    entries = stored(listing(spark, folder), "listing")
    picks = selection.select_strict_primary(entries, reqs, read_table(spark, folder, "allowed_categories"))
    paths = write_collection(reqs, shared_picks(picks, entries), out or work_folder(spark, "strict-collection"))
    return read_corpora(spark, paths["corpus"])


def collect_keyword_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Collect the most relevant papers for each phrase of the keyword requests and return the written corpora."""
    asked = read_table(spark, folder, "keyword_requests").withColumns({
        "mode": F.lit(requests.KEYWORD_MODE), "categories": F.lit(None).cast("array<string>")})
    reqs = requests.validate_collection_requests(asked)
    entries = stored(listing(spark, folder), "listing")
    picks = selection.select_by_keywords(entries, reqs).where(F.col("paper_id").isNotNull())
    extra = ["search_keyword"]
    paths = write_collection(reqs, shared_picks(picks, entries, extra), out or work_folder(spark, "keyword-collection"), extra)
    return read_corpora(spark, paths["corpus"], extra)


def resume_collection(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run unfinished harvests again and return each one's papers: those kept and those added."""
    paths = resume_collection_job(
        read_table(spark, folder, "harvest_batches"), read_table(spark, folder, "feed_entries"),
        out or work_folder(spark, "resumed"))
    return spark.read.parquet(paths["papers"])


def resume_collection_job(batches: DataFrame, entries: DataFrame, out: str) -> dict[str, str]:
    """Resume the pending harvests of `batches` and write what to add to both tables under `out`.

    `entries` holds the missing feed entries, landed under new harvest ids;
    `batches` holds one completed batch for each resumed harvest, so that
    nothing is pending once they are added; `papers` lists each harvest's papers.
    """
    spark = batches.sparkSession
    paths = {name: f"{out}/{name}" for name in ("papers", "entries", "batches")}
    newest = feed.latest_entries(entries)
    papers.write_records(requests.resumed_papers(batches, entries, newest), paths["papers"], mode="overwrite")
    found = spark.read.parquet(paths["papers"])
    papers.write_records(requests.completed_batches(batches, found), paths["batches"], mode="overwrite")
    done = spark.read.parquet(paths["batches"])
    added = found.where(~F.col("kept")).join(
        done.select("request_id", "category", F.col("harvest_id").alias("_harvest"), F.col("finished_at").alias("_at")),
        ["request_id", "category"],
    ).select("paper_id", "_harvest", "_at", F.col("category").alias("_code")).join(newest, "paper_id").withColumns({
        "harvest_id": F.col("_harvest"), "fetched_at": F.col("_at"), "query_category": F.col("_code")})
    papers.write_records(added.select(*entries.columns), paths["entries"], mode="overwrite")
    return paths


def collection_stats_of(corpus_rows: DataFrame, reqs: DataFrame) -> DataFrame:
    """Per request: counts per primary category plus requested codes with none."""
    per_cat = corpus_rows.groupBy("request_id", "primary_category").agg(F.count(F.lit(1)).cast("long").alias("count"))
    per_req = corpus_rows.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_papers"),
        F.countDistinct("primary_category").cast("long").alias("unique_categories"),
    )
    requested = reqs.where(F.col("valid")).select(
        "request_id", F.explode("categories").alias("primary_category")
    ).where(F.col("primary_category").isNotNull()).distinct()
    missing = requested.join(per_cat.select("request_id", "primary_category"),
                             ["request_id", "primary_category"], "left_anti").select(
        "request_id", "primary_category", F.lit(0).cast("long").alias("count"), F.lit(True).alias("missing")
    )
    present = per_cat.withColumn("missing", F.lit(False))
    rows = present.unionByName(missing)
    return rows.join(per_req, "request_id").select(
        "request_id", "primary_category", "count", "missing", "total_papers", "unique_categories"
    )


def collection_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collection job and return the written statistics of every request that collected rows."""
    return spark.read.parquet(collect_corpus_job(spark, folder, work_folder(spark, "collection"))["stats"])


def collect_corpus_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Run the collection job for category and primary requests and write its outputs and statistics under `out`."""
    reqs = validated_requests(spark, folder)
    corpus_rows = collected(listing(spark, folder), reqs, read_table(spark, folder, "allowed_categories"))
    paths = write_collection(reqs, corpus_rows, out) | {"stats": f"{out}/collection_stats"}
    papers.write_records(collection_stats_of(read_corpora(spark, paths["corpus"]), reqs), paths["stats"], mode="overwrite")
    return paths


def ingest_feed_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the landed feed entries into the upserted newest-version table."""
    base = out or work_folder(spark, "feed-stream")
    return feed_stream.ingest(
        spark, table_path(folder, "feed_entries"), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")


def compact_feed_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the landed feed entries, compact the table, and return its stored rows."""
    base = out or work_folder(spark, "feed-stream")
    ingest_feed_stream(spark, folder, base)
    feed_stream.compact(spark, f"{base}/table")
    return feed_stream.read_stored(spark, f"{base}/table").select(*feed_stream.TABLE_COLUMNS)


def feed_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the received entries and return those set aside, unchanged, with the reason."""
    base = out or work_folder(spark, "feed-arrivals")
    feed_stream.ingest(
        spark, table_path(folder, "feed_arrivals"), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint",
        schema=FEED_ARRIVALS)
    aside = feed_stream.read_quarantine(spark, f"{base}/quarantine")
    return aside.select(
        "landing_id", "entry_id", *[c for c in FEED_ARRIVALS.fieldNames() if c not in ("landing_id", "entry_id")], "reason")
