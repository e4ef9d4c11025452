"""Declared schemas of the input tables and of the paper record files.

Reading with a declared schema keeps types stable across formats (Parquet and
CSV) and avoids a schema-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("affiliation", T.StringType()),
])

FEED_ENTRIES = T.StructType([
    T.StructField("entry_id", T.StringType()),
    T.StructField("harvest_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("query_category", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("authors", T.ArrayType(AUTHOR)),
    T.StructField("published", T.TimestampType()),
    T.StructField("updated", T.TimestampType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("primary_category", T.StringType()),
    T.StructField("pdf_url", T.StringType()),
    T.StructField("doi", T.StringType()),
])

FEED_ARRIVALS = T.StructType([T.StructField("landing_id", T.LongType()), *FEED_ENTRIES.fields])

PAPER_RECORDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("updated", T.TimestampType()),
    T.StructField("categories", T.StringType()),
    T.StructField("primary_category", T.StringType()),
    T.StructField("pdf_url", T.StringType()),
    T.StructField("doi", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("collection_id", T.LongType()),
])

COLLECTION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("mode", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("max_results", T.IntegerType()),
])

KEYWORD_REQUESTS = T.StructType([f for f in COLLECTION_REQUESTS.fields if f.name not in ("mode", "categories")])

HARVEST_BATCHES = T.StructType([
    T.StructField("harvest_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("look_ahead", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("entries_landed", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

BROWSE_REQUESTS = T.StructType([
    T.StructField("browse_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("search", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("cluster_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
])

CATEGORY_LABELS = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("dictionary", T.StringType()),
])

ALLOWED_CATEGORIES = T.StructType([T.StructField("code", T.StringType())])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

TABLES = {
    "feed_entries": FEED_ENTRIES,
    "feed_arrivals": FEED_ARRIVALS,
    "paper_records": PAPER_RECORDS,
    "collection_requests": COLLECTION_REQUESTS,
    "keyword_requests": KEYWORD_REQUESTS,
    "harvest_batches": HARVEST_BATCHES,
    "browse_requests": BROWSE_REQUESTS,
    "category_labels": CATEGORY_LABELS,
    "allowed_categories": ALLOWED_CATEGORIES,
    "stop_words": STOP_WORDS,
}

# The clustering input columns, in the order a paper file carries them.
CLUSTERING_INPUT = ["id", "title", "summary", "primary_category", "authors", "published"]

# Exported result columns of a clustering run.
RESULT_COLUMNS = [
    "id", "title", "summary", "authors", "published", "primary_category", "cluster",
    "combined_text", "cluster_name", "cluster_theme", "cluster_keywords",
]

RESULTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("primary_category", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("combined_text", T.StringType()),
    T.StructField("cluster_name", T.StringType()),
    T.StructField("cluster_theme", T.StringType()),
    T.StructField("cluster_keywords", T.StringType()),
])
