"""Reference SQL (DuckDB dialect) stating what the corpus, feature and
collection jobs return, over tables registered as views under their names.

Tests run these statements with DuckDB on the same Parquet tables and compare
the results with the Spark jobs as multisets.  They are specifications, kept
plain rather than fast.
"""

from __future__ import annotations

PAPER_COLUMNS = (
    "id, title, summary, authors, published, updated, categories, primary_category, "
    "pdf_url, doi, search_keyword, collection_id"
)

# Every column ascending with nulls first, id first: the 'first record' order.
FIRST_RECORD_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in PAPER_COLUMNS.split(", "))

# White space: the Unicode White_Space property plus U+001C..U+001F.
_WS = r"[\s\x0b\x{85}\p{Z}\x1c-\x1f]+"


def _clean(col: str) -> str:
    inner = f"regexp_replace(coalesce({col}, ''), '<[^>]+>', '', 'g')"
    return f"trim(regexp_replace({inner}, '{_WS}', ' ', 'g'), ' ')"


CLEAN_TEXT_SQL = f"""
SELECT id, {_clean('title')} AS title, {_clean('summary')} AS summary, authors, published, updated,
       categories, primary_category, pdf_url, doi, search_keyword, collection_id
FROM paper_records
"""

DEDUP_TITLES_SQL = f"""
SELECT {PAPER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY {FIRST_RECORD_ORDER}) AS rn
  FROM ({CLEAN_TEXT_SQL})
) WHERE rn = 1
"""


def _valid(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return (
        f"{p}title IS NOT NULL AND {p}summary IS NOT NULL "
        f"AND regexp_replace({p}title, '{_WS}', '', 'g') <> '' "
        f"AND regexp_replace({p}summary, '{_WS}', '', 'g') <> '' "
        f"AND length({p}summary) >= 100"
    )


FILTER_VALID_SQL = f"SELECT * FROM ({CLEAN_TEXT_SQL}) WHERE {_valid()}"

PREPARE_CORPUS_SQL = f"SELECT * FROM ({DEDUP_TITLES_SQL}) WHERE {_valid()}"

REJECTED_RECORDS_SQL = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY {FIRST_RECORD_ORDER}) AS rn
  FROM ({CLEAN_TEXT_SQL})
)
SELECT {PAPER_COLUMNS},
  CASE WHEN rn > 1 THEN 'duplicate title'
       WHEN regexp_replace(title, '{_WS}', '', 'g') = '' THEN 'missing title'
       WHEN regexp_replace(summary, '{_WS}', '', 'g') = '' THEN 'missing summary'
       ELSE 'short summary' END AS reason
FROM c
WHERE rn > 1 OR NOT ({_valid()})
"""

FILTER_CATEGORIES_SQL = """
SELECT * FROM paper_records WHERE primary_category IN (SELECT code FROM allowed_categories)
"""

READ_PAPERS_SQL = "SELECT id, title, summary, primary_category, authors, published FROM paper_records"

WRITE_PAPERS_SQL = f"SELECT {PAPER_COLUMNS} FROM paper_records"

CATEGORY_DISTRIBUTION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, primary_category ASC) AS INTEGER) AS rank,
       primary_category AS category, count(*) AS count
FROM ({PREPARE_CORPUS_SQL}) WHERE primary_category IS NOT NULL
GROUP BY primary_category
"""

CATEGORY_BALANCE_SQL = f"""
SELECT min(count) AS min_count, max(count) AS max_count, avg(count) AS mean_count,
       stddev_samp(count) AS std_count
FROM ({CATEGORY_DISTRIBUTION_SQL})
"""

LABEL_CATEGORIES_SQL = """
WITH codes AS (SELECT DISTINCT primary_category AS code FROM paper_records WHERE primary_category IS NOT NULL),
     lab AS (SELECT code, max(label) AS label FROM category_labels WHERE dictionary = 'results_page' GROUP BY code)
SELECT codes.code, coalesce(lab.label, codes.code) AS label FROM codes LEFT JOIN lab USING (code)
"""

MISSING_CATEGORIES_SQL = """
WITH wanted AS (
  SELECT DISTINCT request_id, unnest(categories) AS category
  FROM collection_requests WHERE mode IN ('category', 'primary')
)
SELECT request_id, category FROM wanted w
WHERE category IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM paper_records p WHERE p.collection_id = w.request_id AND p.primary_category = w.category)
"""

PENDING_HARVESTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, category ORDER BY started_at DESC, harvest_id DESC) AS rn,
         count(*) OVER (PARTITION BY request_id, category) AS attempts,
         sum(coalesce(entries_landed, 0)) OVER (PARTITION BY request_id, category) AS landed
  FROM harvest_batches
)
SELECT request_id, category, harvest_id AS last_harvest_id, status AS last_status, error AS last_error,
       attempts, CAST(landed AS BIGINT) AS landed
FROM ranked WHERE rn = 1 AND status <> 'completed'
"""

VALIDATE_COLLECTION_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM collection_requests),
     s AS (SELECT request_id, mode,
                  coalesce(len(categories), 0) AS n_cats, coalesce(len(keywords), 0) AS n_kws, max_results
           FROM r)
SELECT request_id, mode,
       CAST(CASE WHEN mode = 'keywords' THEN n_kws ELSE n_cats END AS INTEGER) AS n_items,
       reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE
    WHEN mode IN ('category', 'primary') AND n_cats = 0 THEN 'no categories'
    WHEN mode IN ('category', 'primary') AND n_cats > 35 THEN 'too many categories'
    WHEN mode = 'keywords' AND n_kws = 0 THEN 'no keywords'
    WHEN mode NOT IN ('category', 'primary', 'keywords') THEN 'unknown mode'
    WHEN max_results IS NULL OR max_results <= 0 THEN 'bad max_results'
  END AS reason FROM s)
"""

LATEST_ENTRIES_SQL = """
WITH v AS (
  SELECT regexp_replace(entry_id, 'v[0-9]+$', '') AS paper_id,
         TRY_CAST(nullif(regexp_extract(entry_id, 'v([0-9]+)$', 1), '') AS INTEGER) AS version, *
  FROM feed_entries
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY version DESC NULLS LAST, updated DESC NULLS LAST,
      fetched_at DESC NULLS LAST, harvest_id DESC NULLS LAST, title ASC NULLS FIRST, summary ASC NULLS FIRST,
      entry_id NULLS FIRST, query_category NULLS FIRST, published NULLS FIRST, primary_category NULLS FIRST,
      pdf_url NULLS FIRST, doi NULLS FIRST) AS rn
  FROM v
) WHERE rn = 1
"""

FLATTEN_ENTRIES_SQL = """
SELECT entry_id AS id, title, summary,
       CASE WHEN authors IS NULL THEN NULL
            ELSE array_to_string(list_filter(list_transform(authors, lambda a: a.name), lambda n: n IS NOT NULL), ', ') END
         AS authors,
       published, updated,
       CASE WHEN categories IS NULL THEN NULL ELSE array_to_string(categories, ', ') END AS categories,
       primary_category, pdf_url, doi
FROM feed_entries
"""

NORMALIZED_TEXT_SQL = f"""
SELECT id, title, trim(regexp_replace(lower(concat_ws(' ', title, summary)), '[^a-z]+', ' ', 'g')) AS combined_text
FROM ({PREPARE_CORPUS_SQL})
"""

TOKENS_SQL = f"SELECT id, title, regexp_extract_all(combined_text, '[a-z]{{3,}}') AS words FROM ({NORMALIZED_TEXT_SQL})"

FILTERED_TOKENS_SQL = f"""
SELECT t.id, t.title, list_filter(t.words, lambda w: NOT list_contains(s.l, w)) AS filtered_words
FROM ({TOKENS_SQL}) t, (SELECT list(word) AS l FROM stop_words) s
"""

PORTABLE_HASHED_TF_SQL = f"""
SELECT title, CAST((('0x' || substr(md5(w), 1, 8))::BIGINT) % 3000 AS INTEGER) AS bucket, CAST(count(*) AS DOUBLE) AS tf
FROM (SELECT title, unnest(filtered_words) AS w FROM ({FILTERED_TOKENS_SQL}))
GROUP BY 1, 2
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "read_papers": READ_PAPERS_SQL,
    "write_papers": WRITE_PAPERS_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "dedup_titles": DEDUP_TITLES_SQL,
    "filter_valid": FILTER_VALID_SQL,
    "prepare_corpus": PREPARE_CORPUS_SQL,
    "rejected_records": REJECTED_RECORDS_SQL,
    "filter_categories": FILTER_CATEGORIES_SQL,
    "category_distribution": CATEGORY_DISTRIBUTION_SQL,
    "category_balance": CATEGORY_BALANCE_SQL,
    "label_categories": LABEL_CATEGORIES_SQL,
    "missing_categories": MISSING_CATEGORIES_SQL,
    "pending_harvests": PENDING_HARVESTS_SQL,
    "validate_collection_requests": VALIDATE_COLLECTION_REQUESTS_SQL,
    "latest_entries": LATEST_ENTRIES_SQL,
    "flatten_entries": FLATTEN_ENTRIES_SQL,
    "normalize_text": NORMALIZED_TEXT_SQL,
    "tokenize": TOKENS_SQL,
    "remove_stop_words": FILTERED_TOKENS_SQL,
    "hashed_tf_portable": PORTABLE_HASHED_TF_SQL,
}
