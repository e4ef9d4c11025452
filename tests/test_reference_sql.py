"""Each corpus, feature and collection job against its reference SQL, on two folders."""

from __future__ import annotations

import pytest

from quillmap.plans import collection, corpus, features
from quillmap.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows, duck

JOBS = {
    "read_papers": corpus.read_papers,
    "write_papers": corpus.write_papers,
    "clean_text": corpus.clean_text,
    "dedup_titles": corpus.dedup_titles,
    "filter_valid": corpus.filter_valid,
    "prepare_corpus": corpus.prepare_corpus,
    "rejected_records": lambda s, f: corpus.rejected_records(s, f).drop("reason").select("*"),
    "filter_categories": corpus.filter_categories,
    "category_distribution": corpus.category_distribution,
    "category_balance": corpus.category_balance,
    "label_categories": corpus.label_categories,
    "missing_categories": corpus.missing_categories,
    "pending_harvests": collection.pending_harvests,
    "validate_collection_requests": collection.validate_collection_requests,
    "latest_entries": collection.latest_entries,
    "flatten_entries": collection.flatten_entries,
    "normalize_text": features.normalize_text,
    "tokenize": features.tokenize,
    "remove_stop_words": features.remove_stop_words,
    "hashed_tf_portable": features.hashed_tf_portable,
}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    df = JOBS[name](spark, folder)
    sql = REFERENCE_SQL[name]
    if name == "rejected_records":
        df = corpus.rejected_records(spark, folder)
    assert_same_rows(df, duck(folder), sql)
