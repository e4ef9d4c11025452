"""Corpus jobs over a folder of tables: load, clean, prepare, describe.

Every function takes (spark, folder) and reads the tables it needs from the
folder (`<folder>/<table>.parquet`).  The prepared corpus has one row per
cleaned title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmap.operators import cleaning, naming, selection, stats
from quillmap.sources import papers
from quillmap.sources.schemas import PAPER_RECORDS
from quillmap.sources.storage import work_folder
from quillmap.sources.tables import read_table, table_path


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw paper records of the folder."""
    return read_table(spark, folder, "paper_records")


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared clustering corpus (clean, first per title, valid)."""
    return cleaning.prepare_corpus(records(spark, folder))


def read_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the paper records with the declared schema, clustering input columns only."""
    return papers.read_papers(spark, table_path(folder, "paper_records"), "parquet")


def write_papers(spark: SparkSession, folder: str, out: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write every paper record to a folder (headed CSV by default), replacing what is there, and read it back."""
    target = out or work_folder(spark, "papers")
    df = records(spark, folder).select(*PAPER_RECORDS.fieldNames())
    return papers.write_papers(df, target, fmt, mode="overwrite")


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with cleaned title and summary."""
    return cleaning.clean_text(records(spark, folder))


def dedup_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The first cleaned record of each title."""
    return cleaning.dedup_titles(cleaning.clean_text(records(spark, folder)))


def filter_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records with a usable title and summary."""
    return cleaning.filter_valid(cleaning.clean_text(records(spark, folder)))


def prepare_corpus(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clustering corpus and the rejected records, and return the corpus."""
    paths = prepare_corpus_job(spark, folder, out or work_folder(spark, "corpus"))
    return spark.read.parquet(paths["corpus"])


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record the corpus preparation drops, with the reason."""
    return cleaning.rejected_records(records(spark, folder))


def prepare_corpus_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write the corpus and the rejected records under `out`; return their paths.

    Earlier contents of the two folders are replaced.
    """
    raw = records(spark, folder)
    paths = {"corpus": f"{out}/corpus", "rejected": f"{out}/rejected_records"}
    papers.write_records(cleaning.prepare_corpus(raw), paths["corpus"], mode="overwrite")
    papers.write_records(cleaning.rejected_records(raw), paths["rejected"], mode="overwrite")
    return paths


def filter_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose primary category is on the allow-list."""
    return selection.filter_categories(records(spark, folder), read_table(spark, folder, "allowed_categories"))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus papers per primary category, largest first."""
    return stats.category_distribution(corpus(spark, folder))


def category_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of corpus papers over primary categories."""
    return stats.category_balance(corpus(spark, folder))


def label_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Display label for every primary category code of the records."""
    return naming.label_categories(records(spark, folder), read_table(spark, folder, "category_labels"))


def missing_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Requested codes that no collected record of the request has as primary."""
    reqs = read_table(spark, folder, "collection_requests")
    return stats.missing_categories(reqs, records(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(category, count) of the corpus, unordered."""
    return stats.category_counts(corpus(spark, folder)).select("category", F.col("count"))
