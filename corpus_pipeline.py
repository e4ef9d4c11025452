"""A training corpus from raw documents: reject, de-duplicate, decontaminate and pack.

Each stage takes all documents that the stage before it kept and is written as
Parquet before the next one starts, so a failed stage can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmap.llm import benchmark_leaks, near_duplicates, packing, passages, quality_model
from quillmap.llm.jobs import LEAST_QUALITY
from quillmap.llm.tokens import tokenizer_file
from quillmap.sources.storage import stored
from quillmap.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.3; those without an id are kept."""
    scores = quality_model.score_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(scores.where(F.col("score") < LEAST_QUALITY).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by five-word shingles with a similarity of 0.8."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that another document keeps; n_chars follows the text."""
    cleaned = passages.remove_repeated_passages(docs)
    touched = F.size("removed") > 0
    return cleaned.withColumn("n_chars", F.when(touched, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2,048: doc_id, piece, start, length, ids, sequence_id, offset."""
    return packing.pack(stored(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")), "pieces"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
