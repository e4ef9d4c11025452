"""Jobs over a folder of tables, one function (spark, folder) for each result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmap.llm import (
    benchmark_leaks,
    languages,
    lexical_search,
    licence_notices,
    near_duplicates,
    packing,
    passages,
    quality_model,
    quality_rules,
    shards,
    token_counts,
    vector_codes,
)
from quillmap.llm.tokens import tokenizer_file
from quillmap.sources.storage import stored
from quillmap.sources.tables import read_table

CONTEXT_TOKENS = 1024
LEAST_QUALITY = 0.3


def _part(parts: int) -> Column:
    """A fixed number below `parts` for each doc_id, which sets documents aside for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that another document keeps, and the spans removed."""
    cleaned = passages.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.withColumn("removed_chars", F.aggregate("removed", F.lit(0), lambda n, s: n + s["length"]))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and the verdict of the learned quality rules."""
    judged = quality_rules.judge_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by two-word shingles with a similarity of 0.8."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=2, percent=80)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go in sequences of 2,048, with a checksum of the tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, small edits included."""
    return benchmark_leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without a quarter of the documents, which are marked as held out."""
    documents = read_table(spark, folder, "documents")
    found = languages.identify_languages(documents, documents.where(_part(4) != 2))
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned without a fifth of the labels, whose documents are marked as held out."""
    scored = quality_model.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(_part(5) != 0))
    return scored.select(
        "doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents."""
    return licence_notices.find_notices(read_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal size."""
    placed = shards.assign_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error and the error of its label."""
    codes = stored(vector_codes.compress(read_table(spark, folder, "embeddings")), "codes")
    return vector_codes.label_errors(codes).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
