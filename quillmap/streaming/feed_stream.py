"""Incremental ingest of landed feed entries into an upserted newest-version table.

The source folder is read as an append-only file stream with the declared
feed-entry schema.  Each micro-batch is reduced to its newest version per
paper and written under the table folder as `batch_id=<n>`; entries whose id
has no trailing version go to the quarantine folder the same way.  The table
is the newest version per paper over all batch folders (merge on read), so
an older version arriving late never replaces a newer one, whatever the
batch boundaries.

Exactly-once: the stream's checkpoint records which batches committed, and a
batch replayed after a stop rewrites only its own `batch_id=<n>` folder, so
no row is lost or applied twice.

`compact` merges all batches so far into `merged/upto=<n>`, one row per paper.
From the moment that folder is complete, readers take it in place of the
batches it covers; before, they take what was there.  Folders that are no
longer read are left for the table's owner to remove.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quillmap.operators.feed import VERSION_SUFFIX, newest_first, with_version
from quillmap.operators.ranking import first_per_key
from quillmap.sources.files import is_complete, is_folder, subfolders
from quillmap.sources.schemas import FEED_ENTRIES

TABLE_COLUMNS = [
    "paper_id", "version", "entry_id", "fetched_at", "title", "summary", "published", "updated",
    "primary_category",
]

# Extra columns kept in batch folders so that merging can apply the full order.
_MERGE_COLUMNS = ["harvest_id", "query_category", "pdf_url", "doi", "categories", "authors"]


def rejection() -> Column:
    """Why an entry is set aside; null for a versioned one."""
    return F.when(F.col("entry_id").isNull(), F.lit("missing entry id")).when(
        ~F.col("entry_id").rlike(VERSION_SUFFIX), F.lit("unversioned entry id"))


def _write_batch(table_dir: str, quarantine_dir: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("reason", rejection()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = with_version(batch.where("reason IS NULL").drop("reason"))
            newest = first_per_key(good, ["paper_id"], newest_first())
            newest.select(*TABLE_COLUMNS, *_MERGE_COLUMNS).write.mode("overwrite").parquet(
                f"{table_dir}/batch_id={batch_id}"
            )
            batch.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return upsert


def start_ingest(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    schema: T.StructType = FEED_ENTRIES,
) -> StreamingQuery:
    """Start the ingest stream; `available_now` processes what has landed and stops.

    `source` is a folder of Parquet files or a single file.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, source):
        stream = reader.parquet(source)
    else:
        folder, _, name = source.rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(folder or ".")
    writer = stream.writeStream.foreachBatch(_write_batch(table_dir, quarantine_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _live_folders(spark: SparkSession, table_dir: str) -> tuple[list[str], int]:
    """The newest complete merge with the batches after it, and the last batch they hold (-1 for none)."""
    merges = [int(name.partition("=")[2]) for name in subfolders(spark, f"{table_dir}/merged")
              if is_complete(spark, f"{table_dir}/merged/{name}")]
    batches = [int(name.partition("=")[2]) for name in subfolders(spark, table_dir) if name.startswith("batch_id=")]
    upto = max(merges, default=-1)
    live = sorted(b for b in batches if b > upto and is_complete(spark, f"{table_dir}/batch_id={b}"))
    folders = [f"{table_dir}/merged/upto={upto}"] if merges else []
    return folders + [f"{table_dir}/batch_id={b}" for b in live], max([upto, *live])


def read_stored(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows that the table holds as they lie, without merging versions."""
    return spark.read.parquet(*_live_folders(spark, table_dir)[0])


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted table: newest version per paper over every committed batch."""
    return first_per_key(read_stored(spark, table_dir), ["paper_id"], newest_first()).select(*TABLE_COLUMNS)


def compact(spark: SparkSession, table_dir: str) -> None:
    """Store each paper once; does nothing if no batch came since the last time."""
    folders, last = _live_folders(spark, table_dir)
    target = f"{table_dir}/merged/upto={last}"
    if folders and folders != [target]:
        merged = first_per_key(spark.read.parquet(*folders), ["paper_id"], newest_first())
        merged.write.mode("overwrite").parquet(target)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Entries set aside for a missing or malformed entry id, with the reason."""
    return spark.read.parquet(quarantine_dir).drop("batch_id")


def ingest(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    schema: T.StructType = FEED_ENTRIES,
) -> DataFrame:
    """Process everything landed so far, then return the table."""
    query = start_ingest(spark, source, table_dir, quarantine_dir, checkpoint_dir, files_per_batch, schema=schema)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_table(spark, table_dir)
