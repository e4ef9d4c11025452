"""Paper record and result files: Parquet by default, headed CSV for interchange.

CSV is written RFC-4180 style (fields quoted when needed, quotes doubled, no
backslash escaping) with microsecond timestamps, and read back with the
declared schema and multi-line records, so commas, quotes, newlines,
backslashes, 'NA' and non-ASCII text all survive a round trip.  Nulls are
written as empty unquoted fields and empty strings as "", so the two stay
apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillmap.sources.files import is_below
from quillmap.sources.schemas import CLUSTERING_INPUT, PAPER_RECORDS, RESULT_COLUMNS, RESULTS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


# Spark's CSV reader maps a quoted empty field to its `emptyValue` and an
# unquoted one to null; reading quoted empties as this marker and mapping it
# back to '' keeps empty strings and nulls apart.
EMPTY_MARKER = "\ue000empty\ue000"


def _csv_write_options() -> dict[str, str]:
    return {k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")} | {
        "quoteAll": "false", "emptyValue": '""',
    }


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARKER).schema(schema).csv(path)
    strings = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({
        c: F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c)) for c in strings
    })


def _source_columns(spark: SparkSession, path: str, fmt: str) -> list[str]:
    if fmt == "parquet":
        return spark.read.parquet(path).columns
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path).columns
    raise ValueError(f"unknown format {fmt!r}")


def read_records(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType = PAPER_RECORDS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a record folder with the declared `schema`, keeping `columns`.

    Only columns that the source actually holds are returned (none is
    invented).  A missing path or a source without rows raises an error.
    """
    present = set(_source_columns(spark, path, fmt))
    wanted = [f for f in schema.fields if f.name in present and (columns is None or f.name in columns)]
    if fmt == "parquet":
        df = spark.read.schema(T.StructType(wanted)).parquet(path)
    else:
        full = [f if f.name in present else T.StructField(f.name, T.StringType()) for f in schema.fields]
        header = _source_columns(spark, path, fmt)
        by_name = {f.name: f for f in full}
        csv_schema = T.StructType([by_name.get(c, T.StructField(c, T.StringType())) for c in header])
        df = _read_csv(spark, path, csv_schema).select(*[f.name for f in wanted])
    if columns is not None:
        df = df.select(*[c for c in columns if c in {f.name for f in wanted}])
    if df.isEmpty():
        raise ValueError(f"no rows in {path}")
    return df


def read_papers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The clustering input columns (id, title, summary, primary_category, authors, published)."""
    return read_records(spark, path, fmt, PAPER_RECORDS, CLUSTERING_INPUT)


def write_records(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                  partition_by: Sequence[str] = ()) -> None:
    """Write rows as a folder of Parquet or headed CSV files (no index column).

    `mode` is Spark's save mode; pass "overwrite" to replace what is there.
    Rows that come from the target folder itself can't replace it.
    """
    if mode == "overwrite" and is_below(df.sparkSession, df.inputFiles(), path):
        raise ValueError(f"{path} is read by the rows that would replace it")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.option("compression", "zstd").parquet(path)
    elif fmt == "csv":
        writer.options(**_csv_write_options()).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_papers(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """Write paper records and return the folder read back with the declared schema."""
    write_records(df, path, fmt, mode)
    return read_records(df.sparkSession, path, fmt, PAPER_RECORDS)


def write_results(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                  partition_by_cluster: bool = False) -> DataFrame:
    """Export the labelled corpus (result columns only) and return it read back.

    Distance and outlier flags are not exported.  With `partition_by_cluster`
    the folder is partitioned by cluster, so a reader of one cluster prunes
    the rest.
    """
    out = df.select(*RESULT_COLUMNS)
    write_records(out, path, fmt, mode, ("cluster",) if partition_by_cluster else ())
    return read_results(df.sparkSession, path, fmt)


def read_results(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an exported results folder with the declared result schema."""
    if fmt == "parquet":
        df = spark.read.schema(RESULTS).parquet(path)
    else:
        df = _read_csv(spark, path, RESULTS)
    return df.select(*RESULT_COLUMNS).withColumn("cluster", F.col("cluster").cast("int"))
