"""Looking at folders on any filesystem that Spark reads."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is there and is a folder."""
    where, files = _status(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`; none if it is not there."""
    where, files = _status(spark, path)
    if not files.exists(where):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(where) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing the folder."""
    where, files = _status(spark, path)
    return files.exists(spark._jvm.org.apache.hadoop.fs.Path(where, "_SUCCESS"))


def is_below(spark: SparkSession, files: Iterable[str], path: str) -> bool:
    """Whether one of Spark's input files is `path` or lies in it."""
    where, system = _status(spark, path)
    target = system.makeQualified(where).toUri().getPath()
    return any(f"{unquote(urlsplit(f).path)}/".startswith(f"{target}/") for f in files)


def replace_folder(spark: SparkSession, path: str, new: str) -> str:
    """Put the complete folder `new` in the place of `path` and return where the former folder is now.

    Only names change, so a stop at any moment leaves both folders whole; the
    former one stays for its owner to remove.
    """
    former = f"{path.rstrip('/')}-before-{uuid.uuid4().hex}"
    (old, files), place, source = _status(spark, path), spark._jvm.org.apache.hadoop.fs.Path(former), _status(spark, new)[0]
    if not files.rename(old, place):
        raise OSError(f"{path} can't be set aside")
    if not files.rename(source, old):
        files.rename(place, old)
        raise OSError(f"{new} can't take the place of {path}")
    return former
