"""Small builders shared by the unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quillmap.sources.schemas import PAPER_RECORDS

T0 = dt.datetime(2024, 1, 1, 12, 0, 0, 123456)


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Paper records from partial dicts; missing fields are null."""
    names = PAPER_RECORDS.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, PAPER_RECORDS)


def long_text(n: int, word: str = "data") -> str:
    """A summary of exactly n characters."""
    s = (word + " ") * (n // (len(word) + 1) + 1)
    return s[:n]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, signed result (brute-force reference)."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed & mask
    nblocks = len(data) // 4
    for i in range(nblocks):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15)
        h ^= (k * c2) & mask
        h = (rotl(h, 13) * 5 + 0xE6546B64) & mask
    tail, k = data[4 * nblocks:], 0
    for i in reversed(range(len(tail))):
        k ^= tail[i] << (8 * i)
    if tail:
        h ^= (rotl((k * c1) & mask, 15) * c2) & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h
