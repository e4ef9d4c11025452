"""Exact quantiles against Spark's own, which gathers all values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quillmap.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.25, 0.5, 0.75, 0.9, 0.95, 1.0]
RNG = random.Random(3)


@pytest.mark.parametrize("values", [
    [1.5],
    [2.0] * 500,
    [0.0] * 900 + [RNG.random() for _ in range(100)],
    [RNG.lognormvariate(0, 6) for _ in range(3001)],
    [1.0, 1.0 + 2**-52, 1.0 + 2**-51, 1e300, -1e300, None],
], ids=["one", "tied", "mostly zero", "skewed", "close and far"])
def test_equal_to_percentile(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    want = df.agg(F.percentile("d", F.array(*map(F.lit, SHARES)))).first()[0]
    assert exact_quantiles(df, "d", SHARES) == pytest.approx(want, rel=1e-15)


def test_no_values(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "d double"), "d", SHARES) is None
