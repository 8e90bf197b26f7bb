"""Isotonic calibration: scores to probabilities by the best non-decreasing function.

Neighbouring scores whose mean targets fall instead of rising are pooled until all means rise. Spark sorts
the scores into ranges, each range pools its own, and the pools left are pooled once more across the
ranges' borders. Rising means of 0/1 targets are different fractions, so n rows leave at most about
n ** (2/3) pools, and far fewer in practice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.session import ensure_importable

_POOL = "low double, high double, total double, n long"


def pool(rows: Iterable[tuple[float, float, float, int]]) -> list[tuple[float, float, float, int]]:
    """Pools ``(low, high, total, n)``, given in ascending order, until the means ``total / n`` rise."""
    pools: list[tuple[float, float, float, int]] = []
    for low, high, total, n in rows:
        while pools and pools[-1][2] * n >= total * pools[-1][3]:
            low, _, before, count = pools.pop()
            total, n = total + before, n + count
        pools.append((low, high, total, n))
    return pools


def fit_isotonic(rows: DataFrame, score: str, target: str) -> np.ndarray:
    """The fitted function's corners: one row of scores and one of probabilities, both ascending.

    Rows with a null or NaN score or target are left out; without rows there are no corners.
    """
    ensure_importable(rows.sparkSession)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pool(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["low", "high", "total", "n"])

    x, y = F.col(score).cast("double"), F.col(target).cast("double")
    known = rows.select(x.alias("x"), y.alias("y")).filter("x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)")
    scores = known.groupBy("x").agg(F.sum("y").alias("total"), F.count("*").alias("n"))
    ranges = scores.select(F.col("x").alias("low"), F.col("x").alias("high"), "total", "n").orderBy("low").mapInArrow(pooled, _POOL)
    pools = pool(sorted(map(tuple, ranges.toLocalIterator())))
    return np.array([(x, total / n) for low, high, total, n in pools for x in (low, high)]).reshape(-1, 2).T


def apply_isotonic(rows: DataFrame, score: str, corners: np.ndarray, name: str = "probability") -> DataFrame:
    """``rows`` with the fitted probability of each score, linear between corners and constant beyond them.

    It is null for a null or NaN score, and everywhere if there are no corners.
    """
    if not corners.size:
        return rows.withColumn(name, F.lit(None).cast("double"))
    ensure_importable(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(corners)
    place = rows.columns.index(score)

    def probabilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = batch.column(place).to_numpy(zero_copy_only=False).astype(float)
            yield batch.append_column(name, pa.array(np.interp(scores, *shared.value), mask=np.isnan(scores)))

    return rows.mapInArrow(probabilities, rows.drop(name).withColumn(name, F.lit(None).cast("double")).schema)
