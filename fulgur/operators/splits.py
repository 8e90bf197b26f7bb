"""Splits and trims that depend only on a seed and the keys, never on partitioning or order."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulgur.operators.ranking import seeded_hash, seeded_uniform
from fulgur.session import PROFILE_FILES

# Rows per task, on average, when splits are written. A task sorts its rows, of some 4 kB each, in memory.
ROWS_PER_PARTITION = 10_000


def split_rows(df: DataFrame, keys: Sequence[str], weights: Sequence[float] = (0.8, 0.15, 0.05),
               names: Sequence[str] = ("train", "val", "test"), seed: int = 1337) -> DataFrame:
    """Adds ``split``: each row lands in one share by a seeded uniform number of its key."""
    total = float(sum(weights))
    u = seeded_uniform(seed, *keys)
    expr = None
    acc = 0.0
    for w, n in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, n) if expr is None else expr.when(u < acc, n)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn("split", expr)


def group_assignment(groups: DataFrame, group: str = "daysim", fraction: float = 0.2, seed: int = 1337,
                     names: tuple[str, str] = ("train", "val")) -> DataFrame:
    """Distinct groups (days) to train or val: exactly ``ceil(fraction * n)`` go to val.

    Groups are ranked by a seeded hash of the group value (ties by value). The groups are days of
    a calendar, a table bounded by the span of the data, so ranking them in one task is safe.
    """
    days = groups.select(group).distinct()
    n = days.count()
    n_val = math.ceil(fraction * n)
    w = Window.orderBy(seeded_hash(seed, group), group)
    return days.withColumn("_r", F.row_number().over(w)).select(
        group, F.when(F.col("_r") <= n_val, names[1]).otherwise(names[0]).alias("split")
    )


def split_groups(df: DataFrame, group: str = "daysim", fraction: float = 0.2, seed: int = 1337,
                 names: tuple[str, str] = ("train", "val")) -> DataFrame:
    """Adds ``split``: whole groups go to train or val (see :func:`group_assignment`)."""
    # One row per day of the calendar span: bounded, so broadcast.
    return df.join(F.broadcast(group_assignment(df, group, fraction, seed, names)), group)


def holdout(df: DataFrame, test_year: int, group: str = "daysim", fraction: float = 0.2, seed: int = 1337) -> DataFrame:
    """Test is ``test_year``; the other years split by whole days into train and val.

    One pass over ``df``: the day assignment (built from the days outside the test year) is
    broadcast and joined; days never straddle years, so test rows find no assignment.
    """
    assign = group_assignment(df.filter(F.col("year") != test_year), group, fraction, seed)
    joined = df.join(F.broadcast(assign), group, "left")
    return joined.withColumn(
        "split", F.when(F.col("year") == test_year, F.lit("test")).otherwise(F.col("split"))
    ).select(*df.columns, "split")


def write_splits(df: DataFrame, out_dir: str) -> None:
    """Each split in its own Parquet folder ``<out_dir>/split=<name>``, partitioned by year and
    hour inside it, all in one write; any split folder can be read alone."""
    # Range partitioning led by the folder columns gives each task a contiguous run of rows, so
    # every folder receives few, large files instead of one file from every task. The day and
    # cell after them let one folder's rows span several tasks: there are only a few hundred
    # folders, far fewer than the tasks a large table needs.
    parts = max(1, math.ceil(df.count() / ROWS_PER_PARTITION))
    ordered = df.repartitionByRange(parts, "split", "year", "hour", "daysim", "longitude", "latitude")
    ordered.write.mode("overwrite").options(**PROFILE_FILES).partitionBy("split", "year", "hour").parquet(out_dir)


def trim_to_multiple(df: DataFrame, keys: Sequence[str], m: int = 1024, seed: int = 1337) -> DataFrame:
    """Drops ``n mod m`` rows so that a whole number of batches remains.

    The dropped rows (fewer than ``m``) are those with the largest seeded hash of their key; they
    are found with a global top-k and removed with an anti join against that bounded set.
    """
    n = df.count()
    r = n % m
    if r == 0:
        return df
    h = seeded_hash(seed, *keys)
    drop = df.select(*keys).orderBy(h.desc(), *[F.col(k).desc() for k in keys]).limit(r)
    return df.join(F.broadcast(drop), list(keys), "left_anti")
