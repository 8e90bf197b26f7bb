"""Statistics of level variables over distinct rows, against NumPy."""

import math

import numpy as np
from pyspark.sql import functions as F

from fulgur.operators.features import level_moments
from fulgur.sources.tables import Tables


def check(rows, got, variables):
    for v in variables:
        x = np.array([r[v] for r in rows if r[v] is not None], dtype=np.float64)
        want = (x.min(), x.max(), x.mean(), x.std()) if len(x) else (None,) * 4
        for name, value in zip(("min", "max", "mean", "std"), want, strict=True):
            assert got[v][name] == value or math.isclose(got[v][name], value, rel_tol=1e-9), (v, name)


def test_repeats_count_once_for_every_variable(spark, tiny):
    levels = Tables(spark, tiny).model_levels(dedupe=False)
    distinct = levels.dropDuplicates(["ts", "longitude", "latitude", "level"])
    assert distinct.count() < levels.count()
    variables = ["ciwc", "clwc", "crwc", "cswc", "q", "t", "u", "v", "w"]
    check(distinct.collect(), {r["data_var"]: r for r in level_moments(levels).collect()}, variables)


def test_rows_that_make_up_most_of_the_table_and_missing_values(spark):
    # Made-up rows: two are repeated a thousand times, one variable has no value at all.
    rows = spark.range(40).select(
        F.timestamp_seconds(F.col("id") * 3600).alias("ts"), F.lit(9.0).alias("longitude"), F.lit(46.0).alias("latitude"),
        F.lit(64).alias("level"), (F.col("id") * 1e-7).alias("q"), F.when(F.col("id") % 3 > 0, 250 + F.col("id")).alias("t"),
        F.lit(None).cast("double").alias("w"),
    )
    repeated = rows.union(rows.filter("t = 289 OR t = 255").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(1000)))).drop("n"))
    got = {r["data_var"]: r for r in level_moments(repeated, ["q", "t", "w"]).collect()}
    check(rows.collect(), got, ["q", "t", "w"])

