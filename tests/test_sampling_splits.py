"""Samples, splits and trims: exact sizes, no repeats, and the same rows however data is partitioned."""

import math

import pytest
from pyspark.sql import functions as F

from fulgur.operators import sampling, splits
from fulgur.schema import POINT


@pytest.fixture(scope="module")
def classed(spark):
    # One class holds most rows (a hot key), one is tiny, and one key appears twice.
    rows = [(i, "TN" if i % 10 else "FP") for i in range(3000)] + [(i, "TP_VC") for i in range(3000, 3007)]
    rows.append((5, "TN"))
    return spark.createDataFrame(rows, "id long, outcome string")


def key_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def test_capped_sample_sizes_and_subset(classed):
    got = sampling.sample_capped(classed, "outcome", ["id", "outcome"], n=50, seed=3)
    sizes = {r["outcome"]: r["count"] for r in got.groupBy("outcome").count().collect()}
    assert sizes == {"TN": 50, "FP": 50, "TP_VC": 7}
    assert got.dropDuplicates(["id", "outcome"]).count() == got.count()
    assert key_set(got, ["id", "outcome"]) <= key_set(classed, ["id", "outcome"])


def test_capped_sample_ignores_partitioning(classed):
    a = sampling.sample_capped(classed, "outcome", ["id", "outcome"], n=40, seed=9)
    b = sampling.sample_capped(classed.repartition(7, "id"), "outcome", ["id", "outcome"], n=40, seed=9)
    c = sampling.sample_capped(classed, "outcome", ["id", "outcome"], n=40, seed=10)
    assert key_set(a, ["id", "outcome"]) == key_set(b, ["id", "outcome"])
    assert key_set(a, ["id", "outcome"]) != key_set(c, ["id", "outcome"])


def test_balanced_sample_uses_smallest_class(classed):
    got = sampling.sample_balanced(classed, "outcome", ["id", "outcome"], seed=1)
    sizes = {r["outcome"]: r["count"] for r in got.groupBy("outcome").count().collect()}
    assert sizes == {"TN": 7, "FP": 7, "TP_VC": 7}


def test_profile_sample_keeps_whole_profiles(spark):
    rows = [(f"2020-06-01 {h:02d}:00:00", lon / 4, 46.0, lvl, float(lvl)) for h in range(6) for lon in range(4)
            for lvl in range(64, 138)]
    levels = spark.createDataFrame(rows, "ts string, longitude double, latitude double, level int, t double") \
        .withColumn("ts", F.to_timestamp("ts"))
    got = sampling.sample_profiles(levels, POINT, n=5, seed=2)
    per = got.groupBy(*POINT).count().collect()
    assert len(per) == 5 and all(r["count"] == 74 for r in per)
    more = sampling.sample_profiles(levels, POINT, n=1000, seed=2)
    assert more.count() == levels.count()


def test_row_split_shares_are_seeded_and_stable(spark):
    df = spark.range(20_000).withColumnRenamed("id", "k")
    a = splits.split_rows(df, ["k"], seed=4)
    shares = {r["split"]: r["count"] / 20_000 for r in a.groupBy("split").count().collect()}
    assert shares["train"] == pytest.approx(0.80, abs=0.02)
    assert shares["val"] == pytest.approx(0.15, abs=0.02)
    assert shares["test"] == pytest.approx(0.05, abs=0.01)
    b = splits.split_rows(df.repartition(3), ["k"], seed=4)
    assert key_set(a, ["k", "split"]) == key_set(b, ["k", "split"])


def test_holdout_keeps_days_whole_and_holds_out_the_year(spark):
    rows = []
    for year in (2018, 2019, 2020):
        for day in range(1, 11):
            for hour in (0, 12, 23):
                for lon in (8.0, 8.25):
                    rows.append((lon, year, 6, day, hour, year * 1000 + day))
    df = spark.createDataFrame(rows, "longitude double, year int, month int, day int, hour int, daysim int")
    out = splits.holdout(df, 2020, "daysim", fraction=0.2, seed=5).collect()
    assert len(out) == len(rows)
    assert all((r["split"] == "test") == (r["year"] == 2020) for r in out)
    per_day = {}
    for r in out:
        per_day.setdefault(r["daysim"], set()).add(r["split"])
    assert all(len(s) == 1 for s in per_day.values())
    val_days = sum(1 for s in per_day.values() if s == {"val"})
    assert val_days == math.ceil(0.2 * 20)


@pytest.mark.parametrize("n", [2048, 2500, 1023])
def test_trim_leaves_whole_batches(spark, n):
    df = spark.range(n).withColumnRenamed("id", "k").withColumn("x", F.col("k") * 2)
    got = splits.trim_to_multiple(df, ["k"], m=1024, seed=6)
    c = got.count()
    assert c % 1024 == 0 and c == n - n % 1024
    assert key_set(got, ["k"]) <= key_set(df, ["k"])
    again = splits.trim_to_multiple(df.repartition(5), ["k"], m=1024, seed=6)
    assert key_set(again, ["k"]) == key_set(got, ["k"])


@pytest.mark.parametrize("n", [7, 50, 280])
def test_threshold_sample_equals_ranked_sample(classed, n):
    ranked = sampling.sample_capped(classed, "outcome", ["id", "outcome"], n=n, seed=3)
    cut = sampling.sample_by_threshold(classed, "outcome", ["id", "outcome"], n=n, seed=3)
    coarse = sampling.sample_by_threshold(classed, "outcome", ["id", "outcome"], n=n, seed=3, accuracy=20)
    want = key_set(ranked, ["id", "outcome"])
    assert key_set(cut, ["id", "outcome"]) == want
    assert key_set(coarse, ["id", "outcome"]) == want
    assert cut.count() == ranked.count() == coarse.count()


def test_balanced_sample_of_large_classes_uses_threshold_path(classed):
    a = sampling.sample_balanced(classed, "outcome", ["id", "outcome"], seed=2)
    b = sampling.sample_balanced(classed, "outcome", ["id", "outcome"], seed=2, ranked_rows=1)
    assert key_set(a, ["id", "outcome"]) == key_set(b, ["id", "outcome"])
