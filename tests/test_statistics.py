"""Statistics without a SQL statement, checked against brute-force NumPy on rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fulgur.operators import verification
from fulgur.operators.summaries import kernel_density, welch_columns


def welch(spark, a, b):
    rows = [("A", float(x)) for x in a] + [("B", float(x)) for x in b]
    df = spark.createDataFrame(rows, "g string, s double")
    ga, gb = F.col("g") == "A", F.col("g") == "B"
    agg = df.agg(
        F.avg(F.when(ga, F.col("s"))).alias("ma"), F.var_samp(F.when(ga, F.col("s"))).alias("va"),
        F.count_if(ga).cast("double").alias("na"),
        F.avg(F.when(gb, F.col("s"))).alias("mb"), F.var_samp(F.when(gb, F.col("s"))).alias("vb"),
        F.count_if(gb).cast("double").alias("nb"),
    )
    cols = welch_columns(F.col("ma"), F.col("va"), F.col("na"), F.col("mb"), F.col("vb"), F.col("nb"))
    return agg.select(*[v.alias(k) for k, v in cols.items()]).collect()[0]


def test_welch_worked_example(spark):
    r = welch(spark, [3, 5], [0, 2])
    assert r["t"] == pytest.approx(2.12132, abs=1e-5)
    assert r["dof"] == pytest.approx(2.0, abs=1e-9)
    assert r["p_value"] == pytest.approx(0.083975, abs=1e-6)


def test_welch_negative_t_and_degenerate_groups(spark):
    r = welch(spark, [0, 2], [3, 5])
    assert r["t"] == pytest.approx(-2.12132, abs=1e-5)
    assert r["p_value"] == pytest.approx(1 - 0.083975, abs=1e-6)
    # A group with a single case, and two constant groups, give no test.
    assert welch(spark, [1], [0, 2])["t"] is None
    assert welch(spark, [1, 1], [0, 0])["p_value"] is None


def test_welch_matches_brute_force_on_random_groups(spark):
    rng = np.random.default_rng(7)
    a, b = rng.normal(1.0, 2.0, 40), rng.normal(0.0, 1.0, 25)
    r = welch(spark, a, b)
    sa, sb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(sa + sb)
    dof = (sa + sb) ** 2 / (sa**2 / (len(a) - 1) + sb**2 / (len(b) - 1))
    assert r["t"] == pytest.approx(t, rel=1e-9)
    assert r["dof"] == pytest.approx(dof, rel=1e-9)
    # P(T > t) by numerical integration of Student's density.
    xs = np.linspace(t, t + 60.0, 400_001)
    c = math.gamma((dof + 1) / 2) / (math.sqrt(dof * math.pi) * math.gamma(dof / 2))
    dens = c * (1 + xs**2 / dof) ** (-(dof + 1) / 2)
    p = float(np.sum((dens[1:] + dens[:-1]) / 2 * np.diff(xs)))
    assert r["p_value"] == pytest.approx(p, abs=1e-6)


def test_kernel_density_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    values = {"TN": list(rng.uniform(0, 0.3, 50)), "FP": list(rng.uniform(0.2, 0.9, 12)) + [0.5, 0.5]}
    rows = [(k, float(v)) for k, vs in values.items() for v in vs]
    rows += [("FP", None), ("TP_VC", 0.9), ("TP_VC", 0.9)]  # a null, and a class with one distinct value
    df = spark.createDataFrame(rows, "outcome string, output double")
    got = {(r["outcome"], r["point"]): (r["x"], r["density"])
           for r in kernel_density(df, "outcome", "output", points=20).collect()}
    assert {k[0] for k in got} == {"TN", "FP"}
    for name, vs in values.items():
        v = np.asarray(vs)
        h = v.std(ddof=1) * len(v) ** -0.2
        grid = np.linspace(v.min(), v.max(), 20)
        dens = np.exp(-(((grid[:, None] - v[None, :]) / h) ** 2) / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
        for i in range(20):
            x, d = got[(name, i)]
            assert x == pytest.approx(grid[i], rel=1e-9, abs=1e-12)
            assert d == pytest.approx(dens[i], rel=1e-9)


def test_approximate_calibration_threshold_is_close_to_exact(spark):
    rng = np.random.default_rng(11)
    n = 20_000
    scores = np.round(rng.beta(0.5, 8.0, n), 3)  # rounded, so many ties
    target = (rng.random(n) < scores).astype(float)
    rows = [("val", float(s), float(t)) for s, t in zip(scores, target)]
    df = spark.createDataFrame(rows, "split string, output double, target double").repartition(5)
    exact = verification.calibration_thresholds(df).collect()[0]
    approx = verification.approx_calibration_thresholds(df, accuracy=10_000).collect()[0]
    # The exact threshold is NumPy's linearly interpolated quantile at the observed negative share.
    assert exact["threshold"] == pytest.approx(np.quantile(scores, 1.0 - target.mean()), abs=1e-12)
    assert approx["positive_rate"] == pytest.approx(target.mean())
    srt = np.sort(scores)
    rank_exact = np.searchsorted(srt, exact["threshold"], side="left") / n
    lo = np.searchsorted(srt, approx["threshold"], side="left") / n
    hi = np.searchsorted(srt, approx["threshold"], side="right") / n
    # Rank error of the sketch is at most 1/accuracy; ties widen the admissible rank range.
    assert lo - 1e-3 <= rank_exact <= hi + 1e-3


@pytest.mark.parametrize("single_task_rows", [10**9, 50])
def test_exact_quantiles_match_numpy_on_both_paths(spark, single_task_rows):
    from fulgur.operators.ranking import exact_quantiles

    rng = np.random.default_rng(5)
    a = np.round(rng.normal(0, 1, 3000), 2)
    b = np.concatenate([np.full(1500, 0.25), rng.uniform(0, 1, 300)])  # one value holds most rows
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    fractions = {"a": 0.9731, "b": 0.3, "c": 0.5}
    got = exact_quantiles(df, "g", "v", fractions, single_task_rows=single_task_rows)
    assert got["c"] is None
    assert got["a"] == pytest.approx(np.quantile(a, 0.9731), abs=1e-12)
    assert got["b"] == pytest.approx(np.quantile(b, 0.3), abs=1e-12)


def test_exact_quantile_of_a_hot_value_needs_no_sort(spark):
    from fulgur.operators.ranking import exact_quantiles

    rng = np.random.default_rng(8)
    b = np.concatenate([np.full(4000, 0.5), rng.uniform(0, 1, 2000)])  # two thirds of rows share one score
    df = spark.createDataFrame([("b", float(x)) for x in b], "g string, v double").repartition(3)
    for f in (0.2, 0.5, 0.61, 0.9):
        got = exact_quantiles(df, "g", "v", {"b": f}, single_task_rows=100)
        assert got["b"] == pytest.approx(np.quantile(b, f), abs=1e-12)


@pytest.mark.parametrize("accuracy,single_task_rows", [(10_000, 10**9), (10_000, 100), (50, 100)])
def test_grouped_quantiles_match_numpy(spark, accuracy, single_task_rows):
    from fulgur.operators.ranking import grouped_quantiles

    rng = np.random.default_rng(12)
    groups = {
        ("a", 1): np.round(rng.normal(0, 1, 5000), 3),
        ("a", 2): np.concatenate([np.full(3000, 7.0), rng.uniform(0, 10, 1000)]),  # a hot value
        ("b", 1): np.array([4.0]),
        ("b", 2): np.array([1.0, 3.0]),
    }
    rows = [(g, h, float(x)) for (g, h), xs in groups.items() for x in xs]
    rows += [("a", 1, None), ("b", 2, float("nan")), ("c", 9, None)]  # nulls and NaN are skipped
    df = spark.createDataFrame(rows, "g string, h int, x double").repartition(6)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {(r["g"], r["h"]): r for r in grouped_quantiles(df, ["g", "h"], "x", probs, accuracy=accuracy,
                                                                     single_task_rows=single_task_rows).collect()}
    assert set(got) == set(groups)
    for key, xs in groups.items():
        assert got[key]["n"] == len(xs)
        for j, p in enumerate(probs):
            assert got[key][f"q{j}"] == pytest.approx(np.quantile(xs, p), abs=1e-12), (key, p)
