"""Attribution layouts and long forms: exact round trips and brute-force checks over the tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fulgur.functions.profiles import cloud_relative_height, ordinal_decode, ordinal_encode
from fulgur.plans import attribution
from fulgur.schema import KEY, LEVEL_VARS
from fulgur.session import scratch_path
from fulgur.sources.tables import Tables

SHAP = [f"{v}_shapval" for v in LEVEL_VARS]
SCALAR = ["longitude_shapval", "latitude_shapval", "hour_shapval", "dayofyear_shapval", "topography_shapval"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} folder")
    return str(path)


def as_key(row):
    return tuple(row[k] for k in KEY)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_wide_layout_round_trip(spark, folder):
    raw = Tables(spark, folder).attributions()
    wide = attribution.wide_attribution_layout(spark, folder)
    assert len(wide.columns) == len(KEY) + len(SCALAR) + 5 + 9 * 74
    back = {as_key(r): r for r in attribution.attributions_from_wide(wide).collect()}
    orig = raw.collect()
    assert len(back) == len(orig)
    for r in orig:
        b = back[as_key(r)]
        for c in SHAP:
            assert len(b[c]) == len(r[c]) and all(same(x, y) for x, y in zip(b[c], r[c]))
        for c in SCALAR + ["shap_base_value", "output", "flash"]:
            assert same(b[c], r[c])


def test_stored_attributions_read_back_unchanged(spark, folder):
    out = scratch_path(spark, "stored-attributions-test")
    got = {as_key(r): r for r in attribution.store_attributions(spark, folder, out_dir=out).collect()}
    orig = Tables(spark, folder).attributions().collect()
    assert len(got) == len(orig)
    for r in orig:
        g = got[as_key(r)]
        total = sum(float(x) for c in SHAP for x in r[c] if x is not None)
        total += sum(float(r[c]) for c in SCALAR if r[c] is not None)
        assert g["shap_sum"] == pytest.approx(total, rel=1e-9, abs=1e-9)
        assert g["output"] == r["output"] and g["flash"] == r["flash"]
    # A filter on hour prunes partition folders instead of reading every file.
    plan = spark.read.parquet(out).filter(F.col("hour") == 12)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hour" in plan and "(hour" in plan


def test_profile_bands_match_numpy_percentiles(spark, folder):
    long = attribution.attribution_long(spark, folder).toPandas()
    bands = attribution.profile_bands(spark, folder).toPandas()
    assert len(bands) == long.groupby(["cohort", "variable", "level"]).ngroups
    for r in bands.sample(n=min(len(bands), 200), random_state=2).itertuples(index=False):
        g = long[(long.cohort == r.cohort) & (long.variable == r.variable) & (long.level == r.level)]
        v = g["value"].dropna().astype(float).to_numpy()
        rel = g["relval"].dropna().astype(float).to_numpy()
        assert r.n == len(g)
        if len(v):
            assert [r.value_lo, r.value_med, r.value_hi] == pytest.approx(list(np.quantile(v, [0.25, 0.5, 0.75])), rel=1e-6)
        if len(rel):
            assert [r.rel_lo, r.rel_med, r.rel_hi] == pytest.approx(list(np.quantile(rel, [0.25, 0.5, 0.75])), rel=1e-6)


def test_cloud_relative_height_by_hand(spark):
    geoh = [float(x) for x in range(0, 7400, 100)]
    rows = [
        (1, geoh, 1000.0, 2000.0),   # a cloud layer
        (2, geoh, None, None),       # no cloud
        (3, geoh, 1500.0, 1500.0),   # base equals top
        (4, [None] + geoh[1:], 0.0, 7300.0),
    ]
    df = spark.createDataFrame(rows, "id int, geoh array<double>, cbh double, cth double")
    got = {r["id"]: r["rel"] for r in df.select("id", cloud_relative_height("geoh", "cbh", "cth").alias("rel")).collect()}
    assert got[1][10] == 0.0 and got[1][15] == 0.5 and got[1][20] == 1.0
    assert got[1][9] is None and got[1][21] is None
    assert all(x is None for x in got[2]) and all(x is None for x in got[3])
    assert got[4][0] is None and got[4][73] == pytest.approx(1.0)


def test_ordinal_bits_round_trip(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (None,)], "c int")
    got = df.select("c", ordinal_encode("c").alias("bits")).select("c", "bits", ordinal_decode("bits").alias("back")).collect()
    for r in got:
        if r["c"] is None:
            continue
        assert r["bits"] == [float(r["c"] >= k) for k in (1, 2, 3)]
        assert r["back"] == r["c"]
    scored = spark.createDataFrame([([0.9, 0.2, 0.8],), ([0.1, 0.9, 0.9],), ([0.7, 0.6, 0.51],)], "p array<double>")
    assert [r[0] for r in scored.select(ordinal_decode("p")).collect()] == [1, 0, 3]


def test_attribution_join_refuses_a_repeated_key_but_not_a_repeated_row(spark, tmp_path):
    from tests.conftest import data_root

    tiny = str(data_root() / "sf0.001")
    attr = spark.read.parquet(f"{tiny}/attributions.parquet")
    scores = spark.read.parquet(f"{tiny}/network_scores.parquet")
    one = attr.limit(1)
    # An exact repeat of a row counts once.
    repeated = tmp_path / "repeated"
    attr.unionByName(one).write.parquet(str(repeated / "attributions.parquet"))
    scores.write.parquet(str(repeated / "network_scores.parquet"))
    got = attribution.attributions_with_scores(spark, str(repeated))
    assert got.count() == attribution.attributions_with_scores(spark, tiny).count()
    # The same key with a different output is refused.
    clashing = tmp_path / "clashing"
    attr.unionByName(one.withColumn("output", F.col("output") + F.lit(0.125).cast("float"))) \
        .write.parquet(str(clashing / "attributions.parquet"))
    scores.write.parquet(str(clashing / "network_scores.parquet"))
    with pytest.raises(ValueError, match="more than once"):
        attribution.attributions_with_scores(spark, str(clashing)).collect()
