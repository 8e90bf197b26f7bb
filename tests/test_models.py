"""The network kernel and its distributed training, scoring and attribution.

The kernel is checked exactly (gradients against finite differences, attributions that add up to
the logit difference); training is checked by accuracy on held-out rows of a learnable problem
built here.
"""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fulgur.models import additive, mlp, network
from fulgur.models.explain import explain
from fulgur.models.network import NetworkConfig
from fulgur.schema import KEY, N_FEATURES
from fulgur.session import scratch_path


def test_gradients_match_finite_differences():
    shapes = mlp.layer_shapes(6, (5, 4), 2)
    vec = mlp.init(shapes, 3)
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(7, 6)), (rng.random((7, 2)) < 0.4).astype(float)
    pw = np.array([3.0, 1.5])

    def loss(v):
        z, _ = mlp.forward(x, mlp.unpack(v, shapes))
        return mlp.weighted_bce(z, y, pw).sum() / (len(x) * 2)

    params = mlp.unpack(vec, shapes)
    z, cache = mlp.forward(x, params)
    p = 1.0 / (1.0 + np.exp(-z))
    dz = (pw * y * (p - 1.0) + (1.0 - y) * p) / (len(x) * 2)
    grad = mlp.pack(mlp.backward(dz, params, cache))
    eps = 1e-6
    for i in rng.choice(len(vec), 40, replace=False):
        e = np.zeros_like(vec)
        e[i] = eps
        num = (loss(vec + e) - loss(vec - e)) / (2 * eps)
        assert grad[i] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_rescale_attributions_add_up_to_the_logit_difference():
    shapes = mlp.layer_shapes(10, (8, 6), 1)
    params = mlp.unpack(mlp.init(shapes, 1), shapes)
    rng = np.random.default_rng(2)
    x, bg = rng.normal(size=(9, 10)), rng.normal(size=(13, 10))
    bg[3] = x[0]  # a background row equal to an input row: zero gaps take the slope
    phi = mlp.deeplift_rescale(x, bg, params, block=4, row_block=5)
    want = mlp.logits(x, params)[:, 0] - mlp.logits(bg, params)[:, 0].mean()
    assert np.allclose(phi.sum(axis=1), want, atol=1e-9)
    # A linear network's attributions are weight times the gap to the background mean.
    lin = mlp.unpack(mlp.init(mlp.layer_shapes(10, (), 1), 4), mlp.layer_shapes(10, (), 1))
    phi_lin = mlp.deeplift_rescale(x, bg, lin)
    assert np.allclose(phi_lin, (x - bg.mean(axis=0)) * lin[0][0][:, 0], atol=1e-12)


def synthetic_rows(spark, n, seed):
    """Rows whose label is a noisy threshold on two of the 671 inputs (made up for the test)."""
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, size=(n, N_FEATURES)).astype(np.float32)
    score = 3.0 * x[:, 0] - 2.0 * x[:, 300] + rng.normal(0, 0.1, n)
    y = (score > 0.9).astype(np.float32)
    rows = [(float(i % 7) * 0.25, 46.0, 2020, 6, 1 + i % 28, i % 24, x[i].tolist(), [float(y[i])], float(y[i]))
            for i in range(n)]
    schema = ("longitude float, latitude float, year int, month int, day int, hour int, "
              "features array<float>, label array<float>, flash float")
    return spark.createDataFrame(rows, schema)


def test_distributed_training_learns_held_out_rows(spark):
    train = synthetic_rows(spark, 6000, 1).repartition(4)
    val = synthetic_rows(spark, 1500, 2)
    test = synthetic_rows(spark, 1500, 3)
    # Weights are averaged over partitions each epoch, so an epoch moves about as far as one
    # partition's pass: small batches give enough steps on these few rows.
    cfg = NetworkConfig(hidden=(16,), dropout=0.0, lr=1e-2, batch=32, max_epochs=15, patience=5)
    out = scratch_path(spark, "network-test")
    history = network.fit(train, val, cfg, out).orderBy("epoch").collect()
    assert 1 <= len(history) <= 15 and all(np.isfinite(h["val_loss"]) for h in history)
    assert history[-1]["train_loss"] < history[0]["train_loss"]
    chosen = network.best_epoch(spark.createDataFrame(history), "mcc")
    vec = network.load_weights(spark, out, chosen["epoch"])
    scored = network.score(test, vec, cfg, keep=KEY + ["flash"])
    acc = scored.select(F.avg(((F.col("output") >= 0.5).cast("float") == F.col("flash")).cast("double"))).first()[0]
    assert acc > 0.85
    # Resuming a finished run trains nothing more and returns the same history.
    again = network.fit(train, val, cfg, out).orderBy("epoch").collect()
    assert [h["epoch"] for h in again] == [h["epoch"] for h in history]


def test_explain_rows_add_up_per_cell(spark):
    cfg = NetworkConfig(hidden=(8,), dropout=0.0)
    vec = mlp.init(cfg.shapes(), 5)
    rows = synthetic_rows(spark, 120, 4)
    background = rows.filter(F.col("flash") == 0)
    got = explain(rows, background, vec, cfg, chunk_rows=16).collect()
    assert len(got) == 120
    for r in got:
        total = sum(sum(r[f"{v}_shapval"]) for v in ["ciwc", "clwc", "crwc", "cswc", "q", "t", "u", "v", "w"])
        total += sum(r[f"{v}_shapval"] for v in ["longitude", "latitude", "hour", "dayofyear", "topography"])
        assert total == pytest.approx(r["logit"] - r["shap_base_value"], abs=1e-3)


def test_scored_layers_agree_with_the_weights(spark):
    cfg = NetworkConfig(hidden=(8, 4), dropout=0.3)
    vec = mlp.init(cfg.shapes(), 9)
    params = mlp.unpack(vec, cfg.shapes())
    rows = synthetic_rows(spark, 50, 5)
    inputs = {tuple(r[k] for k in KEY): r["features"] for r in rows.collect()}
    got = network.score(rows, vec, cfg, activations=True).collect()
    assert len(got) == 50
    for r in got:
        x = np.asarray(inputs[tuple(r[k] for k in KEY)], dtype=np.float64)[None, :]
        h1 = mlp.leaky(x @ params[0][0] + params[0][1])
        h2 = mlp.leaky(h1 @ params[1][0] + params[1][1])
        z = float((h2 @ params[2][0] + params[2][1])[0, 0])
        assert np.allclose(r["layer_1"], h1[0], atol=1e-5) and np.allclose(r["layer_2"], h2[0], atol=1e-5)
        assert r["logit"] == pytest.approx(z, abs=1e-9)
        assert r["output"] == pytest.approx(1.0 / (1.0 + np.exp(-z)), abs=1e-12)


def baseline_rows(spark, n, seed):
    """Cell-hours whose flash depends on cape, hour and cloud (made up for the test)."""
    from fulgur.models.additive import SMOOTHS

    rng = np.random.default_rng(seed)
    data = {c: rng.normal(0, 1, n) for c in SMOOTHS}
    data["cape"] = rng.gamma(2.0, 500.0, n)
    hour = rng.integers(0, 24, n)
    cloudy = rng.random(n) < 0.5
    z = -3.0 + 2.5 * np.tanh((data["cape"] - 1000.0) / 500.0) + 1.5 * np.cos((hour - 15) * 2 * np.pi / 24) + 1.0 * cloudy
    flash = (rng.random(n) < 1.0 / (1.0 + np.exp(-z))).astype(float)
    rows = []
    for i in range(n):
        rec = {c: float(data[c][i]) for c in SMOOTHS}
        rec.update(longitude=float(i % 5) * 0.25, latitude=46.0 + float(i % 3) * 0.25, hour=int(hour[i]),
                   cbh=1000.0 if cloudy[i] else None, cth=float(data["cth"][i]) if cloudy[i] else None,
                   flash=float(flash[i]), month=7, day=1 + i % 28)
        rows.append(rec)
    return spark.createDataFrame(rows)


def auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_additive_baseline_ranks_held_out_rows_and_reloads(spark):
    from fulgur.models import additive

    train, test = baseline_rows(spark, 4000, 1), baseline_rows(spark, 2000, 2)
    model, params = additive.fit(train)
    pred = additive.predict(model, params, test).select("fit", "flash").toPandas()
    assert pred["fit"].between(0, 1).all()
    assert auc(pred["fit"].to_numpy(), pred["flash"].to_numpy()) > 0.75
    path = scratch_path(spark, "additive-test")
    additive.save(model, params, path)
    model2, params2 = additive.load(spark, path)
    again = additive.predict(model2, params2, test).select("fit").toPandas()
    assert np.allclose(again["fit"], pred["fit"], atol=1e-12)


def test_packed_rows_are_read_in_place():
    data = np.arange(12, dtype="<f4").reshape(4, 3)
    batch = pa.record_batch([pa.array([r.tobytes() for r in data], pa.binary())], ["row"])
    x, y = network._unpacked(batch.slice(1, 2), 1)
    assert x.tolist() == data[1:3, :2].tolist() and y.tolist() == data[1:3, 2:].tolist()
    values = batch.column(0).buffers()[2]
    assert values.address <= x.ctypes.data < values.address + values.size


def test_knots_of_all_smooths_come_from_one_pass(spark, monkeypatch):
    rows = spark.range(400).select(*[((F.col("id") * (i + 3)) % 101).cast("double").alias(c)
                                     for i, c in enumerate([*additive.SMOOTHS, "longitude", "latitude"])])
    passes = []
    whole = type(rows).approxQuantile
    monkeypatch.setattr(type(rows), "approxQuantile", lambda df, *args: passes.append(args) or whole(df, *args))
    params = additive.basis_params(rows)
    assert len(passes) == 1
    for c in additive.SMOOTHS:
        p = params[c]
        alone = whole(rows.select(((F.col(c) - p["mean"]) / p["std"]).alias(c)), c, [0.25, 0.5, 0.75], 1e-3)
        assert p["knots"] == sorted(set(alone)) and len(alone) == 3
