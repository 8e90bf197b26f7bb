"""Model jobs: train the network, pick its epoch, score and explain the test year, fit the additive
baseline, and compare the two.

Model input comes from the stored feature splits: the test year is held out, the other years are
split by whole days into train (80 %) and val (20 %), and features are normalised per variable with
train statistics. Inputs, training runs and baselines are kept in the store, each under what it was
built from, so jobs share them, a stopped run resumes, and changed tables start new ones.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.profiles import ordinal_encode
from fulgur.models import additive, network
from fulgur.models.explain import explain
from fulgur.models.network import NetworkConfig
from fulgur.operators import features as feature_ops
from fulgur.operators import verification
from fulgur.plans.gridded import store_splits
from fulgur.plans.scoring import read_report, write_report
from fulgur.schema import BASELINE_KEY, KEY, LEVEL_VARS
from fulgur.session import PROFILE_FILES, path_exists
from fulgur.sources.catalogue import Catalogue

LABELS = ["flash", "flash_windowed_sum", "flash_windowed_max"]


def labels_for(mode: int):
    if mode == 1:
        return F.array(F.col("flash").cast("float"))
    if mode == 2:
        return F.when(F.col("flash_windowed_sum").isNotNull(), ordinal_encode("flash_windowed_sum"))
    if mode == 3:
        return F.array(F.col("flash_windowed_max").cast("float"))
    raise ValueError(f"unknown target mode {mode}: use 1, 2 or 3")


def model_inputs(spark: SparkSession, data_dir: str, seed: int = 1337, catalogue: Catalogue | None = None) -> str:
    """Folder of the model input: ``rows`` (``KEY, split``, labels, normalised ``features``) and the
    ``normalisation`` statistics of its train rows."""
    catalogue = catalogue or Catalogue(spark)
    snapshot = store_splits(spark, data_dir, seed=seed, catalogue=catalogue, reuse=True)

    def write(path: str) -> None:
        split = spark.read.parquet(catalogue.path(snapshot))
        feature_ops.feature_statistics(split.filter(F.col("split") == "train")).coalesce(1).write.parquet(f"{path}/normalisation")
        stats = feature_ops.stats_dict(spark.read.parquet(f"{path}/normalisation"))
        vector = feature_ops.assemble_features(split, feature_ops.normalisation(stats, "minmax"))
        rows = split.select(*KEY, "split", *LABELS, vector.alias("features"))
        rows.write.options(**PROFILE_FILES).partitionBy("split").parquet(f"{path}/rows")

    return catalogue.path(catalogue.find_or_store(write, "model-input", snapshot))


def run_name(inputs_dir: str, cfg: NetworkConfig) -> str:
    """Name of the training run of a configuration on these inputs, so that later jobs resume it."""
    ident = json.dumps([inputs_dir, network.config_dict(cfg)], sort_keys=True)
    return f"network-{hashlib.sha256(ident.encode()).hexdigest()[:24]}"


def train(spark: SparkSession, data_dir: str, out_dir: str | None, cfg: NetworkConfig) -> tuple[DataFrame, DataFrame, str]:
    """Trains (or resumes) the network; returns its history, the model input and the run's folder.

    Without ``out_dir`` the run lies in the store, under the inputs and settings it belongs to.
    """
    catalogue = Catalogue(spark)
    inputs_dir = model_inputs(spark, data_dir, cfg.seed, catalogue)
    out = out_dir or catalogue.path(run_name(inputs_dir, cfg))
    if not path_exists(spark, f"{out}/normalisation/_SUCCESS"):
        spark.read.parquet(f"{inputs_dir}/normalisation").coalesce(1).write.mode("overwrite").parquet(f"{out}/normalisation")
    inputs = spark.read.parquet(f"{inputs_dir}/rows").withColumn("label", labels_for(cfg.mode))
    history = network.fit(inputs.filter(F.col("split") == "train"), inputs.filter(F.col("split") == "val"), cfg, out)
    return history, inputs, out


def train_network(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  config: NetworkConfig | None = None) -> DataFrame:
    """Trains the lightning classifier with early stopping; one history row per epoch."""
    cfg = config or NetworkConfig()
    history, _, _ = train(spark, data_dir, out_dir, cfg)
    return history


def train_ordinal_network(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          config: NetworkConfig | None = None) -> DataFrame:
    """Trains on the three cumulative bits of the windowed count (epoch chosen by val loss)."""
    cfg = config or NetworkConfig(mode=2)
    history, _, _ = train(spark, data_dir, out_dir, replace(cfg, mode=2))
    return history


def ordinal_test_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        config: NetworkConfig | None = None) -> DataFrame:
    """Test cell-hours scored by the network trained on the three cumulative bits of the windowed
    flash count (epoch with the lowest validation loss), decoded to counts 0-3: the leading run
    of bits above 0.5."""
    cfg = replace(config or NetworkConfig(), mode=2)
    history, inputs, out = train(spark, data_dir, out_dir, cfg)
    chosen = network.best_epoch(history, "val_loss")
    vec = network.load_weights(spark, out, chosen["epoch"])
    test = inputs.filter(F.col("split") == "test")
    return network.score(test, vec, cfg).select(*KEY, F.col("output").cast("int").alias("count"))


def best_epoch(spark: SparkSession, data_dir: str, config: NetworkConfig | None = None) -> DataFrame:
    """The epoch with the highest validation MCC (earliest on ties) and its threshold."""
    cfg = config or NetworkConfig()
    history, _, _ = train(spark, data_dir, None, cfg)
    chosen = network.best_epoch(history, "mcc")
    return history.filter(F.col("epoch") == chosen["epoch"])


def epoch_scores(spark: SparkSession, data_dir: str, config: NetworkConfig | None = None) -> DataFrame:
    """All validation scores of the network after every epoch, as stored when the epoch ended."""
    _, _, out = train(spark, data_dir, None, config or NetworkConfig())
    return network.epoch_scores(spark, out)


REPORT_SCHEMA = (
    "epoch int, used_threshold double, rows bigint, positives bigint, observed_rate double, predicted_rate double, "
    "tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, false_alarm_rate double, true_negative_rate double, "
    "true_positive_rate double, critical_success_index double, f1 double, mcc double, roc_auc double, prc_auc double"
)


def scored_test_year(spark: SparkSession, data_dir: str, out_dir: str | None, cfg: NetworkConfig) -> str:
    """Folder of the run with ``predictions`` of the held-out year and their ``test_scores``.

    The epoch with the highest validation MCC scores the year, at the threshold in its history row.
    """
    history, inputs, out = train(spark, data_dir, out_dir, cfg)
    chosen = network.best_epoch(history, "mcc")
    vec = network.load_weights(spark, out, chosen["epoch"])
    target = F.col("flash_windowed_max" if cfg.mode == 3 else "flash").cast("double")
    test = inputs.filter(F.col("split") == "test").withColumn("target", target)
    preds = network.score(test, vec, cfg, keep=KEY + ["target"]).select(*KEY, "output", "logit", "target")
    preds.write.mode("overwrite").partitionBy("year").parquet(f"{out}/predictions")
    report = verification.skill_report(spark.read.parquet(f"{out}/predictions"), chosen["used_threshold"])
    write_report(report.withColumn("epoch", F.lit(chosen["epoch"])), f"{out}/test_scores")
    return out


def score_test_year(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    config: NetworkConfig | None = None) -> DataFrame:
    """Scores the held-out year with the best epoch; stores predictions and test skill scores."""
    out = scored_test_year(spark, data_dir, out_dir, config or NetworkConfig())
    return spark.read.parquet(f"{out}/predictions").select(*KEY, "output", "logit", "target")


def test_score_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      config: NetworkConfig | None = None) -> DataFrame:
    """The stored skill report of the held-out year: rates, MCC, F1, areas, threshold and epoch."""
    out = scored_test_year(spark, data_dir, out_dir, config or NetworkConfig())
    return read_report(spark, f"{out}/test_scores", REPORT_SCHEMA)


def score_windowed_maximum(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           config: NetworkConfig | None = None) -> DataFrame:
    """Trains on lightning in the hour or its neighbouring hours and scores the held-out year with it."""
    cfg = replace(config or NetworkConfig(), mode=3)
    return score_test_year(spark, data_dir, out_dir, cfg).drop("logit")


def hidden_activations(spark: SparkSession, data_dir: str, config: NetworkConfig | None = None) -> DataFrame:
    """Each hidden layer's activations per test cell-hour from the trained network."""
    cfg = config or NetworkConfig()
    history, inputs, out = train(spark, data_dir, None, cfg)
    chosen = network.best_epoch(history, "mcc")
    vec = network.load_weights(spark, out, chosen["epoch"])
    test = inputs.filter(F.col("split") == "test")
    scored = network.score(test, vec, cfg, activations=True)
    return scored.select(*KEY, *[f"layer_{i}" for i in range(1, len(cfg.hidden) + 1)], "logit", "output")


def explain_network(spark: SparkSession, data_dir: str, config: NetworkConfig | None = None) -> DataFrame:
    """Attributions of every test-year logit to its 671 inputs against the cell's no-flash rows."""
    cfg = config or NetworkConfig()
    history, inputs, out = train(spark, data_dir, None, cfg)
    chosen = network.best_epoch(history, "mcc")
    vec = network.load_weights(spark, out, chosen["epoch"])
    test = inputs.filter(F.col("split") == "test")
    background = test.filter(F.col("flash") == 0)
    return explain(test, background, vec, cfg)


def additive_baseline(spark: SparkSession, data_dir: str) -> str:
    """Folder of the additive baseline: its ``model``, ``fitted_predictions`` of the years it was
    fitted on and ``test_predictions`` of the held-out year."""
    catalogue = Catalogue(spark)
    snapshot = store_splits(spark, data_dir, catalogue=catalogue, reuse=True)

    def write(path: str) -> None:
        table = spark.read.parquet(catalogue.path(snapshot)).drop(*LEVEL_VARS, "geoh", "pres")
        fit_rows, test_rows = table.filter(F.col("split") != "test"), table.filter(F.col("split") == "test")
        model, params = additive.fit(fit_rows)
        additive.save(model, params, path)
        for rows, name in ((test_rows, "test_predictions"), (fit_rows, "fitted_predictions")):
            preds = additive.predict(model, params, rows)
            preds.select(*KEY, F.col("flash").cast("double").alias("flash"), "fit").write.parquet(f"{path}/{name}")

    return catalogue.path(catalogue.find_or_store(write, "additive-baseline", snapshot))


def fit_additive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the additive baseline on all years but the test year and scores the test year."""
    stored = spark.read.parquet(f"{additive_baseline(spark, data_dir)}/test_predictions")
    return stored.select(*BASELINE_KEY, "flash", "fit")


def model_comparison(spark: SparkSession, data_dir: str, config: NetworkConfig | None = None) -> DataFrame:
    """Skill of the network and the additive baseline on the held-out year, one row per model.

    Each model's threshold makes it predict as many events as were observed: the network's on the
    validation rows, the baseline's on the rows it was fitted on. Hours without an observation count nowhere.
    """
    run = scored_test_year(spark, data_dir, None, config or NetworkConfig())
    report = read_report(spark, f"{run}/test_scores", REPORT_SCHEMA)
    epoch = report.collect()[0]["epoch"]
    network_threshold = network.epoch_scores(spark, run).filter(F.col("epoch") == epoch).collect()[0]["threshold_calibration"]
    base = additive_baseline(spark, data_dir)
    as_scores = [F.col("fit").alias("output"), F.col("flash").alias("target")]
    fitted = spark.read.parquet(f"{base}/fitted_predictions").filter("flash IS NOT NULL").select(*as_scores)
    models = {
        "network": (spark.read.parquet(f"{run}/predictions"), network_threshold),
        "baseline": (spark.read.parquet(f"{base}/test_predictions").select(*as_scores), verification.calibration_threshold(fitted)),
    }
    rows = [
        verification.skill_report(scores, threshold).withColumn("model", F.lit(name))
        for name, (scores, threshold) in models.items()
    ]
    both = rows[0].unionByName(rows[1]).withColumnRenamed("used_threshold", "threshold")
    return both.select(
        "model", "rows", "positives", "threshold", "tp", "fp", "fn", "tn", "accuracy", "false_alarm_rate",
        "true_negative_rate", "true_positive_rate", "critical_success_index", "mcc", "roc_auc", "prc_auc",
    )
