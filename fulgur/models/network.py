"""Distributed training and scoring of the feed-forward lightning network.

Training is data-parallel with weight averaging (federated averaging): every epoch the current
weights are broadcast, each partition runs one pass of mini-batch Adam over its rows inside a
``mapInArrow`` task (streaming its Arrow batches, never holding the partition), and the new
weights are averaged, weighted by row count, with a Spark aggregation. Only the weight vector
reaches the driver. Validation scores are computed on the cluster and verified with the
distributed operators of :mod:`fulgur.operators.verification`.

Progress is stored under an output folder: weights and a history row per epoch and the
normalisation statistics, so a stopped run resumes from its last finished epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.profiles import ordinal_decode
from fulgur.models import mlp
from fulgur.operators import verification
from fulgur.schema import KEY, N_FEATURES
from fulgur.session import ensure_importable, path_exists


# Fewest mini-batches a partition runs between two weight averages.
LOCAL_BATCHES = 64


@dataclass
class NetworkConfig:
    """Network and training settings. ``mode`` 1 predicts flash, 2 the three cumulative bits of
    the windowed count, 3 the windowed maximum."""

    hidden: tuple[int, ...] = (64, 32)
    dropout: float = 0.1
    lr: float = 1e-3
    batch: int = 1024
    max_epochs: int = 1000
    patience: int = 5
    seed: int = 1337
    mode: int = 1
    pos_weight: list[float] = field(default_factory=list)

    @property
    def n_out(self) -> int:
        return 3 if self.mode == 2 else 1

    def shapes(self):
        return mlp.layer_shapes(N_FEATURES, tuple(self.hidden), self.n_out)


def _matrix(series: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in series.values]) if len(series) else np.zeros((0, 0))
    return np.nan_to_num(x, nan=0.0)


def _packed(rows: DataFrame) -> DataFrame:
    """``row``: each row's features and labels as the bytes of one vector of floats, nulls and NaN as 0.

    Every epoch reads all rows again. As bytes they reach the tasks in one piece, not value by value.
    """
    ensure_importable(rows.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n:
                parts = [pc.fill_null(c.flatten(), 0.0).to_numpy(zero_copy_only=False).reshape(n, -1) for c in batch.columns]
                data = np.nan_to_num(np.hstack(parts), nan=0.0).astype("<f4")
                ends = np.arange(n + 1, dtype=np.int32) * data[0].nbytes
                yield pa.record_batch([pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(data)])], ["row"])

    floats = [F.col(c).cast("array<float>").alias(c) for c in ("features", "label")]
    return rows.select(*floats).mapInArrow(pack, "row binary")


def _unpacked(batch: pa.RecordBatch, n_out: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of packed rows, as a view of the batch's own memory."""
    packed = batch.column(0).cast(pa.binary())
    _, ends, values = packed.buffers()
    first, last = np.frombuffer(ends, np.int32)[[packed.offset, packed.offset + len(packed)]]
    data = np.frombuffer(values, "<f4", (last - first) // 4, first).reshape(len(packed), -1)
    return data[:, :-n_out], data[:, -n_out:].astype(np.float64)


def _train_partitions(rows: DataFrame, vec: np.ndarray, cfg: NetworkConfig, epoch: int) -> DataFrame:
    bc = rows.sparkSession.sparkContext.broadcast(vec)
    shapes, n_out = cfg.shapes(), cfg.n_out
    pw = np.asarray(cfg.pos_weight, dtype=np.float64)
    batch_rows, lr, dropout, seed = cfg.batch, cfg.lr, cfg.dropout, cfg.seed

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = bc.value.copy()
        n, loss = 0, 0.0
        optimizer = mlp.Adam(len(v), lr)
        for i, batch in enumerate(batches):
            if batch.num_rows == 0:
                continue
            x, y = _unpacked(batch, n_out)
            v, part_loss = mlp.train_local(x, y, v, shapes, pw, batch_rows, lr, dropout, seed * 1000003 + epoch * 7919 + i, optimizer)
            n += len(x)
            loss += part_loss
        if n:
            yield pa.record_batch([pa.array([n]), pa.array([loss]), pa.array([v])], ["n", "loss", "w"])

    return rows.mapInArrow(train, "n long, loss double, w array<double>")


def _average(parts: DataFrame) -> tuple[np.ndarray, float]:
    """Row-count weighted mean of the partitions' weights, and the mean training loss.

    One Spark aggregation gives both (the loss and row totals ride on element 0), so the
    epoch's training pass runs once.
    """
    exploded = parts.select("n", "loss", F.posexplode("w").alias("i", "w"))
    first = F.col("i") == 0
    avg = exploded.groupBy("i").agg(
        (F.sum(F.col("w") * F.col("n")) / F.sum("n")).alias("w"),
        F.sum(F.when(first, F.col("loss"))).alias("loss"),
        F.sum(F.when(first, F.col("n"))).alias("n"),
    )
    table = avg.toArrow().sort_by("i")
    total_loss, total_n = (table[c][0].as_py() if len(table) else 0 for c in ("loss", "n"))
    return table["w"].to_numpy(), (total_loss / total_n) if total_n else float("nan")


def score(df: DataFrame, vec: np.ndarray, cfg: NetworkConfig, keep: list[str] = KEY, activations: bool = False) -> DataFrame:
    """Scores rows with dropout off: ``logit``, ``output`` (sigmoid, or the decoded count in mode 2)
    and, when asked, one array column per hidden layer's activations."""
    ensure_importable(df.sparkSession)
    sc = df.sparkSession.sparkContext
    bc = sc.broadcast(vec)
    shapes = cfg.shapes()
    n_out, hidden = cfg.n_out, len(cfg.hidden)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        params = mlp.unpack(bc.value, shapes)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _matrix(pdf["features"])
            z = mlp.logits(x, params)
            out = pdf[keep].copy()
            out["logits"] = list(z)
            if activations:
                for li, a in enumerate(mlp.hidden_activations(x, params), start=1):
                    out[f"layer_{li}"] = list(a.astype(np.float32))
            yield out

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields)
    schema = fields + ", logits array<double>"
    if activations:
        schema += "".join(f", layer_{i} array<float>" for i in range(1, hidden + 1))
    scored = df.select(*keep, "features").mapInPandas(run, schema)
    if n_out == 1:
        z = F.col("logits")[0]
        return scored.withColumn("logit", z).withColumn("output", 1.0 / (1.0 + F.exp(-z))).drop("logits")
    probs = F.transform("logits", lambda v: 1.0 / (1.0 + F.exp(-v)))
    return scored.withColumn("probs", probs).withColumn("output", ordinal_decode("probs").cast("double"))


def _val_metrics(val: DataFrame, vec: np.ndarray, cfg: NetworkConfig) -> dict:
    """Loss of the packed validation rows and, with one output, their skill scores."""
    bc = val.sparkSession.sparkContext.broadcast(vec)
    shapes, n_out = cfg.shapes(), cfg.n_out
    pw = np.asarray(cfg.pos_weight, dtype=np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = mlp.unpack(bc.value, shapes)
        for batch in batches:
            if batch.num_rows:
                x, y = _unpacked(batch, n_out)
                z = mlp.logits(x, params)
                columns = [y[:, 0], z[:, 0], mlp.weighted_bce(z, y, pw).mean(axis=1)]
                yield pa.record_batch([pa.array(c) for c in columns], ["target", "logit", "loss"])

    scored = val.mapInArrow(run, "target double, logit double, loss double")
    if n_out > 1:
        return {"val_loss": float(scored.agg(F.avg("loss")).first()[0]), "mcc": None, "used_threshold": None}
    rows = scored.select("target", (1.0 / (1.0 + F.exp(-F.col("logit")))).alias("output"), "loss").persist()
    loss = rows.agg(F.avg("loss")).first()[0]
    report = verification.fitted_skill(rows).first().asDict()
    rows.unpersist()
    return {"val_loss": float(loss), "used_threshold": report["threshold_f1"], **report}


HISTORY_SCHEMA = "epoch int, train_loss double, val_loss double, mcc double, used_threshold double"
#: Validation scores stored for every epoch of a network with one output.
SCORE_FIELDS = {
    "val_loss": "double", "rows": "bigint", "positives": "bigint", "threshold_calibration": "double",
    "threshold_f1": "double", "used_threshold": "double", "tp": "bigint", "fp": "bigint", "fn": "bigint", "tn": "bigint",
    **dict.fromkeys(["accuracy", "false_alarm_rate", "true_negative_rate", "true_positive_rate",
                     "critical_success_index", "mcc", "roc_auc", "prc_auc"], "double"),
}


def _ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields.items())


EPOCH_SCHEMA = f"train_loss double, {_ddl(SCORE_FIELDS)}, w array<double>"


def _epochs(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per finished epoch: losses, validation scores and the weights ``w``."""
    return spark.read.schema(f"{EPOCH_SCHEMA}, epoch int").parquet(f"{out_dir}/epochs")


def epoch_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The validation scores that a training run in ``out_dir`` stored at the end of each epoch."""
    return _epochs(spark, out_dir).select("epoch", *SCORE_FIELDS)


def fit(train: DataFrame, val: DataFrame, cfg: NetworkConfig, out_dir: str) -> DataFrame:
    """Trains on ``train`` (``features``, ``label`` arrays), validates on ``val`` every epoch and
    returns the history. Resumes from ``out_dir`` when earlier epochs are stored there."""
    spark = train.sparkSession
    rows = train.filter(F.col("label").isNotNull() & ~F.exists("label", lambda v: v.isNull()))
    vrows = val.filter(F.col("label").isNotNull() & ~F.exists("label", lambda v: v.isNull()))
    n = rows.count()
    # Weights are averaged once per epoch, so each partition needs enough local steps to make
    # progress: at least LOCAL_BATCHES batches. The cluster's size has no part in the result.
    parts = max(1, math.ceil(n / (LOCAL_BATCHES * cfg.batch)))
    rows = rows.select("features", "label").repartition(parts)
    if not cfg.pos_weight:
        counts = rows.agg(*[
            F.struct(F.count_if(F.col("label")[k] < 0.5).alias("neg"), F.count_if(F.col("label")[k] >= 0.5).alias("pos"))
            for k in range(cfg.n_out)
        ]).collect()[0]
        cfg = replace(cfg, pos_weight=[float(c["neg"]) / c["pos"] if c["pos"] else 1.0 for c in counts])
    rows, vrows = _packed(rows).persist(), _packed(vrows).persist()

    history: list[dict] = []
    vec = mlp.init(cfg.shapes(), cfg.seed)
    if path_exists(spark, f"{out_dir}/epochs"):
        history = [r.asDict() for r in _epochs(spark, out_dir).drop("w").orderBy("epoch").collect()]
        if history:
            vec = load_weights(spark, out_dir, history[-1]["epoch"])
    best = min((h["val_loss"] for h in history), default=float("inf"))
    stale = 0
    if history:
        best_epoch = min(history, key=lambda h: (h["val_loss"], h["epoch"]))["epoch"]
        stale = history[-1]["epoch"] - best_epoch
    epoch = history[-1]["epoch"] if history else 0
    while epoch < cfg.max_epochs and stale < cfg.patience:
        epoch += 1
        vec, train_loss = _average(_train_partitions(rows, vec, cfg, epoch))
        metrics = _val_metrics(vrows, vec, cfg)
        row = {"epoch": epoch, "train_loss": float(train_loss), **metrics}
        # Written at once, so that a stopped run finds an epoch's weights and scores together or not at all.
        fields = {"train_loss": row["train_loss"], **{name: row.get(name) for name in SCORE_FIELDS}, "w": vec}
        stored = pa.Table.from_pylist([fields])
        spark.createDataFrame(stored, EPOCH_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/epochs/epoch={epoch}")
        history.append(row)
        if row["val_loss"] < best:
            best, stale = row["val_loss"], 0
        else:
            stale += 1
    rows.unpersist()
    vrows.unpersist()
    return spark.createDataFrame([tuple(h[k] for k in ("epoch", "train_loss", "val_loss", "mcc", "used_threshold"))
                                  for h in history], HISTORY_SCHEMA)


def best_epoch(history: DataFrame, by: str = "mcc") -> dict:
    """The chosen epoch: highest ``by`` (earliest on ties), or lowest ``val_loss`` for loss."""
    if by == "val_loss":
        row = history.orderBy(F.col("val_loss").asc(), "epoch").limit(1).collect()
    elif by == "mcc":
        row = history.orderBy(F.col("mcc").desc_nulls_last(), "epoch").limit(1).collect()
    else:
        raise ValueError(f"unknown selection rule {by!r}: use 'mcc' or 'val_loss'")
    return row[0].asDict() if row else {}


def load_weights(spark: SparkSession, out_dir: str, epoch: int) -> np.ndarray:
    w = _epochs(spark, out_dir).select("epoch", "w").filter(F.col("epoch") == epoch).collect()
    return np.asarray(w[0]["w"], dtype=np.float64)


def config_dict(cfg: NetworkConfig) -> dict:
    return asdict(cfg)
