"""Training linear text models that follow the regularised leader, on shards in parallel.

The state of such a model is two sums for every weight: its gradients ``z`` and their squares ``n``.
The weight follows from them and stays at exactly zero until the evidence outweighs the L1 penalty.
Sums can be added up, so the labelled texts are reduced to hashed features inside the tasks and
dealt to a fixed number of shards; in every pass each shard adds its own texts' share to the common
state. The state has a fixed size, and so has all that reaches the driver. Which machines take part
doesn't change the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.session import materialize

SHARDS = 4
BITS = 18
BUCKETS = 1 << BITS
BETA, L2 = 1.0, 1e-3


def weights_of(z: np.ndarray, n: np.ndarray, rate: float, l1: float) -> np.ndarray:
    """Weights that follow the regularised leader."""
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((BETA + np.sqrt(n)) / rate + L2))


def add_gradient(z: np.ndarray, n: np.ndarray, at: np.ndarray, g: np.ndarray, w: np.ndarray, rate: float) -> None:
    """Adds the gradient ``g`` at the distinct places ``at``, where the weights are ``w``."""
    grown = n[at] + g * g
    z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
    n[at] = grown


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, learn: Column, most: int) -> DataFrame:
    """``id, text, label`` of at most ``most`` labelled texts, the first in a hash order of their ids.

    ``learn`` says by id which labels may be used. An id with several labels has the largest; null
    labels and ids count as missing, and an id with several texts is learnt with each.
    """
    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter("id IS NOT NULL AND label IS NOT NULL")
    chosen = named.filter(learn).groupBy("id").agg(F.max("label").cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id")


def train_on_shards(
    features: DataFrame, start: np.ndarray, passes: int, improve: Callable[[pa.Table, np.ndarray], np.ndarray], name: str
) -> np.ndarray:
    """Runs ``improve(shard rows, state)`` on every shard and adds up the changes, ``passes`` times.

    ``features`` has a column ``id``. Without rows the state stays as it starts.
    """
    spark = features.sparkSession
    stored = materialize(features.withColumn("shard", F.pmod(F.xxhash64("id", F.lit("shard")), F.lit(SHARDS))), name)
    model = start
    for number in range(passes):
        shared = spark.sparkContext.broadcast(model)

        ordered = stored.withColumn("order", F.xxhash64("id", F.lit(number)))
        changes = ordered.groupBy("shard").applyInArrow(_shard_step(improve, shared), "shard long, change binary")
        for row in sorted(changes.toLocalIterator()):
            model = model + np.frombuffer(row["change"], dtype=np.float32).reshape(model.shape)
        shared.unpersist()
    return model


def _shard_step(improve, shared) -> Callable:
    def step(table):
        order = np.argsort(table.column("order").to_numpy(), kind="stable")
        change = improve(table.take(pa.array(order)), shared.value.copy()) - shared.value
        return pa.table({"shard": table.column("shard")[:1], "change": pa.array([change.astype(np.float32).tobytes()], pa.binary())})

    return step
