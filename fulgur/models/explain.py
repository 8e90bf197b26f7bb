"""Per-feature attributions of the network's logit against each cell's own background rows.

Rows to explain and background rows meet in a ``cogroup`` keyed by cell and chunk: a cell's rows
are spread over chunks (so no task holds a whole large cell) and its background rows are copied
to each chunk. The background of a cell is bounded by the hours of the explained period.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.models import mlp
from fulgur.models.network import NetworkConfig, _matrix
from fulgur.schema import KEY, LEVEL_VARS, N_LEVELS, SETTING_VARS
from fulgur.session import ensure_importable

CHUNK_ROWS = 4096


def attribution_schema() -> str:
    cols = [
        "longitude float", "latitude float", "year int", "month int", "day int", "hour int",
        *[f"{v}_shapval array<float>" for v in LEVEL_VARS],
        *[f"{v}_shapval float" for v in SETTING_VARS],
        "shap_base_value float", "logit double", "output float", "flash float",
    ]
    return ", ".join(cols)


def explain(rows: DataFrame, background: DataFrame, vec: np.ndarray, cfg: NetworkConfig,
            chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Attributions of every row of ``rows`` (KEY, ``features``, ``flash``) against the
    background rows of its cell (``longitude, latitude, features``).

    The base value is the background's mean logit; each row's attributions sum to its logit
    minus the base. A cell without background rows gets null attributions.
    """
    spark = rows.sparkSession
    ensure_importable(spark)
    per_cell = rows.groupBy("longitude", "latitude").count().agg(F.max("count")).collect()[0][0] or 1
    chunks = max(1, math.ceil(per_cell / chunk_rows))
    bc = spark.sparkContext.broadcast(vec)
    shapes = cfg.shapes()

    x = rows.select(*KEY, "features", "flash").withColumn(
        "chunk", F.pmod(F.xxhash64(*KEY), F.lit(chunks)).cast("int")
    )
    # The background gets a column name of its own: when both sides derive from one table,
    # a shared attribute on the right side of the cogroup is pruned away.
    bg = background.select("longitude", "latitude", F.col("features").alias("background")).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))
    )

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0:
            return pd.DataFrame(columns=[c.split(" ")[0] for c in attribution_schema().split(", ")])
        params = mlp.unpack(bc.value, shapes)
        xm = _matrix(left["features"])
        bm = _matrix(right["background"]) if len(right) else np.zeros((0, xm.shape[1]))
        z = mlp.logits(xm, params)[:, 0]
        if len(bm):
            phi = mlp.deeplift_rescale(xm, bm, params)
            base = float(mlp.logits(bm, params)[:, 0].mean())
        else:
            phi = np.full(xm.shape, np.nan)
            base = float("nan")
        out = left[KEY].copy()
        for i, v in enumerate(LEVEL_VARS):
            block = phi[:, i * N_LEVELS : (i + 1) * N_LEVELS].astype(np.float32)
            out[f"{v}_shapval"] = list(block)
        start = len(LEVEL_VARS) * N_LEVELS
        for j, v in enumerate(SETTING_VARS):
            out[f"{v}_shapval"] = phi[:, start + j].astype(np.float32)
        out["shap_base_value"] = np.float32(base)
        out["logit"] = z
        out["output"] = (1.0 / (1.0 + np.exp(-z))).astype(np.float32)
        out["flash"] = left["flash"].astype(np.float32).values
        return out

    grouped = x.groupBy("longitude", "latitude", "chunk").cogroup(bg.groupBy("longitude", "latitude", "chunk"))
    return grouped.applyInPandas(run, attribution_schema())
