"""Daily cycles of observed and forecast event rates by region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.functions.regions import region
from fulgur.functions.scores import classify, convective_proxy

CELL_HOUR = ["longitude", "latitude", "hour"]


def attach_region(df: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    """Adds ``subdomain`` by joining the cell table on the cell coordinates.

    ``cells`` is a dimension table (one row per cell); the caller decides whether it is small
    enough to broadcast (see :func:`fulgur.operators.ranking.sized_broadcast`).
    """
    dim = cells.select("longitude", "latitude", region().alias("subdomain"))
    return df.join(dim, ["longitude", "latitude"], how)


def diurnal_cycle(
    network: DataFrame,
    baseline: DataFrame,
    cells: DataFrame,
    threshold: float,
    baseline_threshold: float,
) -> DataFrame:
    """Observed, network and baseline event rates per hour of day and region.

    Two stages, so every cell weighs the same: means per cell and hour of each model, an inner
    join of the two (already small) aggregates, then the plain mean of cells per hour and region.
    """
    net = network.groupBy(*CELL_HOUR).agg(
        F.avg(F.col("target").cast("double")).alias("observations"),
        F.avg(classify("output", threshold).cast("double")).alias("model"),
    )
    ref = baseline.groupBy(*CELL_HOUR).agg(
        F.avg(classify("fit", baseline_threshold).cast("double")).alias("model_ref")
    )
    per_cell = attach_region(net.join(ref, CELL_HOUR, "inner"), cells, "inner")
    return per_cell.groupBy("hour", "subdomain").agg(
        F.avg("observations").alias("observations"),
        F.avg("model").alias("model"),
        F.avg("model_ref").alias("model_ref"),
    )


def melt_series(df: DataFrame, ids: Sequence[str], series: Sequence[str], scale: float = 100.0) -> DataFrame:
    """One row per id and series: ``(ids..., type, value)``, values multiplied by ``scale``."""
    long = df.unpivot(list(ids), list(series), "type", "value")
    return long.withColumn("value", F.col("value") * F.lit(scale))


def proxy_cycle(surface: DataFrame, cells: DataFrame, limit: float = 150.0) -> DataFrame:
    """Hourly rate of the released-CAPE forecast per region, averaged over rows in one stage.

    Cells missing from the cell table keep a null region and form their own group.
    """
    rows = surface.select(
        "longitude", "latitude", F.hour("ts").alias("hour"), convective_proxy("cape", "cp", limit).alias("proxy")
    )
    with_region = attach_region(rows, cells, "left")
    return with_region.groupBy("hour", "subdomain").agg(F.avg("proxy").alias("cape_released"))
