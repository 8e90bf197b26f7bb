"""Storms: lightning in neighbouring cells and hours, joined over any number of steps."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.functions.grid import with_cell_index
from fulgur.operators.components import connected_components
from fulgur.schema import POINT
from fulgur.session import materialize

#: A member's number orders members by hour, longitude and latitude; cell indices take 12 bits each.
_BITS, _OFFSET = 12, 1 << 11


def _number(hour, gx, gy):
    return (hour * (1 << _BITS) + gx + _OFFSET) * (1 << _BITS) + gy + _OFFSET


def storm_events(members: DataFrame, scores: DataFrame, threshold: float) -> DataFrame:
    """One row per storm among ``members``, hourly cells ``ts, longitude, latitude`` with lightning.

    Members are linked if they lie at most one cell apart in each direction and one hour apart; a storm
    is all that links reach. It is named by its earliest member (then the westernmost, southernmost).
    ``scored`` counts members with a row in ``scores``, ``hits`` those of them above ``threshold``.
    """
    seconds = F.unix_seconds(F.col("ts").cast("timestamp"))
    hour = F.floor(seconds / 3600).cast("long")
    indexed = with_cell_index(members.select(*POINT).distinct()).withColumn("hour", hour)
    nodes = materialize(indexed.withColumn("node", _number(F.col("hour"), F.col("gx"), F.col("gy"))), "storm_members")
    # Half of the neighbours: the other half finds this member among its own.
    later = [step for step in product((0, 1), (-1, 0, 1), (-1, 0, 1)) if step > (0, 0, 0)]
    near = F.explode(F.array(*[_number(F.col("hour") + h, F.col("gx") + x, F.col("gy") + y) for h, x, y in later]))
    edges = nodes.select(F.col("node").alias("a"), near.alias("b")).join(nodes.select(F.col("node").alias("b")), "b")
    roots = connected_components(materialize(edges, "storm_links"))
    judged = nodes.join(roots, "node", "left").join(scores.withColumn("scored", F.lit(1)), POINT, "left")
    first = F.min(F.struct("ts", "longitude", "latitude")).alias("first")
    found = judged.groupBy(F.coalesce("root", "node").alias("storm")).agg(
        first, F.max("ts").alias("last_ts"), F.count_distinct("gx", "gy").alias("cells"), F.count("*").alias("cell_hours"),
        F.count("scored").alias("scored"), F.count_if(F.col("output") > threshold).alias("hits"),
    )
    return found.select(
        F.col("first.ts").alias("first_ts"), F.col("first.longitude").alias("first_longitude"), F.col("first.latitude").alias("first_latitude"),
        "last_ts", "cells", "cell_hours", "scored", "hits",
    )
