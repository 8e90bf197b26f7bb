"""Pressure and geopotential height on hybrid model levels.

Level ``k`` lies between half levels ``k-1`` (above) and ``k`` (below), with half-level pressures
``p- = a[k-1] + b[k-1]*sp`` and ``p+ = a[k] + b[k]*sp`` (``p+ = sp`` at the lowest level 137), and
full-level pressure ``pres = (p- + p+) / 2``. Heights follow from hydrostatic integration upwards
from the surface geopotential ``z``, with virtual temperature ``Tv = t*(1 + (Rv/Rd - 1)*q)``,
``d = ln(p+/p-)`` and ``alpha = 1 - d*p-/(p+ - p-)`` (``ln 2`` for a layer reaching ``p- = 0``):

    geoh(k) = (z + sum over lower levels j > k of Rd*Tv(j)*d(j) + alpha(k)*Rd*Tv(k)) / g

The integral is a running sum over a window ordered from the ground up. A missing input of any
lower layer makes the height missing at that level and every level above it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulgur.functions.calendar import constant
from fulgur.functions.profiles import GRAVITY, R_DRY, virtual_temperature

LOWEST_LEVEL = 137


def layer_coefficients(hybrid: DataFrame) -> DataFrame:
    """Per model level ``k``: ``a_lo, b_lo`` of half level ``k-1`` and ``a_hi, b_hi`` of half level ``k``."""
    lo = hybrid.select((F.col("n") + 1).alias("level"), F.col("a").alias("a_lo"), F.col("b").alias("b_lo"))
    hi = hybrid.select(F.col("n").alias("level"), F.col("a").alias("a_hi"), F.col("b").alias("b_hi"))
    # The hybrid level table is a fixed definition of 138 half levels.
    return F.broadcast(lo.join(hi, "level"))


def second_step_geopotential(geopotential: DataFrame) -> DataFrame:
    """Surface geopotential per cell from its second time step, the one used for the invariant field."""
    steps = [r[0] for r in geopotential.select("ts").distinct().orderBy("ts").limit(2).collect()]
    if not steps:
        return geopotential.select("longitude", "latitude", "z").limit(0)
    pick = steps[1] if len(steps) > 1 else steps[0]
    return geopotential.filter(F.col("ts") == constant(pick)).select("longitude", "latitude", F.col("z").cast("double").alias("z"))


def with_pressure_terms(rows: DataFrame) -> DataFrame:
    """Adds ``pres``, ``half`` (``alpha*Rd*Tv``) and ``term`` (``Rd*Tv*d``) to level rows.

    Needs ``level, t, q, sp`` and the coefficients of :func:`layer_coefficients`.
    """
    sp = F.col("sp").cast("double")
    p_lo = F.col("a_lo") + F.col("b_lo") * sp
    p_hi = F.when(F.col("level") == LOWEST_LEVEL, sp).otherwise(F.col("a_hi") + F.col("b_hi") * sp)
    tv = virtual_temperature("t", "q")
    d = F.log(F.try_divide(p_hi, p_lo))
    alpha = F.when(p_lo <= 0, F.lit(math.log(2.0))).otherwise(F.lit(1.0) - d * p_lo / (p_hi - p_lo))
    return rows.withColumns(
        {
            "pres": (p_lo + p_hi) / 2.0,
            "half": alpha * F.lit(R_DRY) * tv,
            "term": F.lit(R_DRY) * tv * d,
        }
    )


def integrate_heights(rows: DataFrame, partition: Sequence[str], is_level_row=None) -> DataFrame:
    """Adds ``geoh`` from ``z``, ``half`` and ``term`` with a window over each column.

    ``partition`` identifies one column (a cell and hour). Rows that are not level rows (where
    ``is_level_row`` is false) take part in no sum. Levels are ordered from the ground up.
    """
    level_row = F.lit(True) if is_level_row is None else is_level_row
    below = (
        Window.partitionBy(*partition)
        .orderBy(F.col("level").desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    missing = F.when(level_row & (F.col("term").isNull() | F.col("half").isNull()), 1).otherwise(0)
    staged = rows.withColumn("_missing", missing)
    lower_sum = F.coalesce(F.sum(F.when(level_row, F.col("term"))).over(below), F.lit(0.0))
    lower_missing = F.coalesce(F.sum("_missing").over(below), F.lit(0))
    geoh = F.when(
        (lower_missing == 0) & (F.col("_missing") == 0),
        (F.col("z") + lower_sum + F.col("half")) / F.lit(GRAVITY),
    )
    return staged.withColumn("geoh", geoh).drop("_missing")
