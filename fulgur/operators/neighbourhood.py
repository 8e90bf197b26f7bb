"""Skill of yes/no forecasts on a grid when a hit in a nearby cell counts in part."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fractions_skill(cells: DataFrame, by: Sequence[str], hour: Sequence[str], widths: Sequence[int]) -> DataFrame:
    """Fractions skill score per ``by`` group and neighbourhood width in cells (odd numbers).

    ``cells`` has one row per group, hour and grid cell: ``gx, gy, forecast, observed`` (0 or 1). Each
    cell's forecast and observed shares are means over the cells present in the square around it.
    The score is ``1 - sum((F - O)^2) / (sum(F^2) + sum(O^2))``, null without any event.

    A square is summed in two steps: every cell adds its values to the columns beside it, then a
    window runs along each column. So a cell is copied ``width`` times, not ``width * width`` times.
    """
    reaches = [w // 2 for w in widths]
    far = max(reaches)
    spread = cells.withColumn("dx", F.explode(F.sequence(F.lit(-far), F.lit(far)))).withColumn("gx", F.col("gx") + F.col("dx"))
    sums = []
    for r in reaches:
        near = F.abs("dx") <= r
        sums += [
            F.count_if(near).alias(f"n{r}"),
            F.sum(F.when(near, F.col("forecast")).otherwise(0)).alias(f"f{r}"),
            F.sum(F.when(near, F.col("observed")).otherwise(0)).alias(f"o{r}"),
        ]
    strips = spread.groupBy(*by, *hour, "gx", "gy").agg(F.max(F.col("dx") == 0).alias("present"), *sums)
    column = Window.partitionBy(*by, *hour, "gx").orderBy("gy")
    shares = []
    for width, r in zip(widths, reaches, strict=True):
        square = column.rangeBetween(-r, r)
        n = F.sum(f"n{r}").over(square)
        shares.append(F.struct(
            F.lit(width).alias("width"),
            F.try_divide(F.sum(f"f{r}").over(square).cast("double"), n).alias("f"),
            F.try_divide(F.sum(f"o{r}").over(square).cast("double"), n).alias("o"),
        ))
    squares = strips.select(*by, "present", F.array(*shares).alias("shares")).filter("present")
    f, o = F.col("f"), F.col("o")
    return (
        squares.select(*by, F.inline("shares"))
        .groupBy(*by, "width")
        .agg(F.count("*").alias("rows"), (1 - F.try_divide(F.sum((f - o) * (f - o)), F.sum(f * f) + F.sum(o * o))).alias("fss"))
    )
