"""Integer indices of grid cells.

Coordinates are floats; Spark normalises float keys (NaN and -0.0) inside window and aggregate
requirements, so a table partitioned on float coordinates is shuffled again by every later window
or grouping. Partitioning on integer cell indices avoids that: a partitioning on
``(gx, gy, ...)`` satisfies every later requirement that includes those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spacing of the regular latitude-longitude grid, in degrees.
GRID_STEP = 0.25


def cell_index(coordinate: str | Column, step: float = GRID_STEP) -> Column:
    c = F.col(coordinate) if isinstance(coordinate, str) else coordinate
    return F.round(c.cast("double") / step).cast("int")


def with_cell_index(df: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """Adds ``gx`` and ``gy``, the integer column and row of each cell."""
    return df.withColumns({"gx": cell_index("longitude", step), "gy": cell_index("latitude", step)})
