"""Projected scans of the Parquet tables, with repeats collapsed and NaN turned into null.

Every table is one Parquet dataset per name inside a data folder. Reads select only the columns a
job needs, so Spark prunes the scan, and filters written on the result are pushed into it.

Repeated rows: the gridded sources carry exact repeats (rows equal on their key are copies). A
job that counts each observation once drops repeats on the key, which is one shuffle on that key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulgur.schema import KEY, LEVEL_VARS, POINT, SURFACE_VARS

# Natural key of each table: rows equal on these columns are copies of one another.
TABLE_KEYS = {
    "model_levels": POINT + ["level"],
    "surface_fields": POINT,
    "surface_pressure": POINT,
    "surface_geopotential": POINT,
    "flashes": POINT,
    "grid_cells": ["longitude", "latitude"],
    "network_scores": KEY,
    "baseline_scores": ["longitude", "latitude", "month", "day", "hour"],
    "attributions": KEY,
    "elevation_pixels": ["tile_id", "ix", "iy"],
    "hybrid_levels": ["n"],
}


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Scan one table, projected to ``columns`` when given."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    return df


def read_delimited(spark: SparkSession, path: str, columns: dict[str, str], separator: str = ",",
                   missing: str = "-") -> DataFrame:
    """Columns of a delimited text file with a header, found by name in any order and cast to their types.

    ``columns`` maps names to types. ``missing`` and empty fields are null. A name that the header
    lacks, or a value that doesn't fit its type, is an error.
    """
    text = spark.read.csv(path, header=True, sep=separator, nullValue=missing, ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)
    absent = sorted(set(columns) - set(text.columns))
    if absent:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    return text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).cast(kind).alias(c) for c, kind in columns.items()])


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by null in floating columns, so comparisons follow SQL null logic."""
    kinds = (T.FloatType, T.DoubleType)
    fields = {f.name: f.dataType for f in df.schema.fields}
    wanted = set(columns) if columns is not None else set(fields)
    exprs: list[Column | str] = []
    for name in df.columns:
        dtype = fields[name]
        if name in wanted and isinstance(dtype, kinds):
            exprs.append(F.when(F.isnan(F.col(name)), F.lit(None).cast(dtype)).otherwise(F.col(name)).alias(name))
        else:
            exprs.append(name)
    return df.select(*exprs)


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Collapse exact repeats of a table on its natural key."""
    return df.dropDuplicates(TABLE_KEYS[name])


class Tables:
    """Access to the tables of one data folder, with the usual cleaning applied.

    Methods return lazily defined DataFrames; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/") if data_dir else None
        self.frames = frames or {}

    def raw(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        """The table ``name``: a given DataFrame if one was supplied, else the Parquet dataset."""
        if name in self.frames:
            df = self.frames[name]
            return df.select(*columns) if columns is not None else df
        return read_table(self.spark, self.data_dir, name, columns)

    def model_levels(self, variables: Iterable[str] = LEVEL_VARS, dedupe: bool = True) -> DataFrame:
        """Long level rows ``(ts, longitude, latitude, level, vars...)``; NaN becomes null."""
        df = nan_to_null(self.raw("model_levels", POINT + ["level"] + list(variables)))
        return distinct_rows(df, "model_levels") if dedupe else df

    def surface_fields(self, variables: Iterable[str] = SURFACE_VARS, dedupe: bool = True) -> DataFrame:
        df = nan_to_null(self.raw("surface_fields", POINT + list(variables)))
        return distinct_rows(df, "surface_fields") if dedupe else df

    def surface_pressure(self) -> DataFrame:
        """``(ts, longitude, latitude, sp)`` with ``sp = exp(lnsp)`` in Pa."""
        df = nan_to_null(self.raw("surface_pressure", POINT + ["lnsp"]))
        return distinct_rows(df, "surface_pressure").select(*POINT, F.exp("lnsp").alias("sp"))

    def surface_geopotential(self) -> DataFrame:
        return nan_to_null(self.raw("surface_geopotential", POINT + ["z"]))

    def flashes(self, dedupe: bool = False) -> DataFrame:
        df = nan_to_null(self.raw("flashes", POINT + ["flash"]))
        return distinct_rows(df, "flashes") if dedupe else df

    def hybrid_levels(self) -> DataFrame:
        return self.raw("hybrid_levels", ["n", "a", "b", "geopotential_altitude"])

    def grid_cells(self) -> DataFrame:
        return self.raw("grid_cells", ["longitude", "latitude", "altitude"])

    def network_scores(self, split: str | None = None) -> DataFrame:
        """Network scores with repeats collapsed; ``split`` filters before the shuffle."""
        df = self.raw("network_scores")
        if split is not None:
            df = df.filter(F.col("split") == split)
        return distinct_rows(nan_to_null(df, ["output", "target"]), "network_scores")

    def baseline_scores(self) -> DataFrame:
        return distinct_rows(nan_to_null(self.raw("baseline_scores"), ["fit", "flash"]), "baseline_scores")

    def attributions(self, columns: Iterable[str] | None = None) -> DataFrame:
        """Attribution rows; the table holds each key once, so no repeat removal is needed."""
        return self.raw("attributions", columns)

    def elevation_pixels(self) -> DataFrame:
        return nan_to_null(self.raw("elevation_pixels"), ["elevation"])
