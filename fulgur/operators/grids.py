"""Grid and raster operators: tile mosaics, block coarsening, grid listing, source coverage and
alignment checks, cropping, and 16-bit quantisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.functions.calendar import constant
from fulgur.schema import POINT

STEP = 0.25


def mosaic(pixels: DataFrame, order: str = "tile_id") -> DataFrame:
    """One value per pixel: the first tile in ``order`` with a valid value wins an overlap."""
    valid = pixels.filter(F.col("elevation").isNotNull())
    best = F.min_by(F.struct("tile_id", "longitude", "latitude", "elevation"), F.col(order))
    return valid.groupBy("ix", "iy").agg(best.alias("b")).select("ix", "iy", "b.*")


def coarsen(pixels: DataFrame, fx: int = 20, fy: int = 20) -> DataFrame:
    """Block maximum over ``fx`` x ``fy`` pixel blocks (partial edge blocks kept).

    Coordinates are block means of the pixel centres; a negative maximum becomes null.
    """
    bx = F.floor(F.col("ix") / fx).cast("int")
    by = F.floor(F.col("iy") / fy).cast("int")
    blocks = pixels.groupBy(bx.alias("bx"), by.alias("by")).agg(
        F.avg("longitude").alias("longitude"),
        F.avg("latitude").alias("latitude"),
        F.max(F.col("elevation").cast("double")).alias("elevation"),
        F.count("*").alias("pixels"),
    )
    return blocks.withColumn("elevation", F.when(F.col("elevation") >= 0, F.col("elevation")))


def grid_listing(cells: DataFrame, step: float = STEP) -> DataFrame:
    """Every cell of the regular grid over the bounding box of ``cells``, with ``known`` flags.

    The grid comes from one ``spark.range`` of ``nx * ny`` ids (no join of axes); ``known`` is a
    left join to the cells on integer grid indices, so float coordinates never meet as keys.
    """
    b = cells.agg(F.min("longitude"), F.max("longitude"), F.min("latitude"), F.max("latitude")).collect()[0]
    lon0, lon1, lat0, lat1 = (float(x) for x in b)
    nx = int(round((lon1 - lon0) / step)) + 1
    ny = int(round((lat1 - lat0) / step)) + 1
    spark = cells.sparkSession
    ids = spark.range(nx * ny)
    grid = ids.select((F.col("id") / ny).cast("int").alias("i"), F.pmod(F.col("id"), F.lit(ny)).cast("int").alias("j"))
    known = cells.select(
        F.round((F.col("longitude") - lon0) / step).cast("int").alias("i"),
        F.round((F.col("latitude") - lat0) / step).cast("int").alias("j"),
    ).distinct().withColumn("known", F.lit(True))
    return grid.join(known, ["i", "j"], "left").select(
        (F.lit(lon0) + F.col("i") * step).cast("float").alias("longitude"),
        (F.lit(lat0) + F.col("j") * step).cast("float").alias("latitude"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def month_coverage(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows ``(source, year, month)`` for every month some source has and this one lacks."""
    per = None
    for name, df in sources.items():
        m = df.select(F.year("ts").alias("year"), F.month("ts").alias("month")).distinct().withColumn("source", F.lit(name))
        per = m if per is None else per.unionByName(m)
    months = per.select("year", "month").distinct()
    names = F.array(*[F.lit(n) for n in sources])
    expected = months.select("year", "month", F.explode(names).alias("source"))
    return expected.join(per, ["source", "year", "month"], "left_anti").select("source", "year", "month")


def alignment(sources: dict[str, DataFrame]) -> DataFrame:
    """Cell-hours present in some sources and absent from others, within the common time range.

    Each source contributes its distinct ``(ts, cell)`` with a flag; a full outer join on the
    cell-hour (all sides shuffled once by the same key) lines them up.
    """
    bounds = None
    for df in sources.values():
        r = df.agg(F.min("ts"), F.max("ts")).collect()[0]
        bounds = (r[0], r[1]) if bounds is None else (max(bounds[0], r[0]), min(bounds[1], r[1]))
    joined = None
    for name, df in sources.items():
        keys = (
            df.filter((F.col("ts") >= constant(bounds[0])) & (F.col("ts") <= constant(bounds[1])))
            .select(*POINT)
            .distinct()
            .withColumn(f"in_{name}", F.lit(True))
        )
        joined = keys if joined is None else joined.join(keys, POINT, "full")
    flags = [F.coalesce(F.col(f"in_{n}"), F.lit(False)).alias(f"in_{n}") for n in sources]
    out = joined.select(*POINT, *flags)
    all_in = None
    for n in sources:
        c = F.col(f"in_{n}")
        all_in = c if all_in is None else all_in & c
    return out.filter(~all_in)


def crop_to(df: DataFrame, like: DataFrame, dims: Sequence[str] = ("ts", "longitude", "latitude")) -> DataFrame:
    """Rows of ``df`` inside the inclusive range of ``like`` on every dimension.

    The bounds are six scalars, so the cut is a plain filter that reaches the Parquet scan.
    """
    r = like.agg(*[F.min(d).alias(f"lo_{d}") for d in dims], *[F.max(d).alias(f"hi_{d}") for d in dims]).collect()[0]
    pred = None
    for d in dims:
        p = (F.col(d) >= constant(r[f"lo_{d}"])) & (F.col(d) <= constant(r[f"hi_{d}"]))
        pred = p if pred is None else pred & p
    return df.filter(pred)


def quantize(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Table-wide 16-bit quantisation: ``stored = round_half_even((x - offset) / scale)``.

    ``scale = (max - min) / 65535`` and ``offset = min + 32768 * scale``; a constant column gets
    scale 1 and offset min. Returns the stored columns and ``{column: (scale, offset)}``.
    """
    r = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns], *[F.max(c).alias(f"hi_{c}") for c in columns]).collect()[0]
    params = {}
    exprs = {}
    for c in columns:
        lo, hi = r[f"lo_{c}"], r[f"hi_{c}"]
        if lo is None:
            scale, offset = 1.0, 0.0
        elif hi == lo:
            scale, offset = 1.0, float(lo)
        else:
            scale = (float(hi) - float(lo)) / 65535.0
            offset = float(lo) + 32768.0 * scale
        params[c] = (scale, offset)
        exprs[f"{c}_q"] = F.bround((F.col(c).cast("double") - F.lit(offset)) / F.lit(scale), 0).cast("short")
    return df.withColumns(exprs), params


def dequantize(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: F.col(f"{c}_q") * F.lit(s) + F.lit(o) for c, (s, o) in params.items()})
