"""The central cell-hour feature table and the model input built from it.

Assembly runs as one shuffle: the level rows, surface pressure, surface fields and flashes are
tagged with their source, unioned and partitioned once by cell and month. Within that layout:

1. repeats are dropped per source and key,
2. a window spreads each cell-hour's surface pressure to its level rows and checks that all four
   sources are present,
3. a window over levels (from the ground up) integrates heights,
4. an aggregation collapses levels into arrays, and
5. a window over hours gives the windowed flash labels.

A cell-month is never cut and has at most 744 hours x 77 rows, a bound set by the calendar. The number
of partitions follows the number of level rows, so a task's share stays the same however many cells and
years there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulgur.functions.calendar import day_of_year, sim_day
from fulgur.functions.grid import with_cell_index
from fulgur.functions.profiles import scale_profile
from fulgur.operators.labels import windowed_labels
from fulgur.operators.profiles import collect_levels, dense_levels
from fulgur.operators.ranking import sized_broadcast
from fulgur.operators.vertical import (
    integrate_heights,
    layer_coefficients,
    second_step_geopotential,
    with_pressure_terms,
)
from fulgur.schema import CELL, KEY, LAST_LEVEL, FIRST_LEVEL, LEVEL_VARS, POINT, SETTING_VARS, SURFACE_VARS
from fulgur.session import materialize
from fulgur.sources.tables import TABLE_KEYS, Tables

# Partitioning of the assembly: integer cell indices and the month.
CELL_MONTH_INDEX = ["gx", "gy", "year", "month"]
SOURCES = ("ml", "sp", "sf", "fl")
# Level rows per partition, on average. Every window of the assembly sorts a partition's rows in memory.
ROWS_PER_PARTITION = 100_000


def month_filter(months: Sequence[tuple[int, int]] | None) -> Column | None:
    """Predicate on ``ts`` selecting whole months, written as ranges so Parquet can skip data."""
    if not months:
        return None
    pred = None
    for y, m in months:
        start = F.make_timestamp_ntz(F.lit(y), F.lit(m), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        end = F.make_timestamp_ntz(F.lit(ny), F.lit(nm), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        p = (F.col("ts") >= start) & (F.col("ts") < end)
        pred = p if pred is None else pred | p
    return pred


def level_partitions(levels: DataFrame) -> int:
    """Number of partitions for work on these level rows."""
    return max(1, math.ceil(levels.count() / ROWS_PER_PARTITION))


def tagged_sources(
    tables: Tables,
    include: Sequence[str] = SOURCES,
    variables: Sequence[str] = LEVEL_VARS,
    months: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """All sources as one tagged table partitioned by cell and month, repeats dropped."""
    z = second_step_geopotential(tables.surface_geopotential())
    coeffs = layer_coefficients(tables.hybrid_levels())
    parts = []
    if "ml" in include:
        ml = tables.model_levels(variables, dedupe=False)
        # The geopotential holds one row per cell: a dimension whose size is checked first.
        ml = ml.join(sized_broadcast(z), CELL, "left").join(coeffs, "level", "left")
        parts.append(ml.withColumn("src", F.lit("ml")))
    if "sp" in include:
        sp = tables.raw("surface_pressure", POINT + ["lnsp"])
        sp = sp.select(*POINT, F.when(~F.isnan("lnsp"), F.exp("lnsp")).alias("sp"))
        parts.append(sp.withColumn("src", F.lit("sp")))
    if "sf" in include:
        parts.append(tables.surface_fields(dedupe=False).withColumn("src", F.lit("sf")))
    if "fl" in include:
        parts.append(tables.flashes().withColumn("src", F.lit("fl")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    pred = month_filter(months)
    levels = tables.raw("model_levels", ["ts"])
    if pred is not None:
        rows, levels = rows.filter(pred), levels.filter(pred)
    rows = with_cell_index(rows.withColumns({"year": F.year("ts"), "month": F.month("ts")}))
    clustered = rows.repartition(level_partitions(levels), *CELL_MONTH_INDEX)
    return clustered.dropDuplicates(["src", *CELL_MONTH_INDEX, "ts", "level"])


def with_heights(rows: DataFrame, require: Sequence[str]) -> DataFrame:
    """Adds surface pressure, presence flags, ``pres`` and ``geoh`` to the tagged rows."""
    part = [*CELL_MONTH_INDEX, "ts"]
    column = Window.partitionBy(*part).orderBy(F.col("level").desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    src = F.col("src")
    # Added together, so that one window computes them all and each row is buffered once.
    present = {f"has_{s}": F.max(F.when(src == s, 1).otherwise(0)).over(column) for s in require}
    staged = rows.withColumns({"sp": F.max(F.when(src == "sp", F.col("sp"))).over(column), **present})
    staged = with_pressure_terms(staged)
    return integrate_heights(staged, part, is_level_row=src == "ml")


# Columns of the cell-hour feature table, in order.
CELL_HOUR_COLUMNS = [
    *KEY, "ts", *LEVEL_VARS, "geoh", "pres", *SURFACE_VARS, "flash", "topography", "dayofyear", "daysim",
    "flash_windowed_sum", "flash_windowed_max",
]


def cell_hour_features(tables: Tables, months: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """One row per cell-hour present in all four sources, with profiles, surface fields,
    topography, calendar fields and windowed flash labels."""
    rows = with_heights(tagged_sources(tables, SOURCES, LEVEL_VARS, months), SOURCES)
    present = rows.filter(" AND ".join(f"has_{s} = 1" for s in SOURCES))
    src = F.col("src")
    fields = LEVEL_VARS + ["geoh", "pres"]
    present = present.withColumns({"geoh": F.col("geoh").cast("float"), "pres": F.col("pres").cast("float")})
    grouped = present.groupBy(*CELL_MONTH_INDEX, "longitude", "latitude", "ts").agg(
        collect_levels(fields, src == "ml").alias("_e"),
        *[F.max(F.when(src == "sf", F.col(v))).alias(v) for v in SURFACE_VARS],
        F.max(F.when(src == "fl", F.col("flash"))).alias("flash"),
    )
    types = {f: "float" for f in fields}
    dense = dense_levels(F.col("_e"), fields, types)
    table = grouped.select(
        *CELL_MONTH_INDEX,
        "longitude",
        "latitude",
        "ts",
        *[dense[f].alias(f) for f in fields],
        *SURFACE_VARS,
        "flash",
    )
    table = table.withColumns(
        {
            "day": F.dayofmonth("ts"),
            "hour": F.hour("ts"),
            "topography": F.col("geoh")[LAST_LEVEL - FIRST_LEVEL],
            "dayofyear": day_of_year("ts"),
            "daysim": sim_day("ts"),
        }
    )
    table = windowed_labels(table, partition=CELL_MONTH_INDEX)
    return table.select(*CELL_HOUR_COLUMNS)


def vertical_coordinates(tables: Tables) -> DataFrame:
    """Pressure and geopotential height per distinct level row with a surface pressure and a
    surface geopotential."""
    rows = with_heights(tagged_sources(tables, ("ml", "sp"), ["t", "q"]), ())
    out = rows.filter((F.col("src") == "ml") & F.col("sp").isNotNull() & F.col("z").isNotNull())
    return out.select(*POINT, "level", "pres", "geoh")


def check_same_cells(tables: Tables) -> None:
    """Raises unless level rows, surface pressure and surface geopotential cover the same cells."""
    sets = {
        "model_levels": tables.raw("model_levels", CELL).distinct(),
        "surface_pressure": tables.raw("surface_pressure", CELL).distinct(),
        "surface_geopotential": tables.raw("surface_geopotential", CELL).distinct(),
    }
    names = list(sets)
    for a in names:
        for b in names:
            if a != b and sets[a].join(sets[b], CELL, "left_anti").limit(1).count() > 0:
                raise ValueError(f"cells of {a} missing from {b}: inputs are not aligned")


# --------------------------------------------------------------------------------------------
# statistics and model input


def level_moments(levels: DataFrame, variables: Sequence[str] = LEVEL_VARS) -> DataFrame:
    """``data_var, min, max, mean, std`` of level variables over the distinct rows of a level table.

    Repeats of a row are few, so the values are aggregated where they are read, repeats included, and
    the repeats' share is taken off again. Only the rows' keys are shuffled, to find the repeats.
    Rows that are equal on their key are copies of one another.
    """
    key = TABLE_KEYS["model_levels"]
    repeated = materialize(levels.groupBy(*key).agg((F.count("*") - 1).alias("copies")).filter("copies > 0"), "repeated_levels")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in key]
    surplus = levels.alias("l").join(sized_broadcast(repeated).alias("r"), same).select("l.*", "copies").dropDuplicates(key)

    everything, extra = [], []
    for v in variables:
        x = F.col(v).cast("double")
        weight = F.when(x.isNotNull(), F.col("copies"))
        everything.append(F.struct(F.lit(v).alias("data_var"), F.min(x).alias("min"), F.max(x).alias("max"), F.count(x).alias("n"),
                                   F.avg(x).alias("mean"), F.var_pop(x).alias("variance")))
        extra.append(F.struct(F.lit(v).alias("data_var"), F.coalesce(F.sum(weight), F.lit(0)).alias("n_extra"),
                              F.coalesce(F.sum(weight * x) / F.sum(weight), F.lit(0.0)).alias("mean_extra"),
                              F.coalesce(F.sum(weight * x * x) / F.sum(weight), F.lit(0.0)).alias("square_extra")))
    both = levels.agg(F.array(*everything).alias("a")).select(F.inline("a")).join(
        F.broadcast(surplus.agg(F.array(*extra).alias("a")).select(F.inline("a"))), "data_var"  # one row per variable
    )
    n, extra_n = F.col("n"), F.col("n_extra")
    kept = n - extra_n
    mean = F.try_divide(n * F.col("mean") - extra_n * F.col("mean_extra"), kept)
    extra_variance = F.greatest(F.col("square_extra") - F.col("mean_extra") * F.col("mean_extra"), F.lit(0.0))
    # Squared deviations of two parts add up to the whole's but for the distance of their means.
    between = F.pow(mean - F.col("mean_extra"), 2) * kept * extra_n / n
    variance = F.try_divide(n * F.col("variance") - extra_n * extra_variance - between, kept)
    return both.select("data_var", "min", "max", mean.alias("mean"), F.sqrt(F.greatest(variance, F.lit(0.0) * variance)).alias("std"))


def variable_statistics(tables: Tables) -> DataFrame:
    """Min, max, mean and population std per level variable (pooled over levels) and setting axis."""
    stats = [level_moments(tables.model_levels(dedupe=False))]

    def describe(df: DataFrame, named: dict[str, Column]) -> DataFrame:
        """One aggregation over ``df`` for several axes, one output row per axis."""
        aggs = []
        for name, expr in named.items():
            x = expr.cast("double")
            aggs += [F.min(x).alias(f"{name}__min"), F.max(x).alias(f"{name}__max"),
                     F.avg(x).alias(f"{name}__mean"), F.stddev_pop(x).alias(f"{name}__std")]
        return df.agg(*aggs).select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("data_var"), *[F.col(f"{n}__{s}").alias(s) for s in ("min", "max", "mean", "std")])
            for n in named
        ])))

    cells = tables.raw("model_levels", CELL).distinct()
    hours = tables.raw("flashes", ["ts"]).distinct()
    stats.append(describe(cells, {"longitude": F.col("longitude"), "latitude": F.col("latitude")}))
    stats.append(describe(hours, {"hour": F.hour("ts"), "dayofyear": day_of_year("ts")}))
    stats.append(describe(tables.grid_cells(), {"topography": F.col("altitude")}))
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def feature_statistics(features: DataFrame) -> DataFrame:
    """Per-variable min, max, mean and population std over the rows of a feature table.

    Profiles are pooled over their levels; setting values are taken per row.
    """
    parts = []
    for v in LEVEL_VARS:
        x = F.col("_x").cast("double")
        parts.append(
            features.select(F.explode(v).alias("_x")).agg(
                F.lit(v).alias("data_var"), F.min(x).alias("min"), F.max(x).alias("max"),
                F.avg(x).alias("mean"), F.stddev_pop(x).alias("std"),
            )
        )
    for v in SETTING_VARS:
        x = F.col(v).cast("double")
        parts.append(features.agg(F.lit(v).alias("data_var"), F.min(x).alias("min"), F.max(x).alias("max"),
                                   F.avg(x).alias("mean"), F.stddev_pop(x).alias("std")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalisation(stats: dict[str, dict], method: str) -> dict[str, tuple[float, float]]:
    """Per variable ``(offset, scale)`` so that ``(x - offset) / scale`` normalises it."""
    if method == "disabled":
        return {v: (0.0, 1.0) for v in stats}
    out = {}
    for v, s in stats.items():
        if method == "minmax":
            out[v] = (s["min"], s["max"] - s["min"])
        elif method == "meanstd":
            out[v] = (s["mean"], s["std"])
        else:
            raise ValueError(f"unknown normalisation {method!r}: use minmax, meanstd or disabled")
    return out


def stats_dict(stats: DataFrame) -> dict[str, dict]:
    """The (small, one row per variable) statistics table as a dictionary."""
    return {r["data_var"]: r.asDict() for r in stats.collect()}


def assemble_features(df: DataFrame, params: dict[str, tuple[float, float]]) -> Column:
    """The 671-float input vector: normalised profiles in order, then the setting values."""
    profiles = [scale_profile(v, F.lit(params[v][0]), F.lit(params[v][1])) for v in LEVEL_VARS]
    settings = [
        F.try_divide(F.col(v).cast("double") - params[v][0], F.lit(params[v][1])).cast("float") for v in SETTING_VARS
    ]
    return F.concat(*profiles, F.array(*settings))


def normalized_features(features: DataFrame, method: str = "minmax", stats: dict | None = None) -> DataFrame:
    stats = stats or stats_dict(feature_statistics(features))
    params = normalisation(stats, method)
    return features.select(
        *KEY, assemble_features(features, params).alias("features"), F.array(F.col("flash").cast("float")).alias("label")
    )


def cloud_imputation(surface: DataFrame) -> DataFrame:
    """Cloud flag, with base and top heights set to 0 where there is no cloud."""
    cloud = F.col("cbh").isNotNull()
    return surface.select(
        *POINT,
        F.when(cloud, "CLOUD").otherwise("NO_CLOUD").alias("existing_cloud"),
        F.when(cloud, F.col("cbh")).otherwise(F.lit(0.0)).cast("float").alias("cbh"),
        F.when(cloud, F.col("cth")).otherwise(F.lit(0.0)).cast("float").alias("cth"),
    )
