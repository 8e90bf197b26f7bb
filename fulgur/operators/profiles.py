"""Level profiles: long level rows collapsed to arrays, and the flat wide layout.

A profile is an ``array<float>`` whose element ``i`` is model level ``64 + i``. Absent levels
become null elements, so positions never shift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.functions.grid import with_cell_index
from fulgur.schema import FIRST_LEVEL, LAST_LEVEL, LEVEL_VARS, N_LEVELS


def collect_levels(fields: Sequence[str], src_filter: Column | None = None) -> Column:
    """Aggregate: the level entries ``struct(level, fields...)`` of a group (one per level)."""
    entry = F.struct(F.col("level"), *[F.col(f) for f in fields])
    if src_filter is not None:
        entry = F.when(src_filter, entry)
    return F.collect_list(entry)


def dense_levels(entries: Column, fields: Sequence[str], types: dict[str, str]) -> Column:
    """Level entries as a dense, level-ordered array of 74 structs (absent levels filled null).

    Uses only native array functions: the missing levels are ``array_except`` of the full range,
    filled with null structs, and one ``array_sort`` orders everything by level.
    """
    in_range = F.filter(entries, lambda e: e["level"].between(FIRST_LEVEL, LAST_LEVEL))
    present = F.transform(in_range, lambda e: e["level"])
    missing = F.array_except(F.sequence(F.lit(FIRST_LEVEL), F.lit(LAST_LEVEL)), present)
    fill = F.transform(
        missing,
        lambda lv: F.struct(lv.alias("level"), *[F.lit(None).cast(types[f]).alias(f) for f in fields]),
    )
    return F.array_sort(F.concat(in_range, fill))


def to_profiles(
    long: DataFrame, keys: Sequence[str], variables: Sequence[str] = LEVEL_VARS, dedupe: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """One row per ``keys`` with one array per variable and ``n_levels``, the distinct levels present.

    The input is partitioned once by ``keys``; repeats of a level are dropped and the levels
    collected within that partitioning, so the table is shuffled a single time. A task holds its rows in
    memory, so give large tables a number of ``partitions`` that follows their rows.
    """
    keys = list(keys)
    # Float keys are normalised inside later requirements; integer cell indices let the one
    # partitioning serve the repeat removal and the aggregation.
    index = [k for k in keys if k not in ("longitude", "latitude")]
    if "longitude" in keys and "latitude" in keys:
        long = with_cell_index(long)
        index = ["gx", "gy", *index]
    clustered = long.repartition(*([partitions] if partitions else []), *index)
    if dedupe:
        clustered = clustered.dropDuplicates(index + keys + ["level"])
    types = {v: long.schema[v].dataType.simpleString() for v in variables}
    grouped = clustered.groupBy(*index, *[k for k in keys if k not in index]).agg(collect_levels(variables).alias("_e"))
    dense = dense_levels(F.col("_e"), variables, types)
    n_levels = F.size(F.array_distinct(F.filter(F.transform("_e", lambda e: e["level"]),
                                                lambda lv: lv.between(FIRST_LEVEL, LAST_LEVEL))))
    return grouped.select(
        *keys, n_levels.cast("int").alias("n_levels"), *[dense[v].alias(v) for v in variables]
    ).select(*keys, "n_levels", *[F.col(v).alias(v) for v in variables])


def to_long(df: DataFrame, keys: Sequence[str], variables: Sequence[str] = LEVEL_VARS) -> DataFrame:
    """Back to long rows ``(keys..., level, variables...)``, one per level element."""
    zipped = F.arrays_zip(*[F.col(v) for v in variables])
    return df.select(*keys, F.posexplode(zipped).alias("_i", "_z")).select(
        *keys, (F.col("_i") + FIRST_LEVEL).alias("level"), *[F.col("_z")[v].alias(v) for v in variables]
    )


def wide_name(var: str, level: int, infix: str = "") -> str:
    return f"{var}{infix}_lvl{level}"


def to_wide(df: DataFrame, arrays: Sequence[str], keep: Sequence[str], infix: str = "") -> DataFrame:
    """Flat layout: one column ``<var><infix>_lvl<k>`` per array element, plus ``keep`` columns.

    ``arrays`` names array columns ``<var><infix>``; ``infix`` is e.g. ``"_shapval"``.
    """
    cols = [F.col(c) for c in keep]
    for name in arrays:
        var = name[: -len(infix)] if infix and name.endswith(infix) else name
        cols += [F.col(name)[i].alias(wide_name(var, FIRST_LEVEL + i, infix)) for i in range(N_LEVELS)]
    return df.select(*cols)


def from_wide(df: DataFrame, variables: Sequence[str], keep: Sequence[str], infix: str = "") -> DataFrame:
    """Inverse of :func:`to_wide`: one array column ``<var><infix>`` per variable."""
    arrays = [
        F.array(*[F.col(wide_name(v, FIRST_LEVEL + i, infix)) for i in range(N_LEVELS)]).alias(f"{v}{infix}")
        for v in variables
    ]
    return df.select(*[F.col(c) for c in keep], *arrays)
