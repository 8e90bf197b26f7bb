"""Ingest job: build the cell-hour feature table month by month into a Parquet folder.

* Every month missing from any of the four gridded sources is reported, and the run fails.
* The table is partitioned by year (and month within it), written with dynamic partition
  overwrite, so rerunning a month replaces exactly its rows and never duplicates them.
* Finished months are recorded in ``_progress``; a stopped run resumes with the months left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.operators import features, grids
from fulgur.schema import KEY, POINT
from fulgur.session import PROFILE_FILES, path_exists
from fulgur.sources.catalogue import Catalogue, fingerprint
from fulgur.sources.tables import Tables


class MissingMonths(RuntimeError):
    """Some gridded source lacks months that others have."""


def gridded_sources(tables: Tables) -> dict[str, DataFrame]:
    return {
        "model_levels": tables.raw("model_levels", POINT),
        "surface_fields": tables.raw("surface_fields", POINT),
        "surface_pressure": tables.raw("surface_pressure", POINT),
        "flashes": tables.raw("flashes", POINT),
    }


def check_coverage(tables: Tables) -> None:
    missing = grids.month_coverage(gridded_sources(tables)).orderBy("source", "year", "month").collect()
    if missing:
        listed = ", ".join(f"{r['source']} {r['year']}-{r['month']:02d}" for r in missing)
        raise MissingMonths(f"months missing from gridded sources: {listed}")


# Cell-hours one build job takes on (about 1.5 billion level rows at 74 levels per cell-hour).
JOB_CELL_HOURS = 20_000_000


def month_sizes(tables: Tables) -> dict[tuple[int, int], int]:
    """Cell-hours per month, from the flash observations (one row per month)."""
    rows = tables.raw("flashes", ["ts"]).groupBy(F.year("ts").alias("y"), F.month("ts").alias("m")).count()
    return {(r["y"], r["m"]): r["count"] for r in rows.collect()}


def all_months(tables: Tables) -> list[tuple[int, int]]:
    return sorted(month_sizes(tables))


def month_groups(sizes: dict[tuple[int, int], int], months: list[tuple[int, int]],
                 budget: int = JOB_CELL_HOURS) -> list[list[tuple[int, int]]]:
    """Consecutive months packed into jobs of at most ``budget`` cell-hours (a larger month alone)."""
    groups: list[list[tuple[int, int]]] = []
    size = 0
    for m in months:
        n = sizes.get(m, 0)
        if groups and size + n <= budget:
            groups[-1].append(m)
            size += n
        else:
            groups.append([m])
            size = n
    return groups


def done_months(spark: SparkSession, out_dir: str) -> set[tuple[int, int]]:
    path = f"{out_dir}/_progress"
    if not path_exists(spark, path):
        return set()
    return {(r["year"], r["month"]) for r in spark.read.schema("year int, month int").parquet(path).collect()}


def write_months(table: DataFrame, out_dir: str) -> None:
    (
        table.write.mode("overwrite")
        .options(**PROFILE_FILES)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(f"{out_dir}/table")
    )


def build_cell_hours(
    spark: SparkSession,
    data_dir: str | None,
    out_dir: str,
    months: list[tuple[int, int]] | None = None,
    job_cell_hours: int = JOB_CELL_HOURS,
    tables: Tables | None = None,
    redo: bool = False,
    check: bool = True,
) -> DataFrame:
    """Builds (or resumes building) the feature table in ``out_dir``; returns the stored table.

    ``months`` limits the run to some months (default: all); ``redo`` rebuilds them even when
    already recorded as finished. Consecutive months are packed into Spark jobs of at most
    ``job_cell_hours`` cell-hours, and each group is recorded when written. ``check`` refuses
    sources that lack months which others have; without it such months have no rows.
    """
    tables = tables or Tables(spark, data_dir)
    if check:
        check_coverage(tables)
    sizes = month_sizes(tables)
    wanted = months or sorted(sizes)
    finished = set() if redo else done_months(spark, out_dir)
    pending = [m for m in wanted if m not in finished]
    for group in month_groups(sizes, pending, job_cell_hours):
        write_months(features.cell_hour_features(tables, group), out_dir)
        spark.createDataFrame(group, "year int, month int").write.mode("append").parquet(f"{out_dir}/_progress")
    return spark.read.parquet(f"{out_dir}/table")


#: The tables that cell-hour features are built from.
FEATURE_SOURCES = ("model_levels", "surface_fields", "surface_pressure", "surface_geopotential", "flashes", "hybrid_levels")


def stored_cell_hours(spark: SparkSession, data_dir: str, catalogue: Catalogue | None = None) -> DataFrame:
    """The feature table of these source tables, from the store; built there first if it is missing.

    A build that was stopped goes on with the months left. Once a source table changes, the next
    call builds a new table. Run one build of the same tables at a time.
    """
    catalogue = catalogue or Catalogue(spark)
    built_from = fingerprint(spark, data_dir, FEATURE_SOURCES)
    name = f"cell-hours-{built_from}"
    if not catalogue.known(name, "cell-hours"):
        build_cell_hours(spark, data_dir, catalogue.path(name), check=False)
        catalogue.enter(name, "cell-hours", built_from)
    return spark.read.parquet(f"{catalogue.path(name)}/table").select(*features.CELL_HOUR_COLUMNS)


def incremental_cell_hours(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streams every gridded source of ``data_dir`` to its end and returns the maintained table.

    A stopped run over the same files resumes. To follow tables that grow, give a ``state_dir``: then
    only files that are new since the last run are read.
    """
    from fulgur.streaming.incremental import IncrementalCellHours, source_schemas

    tables = Tables(spark, data_dir)
    state = state_dir or Catalogue(spark).path(f"incremental-{fingerprint(spark, data_dir, FEATURE_SOURCES)}")
    # A pattern, since the stream takes a plain path for a folder, and a table may be a single file.
    sources = {n: (data_dir, f"{n}.parque[t]") for n in source_schemas(tables)}
    job = IncrementalCellHours(spark, sources, tables.hybrid_levels(), state, source_schemas(tables))
    job.run()
    out = job.result()
    return out.select(*KEY, "flash", "flash_windowed_sum", "flash_windowed_max", "topography")
