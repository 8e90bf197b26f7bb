"""Jobs on the gridded sources: profiles, vertical coordinates, the cell-hour table, labels,
statistics, splits and raster work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.calendar import day_of_year, sim_day
from fulgur.functions.grid import with_cell_index
from fulgur.functions.profiles import cloud_relative_height as relative_height
from fulgur.functions.regions import region
from fulgur.operators import features, grids, labels, profiles, splits
from fulgur.operators.sampling import sample_profiles
from fulgur.plans import ingest
from fulgur.schema import KEY, LEVEL_VARS, N_LEVELS, POINT
from fulgur.session import scratch_path
from fulgur.sources.catalogue import Catalogue, fingerprint
from fulgur.sources.tables import Tables, read_delimited


def level_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell-hour with each level variable as an array over levels 64..137."""
    long = Tables(spark, data_dir).model_levels(dedupe=False)
    return profiles.to_profiles(long, POINT, LEVEL_VARS, partitions=features.level_partitions(long))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, epoch day of year and split day numbers per distinct hour of flashes."""
    ts = Tables(spark, data_dir).raw("flashes", ["ts"]).distinct()
    return ts.select(
        "ts",
        F.year("ts").alias("year"),
        F.month("ts").alias("month"),
        F.dayofmonth("ts").alias("day"),
        F.hour("ts").alias("hour"),
        day_of_year("ts").alias("dayofyear"),
        sim_day("ts").alias("daysim"),
        sim_day("ts", shifted=True).alias("daysim_shifted"),
    )


def flash_labels(tables: Tables) -> DataFrame:
    fl = with_cell_index(tables.flashes().withColumns({"year": F.year("ts"), "month": F.month("ts")}))
    index = ["gx", "gy", "year", "month"]
    return labels.windowed_labels(fl.repartition(*index), partition=index)


def windowed_flash_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred three-row rolling sum and maximum of flash per cell within each month."""
    lab = flash_labels(Tables(spark, data_dir))
    return lab.select(*POINT, "flash", "flash_windowed_sum", "flash_windowed_max")


def label_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of flash and of its windowed sum and maximum."""
    return labels.label_counts(flash_labels(Tables(spark, data_dir)))


def positive_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss class weights (negatives over positives) for each target mode and output."""
    return labels.positive_weights(flash_labels(Tables(spark, data_dir)))


def ordinal_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed flash count as three cumulative bits and decoded back."""
    lab = labels.ordinal_targets(flash_labels(Tables(spark, data_dir)))
    return lab.select(*POINT, "flash_windowed_sum", "target_bits", "decoded")


def variable_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and population std per level variable and setting axis."""
    return features.variable_statistics(Tables(spark, data_dir))


def vertical_coordinates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pressure and geopotential height of every level row; optionally stored as a table."""
    tables = Tables(spark, data_dir)
    features.check_same_cells(tables)
    out = features.vertical_coordinates(tables)
    if out_dir is not None:
        out.write.mode("overwrite").partitionBy("level").parquet(out_dir)
        return spark.read.parquet(out_dir).select(*POINT, "level", "pres", "geoh")
    return out


def cell_hour_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The central cell-hour feature table over all months, built into a Parquet table.

    Months missing from any source are reported first. The table is written month by month,
    partitioned by year and month, into ``out_dir`` or the store that other jobs read it from. A
    stopped build resumes with the months left. Returns the stored table.
    """
    if out_dir is not None:
        return ingest.build_cell_hours(spark, data_dir, out_dir).select(*features.CELL_HOUR_COLUMNS)
    ingest.check_coverage(Tables(spark, data_dir))
    return ingest.stored_cell_hours(spark, data_dir)


def normalized_features(spark: SparkSession, data_dir: str, method: str = "minmax") -> DataFrame:
    """Model input vectors (671 floats) and labels, normalised with the rows' own statistics."""
    return features.normalized_features(ingest.stored_cell_hours(spark, data_dir), method)


def cloud_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud flag with zero base and top heights where there is no cloud."""
    return features.cloud_imputation(Tables(spark, data_dir).surface_fields(["cbh", "cth"]))


def cloud_relative_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each level within the cloud layer (0 at base, 1 at top)."""
    tables = Tables(spark, data_dir)
    heights = features.vertical_coordinates(tables).select(*POINT, "level", "geoh")
    parts = features.level_partitions(tables.raw("model_levels", ["ts"]))
    prof = profiles.to_profiles(heights, POINT, ["geoh"], dedupe=False, partitions=parts)
    surface = tables.surface_fields(["cbh", "cth"])
    joined = prof.join(surface, POINT, "inner")
    return joined.select(*POINT, relative_height("geoh", "cbh", "cth").alias("rel"))


def random_row_split(spark: SparkSession, data_dir: str, seed: int = 1337) -> DataFrame:
    """Seeded 80/15/5 split of flashes rows into train, val and test."""
    fl = Tables(spark, data_dir).raw("flashes", POINT)
    return splits.split_rows(fl, POINT, seed=seed).select(*POINT, "split")


def batch_trim(spark: SparkSession, data_dir: str, m: int = 1024, seed: int = 1337) -> DataFrame:
    """Flashes rows trimmed to a whole multiple of the batch size."""
    fl = Tables(spark, data_dir).raw("flashes", POINT + ["flash"])
    return splits.trim_to_multiple(fl, POINT, m, seed)


def _write_feature_splits(table: DataFrame, path: str, fraction: float, seed: int, test_year: int | None) -> None:
    year = table.agg(F.max("year")).collect()[0][0] if test_year is None else test_year
    splits.write_splits(splits.holdout(table, year, "daysim", fraction, seed), path)


def store_splits(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 1337,
                 test_year: int | None = None, catalogue: Catalogue | None = None, reuse: bool = False) -> str:
    """Stores the feature table cut into train, val and test as a new snapshot; returns its name.

    ``reuse`` takes the newest snapshot of the same tables and settings instead, if there is one.
    """
    catalogue = catalogue or Catalogue(spark)
    built_from = fingerprint(spark, data_dir, ingest.FEATURE_SOURCES)
    settings = {"fraction": fraction, "seed": seed, "test_year": test_year}

    def write(path: str) -> None:
        _write_feature_splits(ingest.stored_cell_hours(spark, data_dir, catalogue), path, **settings)

    store = catalogue.find_or_store if reuse else catalogue.store
    return store(write, "feature-splits", built_from, **settings)


def feature_splits(spark: SparkSession, data_dir: str, test_year: int | None = None, fraction: float = 0.2,
                   seed: int = 1337, out_dir: str | None = None) -> DataFrame:
    """Cell-hours split into train and val (whole days, 80/20) and the held-out test year.

    Each split is written as its own Parquet folder, partitioned by year and hour: into ``out_dir``,
    or as a new snapshot that ``newest_stored_split`` finds. Returns the key, day number and split
    of every row.
    """
    if out_dir is None:
        catalogue = Catalogue(spark)
        out_dir = catalogue.path(store_splits(spark, data_dir, fraction, seed, test_year, catalogue))
    else:
        _write_feature_splits(ingest.stored_cell_hours(spark, data_dir), out_dir, fraction, seed, test_year)
    return spark.read.parquet(out_dir).select(*KEY, "daysim", "split")


def newest_stored_split(spark: SparkSession, data_dir: str, split: str = "test", snapshot: str | None = None,
                        catalogue: Catalogue | None = None) -> DataFrame:
    """The rows of one split as a run of ``feature_splits`` stored them, with all feature columns.

    Without a name, the newest snapshot built from the tables as they are now is read; if there is
    none, one is stored first. Only the chosen split's files are read. An unknown split or snapshot
    raises a ``ValueError``.
    """
    if split not in ("train", "val", "test"):
        raise ValueError(f"unknown split {split!r}: use train, val or test")
    catalogue = catalogue or Catalogue(spark)
    if snapshot is None:
        snapshot = catalogue.newest("feature-splits", fingerprint(spark, data_dir, ingest.FEATURE_SOURCES))
        snapshot = snapshot or store_splits(spark, data_dir, catalogue=catalogue)
    elif not catalogue.known(snapshot, "feature-splits"):
        raise ValueError(f"unknown snapshot {snapshot!r}")
    stored = spark.read.parquet(catalogue.path(snapshot))
    return stored.filter(F.col("split") == split).select(*features.CELL_HOUR_COLUMNS)


def shifted_day_splits(spark: SparkSession, data_dir: str, test_year: int | None = None, fraction: float = 0.2,
                       seed: int = 1337, out_dir: str | None = None) -> DataFrame:
    """As ``feature_splits`` with days that start at 06:00, so a night's convection stays in one split."""
    table = ingest.stored_cell_hours(spark, data_dir).withColumn("daysim_shifted", sim_day("ts", shifted=True))
    if test_year is None:
        test_year = table.agg(F.max("year")).collect()[0][0]
    out = out_dir or scratch_path(spark, "shifted_day_splits")
    splits.write_splits(splits.holdout(table, test_year, "daysim_shifted", fraction, seed), out)
    return spark.read.parquet(out).select(*KEY, "daysim_shifted", "split")


def cell_regions(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """Grid cells from a CSV file with a header, each with its region.

    Without ``csv_path`` the cell table is exported as CSV first, and that file is read.
    """
    if csv_path is None:
        csv_path = scratch_path(spark, "grid_cells_csv")
        Tables(spark, data_dir).grid_cells().write.csv(csv_path, header=True, nullValue="-")
    cells = read_delimited(spark, csv_path, {"longitude": "float", "latitude": "float", "altitude": "double"})
    return cells.withColumn("subdomain", region())


def mosaic_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elevation tiles merged onto one pixel grid; the lowest tile id wins overlaps."""
    return grids.mosaic(Tables(spark, data_dir).elevation_pixels())


def coarsen_elevation(spark: SparkSession, data_dir: str, fx: int = 20, fy: int = 20) -> DataFrame:
    """The merged elevation raster coarsened to grid-cell blocks by block maximum."""
    return grids.coarsen(grids.mosaic(Tables(spark, data_dir).elevation_pixels()), fx, fy)


def quantize_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """16-bit quantisation of derived heights and pressures with restore parameters."""
    vc = features.vertical_coordinates(Tables(spark, data_dir)).persist()
    stored, params = grids.quantize(vc, ["geoh", "pres"])
    return stored.select(
        *POINT, "level", "geoh_q", "pres_q",
        F.lit(params["geoh"][0]).alias("geoh_scale"), F.lit(params["geoh"][1]).alias("geoh_offset"),
        F.lit(params["pres"][0]).alias("pres_scale"), F.lit(params["pres"][1]).alias("pres_offset"),
    )


def grid_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the 0.25-degree grid over the domain's bounding box, marking known cells."""
    return grids.grid_listing(Tables(spark, data_dir).grid_cells())


def source_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months missing from any gridded source relative to the union of months."""
    return grids.month_coverage(ingest.gridded_sources(Tables(spark, data_dir)))


def alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-hours present in some gridded sources but missing from others."""
    return grids.alignment(ingest.gridded_sources(Tables(spark, data_dir)))


def crop_to_flashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface fields cut to the time and cell range of the flash observations."""
    tables = Tables(spark, data_dir)
    return grids.crop_to(tables.raw("surface_fields"), tables.raw("flashes", POINT))


def profile_sample(spark: SparkSession, data_dir: str, n: int = 1500, seed: int = 1337) -> DataFrame:
    """Whole vertical profiles chosen at random, every level row kept."""
    levels = Tables(spark, data_dir).model_levels(["t", "q"])
    return sample_profiles(levels, POINT, n, seed).select(*POINT, "level", "t", "q")


def wide_profiles_width() -> int:
    return N_LEVELS * len(LEVEL_VARS)
