"""Partitions stay small however many rows there are, and rows are buffered no more often than needed."""

from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fulgur.operators import features, splits
from fulgur.plans import gridded
from fulgur.schema import LEVEL_VARS
from fulgur.sources.tables import Tables


def level_tables(spark) -> Tables:
    """Level rows of one hour in 40 cells, ten levels each, with what their heights need."""
    hour = datetime(2020, 6, 1)
    cells = spark.range(40).select(F.lit(hour).cast("timestamp_ntz").alias("ts"), (F.col("id") * 0.25).cast("float").alias("longitude"),
                                   F.lit(45.0).cast("float").alias("latitude"))
    levels = cells.withColumn("level", F.explode(F.sequence(F.lit(128), F.lit(137)))).withColumns({"t": F.lit(280.0), "q": F.lit(0.01)})
    half = spark.range(138).select(F.col("id").cast("int").alias("n"), F.lit(0.0).alias("a"), (F.col("id") / 137).alias("b"),
                                   F.lit(0.0).alias("geopotential_altitude"))
    return Tables(spark, frames={
        "model_levels": levels, "surface_pressure": cells.withColumn("lnsp", F.lit(11.5)),
        "surface_geopotential": cells.withColumn("z", F.lit(100.0)), "hybrid_levels": half,
    })


def test_more_rows_give_more_partitions_not_larger_ones(spark, monkeypatch):
    tables = level_tables(spark)
    whole = {tuple(r) for r in features.vertical_coordinates(tables).collect()}
    monkeypatch.setattr(features, "ROWS_PER_PARTITION", 40)
    heights = features.vertical_coordinates(tables)
    sizes = [r["count"] for r in heights.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and len(sizes) > 5 and max(sizes) < 200
    assert {tuple(r) for r in heights.collect()} == whole and len(whole) == 400


def test_level_profiles_follow_the_number_of_rows(spark, monkeypatch, tmp_path):
    levels = level_tables(spark).raw("model_levels").withColumns({v: F.lit(0.5).cast("float") for v in LEVEL_VARS})
    levels.write.parquet(str(tmp_path / "model_levels.parquet"))
    monkeypatch.setattr(features, "ROWS_PER_PARTITION", 20)
    profiles = gridded.level_profiles(spark, str(tmp_path))
    sizes = [r["count"] for r in profiles.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40 and len(sizes) > 9


def test_pressure_and_presence_share_one_window(spark):
    rows = features.with_heights(features.tagged_sources(level_tables(spark), ("ml", "sp"), ["t", "q"]), ("ml", "sp"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 2  # one over the whole column, one from the ground up


def test_a_large_split_folder_is_written_by_several_tasks(spark, monkeypatch, tmp_path):
    rows = spark.range(200).select(
        F.lit("train").alias("split"), F.lit(2020).alias("year"), F.lit(0).alias("hour"), (F.col("id") % 50).alias("daysim"),
        F.col("id").cast("float").alias("longitude"), F.lit(45.0).cast("float").alias("latitude"),
    )
    monkeypatch.setattr(splits, "ROWS_PER_PARTITION", 20)
    splits.write_splits(rows, str(tmp_path / "splits"))
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "splits").rglob("*.parquet")]
    assert sum(f.num_rows for f in files) == 200 and max(f.num_rows for f in files) < 100
    assert not any(f.row_group(0).column(c).has_dictionary_page for f in files for c in range(f.num_columns))
