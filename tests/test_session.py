"""Intermediate tables and what they leave on disk."""

import time

from pyspark.sql import functions as F

from fulgur.session import SHUFFLE_CLEANUP, materialize


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = {files.apply(i).getName() for i in range(files.size())}
    return {n for n in names if n.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counted = spark.range(20_000).groupBy((F.col("id") % 5000).alias("k")).count()
    table = materialize(counted.join(counted.withColumnRenamed("count", "again"), "k"), "counted")
    for _ in range(100):  # Spark removes the files in the background.
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert table.count() == 5000 and table.filter("count != 4 OR again != 4").isEmpty()
