"""Keep the cell-hour feature table current while gridded sources arrive as streams.

Each source is read with the streaming file source and handled in ``foreachBatch``:

1. the micro-batch is landed as Parquet under ``landing/<source>/batch=<id>`` (overwritten on a
   replay, so a restarted batch never lands twice), partitioned by year and month;
2. the months the batch touches are noted beside it.

Once every source has been read to its end, the months of all new batches are rebuilt, each once,
from everything landed so far and written into the feature table with dynamic partition overwrite:
an idempotent upsert by cell-hour key at month granularity. Windowed labels restart each month, so
rebuilding whole months is exact, and a late day updates its neighbours in the same month.

Progress is checkpointed per source, and batches count as built only after their months were
written, so stopping and restarting at any point converges to the same table. The surface
geopotential is invariant; a batch of it rebuilds every landed month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulgur.operators import features
from fulgur.plans.ingest import write_months
from fulgur.session import path_exists
from fulgur.sources.tables import Tables

STREAMED = ["model_levels", "surface_fields", "surface_pressure", "surface_geopotential", "flashes"]


def landed(spark: SparkSession, state_dir: str, name: str, schema: T.StructType) -> DataFrame:
    path = f"{state_dir}/landing/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).parquet(path).select(*schema.fieldNames())


class IncrementalCellHours:
    """Streams the gridded sources into a feature table under ``state_dir``.

    ``sources`` maps each streamed table name to ``(folder, glob)``: the folder the stream
    watches and a pattern for that table's files, or folders of files, in it. ``hybrid_levels`` is the
    static level definition.
    """

    def __init__(self, spark: SparkSession, sources: dict[str, tuple[str, str]], hybrid_levels: DataFrame,
                 state_dir: str, schemas: dict[str, T.StructType], files_per_batch: int | None = None):
        self.spark = spark
        self.sources = sources
        self.hybrid = hybrid_levels
        self.state_dir = state_dir.rstrip("/")
        self.schemas = schemas
        self.files_per_batch = files_per_batch

    @property
    def table_dir(self) -> str:
        return f"{self.state_dir}/features"

    def tables(self) -> Tables:
        frames = {n: landed(self.spark, self.state_dir, n, self.schemas[n]) for n in STREAMED}
        frames["hybrid_levels"] = self.hybrid
        return Tables(self.spark, frames=frames)

    def months_landed(self) -> list[tuple[int, int]]:
        fl = landed(self.spark, self.state_dir, "flashes", self.schemas["flashes"])
        rows = fl.select(F.year("ts").alias("y"), F.month("ts").alias("m")).distinct().collect()
        return sorted((r["y"], r["m"]) for r in rows)

    def rebuild(self, months: list[tuple[int, int]]) -> None:
        if not months:
            return
        table = features.cell_hour_features(self.tables(), months)
        write_months(table, self.table_dir)

    def rebuild_touched(self) -> None:
        """Rebuilds the months of all batches that the feature table doesn't hold yet."""
        touched, built = f"{self.state_dir}/touched", f"{self.state_dir}/built"
        if not path_exists(self.spark, touched):
            return
        reader = self.spark.read.option("recursiveFileLookup", "true")
        new = reader.schema("year int, month int, source string, batch long").parquet(touched)
        if path_exists(self.spark, built):
            new = new.join(self.spark.read.schema("source string, batch long").parquet(built), ["source", "batch"], "left_anti")
        rows = new.collect()  # one row per new batch and month
        if not rows:
            return
        everything = any(r["source"] == "surface_geopotential" for r in rows)
        self.rebuild(self.months_landed() if everything else sorted({(r["year"], r["month"]) for r in rows}))
        batches = sorted({(r["source"], r["batch"]) for r in rows})
        self.spark.createDataFrame(batches, "source string, batch long").coalesce(1).write.mode("append").parquet(built)

    def _handler(self, name: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            staged = batch.withColumns({"year": F.year("ts"), "month": F.month("ts")})
            path = f"{self.state_dir}/landing/{name}/batch={batch_id}"
            staged.write.mode("overwrite").partitionBy("year", "month").parquet(path)
            touched = staged.select("year", "month").distinct().withColumns({"source": F.lit(name), "batch": F.lit(batch_id).cast("long")})
            touched.coalesce(1).write.mode("overwrite").parquet(f"{self.state_dir}/touched/{name}-{batch_id}")

        return handle

    def run(self) -> None:
        """Processes everything available in every source (``availableNow``), rebuilds its months and stops."""
        for name in STREAMED:
            folder, glob = self.sources[name]
            reader = self.spark.readStream.schema(self.schemas[name])
            if self.files_per_batch:
                reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
            stream = reader.parquet(f"{folder}/{glob}")
            query = (
                stream.writeStream.foreachBatch(self._handler(name))
                .option("checkpointLocation", f"{self.state_dir}/checkpoints/{name}")
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
        self.rebuild_touched()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.table_dir)


def source_schemas(tables: Tables) -> dict[str, T.StructType]:
    return {n: tables.raw(n).schema for n in STREAMED}
