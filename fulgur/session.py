"""Session helpers: a configured local session and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Spark's setting that removes a write's shuffle files once it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How tables of profiles are written. Nearly all of their floats differ, so dictionaries only cost time.
PROFILE_FILES = {"parquet.enable.dictionary": "false"}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "fulgur",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and command-line runs.

    ``checkpoint_dir`` holds intermediate tables and stored results (default: the warehouse). A new
    folder makes jobs compute everything anew.

    On a cluster, build the session with the cluster's settings instead; every job here only
    relies on a UTC session time zone.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def _configured_dir(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or a folder in the warehouse for local sessions without it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_fulgur_checkpoints"


def shared_dir(spark: SparkSession) -> str:
    """This session's shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_configured_dir(spark))
    return sc.getCheckpointDir().rstrip("/")


def store_dir(spark: SparkSession) -> str:
    """The shared folder for results that later sessions read again.

    Spark gives each session a folder of its own below ``spark.checkpoint.dir``; this one lies beside them.
    """
    return f"{_configured_dir(spark)}/fulgur-store"


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_importable(spark: SparkSession) -> None:
    """Lets Python workers import this package from where the driver found it.

    Python workers receive the SparkContext's environment; adding the package root to their
    ``PYTHONPATH`` suffices wherever that path exists on the workers (local mode, a shared file
    system). On other clusters install the package on the executors or pass it with --py-files.
    """
    import os

    import fulgur

    root = os.path.dirname(os.path.dirname(os.path.abspath(fulgur.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def materialize(df, name: str):
    """Writes ``df`` as a Parquet table under the shared folder and returns it read back.

    This cuts the lineage of an expensive result that later steps read several times: they read
    the files instead of recomputing, also after losing an executor. Parquet keeps it columnar,
    so readers prune columns. The shuffle files behind the table are of no more use and are removed, so
    a job of many such steps takes the disk of its largest step, not of all.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
