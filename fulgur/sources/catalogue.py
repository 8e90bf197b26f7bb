"""A catalogue of stored results, so that later jobs and sessions read them instead of computing them again.

Every entry names what it was built from: a fingerprint of the input tables' files. Once a table
changes, its fingerprint does, and results of the old tables are no longer found for the new ones;
they stay readable by name.

A result is written to a folder of its own and entered only when complete, so a stopped job leaves
no entry, and two jobs that store the same thing at once don't disturb each other.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur import __version__
from fulgur.session import path_exists, store_dir

ENTRY_SCHEMA = "name string, kind string, built_from string, settings string, stored_at timestamp"


def fingerprint(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """Identifies the present state of tables by the paths, sizes and times of their files.

    Only file listings are read, never contents. The package version counts too, since another
    version may compute something else from the same tables.
    """
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in sorted(names)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.select("length", "modificationTime", F.xxhash64("path", "length", "modificationTime").alias("file")).agg(
        F.count("*"), F.sum("length"), F.max(F.unix_micros("modificationTime")), F.bit_xor("file")
    )
    text = F.sha2(F.to_json(F.struct(F.lit(__version__), F.struct(*state.columns))), 256)
    return state.select(F.substring(text, 1, 24)).collect()[0][0]


class Catalogue:
    """The results stored under ``folder`` (default: the folder that sessions share)."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or store_dir(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def entries(self) -> DataFrame:
        """All entries: ``name, kind, built_from, settings, stored_at``."""
        path = self.path("entries")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        return self.spark.read.schema(ENTRY_SCHEMA).option("recursiveFileLookup", "true").json(path)

    def newest(self, kind: str, built_from: str, **settings) -> str | None:
        """Name of the newest result of a kind from these tables; ``settings`` must match if given."""
        found = self.entries().filter((F.col("kind") == kind) & (F.col("built_from") == built_from))
        if settings:
            found = found.filter(F.col("settings") == _text(settings))
        top = found.orderBy(F.col("stored_at").desc(), F.col("name").desc()).limit(1).collect()
        return top[0]["name"] if top else None

    def enter(self, name: str, kind: str, built_from: str, **settings) -> str:
        """Enters a complete result that lies at ``path(name)``."""
        row = (name, kind, built_from, _text(settings), datetime.now(timezone.utc))
        entry = self.spark.createDataFrame([row], ENTRY_SCHEMA).coalesce(1)
        entry.write.json(self.path(f"entries/{name}-{uuid.uuid4().hex[:8]}"))
        return name

    def store(self, write: Callable[[str], None], kind: str, built_from: str, **settings) -> str:
        """Has ``write`` store a result in a new folder, enters it and returns its name."""
        name = f"{kind}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        write(self.path(name))
        return self.enter(name, kind, built_from, **settings)

    def find_or_store(self, write: Callable[[str], None], kind: str, built_from: str, **settings) -> str:
        """Name of the newest such result, stored first if there is none."""
        return self.newest(kind, built_from, **settings) or self.store(write, kind, built_from, **settings)

    def known(self, name: str, kind: str) -> bool:
        return not self.entries().filter((F.col("name") == name) & (F.col("kind") == kind)).isEmpty()


def _text(settings: dict) -> str:
    return json.dumps(settings, sort_keys=True)
