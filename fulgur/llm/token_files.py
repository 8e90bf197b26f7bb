"""Token counts of documents in flat token files that have no index.

A flat file is nothing but token ids of fixed width, with an end-of-document id after every document.
Files are cut into blocks of equal size, whatever documents they hold. Each block is searched for the
end id in one vectorised comparison. A document's start is the end before it, which may lie in any
earlier block, so a running maximum over the blocks' last ends stitches the documents together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur.session import ensure_importable, materialize

BLOCK_BYTES = 8 << 20


def _scan(batches: Iterator[pa.RecordBatch], end_id: int, width: int) -> Iterator[pa.RecordBatch]:
    kind = np.dtype(f"<u{width}")
    for batch in batches:
        for path, length, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if length % width:
                raise ValueError(f"{path}: {length} bytes are no whole number of {width}-byte tokens")
            store, name = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))
            with store.open_input_file(name) as file:
                file.seek(start)
                tokens = np.frombuffer(file.read(min(BLOCK_BYTES, length - start)), dtype=kind)
            ends = np.flatnonzero(tokens == end_id) + start // width
            if start + BLOCK_BYTES >= length and tokens[-1] != end_id:
                ends = np.append(ends, length // width)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([start], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "ends"]
            )


def token_counts(spark: SparkSession, folder: str, end_id: int, width: int = 2) -> DataFrame:
    """``path, number, start, n_tokens`` of every document in the flat files of ``folder``.

    ``number`` counts a file's documents from 0 and ``start`` is the document's first token. The end id
    is not counted; a document may be empty, and the last one of a file may lack its end id. Files
    need a whole number of tokens of ``width`` bytes, lowest byte first. Empty files have no documents.
    """
    ensure_importable(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", "length").filter("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(BLOCK_BYTES).cast("long"))).alias("start"))
    dealt = blocks.repartition("path", "start")
    scanned = materialize(dealt.mapInArrow(lambda it: _scan(it, end_id, width), "path string, block long, ends array<long>"), "token_blocks")
    # A file's blocks meet in one task, so only their last ends and counts go there.
    sizes = scanned.select("path", "block", F.array_max("ends").alias("last"), F.size("ends").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumns(
        {
            "before": F.coalesce(F.max("last").over(earlier), F.lit(-1).cast("long")),
            "seen": F.coalesce(F.sum("n").over(earlier), F.lit(0).cast("long")),
        }
    ).drop("last", "n")
    start = F.when(F.col("i") == 0, F.col("before")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return scanned.join(before, ["path", "block"]).select("path", "before", "seen", "ends", F.posexplode("ends").alias("i", "end")).select(
        "path", (F.col("seen") + F.col("i")).alias("number"), start.alias("start"), (F.col("end") - start).alias("n_tokens")
    )
