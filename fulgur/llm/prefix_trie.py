"""The trie of conversations that begin alike, with what sharing their beginnings would save.

Every conversation is a path of turns, and conversations with equal first turns share the path's nodes.
A count-min sketch of all prefix digests is made first. Where it counts a prefix once, the prefix
belongs to one conversation alone, and so do all longer ones: the nodes below are written at once, from
that conversation. Only the prefixes that may be shared, and the first that is not, are shuffled and grouped
exactly. A sketch that is too small for its input lets more prefixes through, but changes no result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.session import ensure_importable, materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Rows of the sketch, and the most cells a row may have (it takes one bit a cell once counted).
ROWS, MOST_CELLS = 2, 1 << 25
#: Cells that are counted together.
BLOCK = 1 << 16
#: A parent with more than this share of all nodes as children is joined by broadcast.
HOT = 1000

ROOT = bytes(16)


def _prefixes(turns: list[dict]) -> list[bytes]:
    """Digests of a conversation's prefixes, from no turn to all."""
    state, digests = hashlib.blake2b(digest_size=16), [ROOT]
    for turn in turns:
        state.update(turn["digest"])
        digests.append(state.copy().digest())
    return digests


def _cells(digests: list[bytes], cells: int) -> np.ndarray:
    """Each digest's cell in every row of the sketch."""
    halves = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)
    return (halves % np.uint64(cells)).astype(np.int64).T + np.arange(ROWS)[:, None] * cells


def crowded_cells(paths: DataFrame, cells: int) -> bytes:
    """One bit for each cell of the sketch: whether more than one prefix digest fell into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(ROWS * cells, dtype=np.uint8)
        for batch in batches:
            digests = [d for turns in batch.column(0).to_pylist() for d in _prefixes(turns)[1:]]
            if digests:
                found, times = np.unique(_cells(digests, cells), return_counts=True)
                seen[found] = np.minimum(seen[found] + np.minimum(times, 2), 2)
        for block in np.flatnonzero(seen.reshape(-1, BLOCK).any(axis=1)):
            part = seen[block * BLOCK : (block + 1) * BLOCK]
            packed = zlib.compress(np.packbits([part == 1, part == 2]).tobytes(), 1)
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([packed], pa.binary())], ["block", "seen"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                once, more = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).reshape(2, BLOCK)
                sums[block] = np.minimum(sums.get(block, 0) + once + 2 * more, 2).astype(np.uint8)
        for block, part in sums.items():
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array([np.packbits(part == 2).tobytes()], pa.binary())], ["block", "seen"])

    kind = "block int, seen binary"
    merged = paths.select("turns").mapInArrow(count, kind).repartition("block").mapInArrow(merge, kind)
    crowded = np.zeros((ROWS * cells // BLOCK, BLOCK // 8), dtype=np.uint8)
    for row in merged.toLocalIterator():
        crowded[row["block"]] = np.frombuffer(row["seen"], np.uint8)
    return crowded.tobytes()


def _split(paths: DataFrame, crowded: bytes, cells: int) -> DataFrame:
    """``conv_id, turns, digests``: the digests of the prefixes to be grouped, from the root on."""
    shared = paths.sparkSession.sparkContext.broadcast(crowded)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            kept = []
            for turns in batch.column(1).to_pylist():
                digests = _prefixes(turns)
                at = _cells(digests, cells)
                alone = np.flatnonzero(~(bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool).all(axis=0)[1:])
                kept.append(digests[: alone[0] + 2] if len(alone) else digests)
            words = [[t["words"] for t in turns] for turns in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(words, pa.list_(pa.int64())), pa.array(kept, pa.list_(pa.binary()))], ["conv_id", "words", "digests"])

    return paths.select("conv_id", "turns").mapInArrow(split, "conv_id long, words array<long>, digests array<binary>")


def _endings(rows: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ids in ``rows``, taken one after the other in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            nodes, sums = [], []
            for current, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if current == node:
                    state.update(b",%d" % conv)
                    continue
                if node is not None:
                    nodes.append(node)
                    sums.append(state.hexdigest())
                node, state = current, hashlib.sha256(b"%d" % conv)
            yield pa.record_batch([pa.array(nodes, pa.binary()), pa.array(sums, pa.string())], ["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return rows.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn`` (null first), then role and
    text. Null roles and texts count as empty, and turns without a ``conv_id`` belong to no conversation.
    ``conversations`` may list further ``conv_id`` that have no turns. Without conversations there are no rows.

    A node has ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (over its subtree, the words of each
    node's last text times the members beyond the first) and ``ends_sha256`` (of the ids of the
    conversations that end there, ascending and joined by commas).
    """
    spark = turns.sparkSession
    ensure_importable(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    # Conversations are gathered from digests, so a very long one takes little memory.
    turn = F.struct(F.col("turn"), role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words")))
    paths = materialize(rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(ordered.alias("turns")), "conversation_paths")
    total = paths.agg(F.sum(F.size("turns"))).first()[0] or 0
    cells = min(MOST_CELLS, max(BLOCK, 1 << (8 * total).bit_length()))
    split = materialize(_split(paths, crowded_cells(paths, cells), cells), "conversation_prefixes")

    depth, length, last = F.col("depth"), F.size("words"), F.size("digests") - 1
    each = split.select("conv_id", "words", "digests", F.posexplode("digests").alias("depth", "node"))
    prefixes = each.select(
        "conv_id", "depth", "node",
        F.when(depth > 0, F.get("digests", depth - 1)).alias("parent"),
        F.when(depth > 0, F.get("words", depth - 1)).otherwise(0).alias("words"),
        ((depth == last) & (length > last)).cast("long").alias("below"),
    )
    grouped = materialize(
        prefixes.groupBy("node", "depth", "parent", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("below").alias("below")), "trie_nodes"
    )
    children = grouped.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("found"))
    nodes = materialize(
        grouped.join(children, "node", "left").withColumn("n_children", F.coalesce("found", F.lit(0)) + F.col("below")).drop("found"), "trie_children"
    )

    # What a node adds to the nodes above it is added along the path of its smallest member.
    own = F.struct("depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    leaf = F.max(((F.col("n_children") == 0) | (F.col("below") > 0)).cast("long"))
    gains = nodes.groupBy("conv_id").agg(F.collect_list(own).alias("gains"), leaf.alias("leaf"))
    along = split.join(gains, "conv_id").select("gains", "leaf", F.posexplode("digests").alias("at", "node"))
    saved = F.aggregate("gains", F.lit(0).cast("long"), lambda s, g: s + F.when(g["depth"] >= F.col("at"), g["saved"]).otherwise(0))
    sums = along.select("node", "leaf", saved.alias("saved")).groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = _endings(split.filter(length == last).select(F.element_at("digests", -1).alias("node"), "conv_id"))
    none = F.sha2(F.lit(""), 256)
    full = nodes.join(sums, "node").join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))

    # At most HOT parents have so many children; every other parent is a small key of the join.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") * HOT > nodes.count()).alias("hot"))
    hot = F.broadcast(parents.filter("hot").drop("hot"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    top = full.filter("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    under_hot = full.join(hot, "parent")
    under_others = full.join(hot, "parent", "left_anti").join(parents.filter("NOT hot"), "parent")
    alone = split.filter(length > last).select("conv_id", length.alias("length"), F.explode(F.sequence(last + 1, length)).alias("depth"))
    end = depth == F.col("length")
    tails = alone.select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"), (~end).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(end, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(none).alias("ends_sha256"),
    )
    found = under_hot.select(columns).unionByName(under_others.select(columns)).unionByName(top.select(columns)).unionByName(tails)
    return found.withColumn("depth", depth.cast("long"))
