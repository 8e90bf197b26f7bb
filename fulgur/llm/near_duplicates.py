"""Near-duplicate documents: compressed min-hash registers, banded, estimated, then verified.

Every document is reduced to the set of its distinct word shingles. A set is sketched by 200
registers of two bytes: a register covers one bucket of the hashed shingles and stores the
smallest hash there as its count of leading zeros plus ten mantissa bits. Five registers form a
band; sets that agree in a band are candidates. Equal registers, corrected for accidental
collisions, estimate the similarity of a candidate pair, and pairs that may reach the threshold
are confirmed on their full shingle sets.

How it stays linear and complete:

* Equal sets are one node, whatever their number of copies.
* Small sets fill few buckets, so they use several hash seeds with fewer buckets each; every
  register then covers at least four shingles on average and stays selective. Sets whose size
  allows partners in the next smaller layout are sketched in both.
* A pair at similarity 0.8 misses all forty bands with probability ``(1 - 0.8**5)**40 = 1e-7``.
* Inside a band group, members are compared with a hub, not with each other: first with the member
  that shares bands with the most sets (the original of a family of edited copies), then with one
  chosen by a hash. A link inside a component changes nothing, so only members that are still in
  different components afterwards are compared directly, in blocks of bounded size inside the
  tasks, and only pairs that are similar enough leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.operators.components import connected_components
from fulgur.llm.words import WordHasher, mix, ngrams, text_chunks
from fulgur.session import ensure_importable, materialize

REGISTERS = 200
BAND_ROWS = 5
BANDS = REGISTERS // BAND_ROWS
MANTISSA_BITS = 10
#: Smallest set size and number of hash seeds of each layout.
LAYOUTS = ((1, 200), (32, 25), (160, 5), (800, 1))
#: Chance that two different minima share a register: equal leading zeros, then equal mantissas.
COLLISION = 0.35 / (1 << MANTISSA_BITS)
#: Standard errors of the estimate that a pair may lie below the threshold and still be verified.
SLACK = 4.5
EMPTY = 0xFFFF
#: Members of a band group, and shingles of a member, that a block compares.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 512
BLOCK_COLUMNS = 4096


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of one text's word hashes; a shorter text is one shingle."""
    if not len(hashes):
        return hashes
    return np.unique(ngrams(hashes, min(width, len(hashes))))


def layout_of(size: int) -> int:
    return max(i for i, (least, _) in enumerate(LAYOUTS) if size >= least)


def registers(shingles: np.ndarray, layout: int) -> np.ndarray:
    """The 200 compressed registers of a shingle set."""
    seeds = LAYOUTS[layout][1]
    buckets = REGISTERS // seeds
    seed = mix(np.arange(1, seeds + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    h = mix(shingles[None, :] ^ seed[:, None])
    bucket = ((h >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    bucket += np.arange(seeds, dtype=np.uint64)[:, None] * np.uint64(buckets)
    least = np.full(REGISTERS, 1 << 32, dtype=np.int64)
    np.minimum.at(least, bucket.astype(np.int64).ravel(), (h & np.uint64(0xFFFFFFFF)).astype(np.int64).ravel())
    part, bits = np.frexp(least.astype(np.float64))
    mantissa = ((part * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    packed = ((32 - bits) << MANTISSA_BITS) | np.maximum(mantissa, 0)
    return np.where(least == 1 << 32, EMPTY, packed).astype(">u2")


def set_key(shingles: np.ndarray) -> int:
    """Identifies a shingle set; equal sets have equal keys."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketch(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for i, j, data, offsets in text_chunks(batch.column(1)):
            words = hasher.words(data, offsets)
            sizes, keys, layouts, own, below = [], [], [], [], []
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                s = shingle_set(words.hash[a:b], width)
                sizes.append(len(s))
                if not len(s):
                    keys.append(None), layouts.append(None), own.append(None), below.append(None)
                    continue
                keys.append(set_key(s))
                layout = layout_of(len(s))
                smallest_partner = -(-len(s) * percent // 100)
                layouts.append(layout)
                own.append(registers(s, layout).tobytes())
                below.append(registers(s, layout - 1).tobytes() if layout_of(max(1, smallest_partner)) < layout else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(i, j - i),
                    batch.column(2).slice(i, j - i),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(layouts, pa.int32()),
                    pa.array(own, pa.binary()),
                    pa.array(below, pa.binary()),
                ],
                ["id", "text_key", "n_shingles", "set_key", "layout", "own", "below"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Shingle sets of ``set_key, text`` rows, without texts whose id matches but whose set does not."""
    hasher = WordHasher()
    for batch in batches:
        for i, j, data, offsets in text_chunks(batch.column(1)):
            words = hasher.words(data, offsets)
            sets = [shingle_set(words.hash[a:b], width) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            ends = np.cumsum([0, *map(len, sets)])
            shingles = pa.array(np.concatenate(sets).view(np.int64))
            table = pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), shingles)],
                ["set_key", "shingles"],
            )
            wanted = batch.column(0).slice(i, j - i).to_pylist()
            yield table.filter(pa.array([set_key(x) == key for x, key in zip(sets, wanted, strict=True)]))


def _estimated(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        x, y = (
            np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=">u2").reshape(-1, REGISTERS) for k in (2, 3)
        )
        estimate = ((x == y).mean(axis=1) - COLLISION) / (1 - COLLISION)
        table = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(estimate)], ["a", "b", "estimate"])
        yield table.filter(pa.array(estimate >= least))


def _similar_in_block(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of different components whose sampled shingles suggest the threshold."""
    key, root, side, sampled = (table.column(k).to_numpy() for k in ("set_key", "root", "chunk", "sampled"))
    shingles = table.column("shingles").combine_chunks()
    sizes = np.diff(shingles.offsets.to_numpy())
    owner = np.repeat(np.arange(len(key)), sizes)
    values, column, counts = np.unique(shingles.values.to_numpy(), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    common = np.zeros((len(key), len(key)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        i, j = np.searchsorted(column, [low, low + BLOCK_COLUMNS])
        present = np.zeros((len(key), BLOCK_COLUMNS), dtype=np.float32)
        present[owner[i:j], column[i:j] - low] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    t = percent / 100
    slack = np.where(sampled[:, None], SLACK * np.sqrt(t * (1 - t) / np.maximum(union, 1)), 0.002)
    near = (common >= union * (t - slack)) & (root[:, None] != root[None, :]) & (key[:, None] < key[None, :])
    if side.min() != side.max():
        near &= side[:, None] != side[None, :]
    a, b = np.nonzero(near)
    return pa.table({"a": pa.array(key[a], pa.int64()), "b": pa.array(key[b], pa.int64())})


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Texts are lower-cased (A-Z) and split at ASCII white space; a set holds the distinct runs of
    ``width`` words, or the whole sequence of a shorter text. Documents without words have an
    empty set and are linked with nothing.

    Returns one row per input row: ``<id_col>, text_key, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id that can be reached over links, ``kept`` is true for the row that
    has it. Repeated rows get the same result each; an id with several texts is judged text by text,
    told apart by the hash ``text_key``, and one of them is kept in each component. A null id never
    becomes a component's id unless no other is there.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = materialize(
        texts.mapInArrow(
            lambda it: _sketch(it, width, percent),
            f"id {id_type}, text_key long, n_shingles long, set_key long, layout int, own binary, below binary",
        ),
        "sketches",
    )
    nodes = materialize(
        sketches.filter("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first"),
            F.first("n_shingles").alias("n"),
            F.first("layout").alias("layout"),
            F.first("own").alias("own"),
            F.first("below").alias("below"),
        ),
        "sketched_sets",
    )
    groups = _band_groups(nodes)
    sets = _full_sets_of(groups, nodes, texts, width)
    links, roots = None, None
    for pairs_of in (_centre_pairs, _hashed_hub_pairs, _block_pairs):
        pairs = pairs_of(_open_groups(groups, roots), sets, percent)
        if pairs_of is not _block_pairs:
            pairs = _likeliest(pairs, nodes, percent)
        found = materialize(_confirmed(pairs, sets, percent), "links")
        links = found if links is None else links.unionByName(found)
        roots = connected_components(links)
    smallest = (
        nodes.select("set_key", "first")
        .join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("root", F.coalesce("root", "set_key"))
    )
    component = smallest.groupBy("root").agg(F.min("first").alias("kept_row"))
    by_set = smallest.join(component, "root").select("set_key", "kept_row")
    result = sketches.select("id", "text_key", "n_shingles", "set_key").join(by_set, "set_key", "left")
    alone = F.col("set_key").isNull()
    component_id = F.when(alone, F.col("id")).otherwise(F.col("kept_row.id"))
    is_kept = F.col("id").eqNullSafe(F.col("kept_row.id")) & (F.col("text_key") == F.col("kept_row.text_key"))
    return result.select(
        F.col("id").alias(id_col),
        "text_key",
        "n_shingles",
        component_id.alias("component_id"),
        (alone | is_kept).alias("kept"),
    )


def _sketches_by_layout(nodes: DataFrame) -> DataFrame:
    """A row for each set and layout it is sketched in."""
    own = F.struct(F.col("layout"), F.col("own").alias("registers"))
    below = F.struct((F.col("layout") - 1).alias("layout"), F.col("below").alias("registers"))
    return nodes.select("set_key", "n", F.inline(F.array(own, below))).filter("registers IS NOT NULL")


def _band_groups(nodes: DataFrame) -> DataFrame:
    """``band, set_key`` of all sets that share a band with another set."""
    registers_of = F.expr(f"substring(registers, 1 + {2 * BAND_ROWS} * i, {2 * BAND_ROWS})")
    bands = (
        _sketches_by_layout(nodes)
        .select("set_key", "layout", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("i"))
        .select(F.xxhash64("layout", "i", registers_of).alias("band"), "set_key")
    )
    shared = bands.groupBy("band").agg(F.min("set_key").alias("x"), F.max("set_key").alias("y")).filter("x != y")
    return materialize(bands.join(shared.select("band"), "band"), "band_groups")


def _full_sets_of(groups: DataFrame, nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``set_key, shingles`` of every set that has a candidate, from one text that has it."""
    wanted = groups.select("set_key").distinct().join(nodes.select("set_key", "first"), "set_key")
    found = (
        texts.join(wanted, F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key")))
        .select("set_key", "text")
        .mapInArrow(lambda it: _full_sets(it, width), "set_key long, shingles array<long>")
    )
    return materialize(found.dropDuplicates(["set_key"]), "full_sets")


def _open_groups(groups: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``band, set_key, root`` of the groups that still span several components."""
    if roots is None:
        return groups.withColumn("root", F.col("set_key"))
    rooted = groups.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key")
    )
    spread = rooted.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y")).filter("x != y")
    return materialize(rooted.join(spread.select("band"), "band"), "open_groups")


def _centre_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each member with the member of its group that shares bands with the most sets."""
    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    reach = members.join(sizes, "band").groupBy("set_key").agg(F.sum("size").alias("reach"))
    hubs = members.join(reach, "set_key").groupBy("band").agg(F.max_by("set_key", F.struct("reach", "set_key")).alias("hub"))
    return _with_hub(members, hubs)


def _hashed_hub_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each member with the first member of its group, in an order that differs between groups."""
    hubs = members.groupBy("band").agg(F.min(F.col("set_key").bitwiseXOR(F.col("band"))).alias("h"))
    return _with_hub(members, hubs.select("band", F.col("h").bitwiseXOR(F.col("band")).alias("hub")))


def _with_hub(members: DataFrame, hubs: DataFrame) -> DataFrame:
    paired = members.join(hubs, "band").filter("set_key != hub")
    return paired.select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()


def _block_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs across components, found in blocks of at most ``BLOCK_ROWS`` members a side.

    Members of a group are compared on the same share of their hashed shingles, so that the
    smallest of them keeps about ``BLOCK_SHINGLES``.
    """
    sized = members.join(sets.select("set_key", F.size("shingles").alias("n")), "set_key")
    groups = sized.groupBy("band").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("chunks"),
        (F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2(F.min("n") / BLOCK_SHINGLES)))) - 1).cast("long").alias("mask"),
    )
    chunk = F.pmod(F.xxhash64("set_key", F.lit("chunk")), F.col("chunks")).cast("int")
    sample = F.filter("shingles", lambda x: x.bitwiseAND(F.col("mask")) == 0)
    rows = (
        members.join(groups, "band")
        .withColumn("chunk", chunk)
        .join(sets, "set_key")
        .select(
            "band",
            "set_key",
            "root",
            "chunk",
            (F.col("mask") > 0).alias("sampled"),
            F.transform(sample, lambda x: F.shiftright(x, 32).cast("int")).alias("shingles"),
            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"),
        )
    )
    blocks = rows.withColumn("i", F.least("chunk", "other")).withColumn("j", F.greatest("chunk", "other")).drop("other")
    near = blocks.groupBy("band", "i", "j").applyInArrow(lambda t: _similar_in_block(t, percent), "a long, b long")
    return near.distinct()


def _likeliest(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The partner of each ``a`` with the most equal registers, if it may reach the threshold."""
    t = percent / 100
    least = t - SLACK * (t * (1 - t) / REGISTERS) ** 0.5
    by_layout = _sketches_by_layout(nodes)
    left = by_layout.select(F.col("set_key").alias("a"), "layout", F.col("registers").alias("x"), F.col("n").alias("n_a"))
    right = by_layout.select(F.col("set_key").alias("b"), "layout", F.col("registers").alias("y"), F.col("n").alias("n_b"))
    likely = (
        pairs.join(left, "a")
        .join(right, ["b", "layout"])
        .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .select("a", "b", "x", "y")
        .mapInArrow(lambda it: _estimated(it, least), "a long, b long, estimate double")
    )
    return likely.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the threshold on their full sets."""
    a = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("s_a"))
    b = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("s_b"))
    common = F.size(F.array_intersect("s_a", "s_b"))
    union = F.size("s_a") + F.size("s_b") - common
    return pairs.join(a, "a").join(b, "b").filter(common * 100 >= union * percent).select("a", "b")
