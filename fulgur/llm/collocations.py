"""Phrases whose words occur together more often than their parts suggest.

Only the longest windows are counted: every word with the words that follow it in its piece of text,
padded with empty strings where the piece ends. A shorter phrase is the start of such windows, so one
ROLLUP over the window's columns gives the counts of all lengths, from whole windows down to single
words and the number of words in all.

Most windows are rare, and rare phrases aren't wanted. So phrases are first counted by hash alone, and
frequent ones set a bit of a filter of fixed size. A window is then padded from where its start is sure
to be rare, which leaves few distinct windows to shuffle and changes no frequent phrase's count. Bits that
several phrases share let more windows through, and change no count either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulgur.llm.words import WordHasher, mix, text_chunks
from fulgur.session import ensure_importable, materialize

#: Characters that end a piece; phrases don't reach across them. Blanks part the words of a piece.
BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: The filter has 2 ** BLOCKS blocks of 2 ** 16 bits.
BLOCKS = 10
#: Bytes of text for each part that a block's hashes are counted in.
PART_BYTES = 1 << 34
#: Bytes of text whose windows are held at once. Each takes some 40 times its size.
TEXT_BYTES = 1 << 20
#: Hashes that a task collects before it deals them, so that repeated phrases are sent once.
HASHES_AT_ONCE = 1 << 21


@dataclass
class _Windows:
    """The words of some texts, and for each length the keys of the phrases that start at each word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    keys: list[np.ndarray]
    whole: list[np.ndarray]


def _windows(batch: pa.RecordBatch, longest: int, hasher: WordHasher) -> Iterator[tuple[list[str], _Windows]]:
    """Cuts the rows ``grp, text`` into windows; keys differ between groups."""
    breaks = np.zeros(256, dtype=bool)
    breaks[np.frombuffer(BREAKS, np.uint8)] = True
    for low, high, data, offsets in text_chunks(batch.column(1), TEXT_BYTES):
        groups = batch.column(0).slice(low, high - low).to_pylist()
        words = hasher.words(data, offsets)
        text = np.repeat(np.arange(high - low), np.diff(words.first))
        seeds = np.array([crc32(g.encode()) for g in groups], dtype=np.uint64)
        ended = np.concatenate([[0], np.cumsum(breaks[data], dtype=np.int64)])
        joined = np.zeros(len(text), dtype=bool)
        joined[:-1] = (text[1:] == text[:-1]) & (ended[words.start[1:]] == ended[words.end[:-1]])
        keys, whole = [mix(words.hash + seeds[text])], [np.ones(len(text), dtype=bool)]
        for k in range(1, longest):
            follows, after = np.zeros(len(text), dtype=bool), np.zeros(len(text), dtype=np.uint64)
            follows[: len(text) - k] = joined[k - 1 : -1] if len(text) > k else False
            after[: len(text) - k] = words.hash[k:]
            keys.append(mix(keys[-1] * np.uint64(0x9E3779B97F4A7C15) + after))
            whole.append(whole[-1] & follows)
        yield groups, _Windows(data, words.start, words.end, text, keys, whole)


def _cells(keys: np.ndarray) -> np.ndarray:
    """Each key's bit in the filter: its highest bits name the block, the next ones the bit there."""
    return (keys >> np.uint64(48 - BLOCKS)).astype(np.int64)


def _at_most(keys: np.ndarray, least: int) -> np.ndarray:
    """The keys in order, each repeated ``least`` times at most."""
    keys, times = np.unique(keys, return_counts=True)
    return np.repeat(keys, np.minimum(times, least))


def _pack(sorted_keys: np.ndarray) -> bytes:
    """Steps between sorted numbers of four bytes, all first bytes first: the last ones are mostly zero."""
    return np.ascontiguousarray(np.diff(sorted_keys, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.uint32)


def _frequent(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """The filter's bits, set for every phrase that occurs ``least`` times."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = BLOCKS + (size // PART_BYTES).bit_length()

    def deal(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = _at_most(np.concatenate(held), least)
        parts, first = np.unique(keys >> np.uint64(64 - bits), return_index=True)
        short = [_pack(part) for part in np.split((keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32), first[1:])] if len(parts) else []
        return pa.record_batch([pa.array(parts.astype(np.int64)), pa.array(short, pa.binary())], ["part", "hashes"])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = WordHasher(BREAKS + BLANKS), []
        for batch in batches:
            for _, found in _windows(batch, longest, hasher):
                held.append(_at_most(np.concatenate([k[w] for k, w in zip(found.keys, found.whole, strict=True)]), least))
                if sum(map(len, held)) >= HASHES_AT_ONCE:
                    yield deal(held)
                    held = []
        if held:
            yield deal(held)

    def count(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, times = np.unique(np.concatenate([_unpack(h) for h in table.column("hashes").to_pylist()]), return_counts=True)
        cells = (keys[times >= least].astype(np.int64) | part << 32) >> (16 + bits - BLOCKS)
        return _block(part >> (bits - BLOCKS), cells & 0xFFFF)

    def merge(table: pa.Table) -> pa.Table:
        marks = np.bitwise_or.reduce([np.frombuffer(m, np.uint8) for m in table.column("marks").to_pylist()])
        return _block(table.column("block")[0].as_py(), np.flatnonzero(np.unpackbits(marks)))

    kind = "block long, marks binary"
    counted = texts.mapInArrow(hashes, "part long, hashes binary").groupBy("part").applyInArrow(count, kind)
    marked = np.zeros((1 << BLOCKS, 1 << 13), dtype=np.uint8)
    blocks = counted if bits == BLOCKS else counted.groupBy("block").applyInArrow(merge, kind)
    # Written first, so that the hashes are off the disk before the windows are shuffled.
    for row in materialize(blocks, "frequent_phrases").toLocalIterator():
        marked[row["block"]] = np.frombuffer(row["marks"], np.uint8)
    return marked.reshape(-1)


def _block(block: int, cells: np.ndarray) -> pa.Table:
    marks = np.zeros(1 << 16, dtype=bool)
    marks[cells] = True
    return pa.table({"block": pa.array([block], pa.int64()), "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The parts of ``data`` from each start to its end, as strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    body = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(body)).cast(pa.string())


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, group_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``grp, phrase, n``: each phrase of up to ``longest`` words that occurs ``least`` times within pieces.

    ``phrase`` is an array of words; the empty one counts all words of the group. A null group counts as
    ``und``, a null text as empty.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    texts = docs.select(F.coalesce(F.col(group_col), F.lit("und")).alias("grp"), F.col(text_col).alias("text"))
    frequent = spark.sparkContext.broadcast(_frequent(texts, longest, least))
    columns = [f"w{k}" for k in range(longest)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, marks = WordHasher(BREAKS + BLANKS), frequent.value
        for batch in batches:
            for groups, found in _windows(batch, longest, hasher):
                codes = {g: i for i, g in enumerate(dict.fromkeys(groups))}
                group = np.array([codes[g] for g in groups], dtype=np.uint64)[found.text]
                chosen, length = group, np.zeros(len(group), dtype=np.int64)
                for k, (keys, whole) in enumerate(zip(found.keys, found.whole, strict=True)):
                    cells = _cells(keys)
                    goes_on = whole & (length == k) & (marks[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
                    chosen, length = np.where(goes_on, keys, chosen), length + goes_on
                _, first, times = np.unique(chosen, return_index=True, return_counts=True)
                folded = hasher.fold[found.data]
                names = [pa.array(list(codes)).take(pa.array(group[first].astype(np.int64)))]
                for k in range(longest):
                    at = np.minimum(first + k, len(group) - 1)
                    names.append(_strings(folded, found.start[at], np.where(length[first] > k, found.end[at], found.start[at])))
                yield pa.record_batch([*names, pa.array(times)], ["grp", *columns, "n"])

    counted = texts.mapInArrow(windows, "grp string, " + ", ".join(f"{c} string" for c in columns) + ", n long")
    summed = counted.rollup("grp", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    # Each column that is summed over sets one bit of the level.
    whole = summed.filter((F.col("n") >= least) & F.col("grp").isNotNull()).withColumn("length", F.lit(longest) - F.bit_count("level"))
    phrase = F.slice(F.array(*columns), 1, F.greatest("length", F.lit(0)))
    return whole.select("grp", phrase.alias("phrase"), "n").filter((F.size("phrase") == 0) | (F.element_at("phrase", -1) != ""))


def collocations(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    absorbed_percent: int = 50,
    top: int = 2000,
    group_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """``<group_col>, rank, phrase, a, l, r, n, score``: each group's ``top`` phrases by score.

    Phrases have 2 to ``longest`` words and occur ``a >= least`` times. Cut in two, their parts occur
    ``l`` and ``r`` times, and the score is ``1000000 a a / (l r)`` rounded down, at the cut where that is
    least (the first such cut). A phrase inside a longer one that occurs at least ``absorbed_percent`` % as
    often is left out. ``n`` is the group's number of words. Ties go by ``a``, then by the phrase's
    bytes. Empty tables and texts give no phrases.
    """
    spark = docs.sparkSession
    # Parts of a frequent phrase are as frequent, so nothing below the limit is needed again.
    counts = materialize(phrase_counts(docs, longest, least, group_col, text_col), "phrase_counts")
    size = F.size("phrase")
    phrases = counts.filter(size >= 2).withColumnRenamed("n", "a")
    cuts = phrases.select("grp", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.withColumns({"left": F.slice("phrase", 1, F.col("cut")), "right": F.slice("phrase", F.col("cut") + 1, size)})
    part = counts.filter(size.between(1, longest - 1))
    lefts = part.select("grp", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = part.select("grp", F.col("phrase").alias("right"), F.col("n").alias("r"))
    wide = [F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r")]
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(38,0)") * wide[0] * wide[0], wide[1] * wide[2])
    scored = parts.join(lefts, ["grp", "left"]).join(rights, ["grp", "right"]).withColumn("score", score)
    best = scored.groupBy("grp", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("phrase", i, n)))))
    around = phrases.filter(size > 2).select("grp", "a", inner.alias("phrase")).groupBy("grp", "phrase").agg(F.max("a").alias("longer"))
    absorbed = 100 * F.coalesce("longer", F.lit(0)) >= absorbed_percent * F.col("a")
    own = best.join(around, ["grp", "phrase"], "left").filter(~absorbed)
    flat = own.select("grp", F.array_join("phrase", " ").alias("phrase"), "a", "best.*")
    # The first ones of many parts of a group, then of these: no task orders a whole group.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    deal = F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    first = flat.withColumn("deal", deal).withColumn("rank", F.row_number().over(Window.partitionBy("grp", "deal").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    totals = counts.filter(size == 0).select("grp", "n")
    return ranked.join(totals, "grp").select(F.col("grp").alias(group_col), "rank", "phrase", "a", "l", "r", "n", "score")
