"""Removing lines that nearly repeat an earlier line, anywhere in the corpus.

Two lines are near if few edits, for the length of the shorter, turn one into the other. An edit can
change only the character runs that overlap it. Every line is therefore represented by its runs of
smallest hash, as many as it takes until no allowed number of edits could change all of them: near
lines then have one of these runs in common, at nearly the same place. Runs that many lines have
count as large, so they are used only where a line has too few others. Lines that meet in a run are
compared piece by piece, as few edits leave most pieces as they are, and if that doesn't tell, by a
bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulgur.llm.words import mix
from fulgur.operators.ranking import sized_broadcast
from fulgur.session import ensure_importable, materialize

#: Shorter lines are headings, list items or phrases that texts may well have in common. They repeat
#: another only if equal, and stay in the documents.
LEAST_CHARS = 40
#: Edits that lines of any length may be apart, and edits per 100 characters of longer ones.
DISTANCE, PERCENT = 1, 5
#: Characters of a run, at most. Longer runs are shared by fewer lines that aren't near.
RUN = 12
#: Shares of the hash range that are tried in turn for a line's runs. Beyond 1 are the common runs.
RANGES = (0.06, 0.08, 0.1, 0.12, 0.14, 0.16, 0.19, 0.23, 0.28, 0.35, 0.5, 0.7, 1, 1.2, 1.5, 2)
#: Lines that common runs are learnt from, and how many of these must have a run.
SAMPLED_LINES, COMMON = 20_000, 20
#: Lines whose runs are hashed at once.
LINES_AT_ONCE = 2_000
#: Characters of all lines for each part that runs are compared in.
PART_CHARS = 1 << 23
#: Times that a run's lines are filtered by length and then by place. Each filter may leave lines alone for the other.
FILTERED = 3
#: Characters of the pieces that compared lines must mostly have in common.
PIECE = 8
#: Earlier lines that a run's lines are compared with in the first round, and growth per round.
FIRST_HUBS, MORE_HUBS = 1, 8


def run_length(least_chars: int, distance: int, percent: int) -> int:
    """The most characters, up to ``RUN``, of which every line has more separate runs than allowed edits."""
    lengths = range(least_chars, least_chars + 100 * (distance + 2))
    return max(1, min(RUN, *(n // (max(distance, n * percent // 100) + 1) for n in lengths)))


def _factor(length: int) -> np.uint64:
    return np.uint64(pow(0x9E3779B97F4A7C15, length, 1 << 64))


def _hashed_runs(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs in the joined texts, whether each lies within one text, and the texts' ends."""
    data = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    # A run is joined from the runs of 1, 2, 4... characters that its length is the sum of.
    hashes, have = np.zeros(len(data) + 1, dtype=np.uint64), 0
    power, length = data.astype(np.uint64), 1
    while have < size:
        if size & length:
            hashes = hashes[: max(0, len(data) - have - length + 1)] * _factor(length) + power[have:]
            have += length
        power, length = power[: max(0, len(power) - length)] * _factor(length) + power[length:], 2 * length
    inside = np.ones(len(data), dtype=bool)
    for back in range(1, size):
        inside[ends - back] = False
    return mix(hashes), inside[: len(hashes)], ends


def _separate(places: np.ndarray, first: np.ndarray, last: np.ndarray, size: int, most: np.ndarray) -> np.ndarray:
    """How many runs that don't overlap lie in ``places[first:last]``, counted up to ``most + 1``."""
    at, count = first.copy(), np.zeros(len(first), dtype=np.int64)
    going = np.flatnonzero(at < last)
    while len(going):
        count[going] += 1
        at[going] = np.searchsorted(places, places[at[going]] + size)
        going = going[(at[going] < last[going]) & (count[going] <= most[going])]
    return count


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(42)).astype(np.int64)


def _common_runs(lines: DataFrame, n_lines: int, size: int) -> np.ndarray:
    """Marks the hash slots of runs that many lines have, judged by a sample of the distinct lines."""
    every = max(1, n_lines // SAMPLED_LINES)
    sample = lines.filter(F.pmod(F.xxhash64("line"), F.lit(every)) == 0).dropDuplicates(["line"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                hashes, _, _ = _hashed_runs([text], size)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(hashes).view(np.int64))], ["run"])

    often = sample.select("line_text").mapInArrow(runs, "run long").groupBy("run").count().filter(F.col("count") >= COMMON)
    marked = np.zeros(1 << 22, dtype=bool)
    marked[_slots(often.select("run").toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64))] = True
    return np.packbits(marked)


def _shared_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within(a: str, b: str, distance: int) -> bool:
    """Whether two strings are at most ``distance`` edits apart.

    A column of the edit table is held as two numbers: the bits of the rows where it rises and of those
    where it falls. Each character of ``b`` gives the next column by a few operations on them. The
    comparison ends as soon as the characters left can't bring the distance down far enough.
    """
    if abs(len(a) - len(b)) > distance:
        return False
    start = _shared_start(a, b)
    a, b = a[start:], b[start:]
    if not a or not b:
        return True
    rows = (1 << len(a)) - 1
    last = 1 << len(a) - 1
    at: dict[str, int] = {c: 0 for c in b}
    for c in at:
        place = a.find(c)
        while place >= 0:
            at[c] |= 1 << place
            place = a.find(c, place + 1)
    rises, falls, edits = rows, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b, strict=True):
        equal = at[c]
        level = (equal & rises) + rises ^ rises | equal
        up, down = falls | rows & ~(level | rises), rises & level
        if up & last:
            edits += 1
            if edits - left > distance:
                return False
        elif down & last:
            edits -= 1
        up, down = up << 1 | 1, down << 1
        rises, falls = (down | ~(equal | falls | up)) & rows, up & (equal | falls) & rows
    return edits <= distance


def _chosen_runs(texts: list[str], distance: int, percent: int, size: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """``hash, text, length, at``: the runs that represent each text, and their places in it."""
    hashes, inside, ends = _hashed_runs(texts, size)
    order = hashes >> np.uint64(1) | np.where(common[_slots(hashes)], np.uint64(1 << 63), np.uint64(0))
    starts = np.concatenate([[0], ends[:-1]])
    most = np.maximum(distance, (ends - starts) * percent // 100)
    left = np.arange(len(texts))
    open_places = np.flatnonzero(inside[: len(hashes)])
    open_order = order[open_places]
    found = []
    for share in RANGES:
        if not len(left):
            break
        places = open_places[open_order <= np.uint64(min(int(share * (1 << 63)), (1 << 64) - 1))]
        first, last = np.searchsorted(places, starts[left]), np.searchsorted(places, ends[left])
        enough = (_separate(places, first, last, size, most[left]) > most[left]) | (share == RANGES[-1])
        done, first, counts = left[enough], first[enough], (last - first)[enough]
        text = np.repeat(done, counts)
        at = places[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(len(text))]
        found.append((hashes[at], text, (ends - starts)[text], at - starts[text]))
        left = left[~enough]
        if len(done):
            going = np.zeros(len(texts), dtype=bool)
            going[left] = True
            still = np.repeat(going, ends - starts)[open_places]
            open_places, open_order = open_places[still], open_order[still]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _keys(batches: Iterator[pa.RecordBatch], distance: int, percent: int, size: int, common: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """``part, keys``: the runs that represent the lines ``line, line_text``, dealt by hash.

    A key has four numbers of four bytes: the rest of the run's hash, the low half of the line's, the
    line's length, and the run's place. All first bytes come first, then all second ones and so on,
    as the high bytes of small numbers compress well.
    """
    common = np.unpackbits(common).astype(bool)
    for batch in batches:
        unique = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        ids, texts = np.array(list(unique), dtype=np.int64), list(unique.values())
        parts, keys = [], []
        for low in range(0, len(texts), LINES_AT_ONCE):
            hashes, text, length, at = _chosen_runs(texts[low : low + LINES_AT_ONCE], distance, percent, size, common)
            parts.append((hashes & np.uint64((1 << bits) - 1)).astype(np.int32))
            keys.append(np.column_stack([(x & (1 << 32) - 1).astype("<u4") for x in ((hashes >> np.uint64(bits)).view(np.int64), ids[low + text], length, at)]))
        if parts:
            part, key = np.concatenate(parts), np.concatenate(keys)
            order = np.argsort(part, kind="stable")
            names, first = np.unique(part[order], return_index=True)
            packed = [np.ascontiguousarray(k.view(np.uint8).T).tobytes() for k in np.split(key[order], first[1:])] if len(names) else []
            yield pa.record_batch([pa.array(names), pa.array(packed, pa.binary())], ["part", "keys"])


def _meeting(table: pa.Table, distance: int, percent: int) -> pa.Table:
    """``run, short, low, high``: lines of a part that share a run, at a near place, with a line of near length.

    ``short`` is the low half of the line's hash, ``low, high`` are the run's first and last place.
    """
    packed = [np.frombuffer(k, np.uint8).reshape(16, -1) for k in table.column("keys").to_pylist()]
    run, line, length, at = np.ascontiguousarray(np.concatenate(packed, axis=1).T).view("<u4").T.astype(np.int64)
    both = run.view(np.uint64) << np.uint64(32) | line.view(np.uint64)
    order = np.argsort(both)
    first = np.flatnonzero(np.diff(both[order], prepend=~both[order[:1]]))
    low, high = np.minimum.reduceat(at[order], first), np.maximum.reduceat(at[order], first)
    run, line, length = (x[order[first]] for x in (run, line, length))
    for _ in range(FILTERED):
        # If any line of a run is near in length, the next shorter or the next longer one is.
        order = np.lexsort((length, run))
        run, line, length, low, high = (x[order] for x in (run, line, length, low, high))
        most = np.maximum(distance, length * percent // 100)
        beside = (run[1:] == run[:-1]) & (length[1:] - length[:-1] <= most[:-1])
        near = np.zeros(len(run), dtype=bool)
        near[:-1] |= beside
        near[1:] |= beside
        run, line, length, low, high, most = (x[near] for x in (run, line, length, low, high, most))
        # If any has the run at a near place, the next one by first place has, or the one before that reaches furthest.
        order = np.lexsort((low, run))
        run, line, length, low, high, most = (x[order] for x in (run, line, length, low, high, most))
        number = np.cumsum(np.diff(run, prepend=run[:1]) != 0) << 32
        reach = np.maximum.accumulate(high + number) - number
        same = run[1:] == run[:-1]
        near = np.zeros(len(run), dtype=bool)
        near[:-1] |= same & (low[1:] - high[:-1] <= most[:-1])
        near[1:] |= same & (low[1:] - reach[:-1] <= most[1:])
        run, line, length, low, high = (x[near] for x in (run, line, length, low, high))
    run += table.column("part")[0].as_py() << 32
    return pa.table([pa.array(x) for x in (run, line, low, high)], ["run", "short", "low", "high"])


def too_far(a: str, b: str, distance: int) -> bool:
    """Whether more pieces of ``a`` are missing from ``b`` than ``distance`` edits can change.

    An edit changes one piece at most, and moves the others by at most one place.
    """
    missing = 0
    for i in range(0, len(a) - PIECE + 1, PIECE):
        if b.find(a[i : i + PIECE], max(0, i - distance), i + PIECE + distance) < 0:
            missing += 1
            if missing > distance:
                return True
    return False


def _near(batches: Iterator[pa.RecordBatch], distance: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        most = [max(distance, min(len(x), len(y)) * percent // 100) for x, y in zip(a, b, strict=True)]
        near = [not too_far(x, y, n) and within(x, y, n) for x, y, n in zip(a, b, most, strict=True)]
        yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))


def repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    distance: int = DISTANCE,
    percent: int = PERCENT,
    least_chars: int = LEAST_CHARS,
) -> DataFrame:
    """Every line that repeats an earlier one: ``<id_col>, text_key, number, like_id, like_number``.

    Lines are the parts between newlines, trimmed, that aren't blank; ``number`` counts a text's lines
    from 0. Earlier is by id (null first), then text, then line. A line repeats an
    earlier one if it is equal, or if its wording first occurs after another that is near: at most
    ``distance`` edits away, or ``percent`` edits per 100 characters of the shorter line if that is more.
    Lines of fewer than ``least_chars`` characters repeat only equal ones.
    ``like_id, like_number`` is that occurrence. ``text_key`` tells the texts of a repeated id apart;
    fully repeated rows count as one text. Null texts have no lines.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    text = F.col(text_col)
    # A text is hashed before it is cut: beside the cut, the hash would be taken again for every line.
    parts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), F.split(text, "\n").alias("parts"))
    cut = parts.select("id", "text_key", F.posexplode("parts").alias("number", "raw"))
    lines = cut.select("id", "text_key", "number", F.trim("raw").alias("line_text")).filter(F.col("line_text").rlike(r"\S"))
    lines = lines.withColumn("line", F.xxhash64("line_text"))
    long = lines.filter(F.length("line_text") >= least_chars).select("line", "line_text")
    place = F.struct("id", "text_key", "number")
    places = materialize(lines.select("line", F.length("line_text").alias("length"), place.alias("place")), "line_places")
    firsts = materialize(places.groupBy("line").agg(F.min("place").alias("first"), F.first("length").alias("length")), "line_firsts")
    size = run_length(least_chars, distance, percent)
    n_lines, n_chars = firsts.filter(F.col("length") >= least_chars).agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    common, bits = _common_runs(long, n_lines, size), (n_chars // PART_CHARS).bit_length()
    keys = long.mapInArrow(lambda it: _keys(it, distance, percent, size, common, bits), "part int, keys binary")
    meeting = keys.groupBy("part").applyInArrow(lambda t: _meeting(t, distance, percent), "run long, short long, low long, high long")
    # Lines that have only half of their hash in common may be taken for each other here. That adds pairs to compare, no more.
    named = firsts.withColumn("short", F.col("line").bitwiseAND(F.lit((1 << 32) - 1)))
    found = _earlier_neighbours(materialize(meeting, "line_runs").join(named, "short").drop("short"), long, firsts, distance, percent)
    verdict = firsts.drop("length").join(found, "line", "left")
    judged = places.join(verdict, "line").filter("place != first OR like IS NOT NULL")
    like = F.coalesce("like", "first")
    return judged.select(
        F.col("place.id").alias(id_col), "place.text_key", "place.number", like["id"].alias("like_id"), like["number"].alias("like_number")
    )


def _may_be_near(distance: int, percent: int) -> Column:
    """Whether lengths and places of a shared run allow two lines to be near."""
    most = F.greatest(F.lit(distance), F.floor(F.least("length", "hub_length") * percent / 100))
    return (F.abs(F.col("length") - F.col("hub_length")) <= most) & (F.col("low") - F.col("hub_high") <= most) & (F.col("hub_low") - F.col("high") <= most)


def _earlier_neighbours(meeting: DataFrame, texts: DataFrame, firsts: DataFrame, distance: int, percent: int) -> DataFrame:
    """``line, like``: lines with an earlier line that is near, and where that first occurs.

    Only one earlier neighbour is needed, so the lines of a run are first compared with its
    earliest line alone. Lines without a neighbour so far go on to the next earliest ones, several
    times as many in each round, until they have met all.
    """
    order = Window.partitionBy("run").orderBy("first", "line")
    ranked = materialize(meeting.withColumn("rank", F.row_number().over(order)).drop("first"), "ranked_lines")
    found, low, size = None, 1, FIRST_HUBS
    open_lines = ranked
    while True:
        hubs = ranked.filter(F.col("rank").between(low, low + size - 1)).select("run", *[F.col(c).alias(f"hub_{c}") for c in ("line", "length", "low", "high", "rank")])
        met = open_lines.join(hubs, "run").filter((F.col("hub_rank") < F.col("rank")) & _may_be_near(distance, percent))
        pairs = materialize(met.select("line", F.col("hub_line").alias("hub")).distinct(), "line_pairs")
        wanted = pairs.select(F.explode(F.array("line", "hub")).alias("line")).distinct()
        compared = materialize(texts.join(sized_broadcast(wanted), "line").dropDuplicates(["line"]), "compared_lines")
        a = compared.select("line", F.col("line_text").alias("x"))
        b = compared.select(F.col("line").alias("hub"), F.col("line_text").alias("y"))
        near = pairs.join(a, "line").join(b, "hub").select("line", "hub", "x", "y").mapInArrow(lambda it: _near(it, distance, percent), "line long, hub long")
        like = near.join(firsts.select(F.col("line").alias("hub"), F.col("first").alias("like")), "hub").groupBy("line").agg(F.min("like").alias("like"))
        like = materialize(like, "near_lines")
        found = like if found is None else found.unionByName(like)
        low, size = low + size, size * MORE_HUBS
        open_lines = materialize(open_lines.join(like, "line", "left_anti").filter(F.col("rank") > low), "open_lines")
        if open_lines.isEmpty():
            return found


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS, **search) -> DataFrame:
    """``docs`` without their repeated lines of at least ``least_chars`` characters, in the same columns.

    A document goes only if nothing but white space is left of it. Texts without repeated lines stay as
    they are, null and empty ones too.
    """
    found = repeated_lines(docs, id_col, text_col, least_chars=least_chars, **search)
    gone = found.groupBy(F.col(id_col).alias("gone_id"), F.col("text_key").alias("gone_key")).agg(F.collect_set("number").alias("gone_lines"))
    same = F.col(id_col).eqNullSafe(F.col("gone_id")) & (F.xxhash64(text_col) == F.col("gone_key"))
    joined = docs.join(gone, same, "left")

    def stays(line: Column, number: Column) -> Column:
        return (F.length(F.trim(line)) < least_chars) | ~F.array_contains("gone_lines", number)

    left = F.array_join(F.filter(F.split(text_col, "\n"), stays), "\n")
    cleaned = joined.withColumn("left_text", F.when(F.col("gone_lines").isNull(), F.col(text_col)).otherwise(left))
    has_own = F.col("gone_lines").isNull() | F.col("left_text").rlike(r"\S")
    return cleaned.filter(has_own).select(*[F.col("left_text").alias(c) if c == text_col else F.col(c) for c in docs.columns])
