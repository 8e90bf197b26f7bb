"""Finding benchmark passages in training documents by winnowed fingerprints.

Of every seven neighbouring four-word runs the one with the smallest hash is kept as fingerprint, on
both sides and by the same rule. Two texts that share ten words in a row share the seven runs inside
them and therefore the fingerprint chosen there, so no such passage is missed. A fingerprint that
occurs in a benchmark item is extended by up to six words to either side; if the equal words reach
the window length, they are a hit.

Items shorter than the window can only occur whole. They are looked up by the hash of that many
words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.llm.runs import hash_runs, least_of_runs
from fulgur.session import materialize

#: ASCII bytes that separate words, once A-Z are lower-cased.
SEPARATORS = "".join(chr(b) for b in range(0x80) if not chr(b).isalnum())
WORD_OR_CAPITAL = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW, RUN = 10, 4
REACH = WINDOW - RUN
#: Words in a segment. Longer texts are worked through in segments that overlap by a window.
SEGMENT = 4096
#: Low bits of a fingerprint that hold its place in the segment; at least ``SEGMENT + WINDOW``.
PLACE = (1 << 13) - 1
#: Benchmark fingerprints up to this many are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _word_hashes(text: Column) -> Column:
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    words = F.split(plain, " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _segments(texts: DataFrame) -> DataFrame:
    """Cuts ``hashes`` into segments with their first position ``base``; each window is in one whole."""
    # No filter on the hashes here: it would move below their computation and do it twice.
    last = F.greatest(F.size("hashes") - WINDOW, F.lit(0))
    cut = texts.select("*", F.explode_outer(F.sequence(F.lit(0), last, F.lit(SEGMENT))).alias("base"))
    size = SEGMENT + WINDOW - 1
    return cut.withColumn("hashes", F.when(F.size("hashes") <= size, F.col("hashes")).otherwise(F.slice("hashes", F.col("base") + 1, size)))


def _fingerprints(segments: DataFrame) -> DataFrame:
    """A row per kept run of a segment: ``print`` and its ``place`` there. Of equal runs the first is kept."""

    def placed(run: Column, place: Column) -> Column:
        return run.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long"))

    def least(runs: Column) -> Column:
        return least_of_runs(F.transform(runs, placed), REACH + 1, F.array_distinct)

    kept = F.when(F.size("hashes") >= WINDOW, hash_runs(F.col("hashes"), RUN, least))
    runs = segments.select(*segments.columns, F.explode_outer(kept).alias("run")).filter("run IS NOT NULL")
    place = F.col("run").bitwiseAND(F.lit(PLACE)).cast("int")
    return runs.select(*segments.columns, F.shiftright("run", 13).alias("print"), place.alias("place"))


def _with_context(prints: DataFrame, name: str) -> DataFrame:
    """Replaces ``hashes`` by the run and ``REACH`` words on either side, null beyond the segment."""
    places = F.sequence(F.col("place") - REACH, F.col("place") + RUN + REACH - 1)
    around = F.transform(places, lambda k: F.when(k >= 0, F.get("hashes", k)))
    return prints.withColumn(name, around).drop("hashes")


def _extended(doc: str, item: str) -> tuple[Column, Column, Column]:
    """Whether the runs are equal, and the equal words next to them on the left and on the right."""

    def same(k: int) -> Column:
        return F.coalesce(F.get(doc, F.lit(k)) == F.get(item, F.lit(k)), F.lit(False))

    def streak(places: list[int]) -> Column:
        length = F.lit(len(places))
        for n, k in reversed(list(enumerate(places))):
            length = F.when(~same(k), n).otherwise(length)
        return length

    run = same(REACH)
    for k in range(REACH + 1, REACH + RUN):
        run = run & same(k)
    return run, streak(list(range(REACH - 1, -1, -1))), streak(list(range(REACH + RUN, WINDOW + REACH)))


def _sized(prints: DataFrame) -> tuple[DataFrame, bool]:
    """The benchmark's fingerprints, written once, and whether they are few enough to broadcast."""
    prints = materialize(prints, "benchmark_prints")
    small = prints.count() <= BROADCAST_ROWS
    return (F.broadcast(prints) if small else prints), small


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``key, item_id, start, end``: word ranges of ``docs`` that occur in an item.

    ``docs`` has ``key, hashes`` and ``items`` has ``item_id, hashes``. The ranges of a document and
    an item together cover every shared run of ``WINDOW`` words, or every occurrence of an item that
    is shorter.
    """
    of_items = _with_context(_fingerprints(_segments(items)), "item_around").select("item_id", "print", "item_around")
    of_items, small = _sized(of_items)
    of_docs = _fingerprints(_segments(docs))
    # Next to a broadcast table only matching runs need their context; a shuffle must carry it.
    matched = _with_context(of_docs.join(of_items, "print"), "around") if small else _with_context(of_docs, "around").join(of_items, "print")
    equal, left, right = _extended("around", "item_around")
    at = F.col("base") + F.col("place")
    long = (
        matched.filter(equal)
        .select("key", "item_id", (at - left).alias("start"), (at + RUN + right).alias("end"))
        .filter(F.col("end") - F.col("start") >= WINDOW)
    )
    short = items.filter(F.size("hashes").between(1, WINDOW - 1)).select(
        "item_id", F.size("hashes").alias("length"), F.xxhash64("hashes").alias("print")
    )
    lengths = [r["length"] for r in short.select("length").distinct().collect()]
    if not lengths:
        return long

    def runs_of(length: int) -> Column:
        starts = F.when(F.size("hashes") >= length, F.sequence(F.lit(0), F.size("hashes") - length))
        return F.transform(
            F.coalesce(starts, F.array().cast("array<int>")),
            lambda i: F.struct(F.lit(length).alias("length"), i.alias("start"), F.xxhash64(F.slice("hashes", i + 1, length)).alias("print")),
        )

    runs = docs.select("key", F.inline(F.concat(*[runs_of(n) for n in sorted(lengths)])))
    whole = runs.join(_sized(short)[0], ["length", "print"])
    return long.unionByName(whole.select("key", "item_id", "start", (F.col("start") + F.col("length")).alias("end")))


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which.

    Returns one row per input row: the id, ``text_key`` (a hash that tells the texts of an id apart), ``n_words``, ``n_hit`` (words inside any run of ten words
    that an item has too, or inside a whole item of fewer words), ``n_items`` and ``item_ids`` (sorted
    as strings). Null and empty texts have no words and no hits; items without words occur nowhere.
    Repeated rows get the same result each, repeated items count once, and other columns are ignored.
    """
    text = F.col(text_col)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"))
    hashed = docs.select(key.alias("key"), _word_hashes(text).alias("hashes"))
    items = materialize(benchmark.select(F.col(item_col).alias("item_id"), _word_hashes(F.col(item_text_col)).alias("hashes")), "benchmark_words")
    found = find_passages(hashed, items)
    ranges = found.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto"))
    covered = F.aggregate(
        "ranges",
        start,
        lambda s, r: F.struct(
            (s["hit"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], s["upto"]))).alias("hit"),
            F.greatest(s["upto"], r["end"]).alias("upto"),
        ),
        lambda s: s["hit"],
    )
    hits = ranges.select(F.col("key").alias("hit_key"), covered.cast("long").alias("n_hit"), "item_ids")
    counted = docs.select(key.alias("key"), F.coalesce(F.regexp_count(text, F.lit(WORD_OR_CAPITAL)), F.lit(0)).cast("long").alias("n_words"))
    same = F.col("key.id").eqNullSafe(F.col("hit_key.id")) & (F.col("key.text") == F.col("hit_key.text"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(hits, same, "left").select(
        F.col("key.id").alias(id_col),
        F.col("key.text").alias("text_key"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
    )
