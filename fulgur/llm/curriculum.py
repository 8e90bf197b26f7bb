"""Mixing sources to target weights that change over the course of training.

Every source has a weight and a profile, the course of that weight over training time 0 to 1. The
integral of a source's weight up to time ``t`` is the number of its words that training has asked
for by then. A document copy that starts at word ``x`` of its source is needed when that demand
reaches ``x``, so inverting the demand gives its training position; sorting by position mixes the
sources in the right proportions at every moment.

A source's stream is its documents in the order of a seeded hash, repeated as often as its target
asks. The stream stops at the target exactly, which can fall inside a document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulgur.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the hash order in which a source's running word count is taken in parallel.
SLICES = 4096

Profile = Sequence[tuple[float, float]]
#: Weight over time as (time, weight) points: steady, falling and rising.
PROFILES: tuple[Profile, ...] = (
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 1.5), (0.5, 1.0), (1.0, 0.5)),
    ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)),
)


def time_of_share(profile: Profile, share: Column) -> Column:
    """Time at which the integral of a piecewise linear profile reaches ``share`` of its total."""
    areas = [(w0 + w1) / 2 * (t1 - t0) for (t0, w0), (t1, w1) in zip(profile, profile[1:], strict=False)]
    wanted = share * sum(areas)
    time, before = F.lit(float(profile[-1][0])), sum(areas)
    for (t0, w0), (t1, w1), area in reversed(list(zip(profile, profile[1:], areas, strict=False))):
        before -= area
        slope = (w1 - w0) / (t1 - t0)
        rest = F.greatest(wanted - before, F.lit(0.0))
        # The root of w0 * d + slope * d**2 / 2 = rest in the form that stays exact for slope 0.
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * rest, F.lit(0.0)))
        time = F.when(wanted <= before + area, t0 + F.try_divide(2 * rest, w0 + root)).otherwise(time)
    return F.least(F.coalesce(time, F.lit(float(profile[0][0]))), F.lit(float(profile[-1][0])))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_repeats: float) -> DataFrame:
    """``source, source_size, target, place`` from one row per source with its ``source_size``.

    Sources take the weights in turn, in code point order with null last, and share ``total_share``
    of all words by weight. No target exceeds ``most_repeats`` times its source; what is cut off goes
    to the others by weight. With the sources in the order in which they fill up, the common level
    is the largest that any number of full sources leaves for the rest.
    """
    everything = Window.partitionBy(F.lit(0))
    ordered = sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights))
    capped = ordered.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats))
    before = everything.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * float(total_share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    share = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = capped.withColumn("share", share).withColumn("level", F.max("share").over(everything))
    return levelled.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"), "place")


def assign_positions(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    most_repeats: float = 2,
    profiles: Sequence[Profile] = PROFILES,
    seed: int = 0,
) -> DataFrame:
    """Each document's copies in the mix, with their training positions.

    Returns one row per input row: the id, ``text_key`` (a hash of the text), ``source, size`` (words), ``source_size, target`` (words
    wanted from its source), ``taken`` (words over all copies) and ``copies``, an array of
    ``(position, words)``. Texts without words, null ones included, are taken zero times; a null
    source is a source of its own. Repeated rows are separate documents. The result depends on the
    rows and the seed only, not on their partitioning.
    """
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_col).alias("text_key"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("place_key", F.when(F.col("id").isNull(), F.xxhash64("text_key", F.lit(seed))).otherwise(F.xxhash64("id", F.lit(seed)))),
        "document_sizes",
    ).withColumn("slice", F.pmod(F.shiftright("place_key", 40), F.lit(SLICES)))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, total_share, most_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select(F.col("source").alias("s"), F.col("slice").alias("k"), "slice_start", "source_size", "target", "place")
    )
    within = Window.partitionBy("source", "slice").orderBy("place_key", "id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
        .withColumn("start", F.col("slice_start") + F.col("before"))
    )
    wanted = F.floor("target")

    def copy(number: Column) -> Column:
        start = number * F.col("source_size") + F.col("start")
        words = F.greatest(F.lit(0), F.least(F.col("size"), wanted - start)).cast("long")
        position = F.lit(None).cast("double")
        for i, profile in enumerate(profiles):
            position = F.when(F.col("place") % len(profiles) == i, time_of_share(profile, start / F.col("target"))).otherwise(position)
        return F.struct(position.alias("position"), words.alias("words"))

    numbers = F.sequence(F.lit(0), F.greatest(F.lit(1), F.ceil(F.col("target") / F.greatest("source_size", F.lit(1)))).cast("int") - 1)
    copies = F.filter(F.transform(numbers, copy), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return placed.withColumn("copies", copies).select(
        F.col("id").alias(id_col), "text_key", F.col("source").alias(source_col), "size", "source_size", "target", taken.alias("taken"), "copies"
    )


def training_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **mixing) -> DataFrame:
    """The mixed corpus: ``docs`` with a row for every copy, range-sorted by ``position``.

    Adds ``position`` and ``words`` (how many of the text's words this copy supplies; fewer than all
    only where a source's target ends). Documents that the mix doesn't take are absent. Rows that
    repeat an id and its text are one document with the copies of all of them.
    """
    assigned = assign_positions(docs, id_col=id_col, text_col=text_col, **mixing).filter("taken > 0")
    copies = assigned.groupBy(F.col(id_col).alias("mixed_id"), F.col("text_key").alias("mixed_key")).agg(F.flatten(F.collect_list("copies")).alias("mixed_copies"))
    same = F.col(id_col).eqNullSafe(F.col("mixed_id")) & (F.xxhash64(text_col) == F.col("mixed_key"))
    joined = docs.join(copies, same).dropDuplicates(["mixed_id", "mixed_key"])
    rows = joined.select(*[F.col(c) for c in docs.columns if c not in ("position", "words")], F.inline("mixed_copies"))
    return rows.orderBy("position", id_col)
