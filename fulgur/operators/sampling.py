"""Seeded samples that do not depend on partitioning: per class, balanced, whole profiles, ranked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulgur.operators.ranking import seeded_hash, sized_broadcast, top_n_per_group


# Up to this many rows per class a sample is a salted, ranked top-n; larger samples are cut at a
# hash threshold, so that no class's sample is ranked in one task.
RANKED_SAMPLE_ROWS = 50_000


def sample_capped(df: DataFrame, by: str, keys: Sequence[str], n: int, seed: int = 1337,
                  ranked_rows: int = RANKED_SAMPLE_ROWS) -> DataFrame:
    """At most ``n`` rows per class without replacement, chosen by a seeded hash of the key.

    The chosen rows are those with the smallest hash (ties broken by the key), which makes the
    choice exact and independent of partitioning. Small ``n``: hot classes are ranked in salted
    sub-groups first (see ``top_n_per_group``), so no class is sorted in one task. Large ``n``:
    see :func:`sample_by_threshold`.
    """
    if n > ranked_rows:
        return sample_by_threshold(df, by, keys, n, seed)
    h = seeded_hash(seed, *keys)
    order = [h.asc()] + [F.col(k).asc() for k in keys]
    salt = F.pmod(seeded_hash(seed + 1, *keys), F.lit(64))
    return top_n_per_group(df, [by], order, n, salt=salt)


def sample_by_threshold(df: DataFrame, by: str, keys: Sequence[str], n: int, seed: int = 1337,
                        accuracy: int = 10_000) -> DataFrame:
    """The same rows as :func:`sample_capped`, for any ``n``.

    Per class larger than ``n``, an approximate quantile of the hash at ``n / size -/+ margin``
    brackets the n-th smallest hash: rows below the bracket are all taken, and only the rows inside
    it (a share of about ``6 / accuracy`` of the class) are ranked to fill the remaining places. A
    bracket that cannot fill them exactly is widened and the step repeated.
    """
    from fulgur.session import materialize

    keys = list(keys)
    staged = materialize(df.withColumn("_h", seeded_hash(seed, *keys)), "sample_input")
    # One row per class: a small table.
    sizes = {r[by]: r["count"] for r in staged.groupBy(by).count().collect()}
    big = [(c, s) for c, s in sizes.items() if s > n]
    if not big:
        return staged.drop("_h")
    h = F.col("_h")
    margin = 3.0 / accuracy
    while True:
        aggs = [
            F.percentile_approx(
                F.when(F.col(by) == F.lit(c), h),
                F.array(F.lit(max(0.0, n / s - margin)), F.lit(min(1.0, n / s + margin))),
                accuracy,
            ).alias(f"b{i}")
            for i, (c, s) in enumerate(big)
        ]
        got = staged.agg(*aggs).collect()[0]
        bounds = staged.sparkSession.createDataFrame(
            [(c, got[f"b{i}"][0], got[f"b{i}"][1]) for i, (c, _) in enumerate(big)],
            f"{by} {staged.schema[by].dataType.simpleString()}, _lo long, _hi long",
        )
        tagged = staged.join(F.broadcast(bounds), by, "left")
        below = F.col("_lo").isNull() | (h < F.col("_lo"))
        inside = F.col("_lo").isNotNull() & (h >= F.col("_lo")) & (h <= F.col("_hi"))
        counts = {
            r[by]: (r["below"], r["inside"])
            for r in tagged.filter(F.col("_lo").isNotNull())
            .groupBy(by)
            .agg(F.count_if(below).alias("below"), F.count_if(inside).alias("inside"))
            .collect()
        }
        if all(counts[c][0] <= n <= counts[c][0] + counts[c][1] for c, _ in big) or margin >= 1.0:
            break
        margin = min(1.0, margin * 16)
    need = staged.sparkSession.createDataFrame(
        [(c, n - counts[c][0]) for c, _ in big], f"{by} {staged.schema[by].dataType.simpleString()}, _need long"
    )
    w = Window.partitionBy(by).orderBy(h, *[F.col(k) for k in keys])
    # The bracket rows of a class are a bounded share of it; only they are ranked.
    filled = (
        tagged.filter(inside)
        .join(F.broadcast(need), by)
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= F.col("_need"))
    )
    return tagged.filter(below).select(*df.columns).unionByName(filled.select(*df.columns))


def sample_balanced(df: DataFrame, by: str, keys: Sequence[str], seed: int = 1337,
                    ranked_rows: int = RANKED_SAMPLE_ROWS) -> DataFrame:
    """Each present class sampled down to the size of the smallest one."""
    smallest = df.groupBy(by).count().agg(F.min("count")).collect()[0][0]
    if not smallest:
        return df.limit(0)
    return sample_capped(df, by, keys, int(smallest), seed, ranked_rows)


def sample_keys(keys: DataFrame, n: int, seed: int = 1337) -> DataFrame:
    """``min(n, rows)`` distinct key rows chosen by a seeded hash (a global top-n, merged per task)."""
    cols = keys.columns
    return keys.orderBy(seeded_hash(seed, *cols), *cols).limit(n)


def sample_profiles(levels: DataFrame, keys: Sequence[str], n: int = 1500, seed: int = 1337) -> DataFrame:
    """Chooses ``n`` whole profiles and keeps every level row of each (a semi join)."""
    chosen = sample_keys(levels.select(*keys).distinct(), n, seed)
    # ``chosen`` holds at most n rows; n is the caller's, so its size is checked before broadcasting.
    return levels.join(sized_broadcast(chosen), list(keys), "left_semi")
