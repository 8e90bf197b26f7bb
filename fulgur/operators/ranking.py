"""Ranks, running totals, exact quantiles and per-group top-n that stay distributed.

A global ``Window.orderBy`` or an exact ``percentile`` over a whole split puts every row in one
task. The operators here avoid that at scale:

* values are cut into buckets on approximate-quantile edges, so buckets hold similar row counts;
* per-bucket totals (a few thousand rows) give each bucket its starting offset;
* the exact work (a window, a rank) then runs inside each bucket, in parallel.

Below a row-count bound the single-task form is used directly, because it is cheaper for small
inputs. The bound is a parameter; each operator checks the size before choosing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulgur.session import materialize

# Rows that one task may sort or buffer without risk (doubles plus keys, well under 1 GB).
SINGLE_TASK_ROWS = 2_000_000
# Target rows per bucket when the input is larger than that.
BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 4096
# Broadcast dimension tables only below this many rows.
BROADCAST_ROWS = 1_000_000


def seeded_hash(seed: int, *columns: str | Column) -> Column:
    """A 64-bit hash of the seed and the given columns, independent of partitioning."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(F.lit(int(seed)), *cols)


def seeded_uniform(seed: int, *columns: str | Column) -> Column:
    """A pseudo-random number in [0, 1) from the seed and the key columns."""
    return F.pmod(seeded_hash(seed, *columns), F.lit(1 << 52)).cast("double") / float(1 << 52)


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a dimension table, but only after checking its size.

    Beyond ``max_rows`` the table is returned as is and the join shuffles both sides.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def ranked(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Adds each row's position in ``order``, from 1 without gaps, without sorting in one task.

    The table is range-sorted and written, each row with its part and its place in that part; the
    parts' sizes (one row per part) then give the number of rows before each part.
    """
    rows = materialize(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ranked_rows")
    rows = rows.withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count("*").alias("_size"))
    before = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per part of the sort, a number set by the session's shuffle partitions.
    return rows.join(F.broadcast(before), "_part").select((F.col("_before") + place + 1).alias(name), *df.columns)


def bucket_expr(value: Column, edges: Sequence[float]) -> Column:
    """Index of the bucket holding ``value``: the number of edges at or below it.

    The expression is a balanced tree of comparisons, so each row costs ``log2(len(edges))``
    comparisons inside generated code.
    """

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(float(edges[mid])), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(edges))


def quantile_edges(df: DataFrame, column: str, n_buckets: int, rel_error: float = 1e-3) -> list[float]:
    """Distinct approximate quantile edges cutting ``column`` into about ``n_buckets`` parts."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = [float(e) for e in df.approxQuantile(column, probs, rel_error) if e is not None and not math.isnan(e)]
    # A value that fills several quantile positions is hot: an extra edge just above it gives it a
    # bucket of its own, whose rank positions are known without sorting.
    hot = {e for e in edges if edges.count(e) > 1}
    return sorted(set(edges) | {math.nextafter(e, math.inf) for e in hot})


def _n_buckets(rows: int) -> int:
    return max(1, min(MAX_BUCKETS, math.ceil(rows / BUCKET_ROWS)))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = True,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Adds ``<c>_cum``: the running sum of each ``sum_cols`` within the group, in ``order_col`` order.

    ``df`` must hold one row per group and order value (pre-aggregate first). Rows with equal order
    values therefore never split a running total.
    """
    group_cols = list(group_cols)
    rows = df.count()
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    if rows <= single_task_rows:
        w = Window.partitionBy(*group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({f"{c}_cum": F.sum(c).over(w) for c in sum_cols})

    edges = quantile_edges(df, order_col, _n_buckets(rows))
    b = bucket_expr(F.col(order_col), edges)
    bucketed = df.withColumn("_bucket", -b if descending else b)
    totals = bucketed.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_{c}_tot") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_{c}_tot").over(before), F.lit(0)).alias(f"_{c}_off") for c in sum_cols],
    )
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    # offsets has one row per group and bucket: at most MAX_BUCKETS per group.
    joined = bucketed.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    return joined.select(
        *df.columns,
        *[(F.sum(c).over(inner) + F.col(f"_{c}_off")).alias(f"{c}_cum") for c in sum_cols],
    )


def exact_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    fractions: dict,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> dict:
    """Linearly interpolated quantile of ``value_col`` at a per-group fraction.

    ``fractions`` maps each group value to its fraction. The result maps each group to its
    quantile (``None`` for a group without values). Positions are ``(n - 1) * f`` over the sorted
    values, as NumPy's default ('linear') definition.

    Small groups use Spark's exact ``percentile`` in one aggregation. Larger ones are ranked inside
    approximate-quantile buckets, so only the one or two buckets holding the wanted ranks are
    sorted, each in its own task. A bucket holding a single repeated value is not sorted at all.
    """
    vals = df.select(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("v")).filter(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    groups = [g for g in fractions]
    if not groups:
        return {}
    counts = {r["g"]: r["n"] for r in vals.groupBy("g").agg(F.count("*").alias("n")).collect()}
    result = {g: None for g in groups}
    live = [g for g in groups if counts.get(g, 0) > 0]
    if not live:
        return result
    if max(counts[g] for g in live) <= single_task_rows:
        aggs = [
            F.percentile(F.when(F.col("g") == F.lit(g), F.col("v")), float(fractions[g])).alias(f"q{i}")
            for i, g in enumerate(live)
        ]
        row = vals.agg(*aggs).collect()[0]
        for i, g in enumerate(live):
            result[g] = row[f"q{i}"]
        return result

    total = sum(counts[g] for g in live)
    edges = quantile_edges(vals, "v", _n_buckets(total))
    bucketed = vals.withColumn("b", bucket_expr(F.col("v"), edges))
    sizes = bucketed.groupBy("g", "b").agg(
        F.count("*").alias("count"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).collect()
    by_group: dict = {}
    for r in sizes:
        by_group.setdefault(r["g"], []).append((r["b"], r["count"], r["lo"], r["hi"]))
    wanted = []  # (group, bucket, first rank of bucket) of buckets that must be sorted
    got = {}  # (group, rank) -> value
    positions = {}
    for g in live:
        pos = (counts[g] - 1) * float(fractions[g])
        lo, hi = math.floor(pos), math.ceil(pos)
        positions[g] = (pos, lo, hi)
        start = 0
        for b, c, vmin, vmax in sorted(by_group[g]):
            for r in {lo, hi}:
                if start <= r < start + c:
                    if vmin == vmax:
                        # One repeated value (a hot score): every rank in it holds that value.
                        got[(g, r)] = vmin
                    else:
                        wanted.append((g, b, start, r))
            start += c
    if wanted:
        picks = bucketed.sparkSession.createDataFrame(
            wanted, "g " + vals.schema["g"].dataType.simpleString() + ", b int, start long, r long"
        )
        chosen = bucketed.join(F.broadcast(picks.select("g", "b", "start").distinct()), ["g", "b"])
        w = Window.partitionBy("g", "b").orderBy("v")
        ranked = chosen.withColumn("r", F.row_number().over(w) - 1 + F.col("start")).join(
            F.broadcast(picks.select("g", "r")), ["g", "r"]
        )
        got.update({(row["g"], row["r"]): row["v"] for row in ranked.select("g", "r", "v").collect()})
    for g in live:
        pos, lo, hi = positions[g]
        v_lo, v_hi = got[(g, lo)], got[(g, hi)]
        result[g] = v_lo + (pos - lo) * (v_hi - v_lo)
    return result


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    salt_buckets: int = 64,
    salt: Column | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, without sending a whole group to one task.

    Rows are first ranked inside ``(group, salt)`` sub-groups and cut to ``n`` each, so a hot group
    is spread over ``salt_buckets`` tasks; the final rank then runs over at most
    ``salt_buckets * n`` rows per group. ``order`` must be a total order for exact results.
    """
    group_cols = list(group_cols)
    salt_col = salt if salt is not None else F.pmod(F.xxhash64(*[c for c in order]), F.lit(salt_buckets))
    staged = df.withColumn("_salt", salt_col)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = staged.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= n)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= n).drop("_salt", "_r")


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10_000,
    single_task_rows: int = SINGLE_TASK_ROWS,
    written: bool = False,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group, at several probabilities.

    Returns ``keys..., n, q0, q1, ...`` (``q<j>`` for ``probs[j]``), one row per group that has
    values. Positions are ``(n - 1) * p`` over the group's sorted non-null, non-NaN values, as
    NumPy's default ('linear') definition.

    No group is gathered in one task, however large. Groups of at most ``single_task_rows`` values
    use Spark's exact ``percentile`` (its buffer holds the group's distinct values with counts).
    For larger groups an approximate quantile at ``p -/+ margin`` brackets each wanted rank (its
    rank error is at most ``n / accuracy``); one pass then counts the rows below each bracket and
    reduces the rows inside it to distinct values with counts, so a hot repeated value becomes one
    row; the wanted ranks are read from those small tables. A bracket that misses its rank (not
    expected within the approximation's guarantee) is widened and the pass repeated, up to the
    whole value range.

    The projected input is written once to the shared folder, as several passes read it; pass
    ``written=True`` when ``df`` is already a written table.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    if not written:
        vals = materialize(vals, "quantile_input")
    sizes = vals.groupBy(*keys).agg(F.count("*").alias("n"))
    large = sizes.filter(F.col("n") > single_task_rows).select(*keys)
    # At most (rows / single_task_rows) groups are large: a bounded table.
    n_large = large.count()
    exact = F.percentile("_v", F.array(*[F.lit(p) for p in probs]))
    small_rows = vals if n_large == 0 else vals.join(F.broadcast(large), keys, "left_anti")
    small = small_rows.groupBy(*keys).agg(F.count("*").alias("n"), exact.alias("_q")).select(
        *keys, "n", *[F.col("_q")[j].alias(f"q{j}") for j in range(len(probs))]
    )
    if n_large == 0:
        return small
    big_rows = vals.join(F.broadcast(large), keys, "left_semi")
    margin = 3.0 / accuracy
    while True:
        result = materialize(_bracketed_quantiles(big_rows, keys, probs, accuracy, margin), "quantiles")
        missed = result.filter(" OR ".join(f"q{j} IS NULL" for j in range(len(probs)))).limit(1).count()
        if missed == 0 or margin >= 1.0:
            return small.unionByName(result)
        margin = min(1.0, margin * 16)


def _bracketed_quantiles(vals: DataFrame, keys: list[str], probs: list[float], accuracy: int, margin: float) -> DataFrame:
    k = len(probs)
    cuts = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    approx = vals.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("_v", F.array(*[F.lit(c) for c in cuts]), accuracy).alias("_b"),
    )
    brackets = approx.select(*keys, "n", F.inline(F.array(*[
        F.struct(F.lit(j).alias("j"), F.lit(p).alias("p"), F.col("_b")[j].alias("lo"), F.col("_b")[k + j].alias("hi"))
        for j, p in enumerate(probs)
    ])))
    # Per row and bracket: below it (0), inside it (1, keeping the value) or above it (2).
    v, lo, hi = F.col("_v"), F.col("lo"), F.col("hi")
    side = F.when(v < lo, 0).when(v <= hi, 1).otherwise(2)
    tagged = vals.join(sized_broadcast(brackets), keys).select(
        *keys, "n", "j", "p", side.alias("_side"), F.when(side == 1, v).alias("_x")
    )
    counted = tagged.groupBy(*keys, "n", "j", "p", "_side", "_x").count()
    per = Window.partitionBy(*keys, "j")
    staged = counted.withColumn(
        "below", F.coalesce(F.sum(F.when(F.col("_side") == 0, F.col("count"))).over(per), F.lit(0))
    ).filter(F.col("_side") == 1)
    upto = per.orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = staged.withColumn("end", F.col("below") + F.sum("count").over(upto)).withColumn(
        "start", F.col("end") - F.col("count")
    )
    pos = (F.col("n") - 1).cast("double") * F.col("p")
    r_lo, r_hi = F.floor(pos), F.ceil(pos)

    def at(r):
        return F.max(F.when((F.col("start") <= r) & (r < F.col("end")), F.col("_x")))

    picks = ranked.groupBy(*keys, "j").agg(
        at(r_lo).alias("v_lo"), at(r_hi).alias("v_hi"), F.first(pos).alias("pos")
    )
    q = F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo"))
    full = brackets.select(*keys, "n", "j").join(picks.select(*keys, "j", q.alias("q")), [*keys, "j"], "left")
    return full.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("j") == j, F.col("q"))).alias(f"q{j}") for j in range(k)])
