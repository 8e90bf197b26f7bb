"""Distribution summaries behind box plots, histograms and violin plots, and group contrasts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.operators.ranking import grouped_quantiles, sized_broadcast
from fulgur.session import materialize


def distribution_summary(df: DataFrame, by: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Moments, quartiles, 1.5-IQR whisker ends and outlier counts per group and variable.

    The table is unpivoted to ``(by..., variable, x)`` and written once to the shared folder, since
    three passes read it: moments with the distributed exact quartiles, then the whisker ends and
    outliers against the fences (one row per group and variable, joined back).
    """
    by = list(by)
    long = materialize(
        df.select(*by, *[F.col(v).cast("double").alias(v) for v in variables])
        .unpivot(by, list(variables), "variable", "x")
        .filter(F.col("x").isNotNull() & ~F.isnan("x")),
        "distribution_long",
    )
    keys = by + ["variable"]
    moments = long.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    quartiles = grouped_quantiles(long, keys, "x", [0.25, 0.5, 0.75], written=True).select(
        *keys, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    stats = moments.join(quartiles, keys).select(*keys, "n", "mean", "std", "min", "q1", "median", "q3", "max")
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select(*keys, (F.col("q1") - 1.5 * iqr).alias("lo"), (F.col("q3") + 1.5 * iqr).alias("hi"))
    x = F.col("x")
    ends = (
        long.join(sized_broadcast(fences), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(x >= F.col("lo"), x)).alias("whisker_lo"),
            F.max(F.when(x <= F.col("hi"), x)).alias("whisker_hi"),
            F.count_if((x < F.col("lo")) | (x > F.col("hi"))).alias("outliers"),
        )
    )
    return stats.join(ends, keys)


def histogram(df: DataFrame, column: str, by: Sequence[str] = (), bins: int = 50, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [lo, hi]; the upper end falls in the last bin."""
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col(column).cast("double") - lo) * bins / (hi - lo)).cast("int"), F.lit(bins - 1))
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, b.alias("bin"))
        .agg(F.count("*").alias("count"))
        .select(*by, "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"), "count")
    )


def kernel_density(df: DataFrame, by: str, column: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on a regular grid per group.

    Groups with fewer than two distinct values (minimum equal to maximum) are left out. Values are
    first reduced to distinct values with their counts, so repeated scores are evaluated once.
    The grid (groups x points rows) is a small table built from per-group statistics and
    broadcast; each distinct value then contributes its count times the kernel to the ``points``
    grid positions of its group, and the sums are divided by the group's row count.
    """
    x = F.col(column).cast("double")
    values = df.select(by, x.alias("s")).filter(F.col("s").isNotNull() & ~F.isnan("s"))
    stats = (
        values.groupBy(by)
        .agg(
            F.count("*").alias("n"),
            F.stddev_samp("s").alias("sd"),
            F.min("s").alias("lo"),
            F.max("s").alias("hi"),
        )
        .filter(F.col("lo") < F.col("hi"))
        .select(by, "n", "lo", "hi", (F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"))
    )
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    grid = stats.select(
        by, "n", "lo", "hi", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).select(by, "n", "h", "point", (F.col("lo") + F.col("point") * step).alias("x"))
    distinct = values.groupBy(by, "s").agg(F.count("*").alias("c"))
    u = (F.col("x") - F.col("s")) / F.col("h")
    kernel = F.exp(-u * u / 2.0) / (F.col("h") * F.lit(math.sqrt(2.0 * math.pi)))
    # The grid has (groups x points) rows, a size fixed by the number of classes.
    return (
        distinct.join(F.broadcast(grid), by)
        .groupBy(by, "point", "x")
        .agg((F.sum(F.col("c") * kernel) / F.first("n")).alias("density"))
        .select(by, "point", "x", "density")
    )


def welch_columns(mean_a, var_a, n_a, mean_b, var_b, n_b) -> dict[str, Column]:
    """One-sided Welch t-test that group A has the larger mean.

    ``p = P(T > t)`` for Student's t with the Welch-Satterthwaite degrees of freedom, from the
    regularised incomplete beta function: for ``t >= 0``, ``p = I(dof / (dof + t^2); dof/2, 1/2) / 2``.
    Null when a group has fewer than two values or both variances are 0.
    """
    sa = var_a / n_a
    sb = var_b / n_b
    t = (mean_a - mean_b) / F.sqrt(sa + sb)
    dof = (sa + sb) * (sa + sb) / (sa * sa / (n_a - 1) + sb * sb / (n_b - 1))
    valid = (n_a >= 2) & (n_b >= 2) & ((var_a > 0) | (var_b > 0))
    x = dof / (dof + t * t)
    beta = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (dof / 2.0).cast("double"),
        F.lit(0.5),
    ).cast("double")
    half = beta / 2.0
    p = F.when(t >= 0, half).otherwise(F.lit(1.0) - half)
    return {
        "t": F.when(valid, t),
        "dof": F.when(valid, dof),
        "p_value": F.when(valid, p),
    }
