"""Summaries of per-feature attributions of the network's logit.

An attribution row holds, for one cell-hour, an array of 74 attributions per model-level
variable (``<var>_shapval``), one per setting feature, the per-cell base value (mean logit of the
background) and the network's output. Attributions are expressed relative to what it takes to
reach the decision threshold ``t``: ``d = logit(t) - base``; a relative total of 1 reaches the
threshold exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.functions.profiles import profile_sum
from fulgur.functions.scores import logit_of, outcome, outcome_code
from fulgur.schema import GROUPS, KEY, LEVEL_VARS, N_LEVELS, FIRST_LEVEL, SETTING_VARS, TIME_VARS

GROUP_NAMES = ["cloud", "mass", "wind"]
SCHEMES = ("vartype", "vartype_grouped", "confmat")


def shap(var: str) -> str:
    return f"{var}_shapval"


def attribution_sums() -> dict[str, Column]:
    """Raw attribution sums per group, time and overall (nulls skipped)."""
    level_sum = {v: profile_sum(shap(v)) for v in LEVEL_VARS}
    out = {}
    for g, members in GROUPS.items():
        expr = level_sum[members[0]]
        for m in members[1:]:
            expr = expr + level_sum[m]
        out[g] = expr
    out["time"] = sum((F.coalesce(F.col(shap(v)).cast("double"), F.lit(0.0)) for v in TIME_VARS), F.lit(0.0))
    total = sum((level_sum[v] for v in LEVEL_VARS), F.lit(0.0))
    out["total"] = total + sum(
        (F.coalesce(F.col(shap(v)).cast("double"), F.lit(0.0)) for v in SETTING_VARS), F.lit(0.0)
    )
    return out


def distance_to_threshold(threshold: float) -> Column:
    """``d = logit(t) - base``."""
    return F.lit(logit_of(threshold)) - F.col("shap_base_value").cast("double")


def group_attribution(attr: DataFrame, threshold: float, keep: Sequence[str] = ()) -> DataFrame:
    """Relative attribution per key summed by group: cloud, mass, wind, time and total."""
    d = distance_to_threshold(threshold)
    sums = attribution_sums()
    return attr.select(
        *KEY, *keep, *[F.try_divide(expr, d).alias(name) for name, expr in sums.items()]
    )


def variable_sums() -> dict[str, Column]:
    """Raw attribution of each input variable: a profile's sum over its levels, a setting's own value."""
    return {v: profile_sum(shap(v)) for v in LEVEL_VARS} | {v: F.col(shap(v)).cast("double") for v in SETTING_VARS}


def variable_relatives(threshold: float) -> dict[str, Column]:
    """Attribution of each variable relative to the distance to the threshold."""
    d = distance_to_threshold(threshold)
    return {v: F.try_divide(a, d) for v, a in variable_sums().items()}


def named_values(values: dict[str, Column], name: str = "quantity") -> Column:
    """Array of ``(<name>, x)`` structs, one for each named column."""
    return F.array(*[F.struct(F.lit(k).alias(name), x.cast("double").alias("x")) for k, x in values.items()])


def variable_attribution(attr: DataFrame, threshold: float) -> DataFrame:
    """One row per key and input variable with its raw and its relative attribution."""
    long = attr.select(*KEY, distance_to_threshold(threshold).alias("_d"), F.inline(named_values(variable_sums(), "variable")))
    return long.select(*KEY, "variable", F.col("x").alias("attribution"), F.try_divide("x", "_d").alias("relative"))


def with_outcome(attr: DataFrame, threshold: float, inclusive: bool = False) -> DataFrame:
    """Outcome class from the attribution table's own output and flash."""
    o = outcome("output", "flash", threshold, inclusive)
    return attr.withColumn("outcome", o).withColumn("outcome_code", outcome_code("outcome"))


def hit() -> Column:
    return F.col("outcome").isin("TP_LC", "TP_VC")


def dominance_flags(cutoff: float = 0.5, prefix: str = "rel_") -> dict[str, Column]:
    """Which groups dominate: several can; cloud splits by its stronger partner (mass or wind)."""
    cloud, mass, wind = (F.coalesce(F.col(prefix + g) > cutoff, F.lit(False)) for g in GROUP_NAMES)
    stronger_mass = F.coalesce(F.col(prefix + "mass") > F.col(prefix + "wind"), F.lit(False))
    weaker_mass = F.coalesce(F.col(prefix + "mass") <= F.col(prefix + "wind"), F.lit(False))
    return {
        "cloud": cloud,
        "mass": mass,
        "wind": wind,
        "cloud_mass": cloud & stronger_mass,
        "cloud_wind": cloud & weaker_mass,
        "none": ~(cloud | mass | wind),
    }


def classified(attr: DataFrame, threshold: float, keep: Sequence[str] = ()) -> DataFrame:
    """Key, outcome, relative group sums (``rel_<group>``) and dominance flags.

    Flags are only meaningful for hits; the relative sums are kept for every row.
    """
    rel = group_attribution(with_outcome(attr, threshold), threshold, keep=["outcome", "outcome_code", *keep])
    rel = rel.withColumnsRenamed({g: f"rel_{g}" for g in ["cloud", "mass", "wind", "time", "total"]})
    return rel.withColumns(dominance_flags())


def dominance_cohorts(cls: DataFrame) -> DataFrame:
    return cls.filter(hit()).select(*KEY, *dominance_flags().keys())


def cohort_shares(cls: DataFrame) -> DataFrame:
    names = list(dominance_flags().keys())
    hits = cls.filter(hit())
    counts = hits.agg(F.count("*").alias("_all"), *[F.count_if(F.col(n)).alias(n) for n in names])
    long = counts.unpivot(["_all"], names, "cohort", "members")
    return long.select(
        "cohort", "members", F.try_divide(100.0 * F.col("members"), F.col("_all").cast("double")).alias("percent")
    )


def cohort_overlaps(cls: DataFrame) -> DataFrame:
    c, m, w = F.col("cloud"), F.col("mass"), F.col("wind")
    return cls.filter(hit()).agg(
        F.count_if(c & m).alias("cloud_mass"),
        F.count_if(c & w).alias("cloud_wind"),
        F.count_if(m & w).alias("mass_wind"),
        F.count_if(c & m & w).alias("all_three"),
    )


def cohort_codes(scheme: str) -> Column:
    """Array of cohort numbers a row belongs to under ``scheme`` (possibly several, or none)."""
    h, tn = hit(), F.col("outcome") == "TN"
    if scheme == "vartype":
        parts = [F.when(h & F.col("cloud"), 1), F.when(h & F.col("mass"), 2), F.when(h & F.col("wind"), 3), F.when(tn, 4)]
    elif scheme == "vartype_grouped":
        parts = [
            F.when(h & F.col("cloud_mass"), 1),
            F.when(h & F.col("cloud_wind"), 2),
            F.when(h & F.col("mass"), 3),
            F.when(h & F.col("wind"), 4),
            F.when(tn, 5),
        ]
    elif scheme == "confmat":
        parts = [F.col("outcome_code")]
    else:
        raise ValueError(f"unknown cohort scheme {scheme!r}; use one of {SCHEMES}")
    return F.array_compact(F.array(*parts))


def stacked_cohorts(cls: DataFrame, scheme: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per key and cohort: overlapping subsets stacked, so a case can repeat."""
    return cls.select(*KEY, *keep, F.lit(scheme).alias("scheme"), F.explode(cohort_codes(scheme)).alias("cohort"))


def cell_means(rel: DataFrame) -> DataFrame:
    return rel.groupBy("longitude", "latitude").agg(
        F.count("*").alias("rows"),
        F.avg("shap_base_value").alias("base_value"),
        *[F.avg(f"rel_{c}").alias(c) for c in ("cloud", "mass", "wind", "time")],
    )


def cell_counts(cls: DataFrame, cohort: str = "cloud", within: str | None = None) -> DataFrame:
    """Per cell, members of ``cohort`` among hits and their share of the ``within`` set (all hits)."""
    hits = cls.filter(hit())
    member = F.lit(True) if cohort == "hits" else F.col(cohort)
    parent = F.lit(True) if within in (None, "hits") else F.col(within)
    return (
        hits.groupBy("longitude", "latitude")
        .agg(F.count_if(member & parent).alias("members"), F.count_if(parent).alias("parent"))
        .filter(F.col("members") > 0)
        .withColumn("percent", 100.0 * F.col("members") / F.col("parent").cast("double"))
    )


def class_width(max_count: int, fixed: bool = True) -> tuple[int, int]:
    """Legend class width and class count for per-cell counts with maximum ``max_count``."""
    if fixed:
        return 5, 6
    m = max_count or 0
    if m > 50:
        width = 20
    elif m > 30:
        width = 10
    elif m >= 20:
        width = 5
    elif m >= 10:
        width = 3
    else:
        width = 2
    return width, max(1, -(-m // width))


def count_classes(counts: DataFrame, fixed: bool = True) -> DataFrame:
    m = counts.agg(F.max("members")).collect()[0][0] if not fixed else 0
    width, classes = class_width(m, fixed)
    cls = F.least(F.floor((F.col("members") - 0.01) / width), F.lit(classes - 1)).cast("int")
    return counts.select("longitude", "latitude", "members", F.lit(width).alias("width"), cls.alias("class"))


def events_vs_base(cls: DataFrame) -> DataFrame:
    events = cls.filter(hit()).groupBy("longitude", "latitude").agg(F.count("*").alias("events"))
    base = cls.groupBy("longitude", "latitude").agg(F.avg("shap_base_value").alias("base_value"))
    return events.join(base, ["longitude", "latitude"], "full").select("longitude", "latitude", "events", "base_value")


def _level_entry(var: str, vals: Column, sv: Column, d: Column):
    def entry(i: Column) -> Column:
        return F.struct(
            F.lit(var).alias("variable"),
            (i + FIRST_LEVEL).alias("level"),
            F.try_element_at(vals, i + 1).cast("float").alias("value"),
            F.try_element_at(sv, i + 1).cast("float").alias("shapval"),
            F.try_divide(F.try_element_at(sv, i + 1).cast("double"), d).alias("relval"),
        )

    return entry


def long_entries(value_prefix: str | None, d: Column) -> Column:
    """Array of ``(variable, level, value, shapval, relval)`` structs for the nine profiles."""
    parts = []
    for v in LEVEL_VARS:
        vals = F.col(v) if value_prefix is None else F.col(f"{value_prefix}{v}")
        parts.append(F.transform(F.sequence(F.lit(0), F.lit(N_LEVELS - 1)), _level_entry(v, vals, F.col(shap(v)), d)))
    return F.concat(*parts)
