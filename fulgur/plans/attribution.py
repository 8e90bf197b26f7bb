"""Jobs on the attribution table: group sums, dominance cohorts, cell maps, profile bands and
statistical contrasts between hits and correct rejections.

The decision threshold defaults to the calibration threshold of the validation scores. Outcomes
of attribution rows come from the table's own output and flash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.calendar import timestamp_from_parts
from fulgur.functions.profiles import case_id, profile_sum
from fulgur.operators import attribution as attr_ops
from fulgur.operators.attribution import SCHEMES, hit, long_entries, shap
from fulgur.operators.grids import crop_to
from fulgur.operators.features import level_partitions
from fulgur.operators.profiles import from_wide, to_profiles, to_wide
from fulgur.operators.sampling import sample_keys
from fulgur.operators.summaries import welch_columns
from fulgur.plans.scoring import val_threshold
from fulgur.schema import KEY, LEVEL_VARS, POINT, SETTING_VARS, TIME_VARS
from fulgur.operators.ranking import grouped_quantiles, ranked, sized_broadcast
from fulgur.session import materialize, scratch_path
from fulgur.sources.tables import Tables


def _classified(tables: Tables, threshold: float | None, keep=()) -> tuple[DataFrame, float]:
    t = val_threshold(tables) if threshold is None else threshold
    return attr_ops.classified(tables.attributions(), t, keep=keep), t


def group_attribution(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Relative attribution per test cell-hour summed by cloud, mass, wind, time and overall."""
    tables = Tables(spark, data_dir)
    t = val_threshold(tables) if threshold is None else threshold
    return attr_ops.group_attribution(tables.attributions(), t)


def dominance_cohorts(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Which variable groups dominate each true positive."""
    cls, _ = _classified(Tables(spark, data_dir), threshold)
    return attr_ops.dominance_cohorts(cls)


def cohort_shares(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Size of each dominance cohort and its percentage of all true positives."""
    cls, _ = _classified(Tables(spark, data_dir), threshold)
    return attr_ops.cohort_shares(cls)


def cohort_overlaps(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Pairwise and triple intersections of the cloud, mass and wind cohorts."""
    cls, _ = _classified(Tables(spark, data_dir), threshold)
    return attr_ops.cohort_overlaps(cls)


def stacked_cohorts(spark: SparkSession, data_dir: str, scheme: str | None = None, threshold: float | None = None) -> DataFrame:
    """Overlapping cohorts stacked by scheme; all three schemes unless one is named."""
    cls, _ = _classified(Tables(spark, data_dir), threshold)
    schemes = SCHEMES if scheme is None else (scheme,)
    out = None
    for s in schemes:
        part = attr_ops.stacked_cohorts(cls, s)
        out = part if out is None else out.unionByName(part)
    return out


def cell_attribution_means(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Mean base value and mean relative group attributions per cell."""
    cls, _ = _classified(Tables(spark, data_dir), threshold, keep=["shap_base_value"])
    return attr_ops.cell_means(cls)


def cell_event_counts(spark: SparkSession, data_dir: str, cohort: str = "cloud", within: str | None = None,
                      threshold: float | None = None) -> DataFrame:
    """Per cell, cohort members among hits and their percentage of the parent set."""
    cls, _ = _classified(Tables(spark, data_dir), threshold)
    return attr_ops.cell_counts(cls, cohort, within)


def event_count_classes(spark: SparkSession, data_dir: str, fixed: bool = True, threshold: float | None = None) -> DataFrame:
    """Per-cell event counts binned into legend classes."""
    cls, _ = _classified(Tables(spark, data_dir), threshold)
    return attr_ops.count_classes(attr_ops.cell_counts(cls), fixed)


def events_vs_base(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Per cell, hit count next to the mean base value, keeping cells without hits."""
    cls, _ = _classified(Tables(spark, data_dir), threshold, keep=["shap_base_value"])
    return attr_ops.events_vs_base(cls)


def ranked_contributions(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 1337,
                         threshold: float | None = None) -> DataFrame:
    """A seeded sample of hits ordered by cloud, mass and wind attribution, descending."""
    cls, _ = _classified(Tables(spark, data_dir), threshold)
    hits = cls.filter(hit())
    chosen = sample_keys(hits.select(*KEY), n, seed)
    # ``chosen`` holds at most n keys; n is the caller's, so its size is checked before broadcasting.
    picked = hits.join(sized_broadcast(chosen), KEY, "left_semi")
    other = F.col("rel_total") - F.col("rel_cloud") - F.col("rel_mass") - F.col("rel_wind")
    ordered = picked.select(
        case_id(*KEY).alias("case_id"), *KEY,
        F.col("rel_cloud").alias("cloud"), F.col("rel_mass").alias("mass"), F.col("rel_wind").alias("wind"),
        other.alias("other"),
    )
    from pyspark.sql import Window

    w = Window.orderBy(F.col("cloud").desc(), F.col("mass").desc(), F.col("wind").desc(), *KEY)
    # At most n rows: ranking them in one task is bounded by the sample size.
    return ordered.withColumn("rank", F.row_number().over(w)).select("rank", "case_id", "cloud", "mass", "wind", "other")


def variable_attribution(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """How far each input variable alone moves a test cell-hour towards the decision threshold."""
    tables = Tables(spark, data_dir)
    t = val_threshold(tables) if threshold is None else threshold
    return attr_ops.variable_attribution(tables.attributions(), t)


LEADING_VARS = ["cswc", "q", "w", "ciwc"]


def variable_contributions(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """All hits in the order of what their leading variables contribute, with the rest as ``other``."""
    tables = Tables(spark, data_dir)
    t = val_threshold(tables) if threshold is None else threshold
    relative = attr_ops.variable_relatives(t)
    rest = [relative[v] for v in [*LEVEL_VARS, *TIME_VARS] if v not in LEADING_VARS]
    other = sum(rest[1:], rest[0])
    hits = attr_ops.with_outcome(tables.attributions(), t).filter(hit())
    rows = hits.select(*KEY, *[relative[v].alias(v) for v in LEADING_VARS], other.alias("other"))
    return ranked(rows, [*[F.col(v).desc_nulls_last() for v in LEADING_VARS], *KEY])


def attribution_distribution(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Quantiles of relative attributions and base values per outcome, by hour and over all hours (-1).

    Hits count under their own class and under ``TP``.
    """
    tables = Tables(spark, data_dir)
    t = val_threshold(tables) if threshold is None else threshold
    relative = attr_ops.variable_relatives(t)
    d = attr_ops.distance_to_threshold(t)
    sums = attr_ops.attribution_sums()
    values = {v: relative[v] for v in [*LEVEL_VARS, *TIME_VARS]}
    values |= {g: F.try_divide(sums[g], d) for g in ("cloud", "mass", "wind", "time")}
    values["base_value"] = F.col("shap_base_value")
    classes = F.when(hit(), F.array("outcome", F.lit("TP"))).otherwise(F.array("outcome"))
    hours = F.array(F.col("hour").cast("int"), F.lit(-1))
    cases = attr_ops.with_outcome(tables.attributions(), t).select(
        classes.alias("classes"), hours.alias("hours"), attr_ops.named_values(values).alias("values")
    )
    long = cases.select("classes", "hours", F.inline("values")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    long = long.select(F.explode("classes").alias("outcome"), "hours", "quantity", "x")
    long = materialize(long.select("outcome", "quantity", F.explode("hours").alias("hour"), "x"), "attribution_quantities")
    keys = ["outcome", "quantity", "hour"]
    quantiles = grouped_quantiles(long, keys, "x", [0.05, 0.25, 0.5, 0.75, 0.95], written=True)
    names = ["q05", "q25", "median", "q75", "q95"]
    return long.groupBy(*keys).agg(F.count("*").alias("n")).join(quantiles.drop("n"), keys).select(
        *keys, "n", *[F.col(f"q{i}").alias(name) for i, name in enumerate(names)]
    )


def attribution_histograms(spark: SparkSession, data_dir: str, bins: int = 50, threshold: float | None = None) -> DataFrame:
    """Histograms of base values, relative attributions and raw profile sums per outcome.

    A quantity's bins have equal widths from its minimum to its maximum over all cases.
    """
    tables = Tables(spark, data_dir)
    t = val_threshold(tables) if threshold is None else threshold
    relative = attr_ops.variable_relatives(t)
    values = {f"{v}_relative": relative[v] for v in [*LEVEL_VARS, *TIME_VARS]} | {"base_value": F.col("shap_base_value")}
    cases = attr_ops.with_outcome(tables.attributions(), t).select("outcome", F.inline(attr_ops.named_values(values)))
    raw = profile_sums(tables, t).select("outcome", F.inline(attr_ops.named_values({f"{v}_sum": F.col(v) for v in LEVEL_VARS})))
    long = materialize(cases.unionByName(raw).filter(F.col("x").isNotNull() & ~F.isnan("x")), "histogram_values")
    ranges = long.groupBy("quantity").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = F.col("hi") - F.col("lo")
    place = F.floor(F.try_divide((F.col("x") - F.col("lo")) * bins, width)).cast("int")
    # One range for each of the 21 quantities.
    binned = long.join(F.broadcast(ranges), "quantity").withColumn("bin", F.when(place.isNull(), 0).otherwise(F.least(place, F.lit(bins - 1))))
    return binned.groupBy("quantity", "outcome", "bin").agg(
        F.first(F.col("lo") + F.col("bin") * width / bins).alias("lower"), F.count("*").alias("count")
    )


def attributions_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions joined one-to-one to network test scores; clashing columns suffixed."""
    tables = Tables(spark, data_dir)
    attributions = tables.attributions()
    # Only rows that agree in every column are repeats; a hash stands for the columns not returned.
    whole_row = F.xxhash64(*attributions.columns).alias("_row")
    left = attributions.select(*KEY, "output", "shap_base_value", whole_row).dropDuplicates()
    right = tables.raw("network_scores").filter(F.col("split") == "test").dropDuplicates()
    # One pass over both sides' keys finds a key that occurs twice on either side.
    keys = left.select(*KEY, F.lit("attributions").alias("_side")).unionByName(
        right.select(*KEY, F.lit("network scores").alias("_side"))
    )
    dup = keys.groupBy("_side", *KEY).count().filter(F.col("count") > 1).select("_side").limit(1).collect()
    if dup:
        raise ValueError(f"{dup[0]['_side']}: a cell-hour key occurs more than once; the join must be one-to-one")
    joined = left.withColumnRenamed("output", "output_left").join(
        right.select(*KEY, F.col("output").alias("output_right"), "target"), KEY, "inner"
    )
    return joined.select(*KEY, "output_left", "output_right", "target", "shap_base_value")


SHAP_COLUMNS = [shap(v) for v in LEVEL_VARS]
SCALAR_SHAP = [shap(v) for v in SETTING_VARS]


def total_attribution():
    total = F.lit(0.0)
    for c in SHAP_COLUMNS:
        total = total + profile_sum(c)
    for c in SCALAR_SHAP:
        total = total + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return total


def write_attributions(df: DataFrame, path: str) -> None:
    """Parquet partitioned by flash and hour, so readers can prune on either."""
    df.write.mode("overwrite").partitionBy("flash", "hour").parquet(path)


def store_attributions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attributions written partitioned by flash and hour and read back."""
    path = out_dir or scratch_path(spark, "attributions")
    write_attributions(Tables(spark, data_dir).attributions(), path)
    back = spark.read.parquet(path)
    return back.select(*KEY, F.col("flash").cast("float").alias("flash"), "output", total_attribution().alias("shap_sum"))


def wide_attribution_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions in the flat layout: one column per variable and level."""
    keep = KEY + SCALAR_SHAP + ["dayofyear", "topography", "flash", "shap_base_value", "output"]
    return to_wide(Tables(spark, data_dir).attributions(), SHAP_COLUMNS, keep, infix="_shapval")


def attributions_from_wide(wide: DataFrame) -> DataFrame:
    keep = KEY + SCALAR_SHAP + ["dayofyear", "topography", "flash", "shap_base_value", "output"]
    return from_wide(wide, LEVEL_VARS, keep, infix="_shapval")


def _in_case_hours(tables: Tables, rows: DataFrame) -> DataFrame:
    """``rows`` from the first to the last attributed hour, a range that reaches the scan.

    Cases cover one test year, so the files of all other years are skipped.
    """
    return crop_to(rows, tables.attributions(KEY).select(timestamp_from_parts().alias("ts")), ["ts"])


def _case_profiles(tables: Tables, cases: DataFrame) -> DataFrame:
    """Raw level profiles of the given cases (cell-hours), repeats collapsed."""
    keys = cases.select(timestamp_from_parts().alias("ts"), "longitude", "latitude").distinct()
    levels = _in_case_hours(tables, tables.model_levels(dedupe=False)).join(keys, POINT, "left_semi")
    in_hours = _in_case_hours(tables, tables.raw("model_levels", ["ts"]))
    return to_profiles(levels, POINT, LEVEL_VARS, partitions=level_partitions(in_hours))


def attribution_long_table(tables: Tables, threshold: float | None = None) -> DataFrame:
    cls, t = _classified(tables, threshold, keep=["shap_base_value", *SHAP_COLUMNS])
    cohorts = attr_ops.stacked_cohorts(cls, "vartype", keep=["shap_base_value", *SHAP_COLUMNS])
    cases = cohorts.withColumn("ts", timestamp_from_parts())
    prof = _case_profiles(tables, cases).select(*POINT, *[F.col(v).alias(f"raw_{v}") for v in LEVEL_VARS])
    joined = cases.join(prof, POINT, "left")
    d = attr_ops.distance_to_threshold(t)
    long = joined.select(case_id(*KEY).alias("case_id"), "cohort", F.inline(long_entries("raw_", d)))
    alt = tables.hybrid_levels().select(
        F.col("n").alias("level"), F.bround(F.col("geopotential_altitude"), 0).alias("altitude")
    )
    # The level table is a fixed definition of 138 half levels.
    return long.join(F.broadcast(alt), "level", "left").select(
        "case_id", "cohort", "variable", "level", "altitude", "value", "shapval", "relval"
    )


def attribution_long(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """One row per case, cohort, variable and level with raw value, attribution and altitude."""
    return attribution_long_table(Tables(spark, data_dir), threshold)


def profile_bands(spark: SparkSession, data_dir: str, band: str = "q50", threshold: float | None = None) -> DataFrame:
    """Median and inner band of raw values and relative attributions per cohort, variable, level."""
    lo, hi = {"q50": (0.25, 0.75), "q90": (0.05, 0.95)}[band]
    keys = ["cohort", "variable", "level"]
    long = materialize(attribution_long_table(Tables(spark, data_dir), threshold), "attribution_long")
    counts = long.groupBy(*keys).agg(F.count("*").alias("n"))
    both = long.select(*keys, F.col("value").cast("double").alias("value"), "relval").unpivot(
        keys, ["value", "relval"], "measure", "x"
    )
    q = grouped_quantiles(both, [*keys, "measure"], "x", [lo, 0.5, hi], written=True)
    bands = q.groupBy(*keys).agg(*[
        F.max(F.when(F.col("measure") == m, F.col(f"q{j}"))).alias(f"{name}_{part}")
        for m, name in (("value", "value"), ("relval", "rel"))
        for j, part in enumerate(("lo", "med", "hi"))
    ])
    # A group without any non-null value has no quantile row and gets nulls.
    return counts.join(bands, keys, "left").select(
        *keys, "n", "value_lo", "value_med", "value_hi", "rel_lo", "rel_med", "rel_hi"
    )


def cloud_geometry(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Median cloud base, top and depth per grouped dominance cohort."""
    tables = Tables(spark, data_dir)
    cls, _ = _classified(tables, threshold)
    cohorts = attr_ops.stacked_cohorts(cls, "vartype_grouped").withColumn("ts", timestamp_from_parts())
    surface = _in_case_hours(tables, tables.surface_fields(["cbh", "cth"]))
    cases = cohorts.join(surface, POINT, "inner").filter(F.col("cbh").isNotNull() & F.col("cth").isNotNull())
    cases = cases.dropDuplicates(KEY + ["cohort"])
    depth = F.col("cth").cast("double") - F.col("cbh").cast("double")
    counts = cases.groupBy("cohort").agg(F.count("*").alias("cases"))
    measures = cases.select(
        "cohort", F.col("cbh").cast("double").alias("cbh"), F.col("cth").cast("double").alias("cth"), depth.alias("depth")
    ).unpivot(["cohort"], ["cbh", "cth", "depth"], "measure", "x")
    medians = grouped_quantiles(measures, ["cohort", "measure"], "x", [0.5])
    wide = medians.groupBy("cohort").agg(*[
        F.max(F.when(F.col("measure") == m, F.col("q0"))).alias(f"{m}_median") for m in ("cbh", "cth", "depth")
    ])
    return counts.join(wide, "cohort", "left").select("cohort", "cases", "cbh_median", "cth_median", "depth_median")


def profile_sums(tables: Tables, threshold: float | None = None) -> DataFrame:
    """Per case: outcome and the level sum of each raw variable (from the level rows)."""
    cls, _ = _classified(tables, threshold)
    cases = cls.select(*KEY, "outcome").withColumn("ts", timestamp_from_parts())
    keys = cases.select(*POINT).distinct()
    levels = _in_case_hours(tables, tables.model_levels(dedupe=False)).join(keys, POINT, "left_semi")
    levels = levels.repartition(*POINT).dropDuplicates(POINT + ["level"])
    sums = levels.groupBy(*POINT).agg(*[F.sum(F.col(v).cast("double")).alias(v) for v in LEVEL_VARS])
    return cases.join(sums, POINT, "inner")


def quantile_contrast(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Median profile sum of hits against the third quartile of correct rejections."""
    sums = profile_sums(Tables(spark, data_dir), threshold)
    long = sums.unpivot(["outcome"], LEVEL_VARS, "variable", "s")
    cls = F.when(long["outcome"].isin("TP_LC", "TP_VC"), "tp").when(long["outcome"] == "TN", "tn")
    classed = long.select("variable", cls.alias("cls"), "s").filter(F.col("cls").isNotNull())
    q = grouped_quantiles(classed, ["variable", "cls"], "s", [0.5, 0.75])
    out = q.groupBy("variable").agg(
        F.max(F.when(F.col("cls") == "tp", F.col("q0"))).alias("tp_median"),
        F.max(F.when(F.col("cls") == "tn", F.col("q1"))).alias("tn_q75"),
    )
    # Every variable of a case shows up, also when one class has no values for it.
    out = long.select("variable").distinct().join(out, "variable", "left")
    return out.withColumn("exceeds", F.col("tp_median") > F.col("tn_q75"))


def welch_test(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """One-sided Welch t-test per variable: hits have larger profile sums than correct rejections."""
    sums = profile_sums(Tables(spark, data_dir), threshold)
    long = sums.unpivot(["outcome"], LEVEL_VARS, "variable", "s")
    a = long["outcome"].isin("TP_LC", "TP_VC") & F.col("s").isNotNull()
    b = (long["outcome"] == "TN") & F.col("s").isNotNull()
    g = long.groupBy("variable").agg(
        F.avg(F.when(a, F.col("s"))).alias("ma"), F.var_samp(F.when(a, F.col("s"))).alias("va"),
        F.count_if(a).cast("double").alias("na"),
        F.avg(F.when(b, F.col("s"))).alias("mb"), F.var_samp(F.when(b, F.col("s"))).alias("vb"),
        F.count_if(b).cast("double").alias("nb"),
    )
    cols = welch_columns(F.col("ma"), F.col("va"), F.col("na"), F.col("mb"), F.col("vb"), F.col("nb"))
    return g.select("variable", *[v.alias(k) for k, v in cols.items()])
