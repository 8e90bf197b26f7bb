"""Jobs on the score tables: thresholds, outcome classes, skill scores, curves and cycles.

Network scores come in two splits, ``val`` (used to fit thresholds) and ``test`` (the held-out
year). Baseline scores cover the test year only. Exact repeats of score rows count once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.calendar import constant, timestamp_from_parts
from fulgur.functions.grid import with_cell_index
from fulgur.functions.scores import outcome, outcome_code
from fulgur.operators import calibration, cycles, sampling, storms, summaries, verification
from fulgur.operators.cycles import attach_region
from fulgur.operators.grids import crop_to
from fulgur.operators.neighbourhood import fractions_skill
from fulgur.operators.ranking import sized_broadcast
from fulgur.schema import KEY
from fulgur.session import scratch_path
from fulgur.sources.tables import Tables


def val_threshold(tables: Tables) -> float:
    """Calibration threshold fitted on the validation split of the network scores."""
    val = tables.network_scores("val")
    return verification.calibration_threshold(val)


def baseline_threshold(tables: Tables) -> float:
    """Calibration threshold of the baseline, fitted on its own rows (fit against flash)."""
    return verification.calibration_threshold(tables.baseline_scores(), score="fit", target="flash")


def test_year(tables: Tables) -> int:
    return tables.raw("network_scores", ["split", "year"]).filter(F.col("split") == "test").agg(F.max("year")).collect()[0][0]


def calibration_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the threshold at which the predicted event rate equals the observed one."""
    return verification.calibration_thresholds(Tables(spark, data_dir).network_scores())


def approx_calibration_threshold(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """As ``calibration_threshold`` from a one-pass approximate quantile, for very large splits."""
    return verification.approx_calibration_thresholds(Tables(spark, data_dir).network_scores(), accuracy=accuracy)


def outcome_table(tables: Tables, threshold: float | None = None, inclusive: bool = False) -> DataFrame:
    t = val_threshold(tables) if threshold is None else threshold
    test = tables.network_scores("test")
    return test.select(
        *KEY, "output", "target", outcome("output", "target", t, inclusive).alias("outcome")
    ).withColumn("outcome_code", outcome_code("outcome"))


def outcome_classes(spark: SparkSession, data_dir: str, threshold: float | None = None, inclusive: bool = False) -> DataFrame:
    """Every test cell-hour labelled TP_VC, TP_LC, FN, FP, TN (or ERROR) with its code."""
    return outcome_table(Tables(spark, data_dir), threshold, inclusive)


def confusion_counts(spark: SparkSession, data_dir: str, threshold: float = 0.5, inclusive: bool = False) -> DataFrame:
    """Confusion counts of network scores per split and hour of day."""
    scores = Tables(spark, data_dir).network_scores()
    return verification.confusion(scores, threshold, ["split", "hour"], inclusive=inclusive)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve points at every distinct score, per split."""
    return verification.threshold_curve(Tables(spark, data_dir).network_scores(), ["split"])


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall areas per split over all cells and per split and region."""
    tables = Tables(spark, data_dir)
    scores = tables.network_scores()
    overall = verification.curve_areas(scores, ["split"]).select("split", F.lit("ALL").alias("subdomain"), "roc_auc", "prc_auc")
    regional = attach_region(scores, sized_broadcast(tables.grid_cells()), "inner")
    per_region = verification.curve_areas(regional, ["split", "subdomain"])
    return overall.unionByName(per_region)


def f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the score threshold with the highest F1 (scores at or above it positive)."""
    return verification.f1_threshold(Tables(spark, data_dir).network_scores(), ["split"])


def class_report(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support of the thresholded test scores."""
    tables = Tables(spark, data_dir)
    t = val_threshold(tables) if threshold is None else threshold
    return verification.class_report(tables.network_scores("test"), t)


def cell_skill_scores(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """MCC, F1, precision and recall per grid cell over the test year (scores >= threshold)."""
    tables = Tables(spark, data_dir)
    t = val_threshold(tables) if threshold is None else threshold
    return verification.cell_scores(tables.network_scores("test"), t, inclusive=True)


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean class-weighted cross-entropy of the network scores per split."""
    return verification.weighted_log_loss(Tables(spark, data_dir).network_scores(), ["split"])


def write_report(df: DataFrame, path: str) -> str:
    """Writes a small report table as JSON lines (one file)."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A report that ``write_report`` stored, with its columns typed and in order."""
    return spark.read.schema(schema).json(path)


def verify_network(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Skill scores of the test year at the calibration threshold fitted on validation scores.

    The scores and the threshold are also written as JSON to ``report_dir`` (by default a fresh
    folder under the session's shared folder).
    """
    tables = Tables(spark, data_dir)
    t = val_threshold(tables)
    summary = verification.skill_summary(spark, tables.network_scores("test"), t)
    write_report(summary, report_dir or scratch_path(spark, "verify_network"))
    return summary


def verify_baseline(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Skill scores of the additive baseline, reading flash as target and fit as output."""
    tables = Tables(spark, data_dir)
    rows = tables.baseline_scores().select(F.col("fit").alias("output"), F.col("flash").alias("target"))
    t = verification.calibration_threshold(rows) if threshold is None else threshold
    return verification.skill_summary(spark, rows, t)


def diurnal_table(tables: Tables) -> DataFrame:
    t = val_threshold(tables)
    b = baseline_threshold(tables)
    return cycles.diurnal_cycle(
        tables.network_scores("test"), tables.baseline_scores(), sized_broadcast(tables.grid_cells()), t, b
    )


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed, network and baseline event rates per hour and region over the test year."""
    return diurnal_table(Tables(spark, data_dir))


def diurnal_cycle_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diurnal cycle as long series rows in percent."""
    wide = diurnal_table(Tables(spark, data_dir))
    return cycles.melt_series(wide, ["hour", "subdomain"], ["observations", "model", "model_ref"], 100.0)


def proxy_diurnal_cycle(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Hourly rate of the released-CAPE rule per region over one year (default the last)."""
    tables = Tables(spark, data_dir)
    surface = tables.surface_fields(["cape", "cp"], dedupe=False)
    if year is None:
        year = surface.agg(F.max(F.year("ts"))).collect()[0][0]
    # A range of times, unlike the year of a time, reaches the scan.
    in_year = (F.col("ts") >= constant(datetime(year, 1, 1))) & (F.col("ts") < constant(datetime(year + 1, 1, 1)))
    rows = surface.filter(in_year).dropDuplicates(["ts", "longitude", "latitude"])
    return cycles.proxy_cycle(rows, sized_broadcast(tables.grid_cells()))


def skill_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholded test skill of the network and the baseline per region, side by side."""
    tables = Tables(spark, data_dir)
    t = val_threshold(tables)
    b = baseline_threshold(tables)
    cells = sized_broadcast(tables.grid_cells())
    net = attach_region(tables.network_scores("test"), cells).select("subdomain", "output", "target", F.lit(t).alias("thr"))
    base = attach_region(tables.baseline_scores(), cells).select(
        "subdomain", F.col("fit").alias("output"), F.col("flash").alias("target"), F.lit(b).alias("thr")
    )
    both = net.withColumn("model", F.lit("network")).unionByName(base.withColumn("model", F.lit("baseline")))
    counts = verification.confusion(both, F.col("thr"), ["model", "subdomain"])
    sk = verification.skill_columns()
    return counts.select(
        "model", "subdomain", "tp", "fp", "fn", "tn",
        sk["critical_success_index"].alias("critical_success_index"),
        sk["false_alarm_rate"].alias("false_alarm_rate"),
        sk["mcc"].alias("mcc"),
    )


def neighbourhood_skill(spark: SparkSession, data_dir: str, widths: tuple[int, ...] = (1, 3, 5, 9)) -> DataFrame:
    """Skill of both models when lightning in a nearby cell counts in part, per neighbourhood width."""
    tables = Tables(spark, data_dir)

    def events(rows: DataFrame, model: str, score: str, target: str, threshold: float, year) -> DataFrame:
        return with_cell_index(rows).select(
            F.lit(model).alias("model"), year.cast("int").alias("year"), "month", "day", "hour", "gx", "gy",
            F.coalesce((F.col(score) > threshold).cast("int"), F.lit(0)).alias("forecast"),
            F.coalesce((F.col(target) > 0.5).cast("int"), F.lit(0)).alias("observed"),
        )

    network = events(tables.network_scores("test"), "network", "output", "target", val_threshold(tables), F.col("year"))
    # Baseline rows carry no year: they are all of one.
    baseline = events(tables.baseline_scores(), "baseline", "fit", "flash", baseline_threshold(tables), F.lit(0))
    return fractions_skill(network.unionByName(baseline), ["model"], ["year", "month", "day", "hour"], widths)


def baseline_as_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline scores in the common prediction form, next to the network's test scores."""
    tables = Tables(spark, data_dir)
    year = test_year(tables)
    base = tables.baseline_scores().select(
        "longitude", "latitude", F.lit(year).cast("int").alias("year"), "month", "day", "hour",
        F.col("flash").alias("target"), F.col("fit").alias("output_baseline"),
    )
    net = tables.network_scores("test").select(*KEY, F.col("output").alias("output_network"))
    joined = base.join(net, KEY, "inner")
    return joined.select(
        *KEY, "target", "output_baseline", "output_network",
        ((F.col("output_baseline") > 0.5) == (F.col("output_network") > 0.5)).alias("agree"),
    )


def case_study_snapshot(
    spark: SparkSession, data_dir: str, n: int = 0, hour: int = 15, threshold: float | None = None
) -> DataFrame:
    """All cells at one hour of the n-th test date with their outcome class (scores >= t hit)."""
    tables = Tables(spark, data_dir)
    t = val_threshold(tables) if threshold is None else threshold
    test = tables.network_scores("test")
    dates = test.select("year", "month", "day").distinct().orderBy("year", "month", "day").offset(n).limit(1).collect()
    if not dates:
        return test.limit(0).select(
            timestamp_from_parts().alias("ts"), "longitude", "latitude", "output", "target",
            outcome("output", "target", t, True).alias("outcome"),
        )
    d = dates[0]
    snap = test.filter(
        (F.col("year") == d["year"]) & (F.col("month") == d["month"]) & (F.col("day") == d["day"]) & (F.col("hour") == hour)
    )
    return snap.select(
        timestamp_from_parts().alias("ts"), "longitude", "latitude", "output", "target",
        outcome("output", "target", t, True).alias("outcome"),
    )


def capped_class_sample(spark: SparkSession, data_dir: str, n: int = 1500, seed: int = 1337) -> DataFrame:
    """At most n test cases per outcome class, chosen by a seeded rule."""
    classes = outcome_table(Tables(spark, data_dir)).select(*KEY, "outcome")
    return sampling.sample_capped(classes, "outcome", KEY, n, seed)


def balanced_class_sample(spark: SparkSession, data_dir: str, seed: int = 1337) -> DataFrame:
    """Every outcome class sampled down to the smallest class present."""
    classes = outcome_table(Tables(spark, data_dir)).select(*KEY, "outcome")
    return sampling.sample_balanced(classes, "outcome", KEY, seed)


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Counts of network scores in equal-width bins per split and observed class."""
    scores = Tables(spark, data_dir).network_scores()
    return summaries.histogram(scores, "output", ["split", "target"], bins)


def score_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of test scores per outcome class on a regular grid."""
    classes = outcome_table(Tables(spark, data_dir))
    return summaries.kernel_density(classes, "outcome", "output", points)


SURFACE_PREDICTORS = ["cape", "cp", "t2m", "mcc", "wvc1020"]


def distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of surface predictors per outcome class of the test year."""
    tables = Tables(spark, data_dir)
    classes = outcome_table(tables).withColumn("ts", timestamp_from_parts())
    test_hours = tables.raw("network_scores", [*KEY, "split"]).filter("split = 'test'").select(timestamp_from_parts().alias("ts"))
    surface = crop_to(tables.surface_fields(SURFACE_PREDICTORS), test_hours, ["ts"])
    joined = classes.join(surface, ["ts", "longitude", "latitude"], "inner")
    return summaries.distribution_summary(joined, ["outcome"], SURFACE_PREDICTORS)


def calibrated_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores turned into event probabilities, as learnt from the validation rows."""
    tables = Tables(spark, data_dir)
    knots = calibration.fit_isotonic(tables.network_scores("val"), "output", "target")
    return calibration.apply_isotonic(tables.network_scores("test").select(*KEY, F.col("output").cast("double").alias("output")), "output", knots)


def storm_events(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Storms of neighbouring lightning cell-hours, and how many of their members the network caught."""
    tables = Tables(spark, data_dir)
    t = val_threshold(tables) if threshold is None else threshold
    scores = tables.network_scores("test").select("longitude", "latitude", timestamp_from_parts().alias("ts"), "output")
    return storms.storm_events(tables.flashes().filter("flash > 0.5"), scores, t)
