"""Verification of probabilistic scores against binary observations.

All operators take a DataFrame of scores with a ``score`` and a ``target`` column and an
optional ``by`` list of grouping columns, and return one row per group. Truth is ``target > 0.5``.

Curves (threshold curve, ROC and precision-recall areas, F1-optimal threshold) are exact: scores
are first pre-aggregated to one row per distinct value, and running totals are taken with
:func:`fulgur.operators.ranking.running_totals`, which stays distributed for large inputs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.scores import mcc, observed, predicted, safe_div, softplus
from fulgur.operators.ranking import SINGLE_TASK_ROWS, exact_quantiles, running_totals


def _truth(target: str) -> Column:
    return observed(target)


# --------------------------------------------------------------------------------------------
# thresholds fitted on scores


def calibration_thresholds(
    scores: DataFrame,
    by: str = "split",
    score: str = "output",
    target: str = "target",
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Per group, the score quantile at ``1 - mean(target)``: predicted and observed rates match.

    Returns ``(by, positive_rate, threshold)``. A group whose targets are all 0 gets its maximum
    score, all 1 its minimum.
    """
    spark = scores.sparkSession
    rates = scores.groupBy(by).agg(F.avg(F.col(target).cast("double")).alias("positive_rate")).collect()
    fractions = {r[by]: 1.0 - r["positive_rate"] for r in rates if r["positive_rate"] is not None}
    q = exact_quantiles(scores, by, score, fractions, single_task_rows)
    rows = [(r[by], r["positive_rate"], q.get(r[by])) for r in rates]
    dtype = scores.schema[by].dataType.simpleString()
    return spark.createDataFrame(rows, f"{by} {dtype}, positive_rate double, threshold double")


def calibration_threshold(scores: DataFrame, score: str = "output", target: str = "target", **kw) -> float | None:
    """Calibration threshold of the whole input."""
    one = scores.withColumn("_all", F.lit(1))
    row = calibration_thresholds(one, "_all", score, target, **kw).collect()
    return row[0]["threshold"] if row else None


def approx_calibration_thresholds(
    scores: DataFrame, by: str = "split", score: str = "output", target: str = "target", accuracy: int = 10_000
) -> DataFrame:
    """As :func:`calibration_thresholds`, from ``percentile_approx``: one pass, bounded memory.

    The result is an observed score whose rank lies within ``n / accuracy`` of the exact position.
    """
    spark = scores.sparkSession
    rates = scores.groupBy(by).agg(F.avg(F.col(target).cast("double")).alias("positive_rate")).collect()
    live = [r for r in rates if r["positive_rate"] is not None]
    aggs = [
        F.percentile_approx(
            F.when(F.col(by) == F.lit(r[by]), F.col(score).cast("double")), 1.0 - r["positive_rate"], accuracy
        ).alias(f"q{i}")
        for i, r in enumerate(live)
    ]
    got = scores.agg(*aggs).collect()[0] if aggs else {}
    q = {r[by]: got[f"q{i}"] for i, r in enumerate(live)}
    rows = [(r[by], r["positive_rate"], q.get(r[by])) for r in rates]
    dtype = scores.schema[by].dataType.simpleString()
    return spark.createDataFrame(rows, f"{by} {dtype}, positive_rate double, threshold double")


# --------------------------------------------------------------------------------------------
# confusion counts and skill scores


def confusion(
    scores: DataFrame,
    threshold: float | Column,
    by: Sequence[str] = (),
    score: str = "output",
    target: str = "target",
    inclusive: bool = False,
) -> DataFrame:
    """True and false positive and negative counts per group."""
    pred = predicted(score, threshold, inclusive)
    truth = _truth(target)
    return scores.groupBy(*by).agg(
        F.count_if(pred & truth).alias("tp"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & truth).alias("fn"),
        F.count_if(~pred & ~truth).alias("tn"),
    )


def skill_columns(tp="tp", fp="fp", fn="fn", tn="tn") -> dict[str, Column]:
    """Skill scores from counts; empty denominators give null, MCC gives 0.

    ``false_alarm_rate`` is the false alarm ratio ``FP / (FP + TP)``, the share of forecast events
    that did not occur.
    """
    tp, fp, fn, tn = F.col(tp), F.col(fp), F.col(fn), F.col(tn)
    return {
        "accuracy": safe_div(tp + tn, tp + tn + fp + fn),
        "false_alarm_rate": safe_div(fp, fp + tp),
        "true_negative_rate": safe_div(tn, tn + fp),
        "true_positive_rate": safe_div(tp, tp + fn),
        "critical_success_index": safe_div(tp, tp + fn + fp),
        "mcc": mcc(tp, fp, fn, tn),
    }


def cell_scores(
    scores: DataFrame,
    threshold: float,
    by: Sequence[str] = ("longitude", "latitude"),
    inclusive: bool = True,
    score: str = "output",
    target: str = "target",
) -> DataFrame:
    """MCC, F1, precision and recall per group; each is 0 where its denominator is 0."""
    counts = confusion(scores, threshold, by, score, target, inclusive)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")

    def zero_div(a, b):
        return F.coalesce(safe_div(a, b), F.lit(0.0))

    return counts.select(
        *by,
        "tp",
        "fp",
        "fn",
        "tn",
        zero_div(tp, tp + fp).alias("precision"),
        zero_div(tp, tp + fn).alias("recall"),
        zero_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
        mcc(tp, fp, fn, F.col("tn")).alias("mcc"),
    )


def class_report(
    scores: DataFrame, threshold: float, score: str = "output", target: str = "target", inclusive: bool = False
) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and support-weighted means.

    Empty unless both the truth and the prediction contain both classes.
    """
    c = confusion(scores, threshold, (), score, target, inclusive)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")

    def z(a, b):
        return F.coalesce(safe_div(a, b), F.lit(0.0))

    per = c.select(
        F.array(
            F.struct(
                F.lit("0").alias("label"),
                z(tn, tn + fn).alias("precision"),
                z(tn, tn + fp).alias("recall"),
                z(2 * tn, 2 * tn + fn + fp).alias("f1"),
                (tn + fp).alias("support"),
            ),
            F.struct(
                F.lit("1").alias("label"),
                z(tp, tp + fp).alias("precision"),
                z(tp, tp + fn).alias("recall"),
                z(2 * tp, 2 * tp + fp + fn).alias("f1"),
                (tp + fn).alias("support"),
            ),
        ).alias("rows"),
        ((tp + fn > 0) & (tn + fp > 0) & (tp + fp > 0) & (tn + fn > 0)).alias("ok"),
    ).filter("ok")
    classes = per.select(F.inline("rows"))
    r0, r1 = F.col("rows")[0], F.col("rows")[1]
    n = (r0["support"] + r1["support"]).cast("double")

    def mean(f):
        return (r0[f] + r1[f]) / 2.0

    def weighted(f):
        return (r0[f] * r0["support"] + r1[f] * r1["support"]) / n

    means = per.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("macro avg").alias("label"),
                    mean("precision").alias("precision"),
                    mean("recall").alias("recall"),
                    mean("f1").alias("f1"),
                    (r0["support"] + r1["support"]).alias("support"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("label"),
                    weighted("precision").alias("precision"),
                    weighted("recall").alias("recall"),
                    weighted("f1").alias("f1"),
                    (r0["support"] + r1["support"]).alias("support"),
                ),
            )
        )
    )
    return classes.unionByName(means)


# --------------------------------------------------------------------------------------------
# curves over every distinct score


def curve_points(
    scores: DataFrame,
    by: Sequence[str] = (),
    score: str = "output",
    target: str = "target",
    single_task_rows: int = SINGLE_TASK_ROWS,
    totals: bool = True,
) -> DataFrame:
    """One row per group and distinct score with the counts of rows scoring at or above it.

    Columns: ``by..., score, tp_own, fp_own, tp, fp, pos, neg`` where ``*_own`` count rows at
    exactly this score and ``pos``, ``neg`` are the group's class totals. Callers that aggregate
    the points per group anyway pass ``totals=False`` and sum ``*_own`` instead: that skips a
    second pass over the scores.
    """
    by = list(by)
    if not by:
        pts = curve_points(scores.withColumn("_all", F.lit(0)), ["_all"], score, target, single_task_rows, totals)
        return pts.drop("_all")
    truth = _truth(target)
    distinct = (
        scores.filter(F.col(score).isNotNull() & ~F.isnan(score) & truth.isNotNull())
        .groupBy(*by, F.col(score).cast("double").alias("score"))
        .agg(F.count_if(truth).alias("tp_own"), F.count_if(~truth).alias("fp_own"))
    )
    cum = running_totals(distinct, by, "score", ["tp_own", "fp_own"], True, single_task_rows)
    cum = cum.withColumnsRenamed({"tp_own_cum": "tp", "fp_own_cum": "fp"})
    if not totals:
        return cum
    sums = distinct.groupBy(*by).agg(F.sum("tp_own").alias("pos"), F.sum("fp_own").alias("neg"))
    # One row per group: bounded by the number of groups, not by the data.
    return cum.join(F.broadcast(sums), by)


def threshold_curve(scores: DataFrame, by: Sequence[str] = (), **kw) -> DataFrame:
    """Precision-recall points at every distinct score (positives: score at or above it)."""
    pts = curve_points(scores, by, **kw)
    return pts.select(
        *by,
        "score",
        "tp",
        "fp",
        safe_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_div(F.col("tp"), F.col("pos")).alias("recall"),
    )


def curve_areas(scores: DataFrame, by: Sequence[str] = (), **kw) -> DataFrame:
    """Trapezoid areas under the ROC and the precision-recall curve, per group.

    The previous curve point is the running count minus the row's own count, so the areas are
    plain sums over the distinct scores. The precision-recall curve starts at recall 0 and
    precision 1. Both areas are null for a group with one class.
    """
    by = list(by)
    return curve_points(scores, by, totals=False, **kw).groupBy(*by).agg(*area_aggregates())


def area_aggregates() -> list[Column]:
    """``roc_auc`` and ``prc_auc`` as aggregations over the curve points of one group; the class
    totals are the sums of the points' own counts."""
    tp, fp, tpo, fpo = F.col("tp"), F.col("fp"), F.col("tp_own"), F.col("fp_own")
    tp_prev, fp_prev = tp - tpo, fp - fpo
    prec = tp / (tp + fp)
    prec_prev = F.when(tp_prev + fp_prev == 0, F.lit(1.0)).otherwise(tp_prev / (tp_prev + fp_prev))
    roc_piece = fpo.cast("double") * (tp + tp_prev).cast("double") / 2.0
    pr_piece = tpo.cast("double") * (prec + prec_prev) / 2.0
    pos, neg = F.sum(tpo).cast("double"), F.sum(fpo).cast("double")
    one_class = (pos == 0) | (neg == 0)
    return [
        F.when(one_class, None).otherwise(F.sum(roc_piece) / (pos * neg)).alias("roc_auc"),
        F.when(one_class, None).otherwise(F.sum(pr_piece) / pos).alias("prc_auc"),
    ]


def f1_threshold(scores: DataFrame, by: Sequence[str] = (), **kw) -> DataFrame:
    """The distinct score maximising F1 when scores at or above it count as positive.

    Ties go to the lowest score. F1 is 0 where precision and recall are both 0. A group without
    positives gets threshold 1 and F1 0.
    """
    by = list(by)
    pts = curve_points(scores, by, **kw)
    # One division of whole numbers: equal F1 values then are equal doubles, and ties are exact.
    f1 = F.coalesce(F.try_divide((2 * F.col("tp")).cast("double"), F.col("tp") + F.col("fp") + F.col("pos")), F.lit(0.0))
    best = F.max_by(F.struct(F.col("score"), F.col("f1")), F.struct(F.col("f1"), -F.col("score")))
    out = pts.withColumn("f1", f1).groupBy(*by).agg(best.alias("b"), F.first("pos").alias("pos"))
    return out.select(
        *by,
        F.when(F.col("pos") == 0, F.lit(1.0)).otherwise(F.col("b.score")).alias("threshold"),
        F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(F.col("b.f1")).alias("f1"),
    )


# --------------------------------------------------------------------------------------------
# losses


def positive_weight_ratio(target: str = "target", cut: float = 1.0) -> tuple[Column, Column]:
    """Counts of negatives (``target < cut``) and positives (``target >= cut``)."""
    t = F.col(target)
    return F.count_if(t < cut), F.count_if(t >= cut)


def weighted_log_loss(
    scores: DataFrame, by: Sequence[str] = ("split",), score: str = "output", target: str = "target", eps: float = 1e-7
) -> DataFrame:
    """Mean class-weighted binary cross-entropy, with the positive weight negatives/positives.

    The loss is linear in the weight, so one aggregation gives both the weight and the loss:
    ``mean(w*y*softplus(-z) + (1-y)*softplus(z)) = (w*sum(A) + sum(B)) / n``. Rows without a score
    have no loss and are left out.
    """
    scores = scores.filter(F.col(score).isNotNull() & ~F.isnan(score))
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    z = F.log(p / (F.lit(1.0) - p))
    y = F.col(target).cast("double")
    neg, pos = positive_weight_ratio(target)
    agg = scores.groupBy(*by).agg(
        neg.alias("neg"),
        pos.alias("pos"),
        F.count("*").alias("rows"),
        F.sum(y * softplus(-z)).alias("a"),
        F.sum((F.lit(1.0) - y) * softplus(z)).alias("b"),
    )
    w = safe_div(F.col("neg"), F.col("pos"))
    positive_part = F.when(F.col("a") == 0, F.lit(0.0)).otherwise(w * F.col("a"))
    return agg.select(*by, w.alias("pos_weight"), "rows", ((positive_part + F.col("b")) / F.col("rows")).alias("loss"))


def skill_summary(spark: SparkSession, scores: DataFrame, threshold: float, score="output", target="target") -> DataFrame:
    """One row: threshold, counts, rates, MCC and both curve areas of the scores.

    Everything comes from one pass: the per-score counts behind the curves also give the counts
    at the threshold (scores above it are predicted positive), so the scores are read, and their
    repeats collapsed, once. Rows without a score or a target count nowhere.
    """
    pts = curve_points(scores.withColumn("_all", F.lit(0)), ["_all"], score=score, target=target, totals=False)
    above = F.col("score") > F.lit(float(threshold))
    totals = pts.groupBy("_all").agg(
        F.sum(F.when(above, F.col("tp_own")).otherwise(F.lit(0))).alias("tp"),
        F.sum(F.when(above, F.col("fp_own")).otherwise(F.lit(0))).alias("fp"),
        F.sum("tp_own").alias("pos"),
        F.sum("fp_own").alias("neg"),
        *area_aggregates(),
    )
    counts = totals.select(
        F.lit(threshold).cast("double").alias("threshold"),
        "tp", "fp", (F.col("pos") - F.col("tp")).alias("fn"), (F.col("neg") - F.col("fp")).alias("tn"),
        "roc_auc", "prc_auc",
    )
    return counts.select(
        "threshold", "tp", "fp", "fn", "tn", *[v.alias(k) for k, v in skill_columns().items()], "roc_auc", "prc_auc"
    )


def skill_report(scores: DataFrame, threshold: float, score="output", target="target") -> DataFrame:
    """As :func:`skill_summary`, with the numbers and rates of observed and predicted events and F1.

    Always one row; without any scored row its counts are 0 and its rates null.
    """
    summary = skill_summary(scores.sparkSession, scores, threshold, score, target)
    one = scores.sparkSession.range(1).select(F.lit(float(threshold)).alias("used_threshold"))
    # Both sides have one row at most.
    filled = one.join(F.broadcast(summary), F.col("used_threshold") == F.col("threshold"), "left").fillna(0, ["tp", "fp", "fn", "tn", "mcc"])
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    rows, positives = tp + fp + fn + tn, tp + fn
    return filled.select(
        "used_threshold", rows.alias("rows"), positives.alias("positives"),
        safe_div(positives, rows).alias("observed_rate"), safe_div(tp + fp, rows).alias("predicted_rate"),
        "tp", "fp", "fn", "tn",
        "accuracy", "false_alarm_rate", "true_negative_rate", "true_positive_rate", "critical_success_index",
        F.coalesce(safe_div(2 * tp, 2 * tp + fp + fn), F.lit(0.0)).alias("f1"), "mcc", "roc_auc", "prc_auc",
    )


def fitted_skill(scores: DataFrame, score="output", target="target") -> DataFrame:
    """One row: the thresholds that scores suggest by best F1 and by calibration, and the skill at the first.

    The same as :func:`f1_threshold`, :func:`calibration_threshold` and :func:`skill_report` give, from
    one pass over the distinct scores.
    """
    truth = _truth(target)
    known = scores.filter(F.col(score).isNotNull() & ~F.isnan(score) & truth.isNotNull())
    rows, positives = known.agg(F.count("*"), F.count_if(truth)).first()
    tp, fp, own = F.col("tp"), F.col("fp"), F.col("tp_own") + F.col("fp_own")
    f1 = F.coalesce(F.try_divide((2 * tp).cast("double"), tp + fp + positives), F.lit(0.0))
    # Scores above the threshold are predicted positive, so those equal to it don't count.
    at_best = F.struct("score", (tp - F.col("tp_own")).alias("tp"), (fp - F.col("fp_own")).alias("fp"))
    place = (rows - 1) * (1.0 - positives / rows) if rows else 0.0
    lower = rows - tp - fp

    def at(rank: int) -> Column:
        return F.max(F.when((lower <= rank) & (lower + own > rank), F.col("score")))

    low = math.floor(place)
    found = curve_points(known, score=score, target=target, totals=False).agg(
        F.max_by(at_best, F.struct(f1, -F.col("score"))).alias("best"),
        (at(low) + (at(math.ceil(place)) - at(low)) * (place - low)).alias("threshold_calibration"),
        *area_aggregates(),
    )
    none = F.lit(positives == 0)
    counts = found.select(
        F.lit(rows).cast("long").alias("rows"), F.lit(positives).cast("long").alias("positives"), "threshold_calibration",
        F.when(none, 1.0).otherwise(F.col("best.score")).alias("threshold_f1"),
        F.when(none, 0).otherwise(F.col("best.tp")).cast("long").alias("tp"), F.when(none, 0).otherwise(F.col("best.fp")).cast("long").alias("fp"),
        "roc_auc", "prc_auc",
    ).withColumns({"fn": F.col("positives") - F.col("tp"), "tn": F.col("rows") - F.col("positives") - F.col("fp")})
    return counts.select("*", *[v.alias(k) for k, v in skill_columns().items()])
