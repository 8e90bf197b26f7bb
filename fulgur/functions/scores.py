"""Expressions on scores: thresholds, outcome classes, links and losses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fulgur.schema import OUTCOME_CODES


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(score: Column | str, threshold: float | Column, inclusive: bool = False) -> Column:
    """1 where the score exceeds the threshold (or reaches it when ``inclusive``), else 0."""
    s = col(score)
    hit = s >= threshold if inclusive else s > threshold
    return F.when(F.isnan(s), None).otherwise(hit.cast("int"))


def predicted(score: Column | str, threshold: float | Column, inclusive: bool = False) -> Column:
    """Boolean prediction; null for a null or NaN score."""
    s = col(score)
    hit = s >= threshold if inclusive else s > threshold
    return F.when(F.isnan(s), None).otherwise(hit)


def observed(target: Column | str) -> Column:
    t = col(target)
    return F.when(F.isnan(t), None).otherwise(t > 0.5)


def outcome(score: Column | str, target: Column | str, threshold: float, inclusive: bool = False) -> Column:
    """Outcome class: TP_VC, TP_LC, FN, FP, TN, or ERROR when neither side is defined.

    A hit is very confident when its score reaches ``(1 + threshold) / 2``.
    """
    s = col(score)
    pred = predicted(s, threshold, inclusive)
    truth = observed(target)
    confident = s >= (1.0 + threshold) / 2.0
    return (
        F.when(pred & truth & confident, "TP_VC")
        .when(pred & truth, "TP_LC")
        .when(~pred & truth, "FN")
        .when(pred & ~truth, "FP")
        .when(~pred & ~truth, "TN")
        .otherwise("ERROR")
    )


def outcome_code(name: Column | str) -> Column:
    pairs = []
    for k, v in OUTCOME_CODES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), col(name))


def sigmoid(z: Column | str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(z)))


def logit(p: Column | str) -> Column:
    p = col(p)
    return F.log(F.try_divide(p, F.lit(1.0) - p))


def logit_of(threshold: float) -> float:
    """The log-odds of a threshold; infinite where it can't be passed (1) or missed (0)."""
    import math

    if threshold in (0.0, 1.0):
        return math.copysign(math.inf, threshold - 0.5)
    return math.log(threshold / (1.0 - threshold))


def softplus(x: Column) -> Column:
    """``ln(1 + e^x)`` without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def convective_proxy(cape="cape", cp="cp", limit: float = 150.0) -> Column:
    """Rule-based forecast of released CAPE: 1 when ``cp > 0`` and ``cape > limit``, else 0."""
    fired = (col(cp) > 0) & (col(cape) > limit)
    return F.when(fired, 1.0).otherwise(0.0)


def safe_div(a: Column, b: Column) -> Column:
    """``a / b`` as double, null when ``b`` is zero or null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def mcc(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Matthews correlation from counts, 0 when its denominator is 0.

    Counts are cast to double first: the product in the denominator overflows a long at the
    sizes of real verification sets.
    """
    tp, fp, fn, tn = (c.cast("double") for c in (tp, fp, fn, tn))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return F.when(den == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / den)
