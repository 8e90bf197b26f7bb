"""Expressions on level profiles (arrays whose element ``i`` is model level ``64 + i``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fulgur.functions.scores import col

# Gas constants of dry air and water vapour (J/(kg K)) and standard gravity (m/s^2).
R_DRY = 287.04
R_VAPOUR = 461.51
GRAVITY = 9.80665


def profile_sum(profile: Column | str) -> Column:
    """Sum over levels, skipping missing elements (null or NaN)."""
    return F.aggregate(
        col(profile), F.lit(0.0), lambda acc, x: acc + F.coalesce(F.nanvl(x.cast("double"), F.lit(0.0)), F.lit(0.0))
    )


def scale_profile(profile: Column | str, offset: float | Column, scale: float | Column) -> Column:
    """``(x - offset) / scale`` element-wise, null staying null; the result is float."""
    return F.transform(col(profile), lambda x: F.try_divide(x - offset, scale).cast("float"))


def relative(value: Column, denominator: Column) -> Column:
    """``value / denominator``, null when the denominator is 0."""
    return F.try_divide(value.cast("double"), denominator)


def relative_profile(profile: Column | str, denominator: Column) -> Column:
    return F.transform(col(profile), lambda x: F.try_divide(x.cast("double"), denominator))


def ordinal_encode(count: Column | str, k: int = 3) -> Column:
    """Cumulative bits ``[c >= 1, ..., c >= k]`` as floats."""
    c = col(count)
    return F.array(*[(c >= i).cast("float") for i in range(1, k + 1)])


def ordinal_decode(bits: Column | str) -> Column:
    """Length of the leading run of elements above 0.5."""
    flags = F.transform(col(bits), lambda x: F.coalesce(x > 0.5, F.lit(False)))
    return (F.array_position(F.concat(flags, F.array(F.lit(False))), F.lit(False)) - 1).cast("int")


def virtual_temperature(t: Column | str, q: Column | str) -> Column:
    """``Tv = t * (1 + (R_vapour / R_dry - 1) * q)``."""
    return col(t).cast("double") * (F.lit(1.0) + F.lit(R_VAPOUR / R_DRY - 1.0) * col(q).cast("double"))


def cloud_relative_height(geoh: Column | str, cbh: Column | str, cth: Column | str) -> Column:
    """Per level ``(geoh - cbh) / (cth - cbh)`` inside [0, 1], else null; null for no layer."""
    base, top = col(cbh).cast("double"), col(cth).cast("double")
    depth = top - base

    def rel(x):
        r = (x.cast("double") - base) / depth
        return F.when(r.between(0.0, 1.0), r)

    layer = base.isNotNull() & top.isNotNull() & (depth != 0)
    return F.when(layer, F.transform(col(geoh), rel)).otherwise(
        F.transform(col(geoh), lambda x: F.lit(None).cast("double"))
    )


def case_id(*parts: str) -> Column:
    """The key parts joined with '_' and a trailing '_'."""
    return F.concat(F.concat_ws("_", *[F.col(p).cast("string") for p in parts]), F.lit("_"))
