"""Column expressions over runs of neighbouring array elements.

A run of ``n`` elements is combined from two shorter runs, so its cost grows with ``log n``. Places
near the end of the array, where no whole run starts, hold null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` evaluated once, however often ``then`` refers to it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def over_runs(values: Column, length: int, combine: Callable[[Column, Column, int], Column], then: Callable[[Column], Column]) -> Column:
    """Applies ``then`` to the combined value of every run of ``length`` elements.

    ``combine(left, right, n)`` joins a run with the one that ends it and has ``n`` elements more
    than the two have in common.
    """

    def grow(runs: Column, have: int) -> Column:
        if have == length:
            return then(runs)
        step = min(have, length - have)
        longer = F.transform(runs, lambda x, i: combine(x, F.get(runs, i + step), step))
        return bound(longer, lambda r: grow(r, have + step))

    return bound(values, lambda v: grow(v, 1))


def hash_runs(hashes: Column, length: int, then: Callable[[Column], Column]) -> Column:
    """Cyclic polynomial hash of every run of a power of two 64-bit ``hashes``."""
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    return over_runs(
        hashes, length, lambda x, y, n: F.shiftleft(x, 7 * n).bitwiseOR(F.shiftrightunsigned(x, 64 - 7 * n)).bitwiseXOR(y), then
    )


def least_of_runs(values: Column, length: int, then: Callable[[Column], Column]) -> Column:
    """Smallest element of every run, and of what is left of the runs at the end."""
    return over_runs(values, length, lambda x, y, _: F.least(x, y), then)
