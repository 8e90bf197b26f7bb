"""Calendar parts of an hourly timestamp.

``dayofyear`` is not the calendar day of the year: it is the number of whole days since the
2010-01-01 epoch modulo the mean Gregorian year length (365.2425), zero-based, as a float.
``daysim`` numbers days for grouping splits: the integer part of ``days - 0.25``, so every hour of
day ``d >= 1`` maps to ``d - 1`` and days still split at midnight. The shifted form splits at
06:00 instead: whole days from the epoch to ``ts - 6 hours``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.schema import EPOCH

YEAR_LENGTH = 365.2425


def days_since_epoch(ts: Column | str, epoch: str = EPOCH) -> Column:
    return F.datediff(F.to_date(ts), F.to_date(F.lit(epoch)))


def day_of_year(ts: Column | str, epoch: str = EPOCH) -> Column:
    return F.pmod(days_since_epoch(ts, epoch).cast("double"), F.lit(YEAR_LENGTH)).cast("float")


def sim_day(ts: Column | str, epoch: str = EPOCH, shifted: bool = False, start_hour: int = 6) -> Column:
    """Day number used to keep whole days together when splitting."""
    if shifted:
        moved = F.col(ts) - F.expr(f"INTERVAL {start_hour} HOURS") if isinstance(ts, str) else ts - F.expr(
            f"INTERVAL {start_hour} HOURS"
        )
        return days_since_epoch(moved, epoch).cast("int")
    return (days_since_epoch(ts, epoch) - F.lit(0.25)).cast("int")


def with_calendar(df: DataFrame, ts: str = "ts", epoch: str = EPOCH) -> DataFrame:
    """Adds year, month, day, hour, dayofyear and daysim from ``ts``."""
    c = F.col(ts)
    return df.withColumns(
        {
            "year": F.year(c),
            "month": F.month(c),
            "day": F.dayofmonth(c),
            "hour": F.hour(c),
            "dayofyear": day_of_year(c, epoch),
            "daysim": sim_day(c, epoch),
        }
    )


def timestamp_from_parts(year="year", month="month", day="day", hour="hour") -> Column:
    """Rebuilds the zone-less hourly timestamp from its key parts."""
    return F.make_timestamp_ntz(F.col(year), F.col(month), F.col(day), F.col(hour), F.lit(0), F.lit(0))


def constant(value) -> Column:
    """A literal; a datetime becomes a zone-less timestamp, whatever zone this machine is in."""
    if isinstance(value, datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)
