"""Elapsed-time expressions used by the customer and group metrics.

Timestamps are local shop time without a zone; subtracting them keeps the session's
time zone and its clock changes out of the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    Unlike ``datediff`` this does not count calendar dates: 50 hours are 2 days.
    """
    return (end - start).cast("interval day").cast("bigint")


def fractional_days(start: Column, end: Column) -> Column:
    """Elapsed seconds from ``start`` to ``end`` divided by 86,400."""
    return (end - start).cast("interval second").cast("bigint").cast("double") / F.lit(SECONDS_PER_DAY)


def day_bucket(ts: Column) -> Column:
    """The calendar day of a timestamp, used to split long per-key orderings."""
    return F.to_date(ts)
