"""Analysis windows over the sales lines: by period or by each customer's last N receipts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window as Order
from pyspark.sql import functions as F

from basketlens.operators.basis import sales_lines
from basketlens.sources.tables import RetailTables

DEFAULT_PERIOD_START = dt.datetime(2000, 1, 1)
DEFAULT_PERIOD_END = dt.datetime(2030, 1, 1)


@dataclass(frozen=True)
class Period:
    """Receipts with ``start <= time <= end``; ``None`` leaves a side unbounded."""

    start: dt.datetime | None = None
    end: dt.datetime | None = None


@dataclass(frozen=True)
class LastN:
    """Each customer's newest ``n`` receipts, whatever their dates."""

    n: int


Window = Period | LastN


def lines_in_period(lines: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows with ``start <= transaction_datetime <= end``; reversed bounds give no rows.

    The filter runs once repeated receipts are merged: an id stored with differing
    times must be seen whole to be left out.
    """
    ts = F.col("transaction_datetime")
    if start is not None and end is not None and start > end:
        return lines.where(F.lit(False))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts <= F.lit(end).cast("timestamp_ntz"))
    return lines.where(cond)


def lines_last_n(lines: DataFrame, n: int) -> DataFrame:
    """Rows of each customer's newest ``n`` receipts (time desc, then id desc).

    The rows come back with all of a customer's in one partition. A ``dense_rank() <= n``
    filter is planned as a group limit before the shuffle too, so each task sends
    only the newest receipts of a very active customer.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    if n == 0:
        return lines.where(F.lit(False))
    newest = Order.partitionBy("customer_id").orderBy(F.col("transaction_datetime").desc(), F.col("transaction_id").desc())
    return lines.withColumn("_receipt", F.dense_rank().over(newest)).where(F.col("_receipt") <= n).drop("_receipt")


def window_lines(lines: DataFrame, window: Window) -> DataFrame:
    if isinstance(window, Period):
        return lines_in_period(lines, window.start, window.end)
    if isinstance(window, LastN):
        return lines_last_n(lines, window.n)
    raise ValueError(f"unknown window kind {window!r}")


def customer_recent_lines(tables: RetailTables, customer_id: int, n: int = 5) -> DataFrame:
    """One customer's lines of their newest ``n`` receipts, newest first.

    The customer filter is applied before the ranking, so only that
    customer's receipts are ordered.
    """
    lines = sales_lines(tables).where(F.col("customer_id") == F.lit(customer_id))
    return lines_last_n(lines, n).orderBy(
        F.col("transaction_datetime").desc(), F.col("transaction_id").desc(), F.col("sku_id").asc())


def receipt_time_range(tables: RetailTables) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Smallest and largest receipt time over all receipt rows (one aggregate row)."""
    row = tables.receipts.agg(F.min("transaction_datetime"), F.max("transaction_datetime")).first()
    return row[0], row[1]


def clamp_period(tables: RetailTables, start: dt.datetime | None,
                 end: dt.datetime | None) -> tuple[dt.datetime, dt.datetime]:
    """Narrow (start, end) to the first and last receipt time; reversed bounds raise."""
    if end is None:
        end = tables.analysis_moment()
    if start is not None and start > end:
        raise ValueError(f"period start {start} is after its end {end}")
    lo, hi = receipt_time_range(tables)
    new_start = lo if start is None else (max(start, lo) if lo is not None else start)
    new_end = min(end, hi) if hi is not None else end
    return new_start, new_end


def clamped_period(tables: RetailTables, start: dt.datetime | None = dt.datetime(2010, 1, 1),
                   end: dt.datetime | None = None) -> DataFrame:
    """One row (period_start, period_end) of the clamped analysis period."""
    spark = tables.receipts.sparkSession
    s, e = clamp_period(tables, start, end)
    return spark.createDataFrame([(s, e)], "period_start timestamp_ntz, period_end timestamp_ntz")
