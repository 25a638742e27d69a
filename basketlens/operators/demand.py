"""Forecasting how much of each product group a store will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.time import fractional_days
from basketlens.operators.basis import consistent_rows
from basketlens.operators.reuse import materialize

# How strongly a forecast may follow the newest period, from nearly a long-run mean to repeating that period.
WEIGHTS = (0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0)
# Past periods over which the weights are compared.
TRIALS = 6
SHELF = ["transaction_store_id", "group_id"]


def _level(periods: Column, weight: float) -> Column:
    """The smoothed level after the last of ``periods`` (oldest first), 0 if there are none."""
    smoothed = F.aggregate(periods, F.lit(None).cast("double"), lambda level, x: F.coalesce(level + (x - level) * weight, x))
    return F.coalesce(smoothed, F.lit(0.0))


def _until(ago: int | Column) -> Column:
    """The periods up to ``ago`` periods before the newest one."""
    return F.slice("periods", F.lit(1), F.greatest(F.size("periods") - ago, F.lit(0)))


def _forecast(history: DataFrame, ago: int) -> Column:
    """The forecast of the period after the one ``ago`` periods before the newest, learned from what was known by then.

    The weight is the one that would have forecast the last ``TRIALS`` periods
    best. What it forecast too much or too little in them, over all pairs,
    corrects for sales that shrink or grow in the whole chain.
    """
    tried = history.select("periods", F.explode(F.sequence(F.lit(ago), F.lit(ago + TRIALS - 1))).alias("at")).where(F.size("periods") > F.col("at"))
    sold = F.element_at("periods", -1 - F.col("at"))
    levels = [_level(_until(F.col("at") + 1), w) for w in WEIGHTS]
    trials = tried.agg(F.sum(sold), F.array(*(F.sum(F.abs(x - sold)) for x in levels)), F.array(*map(F.sum, levels))).first()
    total, errors, forecasts = trials
    best = errors.index(min(errors)) if total is not None else 0
    correction = total / forecasts[best] if total and forecasts[best] else 1.0
    return F.greatest(_level(_until(ago), WEIGHTS[best]) * correction, F.lit(0.0))


def demand_forecast(receipts: DataFrame, receipt_lines: DataFrame, products: DataFrame, now: dt.datetime, days: int = 28) -> DataFrame:
    """Units of each store and product group in the last ``days``, their forecast from earlier sales, and the forecast of the next ``days``.

    Sales are summed over periods of ``days`` back from ``now``, and each pair's
    periods since its first sale are smoothed exponentially, with one weight for all.
    All lines of kept receipts count, with or without a card.
    """
    if days < 1:
        raise ValueError("days must be >= 1")
    moment = F.lit(now).cast("timestamp_ntz")
    kept = consistent_rows(receipts, "transaction_id").where(F.col("transaction_datetime") <= moment).select(
        "transaction_id", "transaction_store_id", F.floor(fractional_days(F.col("transaction_datetime"), moment) / days).cast("int").alias("ago"))
    sold = receipt_lines.select("transaction_id", "sku_id", "sku_amount").join(kept, "transaction_id").groupBy("transaction_store_id", "sku_id", "ago").agg(F.sum("sku_amount").alias("units"))
    sold = sold.join(products.select("sku_id", "group_id"), "sku_id", "left").groupBy(*SHELF, "ago").agg(F.sum("units").alias("units"))
    # A pair has one entry for each period of the calendar at most.
    pairs = sold.groupBy(*SHELF).agg(
        F.map_from_entries(F.collect_list(F.struct("ago", F.col("units").cast("double")))).alias("by_ago"), F.max("ago").alias("first"),
        F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("units"))), F.lit(0)).cast("decimal(38,10)").alias("recent_units"))
    periods = F.transform(F.sequence("first", F.lit(0), F.lit(-1)), lambda ago: F.coalesce(F.try_element_at("by_ago", ago), F.lit(0.0)))
    history = materialize(pairs.select(*SHELF, "recent_units", periods.alias("periods")))
    return history.select(*SHELF, "recent_units", _forecast(history, 1).alias("backtest_units"), _forecast(history, 0).alias("forecast_units"),
                          F.coalesce(F.try_element_at("periods", F.lit(-2)), F.lit(0.0)).alias("previous_units"))


def backtest_error(forecast: DataFrame) -> DataFrame:
    """One row: the forecast's absolute error over the last period, and that of repeating the period before."""
    off = lambda c: F.sum(F.abs(F.col(c) - F.col("recent_units").cast("double")))
    return forecast.agg(F.count("*").alias("pairs"), off("backtest_units").alias("forecast_error"), off("previous_units").alias("repeat_error"))
