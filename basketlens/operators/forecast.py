"""Forecasting which customers will buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.time import fractional_days
from basketlens.operators.basis import customer_visits
from basketlens.operators.reuse import materialize
from basketlens.sources.tables import RetailTables

# Days before the forecast's moment over which visits are counted.
LOOKBACKS = (30, 90, 365)


def _habits(moment: dt.datetime) -> Column:
    """What a customer's visits up to ``moment`` say: time since the last and the first one, and how many there were lately and in all."""
    ts, now = F.col("transaction_datetime"), F.lit(moment).cast("timestamp_ntz")
    past = ts <= now
    counts = [F.count_if(past & (ts > F.lit(moment - dt.timedelta(days=n)).cast("timestamp_ntz"))) for n in LOOKBACKS]
    ages = [fractional_days(f(F.when(past, ts)), now) for f in (F.max, F.min)]
    return F.when(F.max(past), F.array(*(F.log1p(x.cast("double")) for x in (*ages, *counts, F.count_if(past)))))


def churn_forecast(tables: RetailTables, days: int = 90, folds: int = 3) -> DataFrame:
    """For each customer, whether they came back within the last ``days`` before the analysis date, and the chance that they do in the next.

    A logistic regression learns from the visits before the last ``days`` who came
    back in them. Customers are dealt into ``folds``; each fold's forecasts come
    from a model of the others, so no customer is scored by a model that saw their
    outcome. ``came_back`` and ``backtest_probability`` are NULL for customers
    whose first visit came later. Where all known outcomes are equal or
    there are none, the forecast is their share, smoothed towards one half.
    """
    now = tables.analysis_moment()
    then = now - dt.timedelta(days=days)
    ts = F.col("transaction_datetime")
    visits = customer_visits(tables).where(ts <= F.lit(now).cast("timestamp_ntz"))
    known = visits.groupBy("customer_id").agg(
        _habits(then).alias("then"), _habits(now).alias("now"), F.max(ts > F.lit(then).cast("timestamp_ntz")).alias("back"))
    known = materialize(known.select(
        "customer_id", "then", "now", F.when(F.col("then").isNotNull(), F.col("back")).alias("came_back"), F.pmod(F.xxhash64("customer_id"), F.lit(folds)).alias("fold")))
    outcomes = {(r["fold"], r["came_back"]): r["n"] for r in known.where("came_back IS NOT NULL").groupBy("fold", "came_back").agg(F.count("*").alias("n")).collect()}
    return _union([_scored(known, fold, outcomes) for fold in range(folds)])


def _scored(known: DataFrame, fold: int, outcomes: dict[tuple[int, bool], int]) -> DataFrame:
    """The forecasts of one fold, by a model of the others."""
    mine = known.where(F.col("fold") == fold)
    back, away = (sum(n for (f, x), n in outcomes.items() if f != fold and x is result) for result in (True, False))
    if back and away:
        others = known.where((F.col("fold") != fold) & F.col("came_back").isNotNull())
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(others.select(array_to_vector("then").alias("features"), F.col("came_back").cast("double").alias("label")))
        weights, intercept = model.coefficients.toArray().tolist(), model.intercept
        score = lambda x: 1 / (1 + F.exp(-sum((F.element_at(x, i + 1) * w for i, w in enumerate(weights)), F.lit(intercept))))
    else:
        score = lambda x: F.lit((back + 1) / (back + away + 2))
    return mine.select("customer_id", "came_back", F.when(F.col("came_back").isNotNull(), score(F.col("then"))).alias("backtest_probability"), score(F.col("now")).alias("return_probability"))


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for df in rest:
        first = first.unionByName(df)
    return first


def backtest_error(forecast: DataFrame) -> DataFrame:
    """One row: customers with a known outcome, the forecast's mean squared error, and that of their plain share."""
    outcome = F.col("came_back").cast("double")
    return forecast.where("came_back IS NOT NULL").agg(
        F.count("*").alias("customers"), F.avg(F.pow(F.col("backtest_probability") - outcome, 2)).alias("forecast_error"), F.var_pop(outcome).alias("share_error"))
