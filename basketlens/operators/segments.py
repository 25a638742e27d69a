"""Segment-level reports built on the customer profile."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.operators.basis import customer_visits
from basketlens.operators.customers import profile_from_summary, visit_summary
from basketlens.sources.tables import RetailTables

SEGMENTS = 27


def _label(index, labels: tuple[str, str, str]):
    return F.when(index == 0, F.lit(labels[0])).when(index == 1, F.lit(labels[1])).otherwise(F.lit(labels[2]))


def segment_summary(profile: DataFrame) -> DataFrame:
    """Every segment 1..27 with its labels, customer count and mean average check."""
    spark = profile.sparkSession
    numbers = spark.range(1, SEGMENTS + 1).select(F.col("id").cast("int").alias("customer_segment"))
    n = F.col("customer_segment") - 1
    labelled = numbers.select(
        "customer_segment",
        _label(F.floor(n / 9), rules.CHECK_LABELS).alias("average_check_segment"),
        _label(F.floor(n / 3) % 3, rules.FREQUENCY_LABELS).alias("frequency_segment"),
        _label(n % 3, rules.CHURN_LABELS).alias("churn_segment"))
    sizes = (profile.where(F.col("customer_segment").isNotNull()).groupBy("customer_segment")
             .agg(F.count(F.lit(1)).alias("customers"), F.avg("customer_average_check").alias("average_check")))
    return (labelled.join(F.broadcast(sizes), "customer_segment", "left")
            .select("customer_segment", "average_check_segment", "frequency_segment", "churn_segment",
                    F.coalesce(F.col("customers"), F.lit(0)).alias("customers"), "average_check"))


def profile_at(tables: RetailTables, moment: dt.datetime) -> DataFrame:
    """The customer profile computed only from receipts up to ``moment``, inactivity measured to it."""
    visits = customer_visits(tables).where(F.col("transaction_datetime") <= F.lit(moment).cast("timestamp_ntz"))
    return profile_from_summary(visit_summary(visits, moment))


def segment_transitions(tables: RetailTables, days_back: int = 182) -> DataFrame:
    """Customers per (segment half a year before the analysis date, segment at it)."""
    d1 = tables.analysis_moment()
    d0 = d1 - dt.timedelta(days=days_back)
    before = profile_at(tables, d0).select("customer_id", F.col("customer_segment").alias("from_segment"))
    after = profile_at(tables, d1).select("customer_id", F.col("customer_segment").alias("to_segment"))
    return (before.join(after, "customer_id", "full_outer")
            .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers")))


def approx_segment_cutoffs(profile: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate average check and frequency at the 10% and 35% rank boundaries.

    Uses ``percentile_approx`` (a mergeable sketch per task), so the cost is
    one pass over the customers whatever their number; with the default
    accuracy the rank error is about N / 10000.
    """
    total = profile.count()
    if total == 0:
        return profile.sparkSession.createDataFrame(
            [], "check_high_cut double, check_medium_cut double, frequency_often_cut double, "
                "frequency_occasionally_cut double")

    def rank(q: float) -> int:
        return max(1, math.ceil(q * total))

    def ascending(r: int) -> float:
        return min(1.0, r / total)

    def descending(r: int) -> float:
        return min(1.0, (total - r + 1) / total)

    check = F.col("customer_average_check")
    freq = F.col("customer_frequency")
    return profile.agg(
        F.percentile_approx(check, descending(rank(0.10)), accuracy).cast("double").alias("check_high_cut"),
        F.percentile_approx(check, descending(rank(0.35)), accuracy).cast("double").alias("check_medium_cut"),
        F.percentile_approx(freq, ascending(rank(0.10)), accuracy).cast("double").alias("frequency_often_cut"),
        F.percentile_approx(freq, ascending(rank(0.35)), accuracy).cast("double")
        .alias("frequency_occasionally_cut"))
