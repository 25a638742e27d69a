"""Customer profile and segmentation over each customer's whole purchase history.

Per customer: average check, visit frequency (days per visit), days since the
last visit, churn rate (inactivity in units of the usual gap), three segment
labels, the segment number 1..27 and the primary store.

All per-customer figures come from one ``groupBy`` over one row per receipt,
so a customer with a huge history is combined inside each task before the
shuffle. The two rank-based labels use ``exact_rank``, which never moves all
customers into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions import rules
from basketlens.functions.time import fractional_days
from basketlens.operators.basis import customer_visits
from basketlens.operators.ordering import exact_rank, first_n_per_key
from basketlens.sources.tables import RetailTables

PROFILE_COLUMNS = [
    "customer_id", "customer_average_check", "customer_average_check_segment",
    "customer_frequency", "customer_frequency_segment", "customer_inactive_period",
    "customer_churn_rate", "customer_churn_segment", "customer_segment", "customer_primary_store",
]


def visit_summary(visits: DataFrame, analysis_moment: dt.datetime) -> DataFrame:
    """Per customer: average check, frequency, inactivity, churn rate and primary store.

    ``visits`` has one row per receipt with weight ``w`` (1 per receipt, or
    its line count for the line-grain figures).
    """
    agg = visits.groupBy("customer_id").agg(
        F.sum(F.col("transaction_summ") * F.col("w").cast("decimal(10,0)")).alias("_summ"),
        F.sum("w").alias("_n"),
        F.min("transaction_datetime").alias("_first"),
        F.max("transaction_datetime").alias("_last"),
        # Store of the newest visit, the highest store id among visits at that instant.
        F.max_by("transaction_store_id", F.struct("transaction_datetime", "transaction_store_id"))
        .alias("customer_primary_store"),
    )
    return summary_from_totals(agg, analysis_moment)


def summary_from_totals(totals: DataFrame, analysis_moment: dt.datetime) -> DataFrame:
    """``visit_summary`` from each customer's receipts ``_n``, their sum ``_summ``, ``_first``, ``_last`` and primary store."""
    frequency = fractional_days(F.col("_first"), F.col("_last")) / F.col("_n").cast("double")
    inactive = fractional_days(F.col("_last"), F.lit(analysis_moment).cast("timestamp_ntz"))
    return (totals.select(
        "customer_id",
        (F.col("_summ").cast("double") / F.col("_n").cast("double")).alias("customer_average_check"),
        frequency.alias("customer_frequency"),
        inactive.alias("customer_inactive_period"),
        "customer_primary_store",
    ).withColumn("customer_churn_rate",
                 F.when(F.col("customer_frequency") != 0,
                        F.col("customer_inactive_period") / F.col("customer_frequency"))))


def with_check_segment(df: DataFrame) -> DataFrame:
    """Add the High/Medium/Low label by rank of average check (largest first, then id)."""
    ranked = exact_rank(df, [F.col("customer_average_check").desc(), F.col("customer_id").asc()],
                        "_check_rank", total_out="_total")
    return ranked.withColumn(
        "customer_average_check_segment",
        rules.rank_label(F.col("_check_rank"), F.col("_total"), rules.CHECK_LABELS)).drop("_check_rank", "_total")


def with_frequency_segment(df: DataFrame) -> DataFrame:
    """Add the Often/Occasionally/Rarely label by rank of frequency (smallest first, then id)."""
    ranked = exact_rank(df, [F.col("customer_frequency").asc(), F.col("customer_id").asc()],
                        "_freq_rank", total_out="_total")
    return ranked.withColumn(
        "customer_frequency_segment",
        rules.rank_label(F.col("_freq_rank"), F.col("_total"), rules.FREQUENCY_LABELS)).drop("_freq_rank", "_total")


def profile_from_summary(summary: DataFrame) -> DataFrame:
    """The ten-column profile from ``visit_summary`` rows."""
    labelled = with_frequency_segment(with_check_segment(summary))
    labelled = labelled.withColumn("customer_churn_segment", rules.churn_label(F.col("customer_churn_rate")))
    labelled = labelled.withColumn("customer_segment", rules.segment_number(
        F.col("customer_average_check_segment"), F.col("customer_frequency_segment"),
        F.col("customer_churn_segment")))
    return labelled.select(*PROFILE_COLUMNS)


def customer_summary(tables: RetailTables, grain: str = "transaction",
                     analysis_moment: dt.datetime | None = None) -> DataFrame:
    moment = analysis_moment or tables.analysis_moment()
    return visit_summary(customer_visits(tables, grain), moment)


def customers(tables: RetailTables, grain: str = "transaction",
              labels: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """The customer profile; ``grain="line"`` weighs each receipt by its line count.

    ``labels`` renames segment labels: for each label column a mapping from the
    English labels, such as ``rules.RUSSIAN_LABELS``. Segment numbers stay.
    """
    profile = profile_from_summary(customer_summary(tables, grain))
    return profile.withColumns({c: rules.translated_label(F.col(c), names) for c, names in (labels or {}).items()})


def primary_store_by_loyalty(visits: DataFrame) -> DataFrame:
    """Store of the last three visits if they agree, else the most visited store.

    Ties in visit count go to the store visited most recently, then the
    highest store id. Only the newest three visits per customer are ranked,
    and the group limit keeps at most three per task before the shuffle.
    """
    newest = visits.select("customer_id", "transaction_id", "transaction_datetime", "transaction_store_id")
    last3 = (first_n_per_key(newest, ["customer_id"],
                             [F.col("transaction_datetime").desc(), F.col("transaction_id").desc()], 3)
             .groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("_n3"),
                  F.min("transaction_store_id").alias("_lo3"),
                  F.max("transaction_store_id").alias("_hi3")))
    per_store = newest.groupBy("customer_id", "transaction_store_id").agg(
        F.count(F.lit(1)).alias("_visits"),
        F.max(F.struct("transaction_datetime", "transaction_id")).alias("_latest"))
    most = per_store.groupBy("customer_id").agg(
        F.max_by("transaction_store_id", F.struct("_visits", "_latest", "transaction_store_id"))
        .alias("_most"))
    return (most.join(last3, "customer_id")
            .select("customer_id",
                    F.when((F.col("_n3") >= 3) & (F.col("_lo3") == F.col("_hi3")), F.col("_lo3"))
                    .otherwise(F.col("_most")).alias("customer_primary_store")))
