"""Purchase history and purchase periods per customer and product group.

Aggregation runs in steps, line -> (customer, group, receipt) -> pair, so the
second step reads one row per receipt and group instead of every line, and
each step is a hash aggregate with map-side combine (a hot customer is reduced
inside each task before the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.time import whole_days
from basketlens.operators.basis import discount_measures, margin_of

PAIR = ["customer_id", "group_id"]


def purchase_history(sales: DataFrame) -> DataFrame:
    """Cost, list amount and paid amount per (customer, receipt, group), whole history.

    NULL groups form their own row per receipt.
    """
    return (sales.groupBy("customer_id", "transaction_id", "transaction_datetime", "group_id")
            .agg(F.sum("sku_cost").alias("group_cost"),
                 F.sum("sku_summ").alias("group_summ"),
                 F.sum("sku_summ_paid").alias("group_summ_paid"))
            .select("customer_id", "transaction_id", "transaction_datetime", "group_id",
                    "group_cost", "group_summ", "group_summ_paid"))


def receipt_groups(window: DataFrame, carried: Sequence[str] = ("transaction_store_id", "transaction_summ")) -> DataFrame:
    """One row per (customer, group, receipt) of a window's lines, NULL groups included.

    Carries everything the pair and customer metrics need so later steps
    never revisit lines: ``lines`` (rows), ``min_rate`` (zeros included),
    ``disc_lines``, ``min_pos_rate``, the margin, and money sums over discounted
    lines. ``window`` holds ``sales_lines`` or ``measured_lines``. The ``carried`` columns of the receipt ride along as keys
    (they are constant per receipt).
    """
    if "discounted" not in window.columns:
        window = window.withColumns({**discount_measures(), "sku_margin": margin_of(F.col("sku_summ_paid"), F.col("sku_cost"))})
    disc = F.col("discounted")
    return (window
            .groupBy("customer_id", "group_id", "transaction_id", "transaction_datetime", *carried)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.min("discount_rate").alias("min_rate"),
                 F.count_if(disc).alias("disc_lines"),
                 F.min(F.when(disc, F.col("discount_rate"))).alias("min_pos_rate"),
                 F.sum("sku_margin").alias("margin"),
                 F.sum(F.when(disc, F.col("sku_summ_paid"))).alias("disc_paid"),
                 F.sum("discounted_summ").alias("disc_summ")))


def named_pairs(groups_of_receipts: DataFrame) -> DataFrame:
    """The (customer, group, receipt) rows of non-NULL groups."""
    return groups_of_receipts.where(F.col("group_id").isNotNull())


def pair_receipts(window: DataFrame) -> DataFrame:
    """``receipt_groups`` restricted to non-NULL groups."""
    return named_pairs(receipt_groups(window))


def transaction_min_discount(window: DataFrame) -> DataFrame:
    """Smallest discount rate per (customer, group, receipt) in a window."""
    return pair_receipts(window).select(
        "customer_id", "group_id", "transaction_id", "transaction_datetime",
        F.col("min_rate").alias("min_discount_rate"))


def group_frequency(first: Column, last: Column, count: Column) -> Column:
    """(whole days from first to last + 1) / purchases."""
    return (whole_days(first, last) + 1).cast("double") / count.cast("double")


def group_purchase_span(window: DataFrame) -> DataFrame:
    """First and last purchase and distinct receipts per pair."""
    return (pair_receipts(window).groupBy(*PAIR)
            .agg(F.min("transaction_datetime").alias("first_group_purchase_date"),
                 F.max("transaction_datetime").alias("last_group_purchase_date"),
                 F.count(F.lit(1)).alias("group_purchase")))


def periods_from(receipts: DataFrame) -> DataFrame:
    """Periods per pair from ``pair_receipts`` rows."""
    return (receipts.groupBy(*PAIR)
            .agg(F.min("transaction_datetime").alias("first_group_purchase_date"),
                 F.max("transaction_datetime").alias("last_group_purchase_date"),
                 F.count(F.lit(1)).alias("group_purchase"),
                 F.min("min_rate").alias("group_minimum_discount"))
            .withColumn("group_frequency", group_frequency(
                F.col("first_group_purchase_date"), F.col("last_group_purchase_date"),
                F.col("group_purchase")))
            .select(*PAIR, "first_group_purchase_date", "last_group_purchase_date",
                    "group_purchase", "group_frequency", "group_minimum_discount"))


def periods(window: DataFrame) -> DataFrame:
    """Per pair: first and last purchase, purchases, days per purchase, smallest discount rate."""
    return periods_from(pair_receipts(window))


def periods_by_transaction(window: DataFrame) -> DataFrame:
    """The periods values repeated on each receipt of the pair, beside its own smallest rate.

    The pair aggregate is joined back to the (pair, receipt) rows rather than
    computed with a window over the pair, so a very active pair is split by
    the skew-join handling instead of landing in one task.
    """
    receipts = pair_receipts(window)
    per_pair = periods_from(receipts).drop("group_minimum_discount")
    return (receipts.select(*PAIR, "transaction_id", F.col("min_rate").alias("group_minimum_discount"))
            .join(per_pair, PAIR)
            .select(*PAIR, "transaction_id", "first_group_purchase_date", "last_group_purchase_date",
                    "group_purchase", "group_frequency", "group_minimum_discount"))
