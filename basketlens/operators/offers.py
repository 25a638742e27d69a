"""Personal offers that aim to raise the average check or the visit frequency.

An offer names one product group per customer (ties kept) and a discount
depth. The group must be named in ``sku_groups``, have a low churn rate, not
be discounted too often, and have enough margin to fund the discount; among
those the customer's highest-affinity groups win.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import whole_days
from basketlens.operators.basis import measured_lines
from basketlens.operators.customers import customer_summary
from basketlens.operators.groups import MarginOnReceipts, MarginOverWindow, chain_newest_receipts, customer_facts, group_metrics, with_visits
from basketlens.operators.history import PAIR, receipt_groups
from basketlens.operators.windows import clamp_period, lines_in_period, lines_last_n
from basketlens.sources.tables import RetailTables

OFFER_COLUMNS = ["customer_id", "required_check_measure", "group_name", "offer_discount_depth"]


def default_groups(tables: RetailTables) -> DataFrame:
    """Group metrics over the default window: every sale up to the analysis date."""
    fin = tables.analysis_moment()
    window = lines_in_period(measured_lines(tables), None, fin)
    return group_metrics(window, fin)


def _check_target(total: Column, receipts: Column, avg_coeff: Decimal | str) -> Column:
    measure = F.round(total * F.lit(Decimal(str(avg_coeff))) / receipts.cast("decimal(20,0)"), 4)
    return measure.cast("decimal(38,4)")


def target_average_check(facts: DataFrame, avg_coeff: Decimal | str = Decimal("1.15")) -> DataFrame:
    """Mean receipt amount over the customer's window receipts x ``avg_coeff``, to 4 places.

    ``facts`` are window lines or their ``receipt_groups``; each receipt counts
    once. The sum is exact; the coefficient is an exact decimal; rounding is
    half away from zero.
    """
    receipts = facts.select("customer_id", "transaction_id", "transaction_summ").distinct()
    per_customer = receipts.groupBy("customer_id").agg(
        F.sum("transaction_summ").alias("_summ"), F.count(F.lit(1)).alias("_n"))
    return per_customer.select(
        "customer_id", _check_target(F.col("_summ"), F.col("_n"), avg_coeff).alias("required_check_measure"))


def with_check_target(facts: DataFrame, avg_coeff: Decimal | str = Decimal("1.15"), seen: Column | None = None) -> DataFrame:
    """Add the customer's ``target_average_check`` to each row of ``with_visits``; with ``seen``, only such receipts count."""
    customer = Window.partitionBy("customer_id")
    receipt = F.col("_first_row") if seen is None else F.col("_first_row") & seen
    return facts.withColumn("required_check_measure", _check_target(
        F.sum(F.when(receipt, F.col("transaction_summ"))).over(customer), F.count_if(receipt).over(customer), avg_coeff))


def _eligible(max_churn_ind: float, max_disc_share: float) -> Column:
    return ((F.col("group_churn_rate") <= F.lit(float(max_churn_ind)))
            & (F.round(F.col("group_discount_share") * 100, 9) < F.lit(float(max_disc_share))))


def _funded(allow_share: float) -> Column:
    return (F.round(F.col("group_margin") * F.lit(Decimal(str(allow_share))) / 100, 4)
            > discount_depth(F.col("group_minimum_discount")))


def can_carry_offer(max_churn_ind: float = 3, max_disc_share: float = 70, allow_share: float = 30) -> Column:
    """Whether a pair's metrics alone allow it among the candidates of ``reward_groups``."""
    return F.coalesce(_eligible(max_churn_ind, max_disc_share) & _funded(allow_share), F.lit(False))


def eligible_groups(groups: DataFrame, sku_groups: DataFrame, max_churn_ind: float = 3,
                    max_disc_share: float = 70) -> DataFrame:
    """Pairs with churn <= limit and 100 x discount share < limit (strict), in a named group.

    The share is rounded to nine decimals first, so that 29 of 50 is not below 58.
    """
    names = sku_groups.select("group_id", "group_name").dropDuplicates(["group_id"])
    return groups.where(_eligible(max_churn_ind, max_disc_share)).join(names, "group_id")


def discount_depth(min_discount: Column) -> Column:
    """The smallest multiple of 5 percent strictly above 100 x the smallest discount rate."""
    rate = F.coalesce(min_discount, F.lit(0).cast("decimal(38,18)"))
    return (F.lit(5) * (F.floor(rate * 20) + 1)).cast("decimal(10,4)")


def offer_discount_depth(groups: DataFrame) -> DataFrame:
    return groups.select(*PAIR, discount_depth(F.col("group_minimum_discount")).alias("offer_discount_depth"))


def reward_groups(groups: DataFrame, sku_groups: DataFrame, max_churn_ind: float = 3,
                  max_disc_share: float = 70, allow_share: float = 30, carried: Sequence[str] = ()) -> DataFrame:
    """Each customer's eligible group(s) of highest rounded affinity whose margin funds the discount.

    The margin test compares money with percentage points by design of the
    offer rule; a NULL margin fails it. Ties on the rounded affinity are kept.
    ``carried`` columns of ``groups`` stay in the result.
    """
    candidates = (eligible_groups(groups, sku_groups, max_churn_ind, max_disc_share)
                  .withColumn("offer_discount_depth", discount_depth(F.col("group_minimum_discount")))
                  .where(_funded(allow_share))
                  .withColumn("_aff", F.round(F.col("group_affinity_index").cast("decimal(38,18)"), 4)
                              .cast("decimal(10,4)")))
    # Each customer has at most one row per product group, so this window is small.
    best = F.max("_aff").over(Window.partitionBy("customer_id"))
    return (candidates.withColumn("_best", best).where(F.col("_aff") == F.col("_best"))
            .select("customer_id", "group_id", "group_name", F.col("_aff").alias("group_affinity_index"),
                    "offer_discount_depth", *carried))


def _check_arguments(start: dt.datetime | None, end: dt.datetime | None, tr_num: int) -> None:
    if start is not None and end is not None and start > end:
        raise ValueError(f"period start {start} is after its end {end}")
    if tr_num < 0:
        raise ValueError("tr_num must be >= 0")


def offer_average_check(tables: RetailTables, window_kind: str = "period",
                        start: dt.datetime | None = dt.datetime(2010, 1, 1), end: dt.datetime | None = None,
                        tr_num: int = 100, avg_coeff: Decimal | str = Decimal("1.15"),
                        max_churn_ind: float = 3, max_disc_share: float = 70, allow_share: float = 30,
                        margin_cap: int | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Offers to raise the average check: a target amount and a discount on the best group.

    ``window_kind="period"`` uses the clamped (start, end) period;
    ``"count"`` each customer's newest ``tr_num`` receipts. ``margin_cap``
    counts margin only over the chain's newest ``margin_cap`` window receipts. Pass the
    metrics of the window's groups with each customer's ``required_check_measure`` as
    ``groups`` when they are already computed.
    """
    _check_arguments(start, end, tr_num)
    if groups is None:
        groups = _window_groups(tables, window_kind, start, end, tr_num, avg_coeff, margin_cap)
    return reward_groups(groups, tables.sku_groups, max_churn_ind, max_disc_share, allow_share,
                         carried=["required_check_measure"]).select(*OFFER_COLUMNS)


def _window_groups(tables: RetailTables, window_kind: str, start: dt.datetime | None, end: dt.datetime | None,
                   tr_num: int, avg_coeff: Decimal | str, margin_cap: int | None) -> DataFrame:
    st, fin = clamp_period(tables, start, end)
    lines = measured_lines(tables)
    if window_kind == "period":
        window = lines_in_period(lines, st, fin)
        margin = MarginOverWindow()
    elif window_kind == "count":
        window = lines_last_n(lines, tr_num)
        margin = MarginOverWindow(start=st)
    else:
        raise ValueError(f"unknown window kind {window_kind!r}")
    if margin_cap is not None:
        # Looked up in the lines as they are, before they move to their customers.
        margin = MarginOnReceipts(chain_newest_receipts(window, margin_cap))
    # The newest receipts of each customer already lie together.
    carried = ["transaction_summ"]
    facts = customer_facts(window, carried) if window_kind == "period" else receipt_groups(window, carried)
    return group_metrics(None, fin, margin=margin, facts=with_check_target(with_visits(facts), avg_coeff),
                         more={"required_check_measure": F.max("required_check_measure")})


def target_transaction_count(tables: RetailTables, start: dt.datetime = dt.datetime(2024, 7, 1),
                             end: dt.datetime = dt.datetime(2024, 7, 31), tr_num: int = 1,
                             summary: DataFrame | None = None) -> DataFrame:
    """Visits to ask of each customer in a campaign: round(days / frequency) + tr_num.

    Customers with frequency 0 are omitted. Pass each customer's ``customer_frequency``
    as ``summary`` when it is already computed.
    """
    if start > end:
        raise ValueError(f"campaign start {start} is after its end {end}")
    days = whole_days(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")).cast("double")
    summary = summary if summary is not None else customer_summary(tables)
    return summary.where(F.col("customer_frequency") > 0).select(
        "customer_id",
        (F.round(days / F.col("customer_frequency")).cast("long") + F.lit(tr_num)).alias("required_transactions_count"))


def offer_visit_frequency(tables: RetailTables, start: dt.datetime = dt.datetime(2024, 7, 1),
                          end: dt.datetime = dt.datetime(2024, 7, 31), tr_num: int = 1,
                          max_churn_ind: float = 3, max_disc_share: float = 70,
                          allow_share: float = 30, average_check_offers: DataFrame | None = None,
                          summary: DataFrame | None = None) -> DataFrame:
    """Offers to raise visit frequency: a visit target for the campaign and a group discount.

    Groups are chosen as for the average-check offer with its default window;
    the campaign dates do not affect the choice. Pass that offer's result as
    ``average_check_offers`` when it is already computed with the same limits, and
    likewise ``summary`` for ``target_transaction_count``.
    """
    if start > end:
        raise ValueError(f"campaign start {start} is after its end {end}")
    targets = target_transaction_count(tables, start, end, tr_num, summary)
    offers = average_check_offers if average_check_offers is not None else offer_average_check(
        tables, max_churn_ind=max_churn_ind, max_disc_share=max_disc_share, allow_share=allow_share)
    return (offers.join(targets, "customer_id")
            .select("customer_id",
                    F.lit(start).cast("timestamp_ntz").alias("start_date"),
                    F.lit(end).cast("timestamp_ntz").alias("end_date"),
                    "required_transactions_count", "group_name", "offer_discount_depth"))

