"""Demand and margin metrics per customer and product group.

For every (customer, group) pair in an analysis window:

* affinity: the pair's purchases divided by all of the customer's visits
  between the pair's first and last purchase;
* churn: whole days since the last purchase, in units of the pair's purchase
  frequency;
* stability: mean relative deviation of the gaps between purchases from that
  frequency;
* margin: paid amount minus cost over the pair's own lines;
* discount share, smallest positive discount rate and the share of list price
  paid on discounted lines.

``grain="transaction"`` counts receipts (a basket with three lines of a group is
one purchase); ``grain="line"`` counts receipt lines instead, the figures of
the line-level definition.

No step joins lines to lines. ``group_metrics`` brings all of a customer's lines
together in one shuffle; running visits, gaps and sums then come from windows and
aggregates within the customer, sorted on disk if they don't fit in memory.
``affinity`` and ``stability`` compute a single index with orderings split by day
(see ``ordering``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import whole_days
from basketlens.operators.history import PAIR, group_frequency, named_pairs, receipt_groups
from basketlens.operators.ordering import DAY, first_n_per_key, previous_instant, running_total, with_day
from basketlens.operators.reuse import materialize

GRAINS = ("transaction", "line")


@dataclass(frozen=True)
class MarginByPeriod:
    """Margin over the pair's lines with time >= fin - lookback_days."""

    lookback_days: int = 100051


@dataclass(frozen=True)
class MarginOverWindow:
    """Margin over all of the pair's window lines, optionally from ``start`` on."""

    start: dt.datetime | None = None


@dataclass(frozen=True)
class MarginLastN:
    """Margin over the newest ``n`` window receipts.

    They are the chain's, all customers together, or with ``scope="pair"`` those
    in which the customer bought the group.
    """

    n: int = 1000
    scope: str = "chain"


@dataclass(frozen=True)
class MarginOnReceipts:
    """Margin over the receipts whose ``transaction_id`` is in ``receipts``."""

    receipts: DataFrame


MarginRule = MarginByPeriod | MarginOverWindow | MarginLastN | MarginOnReceipts


def _weight(grain: str) -> Column:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}")
    return F.lit(1).cast("long") if grain == "transaction" else F.col("lines").cast("long")


def chain_newest_receipts(facts: DataFrame, n: int) -> DataFrame:
    """transaction_id of the newest ``n`` receipts, all customers together.

    A global top-n: each task keeps its own best ``n`` before a single small merge.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    receipts = facts.select("transaction_id", "transaction_datetime").distinct()
    return (receipts.orderBy(F.col("transaction_datetime").desc(), F.col("transaction_id").desc())
            .limit(n).select("transaction_id"))


def pair_newest_receipts(receipts: DataFrame, n: int) -> DataFrame:
    """Each pair's rows of ``pair_receipts`` on its newest ``n`` receipts (time desc, then id desc)."""
    if n < 0:
        raise ValueError("n must be >= 0")
    order = [F.col("transaction_datetime").desc(), F.col("transaction_id").desc()]
    return first_n_per_key(receipts, PAIR, order, n).drop("_pos")


def _margin_flag(receipts: DataFrame, facts: DataFrame, fin: dt.datetime, rule: MarginRule) -> DataFrame:
    ts = F.col("transaction_datetime")
    if isinstance(rule, MarginByPeriod):
        cut = fin - dt.timedelta(days=rule.lookback_days)
        return receipts.withColumn("_in_margin", ts >= F.lit(cut).cast("timestamp_ntz"))
    if isinstance(rule, MarginOverWindow):
        if rule.start is None:
            return receipts.withColumn("_in_margin", F.lit(True))
        return receipts.withColumn("_in_margin", ts >= F.lit(rule.start).cast("timestamp_ntz"))
    if isinstance(rule, (MarginLastN, MarginOnReceipts)):
        if isinstance(rule, MarginOnReceipts):
            kept, keys = rule.receipts, ["transaction_id"]
        elif rule.scope not in ("chain", "pair"):
            raise ValueError(f"unknown margin scope {rule.scope!r}")
        elif rule.scope == "chain":
            kept, keys = chain_newest_receipts(facts, rule.n), ["transaction_id"]
        else:
            keys = [*PAIR, "transaction_id"]
            kept = pair_newest_receipts(receipts, rule.n).select(*keys)
        return (receipts.join(kept.withColumn("_in_margin", F.lit(True)), keys, "left")
                .withColumn("_in_margin", F.coalesce(F.col("_in_margin"), F.lit(False))))
    raise ValueError(f"unknown margin rule {rule!r}")


def pair_summary(facts: DataFrame, fin: dt.datetime, grain: str = "transaction",
                 margin: MarginRule = MarginByPeriod(), more: dict[str, Column] | None = None) -> DataFrame:
    """One aggregate per pair with every count, sum and extreme the metrics need.

    ``facts`` is ``receipt_groups`` of the analysis window. ``more`` names further
    aggregates of its rows.
    """
    more = more or {}
    k = _weight(grain)
    receipts = _margin_flag(named_pairs(facts), facts, fin, margin)
    disc_purchases = (F.count_if(F.col("disc_lines") > 0) if grain == "transaction"
                      else F.sum("disc_lines"))
    flag = F.col("_in_margin")
    summary = (receipts.withColumn("_k", k).groupBy(*PAIR).agg(
        F.min("transaction_datetime").alias("first_group_purchase_date"),
        F.max("transaction_datetime").alias("last_group_purchase_date"),
        F.sum("_k").alias("group_purchase"),
        disc_purchases.alias("_disc_purchases"),
        F.min("min_rate").alias("_min_rate"),
        F.min("min_pos_rate").alias("_min_pos_rate"),
        F.count_if(flag).alias("_margin_receipts"),
        F.sum(F.when(flag, F.col("margin"))).alias("_margin"),
        F.sum("disc_paid").alias("_disc_paid"),
        F.sum("disc_summ").alias("_disc_summ"),
        *(aggregate.alias(name) for name, aggregate in more.items()),
    ))
    first, last, n = (F.col("first_group_purchase_date"), F.col("last_group_purchase_date"),
                      F.col("group_purchase"))
    freq = group_frequency(first, last, n)
    return summary.select(
        *PAIR, first, last, n,
        freq.alias("group_frequency"),
        (whole_days(last, F.lit(fin).cast("timestamp_ntz")).cast("double") / freq).alias("group_churn_rate"),
        (F.col("_disc_purchases").cast("double") / n.cast("double")).alias("group_discount_share"),
        F.col("_min_pos_rate").alias("group_minimum_discount"),
        F.when(F.col("_disc_summ") != 0,
               F.col("_disc_paid").cast("double") / F.col("_disc_summ").cast("double"))
        .alias("group_average_discount"),
        F.when(F.col("_margin_receipts") > 0, F.col("_margin")).alias("group_margin"),
        F.col("_min_rate").alias("_min_rate"),
        *more,
    )


def margin_trend(window: DataFrame, n: int = 10) -> DataFrame:
    """Margin of each pair's newest ``n`` purchases beside that of its earlier ones.

    ``margin_change`` is the difference of the margins per purchase. Pairs with at
    most ``n`` purchases have no earlier margin and no change. The earlier part
    is the pair's total less its recent part, so a pair's purchases are never
    sorted as a whole: each task passes on at most ``n`` of them.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    receipts = materialize(named_pairs(receipt_groups(window)).select(
        *PAIR, "transaction_id", "transaction_datetime", "margin"))

    def totals(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy(*PAIR).agg(
            F.count(F.lit(1)).alias(f"{prefix}_purchases"),
            F.sum("margin").alias(f"{prefix}_margin"))

    both = totals(receipts, "all").join(totals(pair_newest_receipts(receipts, n), "recent"), PAIR)
    earlier = F.col("all_purchases") - F.col("recent_purchases")
    margin = F.when(earlier > 0, (F.col("all_margin") - F.col("recent_margin")).cast("decimal(38,23)"))
    per_purchase = lambda total, count: total.cast("double") / count.cast("double")
    return both.select(
        *PAIR, "recent_purchases", "recent_margin", earlier.alias("earlier_purchases"), margin.alias("earlier_margin"),
        F.when(earlier > 0, per_purchase(F.col("recent_margin"), F.col("recent_purchases")) - per_purchase(margin, earlier))
        .alias("margin_change"))


def customer_visit_counts(facts: DataFrame, grain: str = "transaction") -> DataFrame:
    """(customer_id, transaction_datetime, w, cum): visits at each instant and the running count.

    All of the customer's window lines count, NULL groups included.
    """
    rows = with_day(facts.select("customer_id", "transaction_id", "transaction_datetime", "lines"),
                    ["customer_id"], "transaction_datetime")
    per_receipt = rows.groupBy("customer_id", DAY, "transaction_id", "transaction_datetime").agg(
        F.sum("lines").alias("lines"))
    per_instant = per_receipt.groupBy("customer_id", DAY, "transaction_datetime").agg(
        F.sum(_weight(grain)).alias("w"))
    return running_total(per_instant, ["customer_id"], "transaction_datetime", "w", "cum")


def affinity(summary: DataFrame, facts: DataFrame, grain: str = "transaction") -> DataFrame:
    """(customer_id, group_id, group_affinity_index) from a pair summary.

    The divisor is the customer's visits with first <= time <= last: the
    running count at ``last`` minus the running count before ``first``. Both
    end points are looked up in one join.
    """
    visits = customer_visit_counts(facts, grain)
    ends = summary.select(*PAIR, "group_purchase", F.explode(F.array(
        F.struct(F.col("first_group_purchase_date").alias("transaction_datetime"), F.lit(True).alias("is_first")),
        F.struct(F.col("last_group_purchase_date").alias("transaction_datetime"), F.lit(False).alias("is_first")),
    )).alias("_end")).select(*PAIR, "group_purchase", "_end.*")
    looked_up = ends.join(visits, ["customer_id", "transaction_datetime"])
    divisor = (F.max(F.when(~F.col("is_first"), F.col("cum")))
               - F.max(F.when(F.col("is_first"), F.col("cum") - F.col("w"))))
    return (looked_up.groupBy(*PAIR, "group_purchase").agg(divisor.alias("_visits"))
            .select(*PAIR, (F.col("group_purchase").cast("double") / F.col("_visits").cast("double"))
                    .alias("group_affinity_index")))


def stability(summary: DataFrame, facts: DataFrame, grain: str = "transaction") -> DataFrame:
    """(customer_id, group_id, group_stability_index) from a pair summary.

    With S = whole days(first, last) + 1 and n purchases the frequency is S/n,
    so each gap contributes |gap * n - S| / S. Gaps are first reduced to a
    histogram per pair (bounded by the number of distinct day counts), then
    joined to the pair's n and S.
    """
    rows = with_day(named_pairs(facts).select(*PAIR, "transaction_datetime", _weight(grain).alias("_k")),
                    PAIR, "transaction_datetime")
    instants = rows.groupBy(*PAIR, DAY, "transaction_datetime").agg(F.sum("_k").alias("_k"))
    with_prev = previous_instant(instants, PAIR, "transaction_datetime", "_prev")
    gaps = with_prev.select(
        *PAIR,
        F.explode(F.array(
            F.struct(whole_days(F.col("_prev"), F.col("transaction_datetime")).alias("gap"),
                     F.when(F.col("_prev").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("cnt")),
            F.struct(F.lit(0).cast("long").alias("gap"), (F.col("_k") - 1).alias("cnt")),
        )).alias("g"),
    ).select(*PAIR, F.col("g.gap").alias("gap"), F.col("g.cnt").alias("cnt")).where(F.col("cnt") > 0)
    histogram = gaps.groupBy(*PAIR, "gap").agg(F.sum("cnt").alias("cnt"))
    span = (whole_days(F.col("first_group_purchase_date"), F.col("last_group_purchase_date")) + 1)
    pairs = summary.select(*PAIR, F.col("group_purchase").alias("_n"), span.cast("long").alias("_s"))
    deviation = F.abs(F.col("gap") * F.col("_n") - F.col("_s")).cast("decimal(38,0)") * F.col("cnt")
    totals = histogram.join(pairs, PAIR).groupBy(*PAIR, "_n", "_s").agg(F.sum(deviation).alias("_dev"))
    computed = totals.select(
        *PAIR, (F.col("_dev").cast("double")
                / ((F.col("_n") - 1) * F.col("_s")).cast("double")).alias("group_stability_index"))
    # Pairs with a single purchase have no gap and stability 0.
    return (summary.select(*PAIR).join(computed, PAIR, "left")
            .select(*PAIR, F.coalesce(F.col("group_stability_index"), F.lit(0.0)).alias("group_stability_index")))


def window_facts(window: DataFrame) -> DataFrame:
    """The window reduced to (customer, group, receipt) rows, computed once for all metrics."""
    return materialize(receipt_groups(window))


def customer_facts(window: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``receipt_groups`` of a window with all of a customer's rows in one partition.

    The lines move once, by customer. Whatever is grouped or ordered within a
    customer afterwards needs no further shuffle and no stored intermediate.
    """
    return receipt_groups(window.repartition("customer_id"), carried)


def with_visits(facts: DataFrame, grain: str = "transaction") -> DataFrame:
    """Add the customer's running visits: ``_upto`` this row's time, ``_before`` it, and ``_first_row`` of its receipt.

    All of the customer's rows count, NULL groups included; receipts of one
    instant count together.
    """
    customer = Window.partitionBy("customer_id")
    receipt = Window.partitionBy("customer_id", "transaction_datetime", "transaction_id").orderBy("group_id")
    rows = facts.withColumn("_first_row", F.row_number().over(receipt) == 1)
    visits = F.when(F.col("_first_row"), 1).otherwise(0).cast("long") if grain == "transaction" else _weight(grain)
    # A running total ordered by time includes every row of the same time.
    return (rows.withColumn("_visits", visits)
            .withColumn("_upto", F.sum("_visits").over(customer.orderBy("transaction_datetime")))
            .withColumn("_before", F.col("_upto") - F.sum("_visits").over(
                Window.partitionBy("customer_id", "transaction_datetime")))
            .drop("_visits"))


def with_gap_deviation(facts: DataFrame, grain: str = "transaction", seen: Column | None = None) -> DataFrame:
    """Add ``_deviation`` = |gap x n - S| of the pair's gap before this row (0 for its first purchase).

    n is the pair's purchases and S its whole days from first to last + 1. At line
    grain a receipt's further lines follow without a gap and add S each. With
    ``seen``, a condition on the time that holds for one period, only its rows
    count; the deviation of the others means nothing.
    """
    pair = Window.partitionBy(*PAIR)
    ts = F.col("transaction_datetime")
    seen = F.lit(True) if seen is None else seen
    gap = whole_days(F.lag(F.when(seen, ts)).over(pair.orderBy("transaction_datetime", "transaction_id")), ts)
    rows = (facts.withColumn("_gap", gap)
            .withColumn("_n", F.sum(F.when(seen, _weight(grain))).over(pair))
            .withColumn("_s", whole_days(F.min(F.when(seen, ts)).over(pair), F.max(F.when(seen, ts)).over(pair)) + 1))
    deviation = F.coalesce(F.abs(F.col("_gap") * F.col("_n") - F.col("_s")), F.lit(0)).cast("decimal(20,0)")
    repeated = (_weight(grain) - 1).cast("decimal(19,0)") * F.col("_s").cast("decimal(10,0)")
    return rows.withColumn("_deviation", deviation + repeated).drop("_gap", "_n", "_s")


def pair_indices(first: Column, last: Column, n: Column, visits: Column, deviation: Column,
                 fin: dt.datetime) -> tuple[Column, Column, Column]:
    """Churn, stability and affinity from a pair's first and last purchase, its ``n`` purchases,
    the customer's ``visits`` between them and the sum of ``with_gap_deviation``."""
    churn = whole_days(last, F.lit(fin).cast("timestamp_ntz")).cast("double") / group_frequency(first, last, n)
    # Pairs with a single purchase have no gap and stability 0.
    stability = F.when(n > 1, deviation.cast("double") / ((n - 1) * (whole_days(first, last) + 1)).cast("double")).otherwise(0.0)
    return churn, stability, n.cast("double") / visits.cast("double")


def with_pair_metrics(purchases: DataFrame, fin: dt.datetime, since: dt.datetime | None = None) -> DataFrame:
    """Add the metrics of a row's pair, over its purchases from ``since`` to ``fin``, to each row.

    They are those of ``group_metrics`` over that period, NULL for pairs without a
    purchase in it. ``purchases`` are ``customer_purchases`` of named groups with
    ``with_visits``. Rows of other times stay, so that several periods can be
    measured without moving or reading the lines again.
    """
    ts, pair = F.col("transaction_datetime"), Window.partitionBy(*PAIR)
    seen = ts <= F.lit(fin).cast("timestamp_ntz")
    if since is not None:
        seen = seen & (ts >= F.lit(since).cast("timestamp_ntz"))
    totals = {
        "_first": F.min(F.when(seen, ts)), "_last": F.max(F.when(seen, ts)), "_n": F.count_if(seen),
        "_upto_last": F.max(F.when(seen, F.col("_upto"))), "_before_first": F.min(F.when(seen, F.col("_before"))),
        "_total": F.sum(F.when(seen, F.col("_deviation"))),
        "_discounted": F.count_if(seen & (F.col("disc_lines") > 0)),
        "_min_rate": F.min(F.when(seen, F.col("min_pos_rate"))), "group_margin": F.sum(F.when(seen, F.col("margin"))),
    }
    rows = with_gap_deviation(purchases, seen=seen).withColumns({name: total.over(pair) for name, total in totals.items()})
    n = F.when(F.col("_n") > 0, F.col("_n"))
    churn, stability, affinity = pair_indices(F.col("_first"), F.col("_last"), n,
                                              F.col("_upto_last") - F.col("_before_first"), F.col("_total"), fin)
    return rows.withColumns({
        "group_affinity_index": affinity, "group_churn_rate": churn, "group_stability_index": F.when(n > 0, stability),
        "group_discount_share": F.col("_discounted").cast("double") / n.cast("double"),
        "group_minimum_discount": F.when(n > 0, F.coalesce(F.col("_min_rate"), F.lit(0).cast("decimal(38,18)"))),
    }).drop("_deviation", *(name for name in totals if name.startswith("_")))


def pair_metrics(facts: DataFrame, fin: dt.datetime, grain: str = "transaction",
                 margin: MarginRule = MarginByPeriod(), more: dict[str, Column] | None = None) -> DataFrame:
    """``pair_summary`` with affinity and stability, from ``customer_facts`` in one pass."""
    rows = with_gap_deviation(facts if "_upto" in facts.columns else with_visits(facts, grain), grain)
    summary = pair_summary(rows, fin, grain, margin, {
        "_visits": F.max("_upto") - F.min("_before"), "_deviation": F.sum("_deviation"), **(more or {})})
    _, stability, affinity = pair_indices(
        F.col("first_group_purchase_date"), F.col("last_group_purchase_date"), F.col("group_purchase"),
        F.col("_visits"), F.col("_deviation"), fin)
    return summary.withColumns({"group_affinity_index": affinity, "group_stability_index": stability}).drop("_visits", "_deviation")


def demand_indices(window: DataFrame, fin: dt.datetime, grain: str = "transaction") -> DataFrame:
    """Affinity, churn and stability of every pair side by side."""
    return pair_metrics(customer_facts(window), fin, grain).select(
        *PAIR, "group_affinity_index", "group_churn_rate", "group_stability_index")


def group_metrics(window: DataFrame | None, fin: dt.datetime, grain: str = "transaction",
                  margin: MarginRule = MarginByPeriod(), with_purchases: bool = False,
                  facts: DataFrame | None = None, more: dict[str, Column] | None = None) -> DataFrame:
    """The full nine-column group metrics (ten with ``with_purchases``).

    A missing minimum or average discount becomes 0; a pair without a line
    in the margin rule has NULL margin. Pass ``facts`` (from ``customer_facts``)
    to add columns to them first; ``more`` names aggregates of these for each pair.
    """
    facts = facts if facts is not None else customer_facts(window)
    return pair_metrics(facts, fin, grain, margin, more).select(
        *PAIR, *(["group_purchase"] if with_purchases else []),
        "group_affinity_index", "group_churn_rate", "group_stability_index", "group_margin",
        "group_discount_share",
        F.coalesce(F.col("group_minimum_discount"), F.lit(0).cast("decimal(38,18)")).alias("group_minimum_discount"),
        F.coalesce(F.col("group_average_discount"), F.lit(0.0)).alias("group_average_discount"),
        *(more or {}))
