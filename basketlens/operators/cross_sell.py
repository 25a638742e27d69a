"""Cross-sell offers: a discount on the highest-margin SKU of groups a customer buys irregularly.

Candidate groups have low churn, low stability (irregular purchases) and at
least one purchase at the customer's primary store. Per customer the first
``count_groups`` candidates are kept (by group id, or by affinity). For each,
the offered SKU is the one the customer already bought there with the largest
unit margin, and the discount must be fundable from that margin.

One pass over each customer's lines finds the candidates and reduces their
purchases to one row per (customer, group, store, SKU) with counts; every later
step, the lookup of unit margins included, works on those few rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import fractional_days
from basketlens.operators.basis import line_discount_rate, margin_of, priced_catalog, with_receipts
from basketlens.operators.groups import with_pair_metrics, with_visits
from basketlens.operators.history import PAIR, named_pairs
from basketlens.operators.reuse import materialize
from basketlens.sources.tables import RetailTables


def _all_purchases(tables: RetailTables) -> DataFrame:
    """``customer_purchases`` with the lines that have no price, whose receipts are visits too."""
    discounted = F.col("sku_discount") > 0
    lines = with_receipts(tables.receipt_lines.select(
        "transaction_id", "sku_id", "sku_amount", "sku_summ_paid", discounted.alias("_discounted"),
        F.when(discounted, line_discount_rate()).alias("_rate")), tables)
    prices = priced_catalog(tables).select(
        "transaction_store_id", "sku_id", "group_id", "sku_purchase_price", F.lit(True).alias("_priced"))
    margin = margin_of(F.col("sku_summ_paid"), F.col("sku_amount") * F.col("sku_purchase_price"))
    customer, ts = Window.partitionBy("customer_id"), F.col("transaction_datetime")
    newest = F.max(F.struct("transaction_datetime", "transaction_store_id")).over(customer)
    visit = F.dense_rank().over(customer.orderBy("transaction_datetime", "transaction_id"))
    return (lines.join(prices, ["transaction_store_id", "sku_id"], "left")
            .select("customer_id", "transaction_datetime", "transaction_id", "transaction_store_id", "transaction_summ",
                    "group_id", "_priced", "sku_id", "_discounted", "_rate", margin.alias("_margin"))
            .repartition("customer_id")
            .groupBy("customer_id", "transaction_datetime", "transaction_id", "transaction_store_id", "group_id", "_priced")
            .agg(F.max("transaction_summ").alias("transaction_summ"), F.count_if("_discounted").alias("disc_lines"),
                 F.min("_rate").alias("min_pos_rate"), F.sum("_margin").alias("margin"), F.collect_list("sku_id").alias("skus"))
            .withColumn("at_primary", F.col("transaction_store_id") == newest["transaction_store_id"])
            .withColumn("_visit", visit)
            .withColumn("customer_frequency", fractional_days(F.min(ts).over(customer), F.max(ts).over(customer))
                        / F.max("_visit").over(customer).cast("double")))


def customer_purchases(tables: RetailTables) -> DataFrame:
    """(customer, receipt, group) rows of the priced lines with their SKUs, all of a customer's in one partition.

    One shuffle brings the lines of a customer together. Lines without a price come
    along until the primary store and ``customer_frequency`` (days per visit) are
    known, since their receipts are visits too. ``skus`` has an entry for each priced line.
    """
    return _all_purchases(tables).where(F.col("_priced")).drop("_priced", "_visit")


def purchases_and_totals(tables: RetailTables) -> DataFrame:
    """``customer_purchases`` and one more row for each customer, whose ``totals`` are those of ``summary_from_totals``.

    That row has no receipt, time or group, and ``totals`` is NULL in all others.
    Customers whose lines all lack a price have only that row.
    """
    customer, ts = Window.partitionBy("customer_id"), F.col("transaction_datetime")
    in_order = customer.orderBy("transaction_datetime", "transaction_id")
    new_receipt = ~F.lag("transaction_id").over(in_order).eqNullSafe(F.col("transaction_id"))
    rows = (_all_purchases(tables).withColumn("_summ", F.when(new_receipt, F.col("transaction_summ")))
            .withColumn("_first_row", F.row_number().over(in_order) == 1))
    totals = F.struct(
        F.sum("_summ").over(customer).alias("_summ"), F.max("_visit").over(customer).alias("_n"),
        F.min(ts).over(customer).alias("_first"), F.max(ts).over(customer).alias("_last"),
        F.max(F.when(F.col("at_primary"), F.col("transaction_store_id"))).over(customer).alias("customer_primary_store"))
    kinds = F.array_compact(F.array(F.when(F.col("_priced"), F.lit(False)), F.when(F.col("_first_row"), F.lit(True))))
    rows = rows.withColumn("totals", totals).withColumn("_is_total", F.explode(kinds))
    return rows.withColumns({
        "totals": F.when(F.col("_is_total"), F.col("totals")),
        **{c: F.when(~F.col("_is_total"), F.col(c)) for c in ("transaction_id", "transaction_datetime", "group_id", "skus")},
    }).drop("_priced", "_visit", "_summ", "_first_row", "_is_total")


def with_candidates(purchases: DataFrame, fin: dt.datetime, max_churn_index: float = 3,
                    max_stability_index: float = 0.5) -> DataFrame:
    """``customer_purchases`` of named groups with their metrics up to ``fin``, and whether the pair is a ``candidate``."""
    rows = with_pair_metrics(purchases, fin)
    present = F.max("at_primary").over(Window.partitionBy(*PAIR))
    return rows.withColumn("candidate", F.coalesce(
        present & (F.col("group_churn_rate") <= F.lit(float(max_churn_index)))
        & (F.col("group_stability_index") < F.lit(float(max_stability_index))), F.lit(False)))


def with_unit_margins(skus: DataFrame, tables: RetailTables) -> DataFrame:
    """Add the largest unit margin and fundable share of each SKU at its store.

    The prices are looked up for the few SKUs of candidates, not carried along with every line.
    """
    margin = F.col("sku_retail_price") - F.col("sku_purchase_price")
    prices = priced_catalog(tables).groupBy("transaction_store_id", "sku_id").agg(
        F.max(margin).alias("max_margin"),
        F.max(F.when(F.col("sku_retail_price") > 0, margin / F.col("sku_retail_price"))).alias("max_margin_ratio"))
    return skus.join(prices, ["transaction_store_id", "sku_id"])


def candidate_skus(tables: RetailTables, max_churn_index: float = 3, max_stability_index: float = 0.5) -> DataFrame:
    """What was bought of each candidate pair: a row for each (customer, group, store, SKU).

    ``rows`` counts the priced lines; ``max_margin`` is the largest unit margin and
    ``max_margin_ratio`` the largest fundable share (retail - purchase) / retail over
    rows with retail > 0. Churn, stability, affinity and the smallest discount
    are those of the default ``group_metrics``, up to the analysis date; purchases
    count whatever their date.
    """
    purchases = named_pairs(with_visits(customer_purchases(tables)))
    rows = with_candidates(purchases, tables.analysis_moment(), max_churn_index, max_stability_index)
    keys = [*PAIR, "transaction_store_id", "at_primary", "group_affinity_index", "group_minimum_discount"]
    skus = (rows.where(F.col("candidate")).select(*keys, F.explode("skus").alias("sku_id"))
            .groupBy(*keys, "sku_id").agg(F.count(F.lit(1)).alias("rows")))
    return with_unit_margins(skus, tables)


def candidate_groups(skus: DataFrame) -> DataFrame:
    """The pairs of ``candidate_skus``: low churn, irregular purchases and one at the primary store."""
    return skus.select(*PAIR, "group_affinity_index", "group_minimum_discount").distinct()


def rank_candidates(candidates: DataFrame, count_groups: int = 5, rank_by: str = "group_id") -> DataFrame:
    """Number each customer's candidates and keep the first ``count_groups``."""
    if rank_by == "group_id":
        order = [F.col("group_id").asc()]
    elif rank_by == "affinity":
        order = [F.col("group_affinity_index").desc(), F.col("group_id").asc()]
    else:
        raise ValueError(f"unknown rank_by {rank_by!r}")
    w = Window.partitionBy("customer_id").orderBy(*order)
    return candidates.withColumn("group_rank", F.row_number().over(w)).where(F.col("group_rank") <= count_groups)


def best_skus(at_primary: DataFrame, products: DataFrame) -> DataFrame:
    """Per pair, the SKU bought at the primary store with the largest unit margin (smallest id on ties)."""
    per_sku = at_primary.groupBy(*PAIR, "sku_id").agg(
        F.max("max_margin").alias("sku_margin"), F.sum("rows").alias("_k_sku"),
        F.max("max_margin_ratio").alias("_ratio"))
    best = per_sku.groupBy(*PAIR).agg(
        F.max_by("sku_id", F.struct(F.col("sku_margin"), -F.col("sku_id"))).alias("sku_id"),
        F.max("sku_margin").alias("sku_margin"),
        F.sum("_k_sku").alias("k"),
        F.max("_ratio").alias("max_margin_ratio"))
    names = products.select("sku_id", "sku_name")
    return best.join(names, "sku_id", "left")


def share_parts(candidates: DataFrame, best: DataFrame, counts: DataFrame, products: DataFrame) -> DataFrame:
    """Per candidate pair: k (rows at the primary store), t (rows at any store), m_name and m_id."""
    names = products.select("sku_id", F.col("sku_name").alias("_name"))
    per_pair_sku = counts.groupBy(*PAIR, "sku_id").agg(F.sum("rows").alias("_rows")).join(names, "sku_id", "left")
    chosen = candidates.select(*PAIR).join(best.select(*PAIR, "k", F.col("sku_id").alias("_best_id"),
                                                       F.col("sku_name").alias("_best_name")), PAIR)
    return (per_pair_sku.join(chosen, PAIR)
            .groupBy(*PAIR, "k")
            .agg(F.sum("_rows").alias("t"),
                 F.sum(F.when(F.col("_name") == F.col("_best_name"), F.col("_rows")).otherwise(0)).alias("m_name"),
                 F.sum(F.when(F.col("sku_id") == F.col("_best_id"), F.col("_rows")).otherwise(0)).alias("m_id")))


def sku_share(parts: DataFrame, max_sku_share: float = 100) -> DataFrame:
    """One row: sum(k*m) / sum(k*t) over candidate pairs and whether it is below the limit."""
    k = F.col("k").cast("decimal(19,0)")  # products of two row counts do not fit a bigint at scale
    share = (F.sum(k * F.col("m_name").cast("decimal(18,0)")).cast("double")
             / F.sum(k * F.col("t").cast("decimal(18,0)")).cast("double"))
    return parts.agg(share.alias("sku_share")).select(
        "sku_share", (F.col("sku_share") < F.lit(float(max_sku_share))).alias("passes"))


def cross_sell_discount(rows: DataFrame, allow_margin_share: float = 30) -> DataFrame:
    """Funded flag and discount per pair from its best-SKU row.

    Funded when some candidate row has (retail - purchase) x share / 100 / retail
    >= 1.05 x the smallest discount; the discount is round(105 x rate), or 5 when 0.
    """
    d = F.coalesce(F.col("group_minimum_discount"), F.lit(0).cast("decimal(38,18)"))
    share = F.lit(Decimal(str(allow_margin_share)))
    funded = F.coalesce(F.col("max_margin_ratio") * share / 100 >= d * Decimal("1.05"), F.lit(False))
    depth = F.round(d * 105).cast("int")
    return rows.withColumn("funded", funded).withColumn(
        "offer_discount_depth", F.when(depth == 0, F.lit(5)).otherwise(depth))


def cross_sell_parts(tables: RetailTables, max_churn_index: float = 3, max_stability_index: float = 0.5,
                     skus: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Candidate pairs, their best SKUs and their ``candidate_skus``, which can be given as ``skus``."""
    skus = materialize(skus if skus is not None else candidate_skus(tables, max_churn_index, max_stability_index))
    return candidate_groups(skus), best_skus(skus.where(F.col("at_primary")), tables.products), skus


def offer_cross_sell(tables: RetailTables, count_groups: int = 5, max_churn_index: float = 3,
                     max_stability_index: float = 0.5, max_sku_share: float = 100,
                     allow_margin_share: float = 30, rank_by: str = "group_id",
                     share_scope: str = "global", skus: DataFrame | None = None) -> DataFrame:
    """Distinct (customer, SKU name, discount) cross-sell offers.

    A group cut by rank is not replaced by a later one, and an unfunded group
    still uses its place. ``share_scope="global"`` tests one chain-wide share
    of purchases already going to the chosen SKUs (by name); ``"pair"`` tests
    each pair's own share (by SKU id). Pass ``candidate_skus`` as ``skus`` when they
    are already computed with the same limits.
    """
    candidates, best, counts = cross_sell_parts(tables, max_churn_index, max_stability_index, skus)
    parts = share_parts(candidates, best, counts, tables.products)
    kept = rank_candidates(candidates, count_groups, rank_by)
    rows = cross_sell_discount(kept.join(best.drop("k"), PAIR), allow_margin_share).where(F.col("funded"))
    if share_scope == "global":
        # One aggregate row decides whether any offer survives the chain-wide share test.
        if not sku_share(parts, max_sku_share).first()["passes"]:
            rows = rows.where(F.lit(False))
    elif share_scope == "pair":
        ok = parts.where(F.col("m_id") * 100 < F.lit(float(max_sku_share)) * F.col("t")).select(*PAIR)
        rows = rows.join(ok, PAIR, "left_semi")
    else:
        raise ValueError(f"unknown share_scope {share_scope!r}")
    return rows.select("customer_id", "sku_name", "offer_discount_depth").distinct()
