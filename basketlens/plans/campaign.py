"""Campaign-level jobs: the combined offer table and stored analysis windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators import basis, cross_sell, history, offers, windows
from basketlens.operators.customers import summary_from_totals
from basketlens.operators.groups import with_pair_metrics, with_visits
from basketlens.operators.reuse import materialize
from basketlens.sources import store
from basketlens.sources.tables import RetailTables

CAMPAIGN_COLUMNS = [
    ("customer_id", "bigint"), ("offer_type", "string"), ("group_name", "string"), ("sku_name", "string"),
    ("offer_discount_depth", "decimal(10,4)"), ("required_check_measure", "decimal(38,4)"),
    ("required_transactions_count", "bigint"), ("start_date", "timestamp_ntz"), ("end_date", "timestamp_ntz"),
]


def _conform(df: DataFrame, offer_type: str) -> DataFrame:
    cols = []
    for name, kind in CAMPAIGN_COLUMNS:
        if name == "offer_type":
            cols.append(F.lit(offer_type).alias(name))
        elif name in df.columns:
            cols.append(F.col(name).cast(kind).alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def _offer_basis(tables: RetailTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the offers are chosen from: metrics of the groups that can carry one, and the cross-sell candidates' SKUs.

    Each customer's totals for the profile come third. The lines are read and moved once for all. Average-check offers measure the
    clamped default period and cross-sell offers all purchases up to the analysis
    date, so each pair is measured twice where its rows lie.
    """
    moment = tables.analysis_moment()
    start, fin = windows.clamp_period(tables, dt.datetime(2010, 1, 1), None)
    seen = F.col("transaction_datetime").between(F.lit(start).cast("timestamp_ntz"), F.lit(fin).cast("timestamp_ntz"))
    purchases = offers.with_check_target(with_visits(cross_sell.purchases_and_totals(tables)), seen=seen)
    has_totals = F.col("totals").isNotNull()
    found = cross_sell.with_candidates(purchases.where(F.col("group_id").isNotNull() | has_totals), moment)
    sku_keys = ["transaction_store_id", "at_primary", "group_affinity_index", "group_minimum_discount"]
    candidate = F.col("candidate")
    found = found.withColumn("_candidate", F.when(candidate, F.struct(*sku_keys)))
    carried = F.struct("group_affinity_index", "group_churn_rate", "group_discount_share", "group_minimum_discount",
                       "group_margin", "required_check_measure", "customer_frequency")
    rows = (with_pair_metrics(found, fin, since=start)
            .withColumn("_carrier", F.when(offers.can_carry_offer(), carried))
            .where(candidate | F.col("_carrier").isNotNull() | has_totals)
            .select(*history.PAIR, "_candidate", "_carrier", "totals", F.explode_outer(F.when(candidate, F.col("skus"))).alias("sku_id")))
    stored = materialize(rows.groupBy(*history.PAIR, "_candidate", "_carrier", "totals", "sku_id").agg(F.count(F.lit(1)).alias("rows")))
    groups = stored.where(F.col("_carrier").isNotNull()).select(*history.PAIR, "_carrier.*").distinct()
    skus = stored.where(F.col("_candidate").isNotNull()).select(*history.PAIR, "_candidate.*", "sku_id", "rows")
    return groups, cross_sell.with_unit_margins(skus, tables), stored.where(has_totals).select("customer_id", "totals.*")


def offers_and_summary(tables: RetailTables) -> tuple[DataFrame, DataFrame]:
    """``personal_offers`` and the ``customer_summary`` of all customers, from one reading of the lines."""
    groups, skus, totals = _offer_basis(tables)
    average_check = materialize(offers.offer_average_check(tables, groups=groups))
    visits = offers.offer_visit_frequency(tables, average_check_offers=average_check,
                                          summary=groups.select("customer_id", "customer_frequency").distinct())
    campaign = (_conform(average_check, "average_check")
                .unionByName(_conform(visits, "visit_frequency"))
                .unionByName(_conform(cross_sell.offer_cross_sell(tables, skus=skus), "cross_sell")))
    return campaign, summary_from_totals(totals, tables.analysis_moment())


def personal_offers(tables: RetailTables) -> DataFrame:
    """All three kinds of offers, default parameters, in one table with an ``offer_type`` column."""
    return offers_and_summary(tables)[0]


def write_campaign(campaign: DataFrame, folder: str) -> int:
    """Commit the campaign table as one new version, replacing the previous campaign for readers."""
    return store.publish(campaign, folder)


def snapshot_window(tables: RetailTables, folder: str | None = None, kind: str = "period",
                    start: dt.datetime | None = dt.datetime(1980, 1, 1),
                    end: dt.datetime | None = dt.datetime(2050, 1, 1), n: int | None = None) -> DataFrame:
    """Store a window's sales lines and periods for later jobs; returns the periods.

    With ``folder``, the lines go to ``<folder>/lines`` and the periods to
    ``<folder>/periods``, each as a new committed version; a failed run
    leaves the previous snapshot readable. The periods are computed from
    the stored lines, so both describe the same rows. ``kind="count"`` takes each
    customer's newest ``n`` receipts, all of them by default.
    """
    lines = basis.sales_lines(tables)
    if kind == "period":
        window = windows.lines_in_period(lines, start, end)
    elif kind == "count":
        window = lines if n is None else windows.lines_last_n(lines, n)
    else:
        raise ValueError(f"unknown window kind {kind!r}")
    if folder is None:
        return history.periods(window)
    spark = tables.receipts.sparkSession
    store.publish(window, f"{folder.rstrip('/')}/lines")
    stored = store.read_current(spark, f"{folder.rstrip('/')}/lines")
    result = history.periods(stored)
    store.publish(result, f"{folder.rstrip('/')}/periods")
    return store.read_current(spark, f"{folder.rstrip('/')}/periods")
