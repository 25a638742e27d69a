"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each reads the tables it needs
from ``<root>/<table>.parquet`` and returns a lazy DataFrame with default
parameters; the operator modules hold the parameterised forms.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from basketlens.operators import backtest, basis, baskets, cohorts, contacts, costing, cross_sell, customers as cust, demand, forecast, \
    groups as grp, history, households as homes, mailing, offers, price_response as pricing, quality, segments, windows
from basketlens.operators.groups import MarginLastN
from basketlens.operators.reuse import materialize
from basketlens.plans import campaign, forgetting, loading, merge
from basketlens.session import checkpoint_root
from basketlens.sources import export, feeds, store, textfiles
from basketlens.sources.tables import FEED_SCHEMA, SCHEMAS, RetailTables, read_feed, read_price_history, read_tables, table_path
from basketlens.streaming import ingest, metrics
from basketlens.streaming import offers as stream_offers


def _tables(spark: SparkSession, root: str) -> RetailTables:
    return read_tables(spark, root)


def _default_window(t: RetailTables) -> tuple[DataFrame, dt.datetime]:
    fin = t.analysis_moment()
    return windows.lines_in_period(basis.measured_lines(t), None, fin), fin


def _job_folder(spark: SparkSession, job: str, tables: str) -> str:
    """The folder where ``job`` keeps its results and state for the tables in the folder ``tables``.

    It is the same on every run in the cluster's shared checkpoint folder, so a
    rerun replaces the previous result, skips files already applied and resumes
    streams where they stopped.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return f"{root.rstrip('/')}/basketlens/{job}/{hashlib.sha256(tables.rstrip('/').encode()).hexdigest()[:16]}"


def _new_version(spark: SparkSession, folder: str) -> str:
    return store.version_path(folder, store.next_version(spark, folder))


def _register(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


# Fact rows and windows ----------------------------------------------------

def customer_lines(spark: SparkSession, root: str) -> DataFrame:
    return basis.customer_lines(_tables(spark, root))


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return basis.sales_lines(_tables(spark, root))


def priced_lines(spark: SparkSession, root: str) -> DataFrame:
    return basis.priced_lines(_tables(spark, root))


def lines_in_period(spark: SparkSession, root: str) -> DataFrame:
    return windows.lines_in_period(basis.sales_lines(_tables(spark, root)),
                                   windows.DEFAULT_PERIOD_START, windows.DEFAULT_PERIOD_END)


def lines_last_n(spark: SparkSession, root: str) -> DataFrame:
    return windows.lines_last_n(basis.sales_lines(_tables(spark, root)), 10)


def customer_recent_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    first = basis.sales_lines(t).agg(F.min("customer_id")).first()[0]
    return windows.customer_recent_lines(t, first if first is not None else -1, 5)


def clamped_period(spark: SparkSession, root: str) -> DataFrame:
    return windows.clamped_period(_tables(spark, root))


# History and periods --------------------------------------------------------

def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history spend and cost per customer, receipt and group; also a SQL view."""
    return _register(history.purchase_history(basis.sales_lines(_tables(spark, root))), "purchase_history")


def transaction_min_discount(spark: SparkSession, root: str) -> DataFrame:
    window, _ = _default_window(_tables(spark, root))
    return history.transaction_min_discount(window)


def group_purchase_span(spark: SparkSession, root: str) -> DataFrame:
    window, _ = _default_window(_tables(spark, root))
    return history.group_purchase_span(window)


def periods(spark: SparkSession, root: str) -> DataFrame:
    window, _ = _default_window(_tables(spark, root))
    return history.periods(window)


def periods_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    window, _ = _default_window(_tables(spark, root))
    return history.periods_by_transaction(window)


# Group metrics ----------------------------------------------------------------

def group_affinity(spark: SparkSession, root: str) -> DataFrame:
    window, fin = _default_window(_tables(spark, root))
    facts = grp.window_facts(window)
    return grp.affinity(grp.pair_summary(facts, fin), facts)


def group_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    window, fin = _default_window(_tables(spark, root))
    return grp.pair_summary(history.receipt_groups(window), fin).select(*history.PAIR, "group_churn_rate")


def group_stability(spark: SparkSession, root: str) -> DataFrame:
    window, fin = _default_window(_tables(spark, root))
    facts = grp.window_facts(window)
    return grp.stability(grp.pair_summary(facts, fin), facts)


def group_demand_indices(spark: SparkSession, root: str) -> DataFrame:
    window, fin = _default_window(_tables(spark, root))
    return grp.demand_indices(window, fin)


def group_margin_by_period(spark: SparkSession, root: str) -> DataFrame:
    window, fin = _default_window(_tables(spark, root))
    return grp.pair_summary(history.receipt_groups(window), fin, margin=grp.MarginByPeriod(100051)).select(*history.PAIR, "group_margin")


def group_margin_last_n(spark: SparkSession, root: str) -> DataFrame:
    window, fin = _default_window(_tables(spark, root))
    return grp.pair_summary(history.receipt_groups(window), fin, margin=MarginLastN(1000)).select(*history.PAIR, "group_margin")


def group_margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Margin of each pair's newest ten purchases beside that of its earlier ones."""
    window, _ = _default_window(_tables(spark, root))
    return grp.margin_trend(window)


def group_discount_share(spark: SparkSession, root: str) -> DataFrame:
    window, fin = _default_window(_tables(spark, root))
    return grp.pair_summary(history.receipt_groups(window), fin).select(*history.PAIR, "group_discount_share")


def group_min_discount(spark: SparkSession, root: str) -> DataFrame:
    window, fin = _default_window(_tables(spark, root))
    return grp.pair_summary(history.receipt_groups(window), fin).select(*history.PAIR, "group_minimum_discount")


def group_average_discount(spark: SparkSession, root: str) -> DataFrame:
    window, fin = _default_window(_tables(spark, root))
    return grp.pair_summary(history.receipt_groups(window), fin).select(*history.PAIR, "group_average_discount")


def groups(spark: SparkSession, root: str) -> DataFrame:
    """Full group metrics over the default window; also a SQL view."""
    window, fin = _default_window(_tables(spark, root))
    return _register(grp.group_metrics(window, fin), "groups")


def groups_last_n(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    fin = t.analysis_moment()
    window = windows.lines_last_n(basis.measured_lines(t), 10)
    return grp.group_metrics(None, fin, margin=grp.MarginOverWindow(), facts=history.receipt_groups(window, ()))


def groups_line_grain(spark: SparkSession, root: str) -> DataFrame:
    window, fin = _default_window(_tables(spark, root))
    return grp.group_metrics(window, fin, grain="line", with_purchases=True)


# Customers ------------------------------------------------------------------

def _summary(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_summary(_tables(spark, root))


def customer_average_check(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root).select("customer_id", "customer_average_check")


def customer_frequency(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root).select("customer_id", "customer_frequency")


def customer_inactive_period(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root).select("customer_id", "customer_inactive_period")


def customer_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root).select("customer_id", "customer_churn_rate")


def average_check_segment(spark: SparkSession, root: str) -> DataFrame:
    return cust.with_check_segment(_summary(spark, root)).select(
        "customer_id", "customer_average_check", "customer_average_check_segment")


def frequency_segment(spark: SparkSession, root: str) -> DataFrame:
    return cust.with_frequency_segment(_summary(spark, root)).select(
        "customer_id", "customer_frequency", "customer_frequency_segment")


def churn_segment(spark: SparkSession, root: str) -> DataFrame:
    from basketlens.functions.rules import churn_label

    return _summary(spark, root).select(
        "customer_id", "customer_churn_rate", churn_label(F.col("customer_churn_rate")).alias("customer_churn_segment"))


def customer_segment(spark: SparkSession, root: str) -> DataFrame:
    return cust.customers(_tables(spark, root)).select("customer_id", "customer_segment")


def customer_primary_store(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root).select("customer_id", "customer_primary_store")


def customer_primary_store_loyalty(spark: SparkSession, root: str) -> DataFrame:
    return cust.primary_store_by_loyalty(basis.customer_visits(_tables(spark, root)))


def customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten-column customer profile; also a SQL view."""
    return _register(cust.customers(_tables(spark, root)), "customers")


def customers_line_grain(spark: SparkSession, root: str) -> DataFrame:
    return cust.customers(_tables(spark, root), grain="line")


# Offers ---------------------------------------------------------------------

def _default_groups(t: RetailTables) -> DataFrame:
    return offers.default_groups(t)


def target_average_check(spark: SparkSession, root: str) -> DataFrame:
    window, _ = _default_window(_tables(spark, root))
    return offers.target_average_check(window)


def offer_eligible_groups(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return offers.eligible_groups(_default_groups(t), t.sku_groups).select("customer_id", "group_id", "group_name")


def offer_discount_depth(spark: SparkSession, root: str) -> DataFrame:
    return offers.offer_discount_depth(_default_groups(_tables(spark, root)))


def offer_reward_group(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return offers.reward_groups(_default_groups(t), t.sku_groups)


def offer_average_check(spark: SparkSession, root: str) -> DataFrame:
    return offers.offer_average_check(_tables(spark, root))


def offer_average_check_last_n(spark: SparkSession, root: str) -> DataFrame:
    return offers.offer_average_check(_tables(spark, root), window_kind="count", tr_num=100)


def offer_average_check_capped(spark: SparkSession, root: str) -> DataFrame:
    return offers.offer_average_check(_tables(spark, root), margin_cap=100)


def target_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    return offers.target_transaction_count(_tables(spark, root))


def offer_visit_frequency(spark: SparkSession, root: str) -> DataFrame:
    return offers.offer_visit_frequency(_tables(spark, root))


# Cross-sell -----------------------------------------------------------------

def cross_sell_groups(spark: SparkSession, root: str) -> DataFrame:
    candidates = cross_sell.candidate_groups(cross_sell.candidate_skus(_tables(spark, root)))
    return cross_sell.rank_candidates(candidates).select("customer_id", "group_id", "group_rank")


def cross_sell_best_sku(spark: SparkSession, root: str) -> DataFrame:
    candidates, best, _ = cross_sell.cross_sell_parts(_tables(spark, root))
    kept = cross_sell.rank_candidates(candidates).select(*history.PAIR)
    return best.join(kept, history.PAIR).select("customer_id", "group_id", "sku_id", "sku_name", "sku_margin")


def cross_sell_sku_share(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    candidates, best, counts = cross_sell.cross_sell_parts(t)
    return cross_sell.sku_share(cross_sell.share_parts(candidates, best, counts, t.products))


def cross_sell_discount(spark: SparkSession, root: str) -> DataFrame:
    candidates, best, _ = cross_sell.cross_sell_parts(_tables(spark, root))
    kept = cross_sell.rank_candidates(candidates)
    return (cross_sell.cross_sell_discount(kept.join(best.drop("k"), history.PAIR))
            .select("customer_id", "group_id", "funded", "offer_discount_depth"))


def offer_cross_sell(spark: SparkSession, root: str) -> DataFrame:
    return cross_sell.offer_cross_sell(_tables(spark, root))


def offer_cross_sell_by_affinity(spark: SparkSession, root: str) -> DataFrame:
    return cross_sell.offer_cross_sell(_tables(spark, root), rank_by="affinity")


def offer_cross_sell_pair_share(spark: SparkSession, root: str) -> DataFrame:
    return cross_sell.offer_cross_sell(_tables(spark, root), share_scope="pair")


# Products and prices ----------------------------------------------------------

def basket_rules(spark: SparkSession, root: str) -> DataFrame:
    """Products that sell together in at least five baskets."""
    return baskets.basket_rules(_tables(spark, root).receipt_lines)


def store_margin_dated(spark: SparkSession, root: str) -> DataFrame:
    """Monthly margin per store and group at the purchase prices in force."""
    t = _tables(spark, root)
    return costing.store_margin_dated(t.receipts, t.receipt_lines, t.products, read_price_history(spark, root))


def price_response(spark: SparkSession, root: str) -> DataFrame:
    """Units sold in the four weeks before and after lasting price changes."""
    t = _tables(spark, root)
    return pricing.price_response(t.receipts, t.receipt_lines, t.products, read_price_history(spark, root), t.analysis_moment())


# Forecasts --------------------------------------------------------------------

def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """What each store will sell of each group in the next four weeks; the error over the last four is stored beside it."""
    t = _tables(spark, root)
    folder = _job_folder(spark, "demand_forecast", root)
    store.publish(demand.demand_forecast(t.receipts, t.receipt_lines, t.products, t.analysis_moment()), folder)
    found = store.read_current(spark, folder)
    store.publish(demand.backtest_error(found), f"{folder}/_backtest")
    return found.drop("previous_units")


def churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Who will buy again within 90 days; the error of the last 90 days' forecast is stored beside it."""
    folder = _job_folder(spark, "churn_forecast", root)
    store.publish(forecast.churn_forecast(_tables(spark, root)), folder)
    found = store.read_current(spark, folder)
    store.publish(forecast.backtest_error(found), f"{folder}/_backtest")
    return found


# Customer reports -----------------------------------------------------------

def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month still buy in later months."""
    return cohorts.cohort_retention(_tables(spark, root))


def households(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped by shared e-mails and phones."""
    return homes.households(_tables(spark, root).personal_info)


def forget_customers(spark: SparkSession, root: str) -> DataFrame:
    """Writes the customer tables anew without customers whose last receipt is three years old."""
    return forgetting.forget_customers(_tables(spark, root), read_feed(spark, root), _job_folder(spark, "forget_customers", root))


# Segment reports ------------------------------------------------------------

def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_summary(cust.customers(_tables(spark, root)))


def segment_transitions(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_transitions(_tables(spark, root))


def approx_segment_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    return segments.approx_segment_cutoffs(cust.customer_summary(_tables(spark, root)))


# Data quality -----------------------------------------------------------------

def validate_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_names(_tables(spark, root).personal_info)


def validate_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_emails(_tables(spark, root).personal_info)


def validate_phones(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_phones(_tables(spark, root).personal_info)


def validate_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_values(_tables(spark, root))


def validate_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_unique_keys(_tables(spark, root))


def validate_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_references(_tables(spark, root))


def validate_all(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The data-quality report, also committed as a table under the session's checkpoint folder.

    With ``strict`` any violation raises ``ValidationError`` after the report is stored.
    """
    report = quality.validate_all(_tables(spark, root))
    folder = _job_folder(spark, "validate_all", root)
    store.publish(report, folder)
    stored = store.read_current(spark, folder)
    if strict:
        loading.fail_on_violations(stored)
    return stored


def repair_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Customers with repaired contacts, committed with a quarantine of the values that can't be repaired."""
    people = _tables(spark, root).personal_info
    folder = _job_folder(spark, "repair_contacts", root)
    store.publish(contacts.rejected_contacts(people), f"{folder}/_quarantine")
    store.publish(contacts.repair_contacts(people), folder)
    return store.read_current(spark, folder)


def reconcile_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts whose stored total doesn't match their lines."""
    t = _tables(spark, root)
    return quality.reconcile_receipts(t.receipts, t.receipt_lines)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.assign_ids(_tables(spark, root).personal_info)


def unpriced_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.unpriced_lines(_tables(spark, root))


def duplicate_prices(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_prices(_tables(spark, root).store_prices)


def dedupe_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated receipts, committed with a quarantine of conflicting ids' rows."""
    receipts = _tables(spark, root).receipts
    folder = _job_folder(spark, "dedupe_receipts", root)
    store.publish(quality.conflicting_receipts(receipts), f"{folder}/_quarantine")
    store.publish(quality.dedupe_receipts(receipts), folder)
    return store.read_current(spark, folder)


# Loading ------------------------------------------------------------------------

def load_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Strict load; raises ``ValidationError`` when any rule is violated."""
    return loading.load_dataset(spark, root)


def load_text_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Moves all tables through tab-separated text files, registers what is read back and measures its columns."""
    folder = _new_version(spark, _job_folder(spark, "load_text_dataset", root))
    for name, df in _tables(spark, root).items():
        textfiles.write_tsv(df, f"{folder}/{name}")
    return loading.column_profile(loading.load_text_tables(spark, folder))


def clean_load(spark: SparkSession, root: str) -> DataFrame:
    return loading.clean_load(spark, root, out=_new_version(spark, _job_folder(spark, "clean_load", root)))


# Feeds, exports and merges ------------------------------------------------------

def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root)


def _import(spark: SparkSession, parsed: DataFrame, job: str, root: str) -> DataFrame:
    """Commit the quarantined records of a parse and return the accepted ones."""
    store.publish(feeds.rejected(parsed), f"{_job_folder(spark, job, root)}/_quarantine")
    return feeds.accepted(parsed)


def import_receipts_tsv(spark: SparkSession, root: str) -> DataFrame:
    return _import(spark, feeds.parse_receipt_files(_feed(spark, root)), "import_receipts_tsv", root)


def import_lines_tsv(spark: SparkSession, root: str) -> DataFrame:
    return _import(spark, feeds.parse_line_files(_feed(spark, root)), "import_lines_tsv", root)


def import_customers_csv(spark: SparkSession, root: str) -> DataFrame:
    return _import(spark, feeds.parse_customer_files(_feed(spark, root)), "import_customers_csv", root)


def export_receipts_tsv(spark: SparkSession, root: str) -> DataFrame:
    """Receipts written as text in the database format; returns the lines as written."""
    folder = _new_version(spark, _job_folder(spark, "export_receipts_tsv", root))
    export.write_text(export.receipts_tsv_lines(_tables(spark, root).receipts), folder)
    return spark.read.text(folder).select(F.col("value").alias("line"))


def export_customers_csv(spark: SparkSession, root: str) -> DataFrame:
    """Customers written as ';'-separated CSV; returns the records as written."""
    folder = _new_version(spark, _job_folder(spark, "export_customers_csv", root))
    records = export.customers_csv_records(_tables(spark, root).personal_info)
    export.write_text(records, folder)
    return records


def upsert_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts merged with the feed, committed as one new version."""
    t = _tables(spark, root)
    feed = _feed(spark, root)
    folder = _job_folder(spark, "upsert_receipts", root)
    merge.write_merge(merge.upsert_receipts(t.receipts, feed), feeds.parse_receipt_files(feed), folder)
    return store.read_current(spark, folder)


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers merged with the feed, committed as one new version."""
    t = _tables(spark, root)
    feed = _feed(spark, root)
    folder = _job_folder(spark, "upsert_customers", root)
    merge.write_merge(merge.upsert_customers(t.personal_info, feed), feeds.parse_customer_files(feed), folder)
    return store.read_current(spark, folder)


def append_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with the received line files applied once; a second run adds nothing."""
    t = _tables(spark, root)
    return merge.apply_line_files(t.receipt_lines, _feed(spark, root), _job_folder(spark, "append_receipt_lines", root))


# Campaign and snapshots -----------------------------------------------------

def personal_offers_all(spark: SparkSession, root: str) -> DataFrame:
    """All offers of a campaign, committed as one dataset version."""
    folder = _job_folder(spark, "personal_offers_all", root)
    campaign.write_campaign(campaign.personal_offers(_tables(spark, root)), folder)
    return store.read_current(spark, folder)


def campaign_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What customers did in the half year after the average-check offers made before it."""
    return backtest.campaign_backtest(_tables(spark, root))


def campaign_mailing(spark: SparkSession, root: str) -> DataFrame:
    """The mailing list, committed as one dataset version; customers left out are stored beside it with the reason."""
    t = _tables(spark, root)
    folder = _job_folder(spark, "campaign_mailing", root)
    made, summary = campaign.offers_and_summary(t)
    found = materialize(made)
    store.publish(mailing.unreachable_customers(found, t.personal_info), f"{folder}/_left_out")
    store.publish(mailing.campaign_mailing(found, t.personal_info, cust.profile_from_summary(summary)), folder)
    return store.read_current(spark, folder)


def snapshot_window(spark: SparkSession, root: str) -> DataFrame:
    return campaign.snapshot_window(_tables(spark, root), folder=_job_folder(spark, "snapshot_window", root))


# Streams ----------------------------------------------------------------------

def stream_receipt_ingest(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    feed = ingest.table_stream(spark, root, "feed_lines", FEED_SCHEMA)
    return ingest.run_receipt_ingest(spark, t.receipts, feed, _job_folder(spark, "stream_receipt_ingest", root))


def stream_customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    state = _job_folder(spark, "stream_customer_metrics", root)
    stream = ingest.table_stream(spark, root, "receipts", SCHEMAS["receipts"])
    query = metrics.start_customer_metrics(stream, basis.card_owners(t), state)
    query.awaitTermination()
    return metrics.current_metrics(spark, state)


def stream_offer_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    state = _job_folder(spark, "stream_offer_refresh", root)
    query = stream_offers.start_offer_refresh(t, ingest.table_stream(spark, root, "feed_lines", FEED_SCHEMA), state)
    query.awaitTermination()
    return stream_offers.current_offers(spark, state)
