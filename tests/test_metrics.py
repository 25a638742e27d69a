"""Hand-checked figures of the customer, group and offer metrics on made-up baskets."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import T0, line, tables
from basketlens.operators import basis, customers, groups, history, offers, windows
from basketlens.operators.cross_sell import cross_sell_discount

DAY = dt.timedelta(days=1)


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_receipt_grain_counts_a_basket_once(spark):
    t = tables(spark, receipts=[(1, 100, 30, T0, 1)],
               lines=[line(1, 20, 10), line(1, 21, 10), line(1, 10, 10)])
    fin = t.analysis_moment()
    win = windows.lines_in_period(basis.sales_lines(t), None, fin)
    by_receipt = rows_by(groups.group_metrics(win, fin, with_purchases=True), "group_id")
    by_line = rows_by(groups.group_metrics(win, fin, grain="line", with_purchases=True), "group_id")
    assert by_receipt[(2,)]["group_purchase"] == 1
    assert by_line[(2,)]["group_purchase"] == 2


def test_recorded_style_pair_affinity_churn_stability(spark):
    # Customer buys group 1 on receipts 1 and 3, something else on receipt 2 in between.
    a, b = dt.datetime(2020, 1, 26, 23, 45, 29), dt.datetime(2020, 6, 1, 0, 30, 27)
    mid = dt.datetime(2020, 3, 1, 12, 0, 0)
    fin = dt.datetime(2022, 8, 21, 13, 10, 46)
    t = tables(spark, analysis=fin,
               receipts=[(1, 100, 10, a, 1), (2, 100, 10, mid, 1), (3, 100, 10, b, 1)],
               lines=[line(1, 10, 10), line(2, 20, 10), line(3, 10, 10)])
    win = windows.lines_in_period(basis.sales_lines(t), None, fin)
    g = rows_by(groups.group_metrics(win, fin), "customer_id", "group_id")[(1, 1)]
    # 126 whole days apart (datediff would say 127): frequency (126 + 1) / 2.
    assert g["group_affinity_index"] == pytest.approx(2 / 3)
    assert g["group_churn_rate"] == pytest.approx(811 / 63.5)
    assert g["group_stability_index"] == pytest.approx(abs(126 - 63.5) / 63.5)


def test_single_visit_has_null_churn_and_cardless_receipts_are_ignored(spark):
    t = tables(spark,
               personal=[(1, "Anna", "Smith", "a@b.cd", "+79990000000"), (2, "Petr", "Ivanov", None, None)],
               cards=[(100, 1), (200, 2)],
               receipts=[(1, 100, 10, T0, 1), (2, None, 50, T0, 1), (3, 999, 70, T0, 1)],
               lines=[line(1, 10, 10), line(2, 10, 50), line(3, 10, 70)])
    prof = rows_by(customers.customers(t), "customer_id")
    assert list(prof) == [(1,)]
    assert prof[(1,)]["customer_frequency"] == 0.0
    assert prof[(1,)]["customer_churn_rate"] is None
    assert prof[(1,)]["customer_segment"] is None


@pytest.mark.parametrize("n, highs", [(9, 0), (10, 1), (20, 2)])
def test_tied_average_checks_rank_by_id(spark, n, highs):
    people = [(i, "Anna", "Smith", None, None) for i in range(1, n + 1)]
    t = tables(spark, personal=people, cards=[(100 + i, i) for i in range(1, n + 1)],
               receipts=[(i, 100 + i, 10, T0, 1) for i in range(1, n + 1)],
               lines=[line(i, 10, 10) for i in range(1, n + 1)])
    summary = customers.customer_summary(t)
    labelled = rows_by(customers.with_check_segment(summary), "customer_id")
    high = sorted(k[0] for k, v in labelled.items() if v["customer_average_check_segment"] == "High")
    assert high == list(range(1, highs + 1))


def test_churn_labels_at_the_limits(spark):
    from basketlens.functions.rules import churn_label
    df = spark.createDataFrame([(2.0,), (2.0000001,), (5.0,), (5.1,), (-1.0,), (None,)], "r double")
    assert [r[0] for r in df.select(churn_label(F.col("r"))).collect()] == [
        "Low", "Medium", "Medium", "High", "Low", None]


def test_primary_store_latest_and_loyalty(spark):
    stores = [1, 1, 1, 2]
    t = tables(spark, receipts=[(i + 1, 100, 10, T0 + i * DAY, s) for i, s in enumerate(stores)],
               lines=[line(i + 1, 10, 10) for i in range(4)])
    latest = customers.customer_summary(t).collect()[0]["customer_primary_store"]
    loyal = customers.primary_store_by_loyalty(basis.customer_visits(t)).collect()[0]["customer_primary_store"]
    assert (latest, loyal) == (2, 1)


def test_period_bounds_are_inclusive_and_reversed_is_empty(spark):
    t = tables(spark, receipts=[(1, 100, 10, T0, 1), (2, 100, 10, T0 + DAY, 1)],
               lines=[line(1, 10, 10), line(2, 10, 10)])
    sales = basis.sales_lines(t)
    assert windows.lines_in_period(sales, T0, T0 + DAY).count() == 2
    assert windows.lines_in_period(sales, T0 + DAY, T0).count() == 0
    with pytest.raises(ValueError):
        offers.offer_average_check(t, start=T0 + DAY, end=T0)


def test_periods_and_periods_by_transaction(spark):
    t = tables(spark, receipts=[(1, 100, 10, T0, 1), (2, 100, 10, T0 + 2 * DAY, 1), (3, 100, 10, T0 + 4 * DAY, 1)],
               lines=[line(1, 10, 10), line(2, 10, 10), line(3, 10, 10), line(3, 20, 10)])
    fin = t.analysis_moment()
    win = windows.lines_in_period(basis.sales_lines(t), None, fin)
    p = rows_by(history.periods(win), "customer_id", "group_id")
    assert p[(1, 1)]["group_purchase"] == 3 and p[(1, 1)]["group_frequency"] == pytest.approx(5 / 3)
    assert p[(1, 2)]["group_frequency"] == 1.0
    assert history.periods_by_transaction(win).where("group_id = 1").count() == 3
    g = rows_by(groups.group_metrics(win, fin), "customer_id", "group_id")
    assert g[(1, 2)]["group_stability_index"] == 0.0


def test_minimum_and_average_discount_use_every_discounted_line(spark):
    t = tables(spark, receipts=[(1, 100, 20, T0, 1)],
               lines=[line(1, 20, 10), line(1, 21, 10, discount=2)])
    fin = t.analysis_moment()
    win = windows.lines_in_period(basis.sales_lines(t), None, fin)
    g = rows_by(groups.group_metrics(win, fin), "group_id")[(2,)]
    assert g["group_minimum_discount"] == Decimal("0.2")
    assert g["group_average_discount"] == pytest.approx(0.8)


def test_discount_steps(spark):
    rates = ["0", "0.05", "0.10", "0.123"]
    df = spark.createDataFrame([(Decimal(r),) for r in rates], "group_minimum_discount decimal(38,18)")
    depth = [int(r[0]) for r in df.select(offers.discount_depth(F.col("group_minimum_discount"))).collect()]
    assert depth == [5, 10, 15, 15]
    cross = cross_sell_discount(df.withColumn("max_margin_ratio", F.lit(None).cast("decimal(38,16)")))
    assert [r["offer_discount_depth"] for r in cross.collect()] == [5, 5, 11, 13]


def test_margin_counts_only_the_pairs_own_lines(spark):
    t = tables(spark,
               personal=[(1, "Anna", "Smith", None, None), (2, "Petr", "Ivanov", None, None)],
               cards=[(100, 1), (200, 2)],
               receipts=[(1, 100, 10, T0, 1), (2, 200, 30, T0, 1)],
               lines=[line(1, 10, 10), line(2, 10, 30)])
    fin = t.analysis_moment()
    win = windows.lines_in_period(basis.sales_lines(t), None, fin)
    g = rows_by(groups.group_metrics(win, fin), "customer_id", "group_id")
    # paid minus cost, the cost being amount x purchase price 5
    assert g[(1, 1)]["group_margin"] == Decimal("5")
    assert g[(2, 1)]["group_margin"] == Decimal("25")


def test_missing_price_drops_and_repeated_price_doubles(spark):
    t = tables(spark, prices=[(1, 10, Decimal(5), Decimal(10)), (1, 10, Decimal(5), Decimal(10))],
               products=[(10, "Loaf", 1), (20, "Milk", None)],
               receipts=[(1, 100, 10, T0, 1)], lines=[line(1, 10, 10), line(1, 20, 10)])
    sales = basis.sales_lines(t)
    assert sales.count() == 2 and sales.where("sku_id = 20").count() == 0
    assert basis.customer_lines(t).count() == 2


def test_approximate_cutoffs_within_one_percent_of_ranks(spark, small_dir):
    from basketlens.operators import segments
    from basketlens.sources.tables import read_tables

    summary = customers.customer_summary(read_tables(spark, small_dir))
    cut = segments.approx_segment_cutoffs(summary).collect()[0]
    checks = sorted((r["customer_average_check"] for r in summary.collect()), reverse=True)
    freqs = sorted(r["customer_frequency"] for r in summary.collect())
    n = len(checks)
    import math
    for q, value, ordered in [(0.10, cut["check_high_cut"], checks), (0.35, cut["check_medium_cut"], checks),
                              (0.10, cut["frequency_often_cut"], freqs),
                              (0.35, cut["frequency_occasionally_cut"], freqs)]:
        r, slack = math.ceil(q * n), math.ceil(0.01 * n)
        lo, hi = ordered[max(1, r - slack) - 1], ordered[min(n, r + slack) - 1]
        assert min(lo, hi) <= value <= max(lo, hi)
