"""Margin trends, looking back at a campaign, and its mailing list, on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import T0, line, tables
from basketlens.functions.rules import RUSSIAN_LABELS
from basketlens.operators import basis, cross_sell, customers, groups, mailing, offers, windows
from basketlens.operators.backtest import campaign_backtest
from basketlens.plans.campaign import offers_and_summary, personal_offers
from basketlens.sources.tables import SCHEMAS, read_tables

DAY = dt.timedelta(days=1)


def bread_receipts(spark):
    """Four receipts of bread whose margins are 5, 15, 25 + 25 and 35; the last two are at the same time."""
    return tables(spark, receipts=[(i, 100, 10 * i, T0 + DAY * min(i, 3), 1) for i in (1, 2, 3, 4)],
                  lines=[line(1, 10, 10), line(2, 10, 20), line(3, 10, 30), line(3, 10, 30), line(4, 10, 40), line(4, 20, 7)])


@pytest.mark.parametrize("n, recent, earlier, change", [
    (1, (1, 35), (3, 70), 35 - 70 / 3),
    (2, (2, 85), (2, 20), 42.5 - 10),
    (4, (4, 105), (0, None), None),
])
def test_margin_trend(spark, n, recent, earlier, change):
    t = bread_receipts(spark)
    window = windows.lines_in_period(basis.sales_lines(t), None, t.analysis_moment())
    found = {r.group_id: r for r in groups.margin_trend(window, n).collect()}
    bread = found[1]
    assert (bread.recent_purchases, bread.recent_margin) == recent
    assert (bread.earlier_purchases, bread.earlier_margin) == earlier
    assert bread.margin_change == (None if change is None else pytest.approx(change))
    assert tuple(found[2])[2:] == (1, 2, 0, None, None)


def test_margin_of_newest_receipts_by_scope(spark):
    t = bread_receipts(spark)
    window = windows.lines_in_period(basis.sales_lines(t), None, t.analysis_moment())

    def margins(scope, n):
        found = groups.group_metrics(window, t.analysis_moment(), margin=groups.MarginLastN(n, scope))
        return {r.group_id: r.group_margin for r in found.collect()}

    assert margins("pair", 2) == {1: 85, 2: 2}
    # The chain's newest receipt is the fourth.
    assert margins("chain", 1) == {1: 35, 2: 2}
    with pytest.raises(ValueError):
        margins("store", 1)


def test_backtest_of_offers(spark):
    then = dt.datetime(2024, 1, 1)  # 182 days before the analysis date
    people = [(i, "Anna", "Smith", None, None) for i in (1, 2, 3)]
    before = [(10 * c + i, 100 * c, 100, then - DAY * days, 1) for c in (1, 2, 3) for i, days in enumerate((12, 0))]
    after = [(91, 100, 120, then + DAY * 9, 1), (92, 100, 110, dt.datetime(2024, 7, 1), 1),  # a mean of exactly the target
             (93, 300, 114, then + DAY, 1), (94, 200, 500, dt.datetime(2024, 7, 2), 1)]  # the last one is too late
    t = tables(spark, personal=people, cards=[(100 * c, c) for c in (1, 2, 3)], analysis=dt.datetime(2024, 7, 1),
               receipts=before + after,
               lines=[line(r[0], 10, 100) for r in before] + [line(91, 20, 60), line(91, 20, 60), line(92, 999, 110), line(93, 10, 114), line(94, 10, 500)])
    found = {r.customer_id: tuple(r)[1:] for r in campaign_backtest(t).collect()}
    offer = ("Bread", Decimal(115), Decimal(5))
    assert found == {1: (*offer, 2, 115.0, True, False), 2: (*offer, 0, None, False, False), 3: (*offer, 1, 114.0, False, True)}


def test_mailing_reaches_customers_with_a_valid_contact(spark):
    # Names and contacts are made up for the test.
    people = spark.createDataFrame([
        (1, "Anna", "Smith", "a@b.cd", "123"),
        (2, "Petr", "Ivanov", "a@", None),
        (3, "Olga", "Orlova", "o@b.cd", None), (3, "Olga", "Petrova", "o@b.cd", None),
        (4, "Ivan", "Petrov", None, "+79990000000"), (4, "Ivan", "Petrov", None, "+79990000000"),
    ], SCHEMAS["personal_info"])
    offers = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (3, "a"), (3, "b"), (4, "a")], "customer_id long, offer_type string")
    profile = spark.createDataFrame(
        [(1, "High", "Often", "Low", 25), (4, "Low", "Rarely", None, None)],
        "customer_id long, customer_average_check_segment string, customer_frequency_segment string, customer_churn_segment string, customer_segment int")
    sent = sorted(tuple(r) for r in mailing.campaign_mailing(offers, people, profile).collect())
    anna = (1, "Anna", "Smith", "a@b.cd", None, "Высокий", "Часто", "Низкая", 25)
    assert sent == [(*anna, "a"), (*anna, "b"), (4, "Ivan", "Petrov", None, "+79990000000", "Низкий", "Редко", None, None, "a")]
    left_out = {tuple(r) for r in mailing.unreachable_customers(offers, people).collect()}
    assert left_out == {(2, 1, "no valid e-mail or phone"), (3, 2, "stored with differing data")}
    # Another mapping changes labels only; labels that it lacks stay.
    other = mailing.campaign_mailing(offers, people, profile, {"customer_churn_segment": {"Low": "faithful"}}).collect()
    assert {tuple(r[5:9]) for r in other} == {("High", "Often", "faithful", 25), ("Low", "Rarely", None, None)}


def test_profile_with_other_labels(spark):
    t = bread_receipts(spark)
    plain, russian = (customers.customers(t, labels=x).first().asDict() for x in (None, RUSSIAN_LABELS))
    assert {c for c in plain if plain[c] != russian[c]} == set(RUSSIAN_LABELS)
    assert russian["customer_average_check_segment"] == RUSSIAN_LABELS["customer_average_check_segment"][plain["customer_average_check_segment"]]


def test_combined_offers_equal_the_separate_ones(spark):
    # Purchases before 2010 count for cross-sell offers only; SKU 999 has no price, but its receipts are visits.
    old = dt.datetime(2009, 6, 1)
    days = [old, old + DAY, *(dt.datetime(2024, 1, 1) + DAY * x for x in (0, 9, 11, 90, 91, 170)), dt.datetime(2024, 8, 1)]
    receipts = [(100 * c + i, 100 * c, 100 + i, day, 1 + (i + c) % 2) for c in (1, 2, 3) for i, day in enumerate(days)]
    t = tables(spark, personal=[(i, "Anna", "Smith", None, None) for i in (1, 2, 3)], cards=[(100 * c, c) for c in (1, 2, 3)],
               receipts=receipts + [(999, 100, 5, dt.datetime(2024, 3, 1), 1)],
               lines=[line(999, 999, 5), *(line(r[0], 10 if (r[0] + r[0] // 100) % 3 else 20, 100, discount=r[0] % 4 // 3 * 7) for r in receipts),
                      *(line(r[0], 21, 60) for r in receipts[::2])])
    found = {}
    for r in personal_offers(t).collect():
        found.setdefault(r.offer_type, []).append(r)
    checks = sorted((r.customer_id, r.required_check_measure, r.group_name, r.offer_discount_depth) for r in found["average_check"])
    visits = sorted((r.customer_id, r.required_transactions_count, r.group_name, r.offer_discount_depth) for r in found["visit_frequency"])
    skus = sorted((r.customer_id, r.sku_name, r.offer_discount_depth) for r in found.get("cross_sell", []))
    assert checks and checks == sorted(tuple(r) for r in offers.offer_average_check(t).collect())
    assert visits == sorted(tuple(r)[:1] + tuple(r)[3:] for r in offers.offer_visit_frequency(t).collect())
    assert skus == sorted(tuple(r) for r in cross_sell.offer_cross_sell(t).collect())


def test_summary_of_customers_comes_with_the_offers(spark, small_dir):
    # Customer 2 bought nothing that has a price, customer 3 nothing at all; one receipt has lines of several groups.
    t = tables(spark, personal=[(i, "Anna", "Smith", None, None) for i in (1, 2, 3)], cards=[(100 * c, c) for c in (1, 2, 3)],
               receipts=[(1, 100, 30, T0, 1), (2, 100, 7, T0 + DAY * 4, 2), (3, 100, 9, T0 + DAY * 4, 1), (4, 200, 5, T0, 2), (5, 300, 8, T0, 1)],
               lines=[line(1, 10, 10), line(1, 20, 10), line(1, 999, 10), line(2, 10, 7), line(3, 999, 9), line(4, 999, 5)])
    _, summary = offers_and_summary(t)
    found = sorted(tuple(r) for r in summary.collect())
    assert [r[0] for r in found] == [1, 2]
    assert found == sorted(tuple(r) for r in customers.customer_summary(t).collect())
    # The receipts are not read a second time for it.
    assert offers_and_summary(read_tables(spark, small_dir))[1].inputFiles() == []
