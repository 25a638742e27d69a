"""Dated prices, products that sell together, receipt totals, repaired contacts and the return forecast, on hand-worked rows."""

import datetime as dt
import random

import pytest
from builders import d, line, tables

from basketlens.operators import baskets, contacts, costing, forecast
from basketlens.sources.tables import PRICE_HISTORY_SCHEMA


def at(day, hour=12):
    return dt.datetime(2024, 1, day, hour)


def test_each_line_gets_the_price_in_force(spark):
    # Store 1 sells SKU 10: no price before the 3rd, 5 from then on, 7 (or 6: the higher counts) from noon of the 5th, 9 from the 20th.
    prices = [(1, 10, at(3, 0), d(5), d(10)), (1, 10, at(5), d(7), d(10)), (1, 10, at(5), d(6), d(10)), (1, 10, at(20, 0), d(9), d(10)), (2, 10, at(1, 0), d(1), d(10))]
    receipts = [(1, 100, 10, at(2), 1), (2, None, 10, at(5, 11), 1), (3, 100, 10, at(5), 1), (4, 100, 10, at(19), 1), (5, 100, 10, at(5), 3), (6, 100, 10, at(5), 1), (6, 100, 11, at(5), 1)]
    lines = [line(1, 10, 20), line(2, 10, 20), line(3, 10, 20, amount=2), line(3, 10, 20, amount=2), line(4, 10, 20), line(5, 10, 20), line(4, 99, 8), line(6, 10, 20)]
    t = tables(spark, receipts=receipts, lines=lines)
    rows = costing.store_margin_dated(t.receipts, t.receipt_lines, t.products, spark.createDataFrame(prices, PRICE_HISTORY_SCHEMA)).collect()
    month = dt.date(2024, 1, 1)
    # Receipt 6 is stored with two totals and left out; SKU 99 is unknown.
    assert {tuple(r)[:3]: tuple(map(float, tuple(r)[3:])) for r in rows} == {
        (1, month, 1): (5, 1, 80, 5 + 14 + 14 + 7, 40), (1, month, None): (1, 1, 0, 0, 0), (3, month, 1): (1, 1, 0, 0, 0)}


def test_baskets_count_each_product_once(spark):
    t = tables(spark, lines=[line(b, sku, 1) for b, skus in {1: [10, 20, 20], 2: [10, 20], 3: [10], 4: [20, 21], 5: [10, 21]}.items() for sku in skus])
    found = {(r["sku_id"], r["other_sku_id"]): tuple(r)[2:] for r in baskets.basket_rules(t.receipt_lines, min_baskets=2).collect()}
    assert found == {(10, 20): (2, pytest.approx(2 / 4), pytest.approx(2 / 4 / (3 / 5))), (20, 10): (2, pytest.approx(2 / 3), pytest.approx(2 / 3 / (4 / 5)))}
    assert baskets.basket_rules(t.receipt_lines.limit(0)).collect() == []


def test_contacts_are_repaired_once_and_for_all(spark):
    # All made up for the test.
    people = [
        (1, "  анна-мария ", "ИВАНОВА  петрова", " Anna@Mail.RU\n", "8 (999) 123-45-67"),
        (2, "Андрей", "Smith", None, "+79991234567"),
        (3, "Аnna", "-Smith", "no mail", "12345"),
        (4, "О", "", "a@b.cd", "+7 999 123 45 678"),
        (5, None, "Ёлкин", "a b@c.de", None),
    ]
    t = tables(spark, personal=people)
    fixed = contacts.repair_contacts(t.personal_info)
    rows = {r["customer_id"]: tuple(r)[1:] for r in fixed.collect()}
    assert rows == {
        1: ("Анна-Мария", "Иванова Петрова", "anna@mail.ru", "+79991234567", 4, 0),
        2: ("Андрей", "Smith", None, "+79991234567", 1, 0),
        3: (None, None, None, None, 0, 4),
        4: (None, None, "a@b.cd", None, 0, 3),
        5: (None, "Ёлкин", None, None, 0, 1),
    }
    again = {r["customer_id"]: tuple(r)[1:] for r in contacts.repair_contacts(fixed.select(*t.personal_info.columns)).collect()}
    assert again == {k: (*v[:4], 0, 0) for k, v in rows.items()}
    rejected = {tuple(r) for r in contacts.rejected_contacts(t.personal_info).collect()}
    assert (3, "customer_name", "Аnna") in rejected and (4, "customer_surname", "") in rejected and len(rejected) == 8


def test_regular_buyers_are_expected_back(spark):
    rng = random.Random(1)
    now = dt.datetime(2024, 7, 1)
    people = [(i, "Anna", "Smith", None, None) for i in range(300)]
    receipts = []
    for i in range(300):
        # Two thirds come every two weeks, the others stopped a year ago; the last two came only lately.
        days = range(0, 500, 14) if i % 3 else range(370, 700, 14)
        receipts += [(1000 * i + n, i, 10, now - dt.timedelta(days=x + rng.random() * 5), 1) for n, x in enumerate([3] if i >= 298 else days)]
    t = tables(spark, personal=people, cards=[(i, i) for i in range(300)], receipts=receipts, lines=[line(r[0], 10, 10) for r in receipts], analysis=now)
    found = forecast.churn_forecast(t)
    rows = {r["customer_id"]: r for r in found.collect()}
    assert len(rows) == 300 and all(0 <= r["return_probability"] <= 1 for r in rows.values())
    assert rows[299]["came_back"] is None and rows[299]["backtest_probability"] is None
    assert rows[1]["came_back"] and rows[1]["return_probability"] > 0.9 and not rows[3]["came_back"] and rows[3]["return_probability"] < 0.1
    error = forecast.backtest_error(found).first()
    assert error["customers"] == 298 and error["forecast_error"] < 0.1 * error["share_error"]
    # Without any outcome to learn from, the chance is one half.
    young = forecast.churn_forecast(t.replace(receipts=t.receipts.where("transaction_id = 298000")))
    assert [tuple(r)[1:] for r in young.collect()] == [(None, None, 0.5)]
