"""Households, cohorts, forgotten customers, price changes and demand, on hand-worked rows."""

import datetime as dt
import random

import pytest
from builders import T0, d, line, tables

from basketlens.operators import cohorts, demand, households, price_response
from basketlens.plans import forgetting
from basketlens.sources.tables import FEED_SCHEMA, PRICE_HISTORY_SCHEMA


def test_households_link_through_others(spark):
    # All made up for the test.
    people = [
        (5, "Anna", "Smith", "A@b.cd", None), (3, "Bob", "Smith", "a@b.cd ", "8 999 000-00-01"), (9, "Eve", "Smith", None, "+79990000001"),
        (7, "Tom", "Smith", "no mail", "1"), (8, "Tim", "Smith", "no mail", "1"), (9, "Eve", "Smith", "e@b.cd", None), (4, "Kim", "Smith", "e@b.cd", None),
    ]
    rows = households.households(tables(spark, personal=people).personal_info).collect()
    assert sorted(map(tuple, rows)) == [(3, 3, 4), (4, 3, 4), (5, 3, 4), (7, 7, 1), (8, 8, 1), (9, 3, 4)]
    assert households.households(tables(spark, personal=[]).personal_info).collect() == []


def test_long_chains_and_random_links(spark):
    rng = random.Random(3)
    chain = list(range(200))
    edges = list(zip(chain[1:], chain)) + [tuple(sorted(rng.sample(range(1000, 1300), 2), reverse=True)) for _ in range(140)]
    low = {x: x for e in edges for x in e}
    while any(low[a] != low[b] for a, b in edges):
        for a, b in edges:
            low[a] = low[b] = min(low[a], low[b])
    found = households.smallest_reachable(spark.createDataFrame(edges, "a long, b long").distinct()).collect()
    assert sorted(map(tuple, found)) == sorted((x, m) for x, m in low.items() if x != m)


def test_cohorts_count_each_visit_once(spark):
    may, june, july = dt.datetime(2024, 5, 3), dt.datetime(2024, 6, 30, 23), dt.datetime(2024, 7, 2)
    receipts = [(1, 100, 10, may, 1), (2, 100, 5, june, 1), (3, 100, 5, june, 1), (4, 200, 7, may, 1), (5, 300, 1, june, 1), (6, 200, 9, july, 1), (7, 200, 9, june, 1)]
    lines = [line(1, 10, 5), line(1, 20, 5), *(line(i, 10, 5) for i in (2, 3, 4, 5, 6))]
    people = [(i, "Anna", "Smith", None, None) for i in (1, 2, 3)]
    t = tables(spark, personal=people, cards=[(100, 1), (200, 2), (300, 3)], receipts=receipts, lines=lines)
    first, second = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    # Receipt 6 is after the analysis date, receipt 7 has no lines.
    assert sorted(map(tuple, cohorts.cohort_retention(t).collect())) == [(first, first, 2, 2, 1.0, 17), (first, second, 2, 1, 0.5, 10), (second, second, 1, 1, 1.0, 1)]


def test_forgotten_customers_leave_no_trace(spark, tmp_path):
    now = dt.datetime(2024, 7, 1)
    old, recent = now.replace(year=2021), dt.datetime(2021, 7, 1, 0, 0, 1)
    # All made up for the test: customer 1 is old, 12 has one newer receipt on a conflicting card, 3 never bought.
    people = [(1, "Anna", "Smith", None, None), (1, "Anna", "Smith", None, None), (12, "Bob", "Smith", None, None), (3, "Eve", "Smith", None, None)]
    t = tables(spark, personal=people, cards=[(100, 1), (120, 12), (121, 12), (121, 1000), (300, 3), (400, None)],
               receipts=[(1, 100, 5, old, 1), (2, 120, 5, old, 1), (3, 121, 5, recent, 1)], analysis=now)
    feed = spark.createDataFrame([
        (name, now, i, text) for i, (name, text) in enumerate([
            ("customers/a.csv", "1,Anna"), ("customers/a.csv", '"1",Anna'), ("customers/a.csv", "12,Bob"), ("customers/a.csv", "x1"), ("receipts/a.tsv", "1\t100")])], FEED_SCHEMA)
    folder = str(tmp_path / "out")
    report = {r["table_name"]: tuple(r)[1:] for r in forgetting.forget_customers(t, feed, folder).collect()}
    assert report == {"personal_info": (4, 2, 0), "cards": (6, 0, 1), "feed_lines": (5, 2, 0)}
    read = lambda name: spark.read.parquet(f"{forgetting.current_tables(spark, folder)}/{name}.parquet")
    assert sorted(r["customer_id"] for r in read("personal_info").collect()) == [3, 12]
    assert {tuple(r) for r in read("cards").collect()} == {(100, None), (120, 12), (121, 12), (121, 1000), (300, 3), (400, None)}
    assert sorted(r["line"] for r in read("feed_lines").collect()) == ["1\t100", "12,Bob", "x1"]
    again = forgetting.forget_customers(t.replace(personal_info=read("personal_info"), cards=read("cards")), read("feed_lines"), folder)
    assert {tuple(r)[2:] for r in again.collect()} == {(0, 0)}


def test_only_lasting_price_changes_count(spark):
    at = lambda n: T0 + dt.timedelta(days=n)
    prices = [
        (1, 10, at(0), d(1), d(10)), (1, 10, at(28), d(1), d(12)), (1, 10, at(28), d(1), d(11)), (1, 10, at(40), d(1), d(12)), (1, 10, at(56), d(1), d(6)),
        # The second change comes too soon after the first, which spoils both.
        (1, 20, at(0), d(1), d(10)), (1, 20, at(40), d(1), d(12)), (1, 20, at(60), d(1), d(10)),
        (2, 99, at(0), d(1), d(10)), (2, 99, at(50), d(1), d(20)), (3, 10, at(0), d(1), d(10)), (3, 10, at(160), d(1), d(20)),
    ]
    receipts = [(i, 100, 1, at(n), s) for i, (n, s) in enumerate([(0, 1), (27.9, 1), (28, 1), (55.9, 1), (56, 1), (84, 1), (30, 2)])]
    t = tables(spark, receipts=receipts, lines=[line(i, 10, 1, amount=10 ** (i % 6)) for i in range(7)])
    history = spark.createDataFrame(prices, PRICE_HISTORY_SCHEMA)
    rows = price_response.price_response(t.receipts, t.receipt_lines, t.products, history, at(180)).collect()
    found = {(r["group_id"], r["direction"]): tuple(r)[2:] for r in rows}
    # Lines 2 and 3 follow the rise and precede the fall; line 5 comes when the last window has ended.
    assert found == {(1, "up"): (1, pytest.approx(1.2), 11, 1100), (1, "down"): (1, pytest.approx(0.5), 1100, 10000), (None, "up"): (1, 2.0, 0, 0)}


def test_demand_follows_steady_sales(spark):
    now = dt.datetime(2024, 7, 1)
    ago = lambda days: now - dt.timedelta(days=days)
    # Store 1 sells 4 loaves every four weeks for a year, store 2 started in the last four, store 3 stopped long ago.
    receipts = [(n, None, 1, ago(28 * n + 1), 1) for n in range(13)] + [(50, 100, 1, ago(27), 2), (51, 100, 1, ago(28), 2), (60, 100, 1, ago(28 * 12), 3), (70, 100, 1, ago(-1), 4)]
    t = tables(spark, receipts=receipts, lines=[line(r[0], 10, 1, amount=4) for r in receipts] + [line(50, 99, 1)])
    found = demand.demand_forecast(t.receipts, t.receipt_lines, t.products, now)
    rows = {(r["transaction_store_id"], r["group_id"]): r for r in found.collect()}
    assert set(rows) == {(1, 1), (2, 1), (2, None), (3, 1)}
    assert rows[1, 1]["recent_units"] == 4 and rows[1, 1]["forecast_units"] == pytest.approx(4, rel=0.2)
    # A sale exactly four weeks ago belongs to the period before.
    assert (rows[2, 1]["recent_units"], rows[2, 1]["previous_units"]) == (4, 4) and rows[2, None]["backtest_units"] == 0
    assert rows[3, 1]["recent_units"] == 0 and 0 <= rows[3, 1]["forecast_units"] < 4
    assert demand.backtest_error(found).first()["repeat_error"] == 1
    assert demand.demand_forecast(t.receipts, t.receipt_lines.limit(0), t.products, now).collect() == []
