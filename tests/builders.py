"""Small hand-built loyalty tables for unit tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketlens.sources.tables import SCHEMAS, RetailTables

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def d(x) -> Decimal:
    return Decimal(str(x))


def tables(spark, personal=None, cards=None, groups=None, products=None, prices=None,
           receipts=None, lines=None, analysis=dt.datetime(2024, 7, 1)) -> RetailTables:
    """Tables from row tuples; omitted tables get a minimal consistent default."""
    personal = personal if personal is not None else [(1, "Anna", "Smith", "a@b.cd", "+79990000000")]
    cards = cards if cards is not None else [(100, 1)]
    groups = groups if groups is not None else [(1, "Bread"), (2, "Milk")]
    products = products if products is not None else [(10, "Loaf", 1), (20, "Milk 1l", 2), (21, "Kefir", 2)]
    prices = prices if prices is not None else [
        (s, sku, d(5), d(10)) for s in (1, 2) for sku in (10, 20, 21)]
    receipts = receipts or []
    lines = lines or []

    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return RetailTables(
        personal_info=frame("personal_info", personal),
        cards=frame("cards", cards),
        sku_groups=frame("sku_groups", groups),
        products=frame("products", products),
        store_prices=frame("store_prices", prices),
        receipts=frame("receipts", [(t, c, d(s), ts, st) for t, c, s, ts, st in receipts]),
        receipt_lines=frame("receipt_lines", [
            (t, sku, d(a), d(s), d(p), d(x)) for t, sku, a, s, p, x in lines]),
        analysis_date=frame("analysis_date", [(analysis,)]),
    )


def line(txn, sku, summ, discount=0, amount=1):
    """A receipt line whose paid amount is list amount minus discount."""
    return (txn, sku, amount, summ, d(summ) - d(discount), discount)
