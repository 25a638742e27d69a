"""Validation rules, feed parsing, text exports and merges on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import T0, line, tables
from basketlens.plans import merge
from basketlens.sources.tables import FEED_SCHEMA


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_upsert_is_idempotent(spark):
    t = tables(spark, receipts=[(1, 100, 10, T0, 1), (1, 100, 10, T0, 1), (2, 100, 20, T0, 1)])
    rows = feed(spark, [
        ("receipts/a.tsv", T0, 1, "2\t100\t25\t01.01.2024 10:00:00\t1"),
        ("receipts/a.tsv", T0, 2, "3\t100\t5\t01.01.2024 10:00:00\t1"),
    ])
    once = merge.upsert_receipts(t.receipts, rows)
    twice = merge.upsert_receipts(once, rows)
    got = sorted((r["transaction_id"], r["transaction_summ"]) for r in once.collect())
    assert got == [(1, Decimal("10")), (2, Decimal("25")), (3, Decimal("5"))]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
