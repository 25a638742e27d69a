"""Any table round-trips through the tab-separated and CSV file formats."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import tables
from basketlens.sources import textfiles


def test_tsv_and_csv_round_trip(spark, tmp_path):
    # Made-up rows with a tab, backslashes, quotes, line breaks, NULLs and an empty string.
    people = [(1, "A\tB", "back\\slash\\t", "x\\ny", None), (2, "", 'Qu"ote', "Line\nbreak\r", " edge ")]
    t = tables(spark, personal=people,
               receipts=[(1, None, Decimal("-0.0000000001"), dt.datetime(2024, 1, 2, 3, 4, 5), 1)])
    for name in ("personal_info", "receipts"):
        df = getattr(t, name)
        tsv = str(tmp_path / f"{name}.tsv")
        textfiles.write_tsv(df, tsv)
        back = textfiles.read_tsv(spark, tsv, name)
        assert back.where("reason IS NOT NULL").count() == 0
        got = back.drop("line", "reason")
        assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0
        csv = str(tmp_path / f"{name}.csv")
        textfiles.write_csv(df, csv, delimiter=";")
        got = textfiles.read_csv(spark, csv, name, delimiter=";")
        assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0


def test_a_time_skipped_by_a_clock_change_is_kept(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        t = tables(spark, analysis=dt.datetime(2024, 3, 31, 2, 30))
        assert textfiles.tsv_lines(t.analysis_date).first().line == "31/03/2024 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
