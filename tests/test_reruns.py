"""Jobs run again: changed inputs, table folders, stored results, and figures that must be exact."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlens.functions.time import fractional_days, whole_days
from basketlens.operators.customers import visit_summary
from basketlens.operators.offers import eligible_groups
from basketlens.plans import jobs, merge
from basketlens.sources.tables import SCHEMAS


@pytest.fixture
def tables(small_dir, tmp_path):
    """A copy of the tables that a test may change."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in os.listdir(small_dir):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(small_dir, name), folder / name)
    return folder


def as_folder(spark, tables, name, share=None):
    """Stores the table as a folder of several files; with ``share``, only that part of its rows."""
    path = tables / f"{name}.parquet"
    rows = spark.read.parquet(str(path))
    target = tables.parent / f"{name}-{share}"
    (rows if share is None else rows.where(F.pmod(F.xxhash64("*"), F.lit(100)) < share)).repartition(3).write.parquet(str(target))
    path.unlink()
    target.rename(path)


def test_a_job_sees_changed_inputs(spark, tables):
    margin = lambda: jobs.groups(spark, str(tables)).agg(F.sum("group_margin")).first()[0]
    before = margin()
    as_folder(spark, tables, "receipt_lines", 50)
    spark.catalog.refreshByPath(str(tables))
    assert 0 < margin() < before
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


@pytest.mark.parametrize("job, table", [(jobs.stream_receipt_ingest, "feed_lines"), (jobs.stream_customer_metrics, "receipts")])
def test_streams_read_files_and_folders_and_resume(spark, small_dir, tables, job, table):
    whole = sorted(map(str, job(spark, small_dir).collect()))
    assert whole == sorted(map(str, job(spark, small_dir).collect()))
    as_folder(spark, tables, table)
    assert sorted(map(str, job(spark, str(tables)).collect())) == whole


def test_received_lines_are_added_once(spark, small_dir):
    assert jobs.append_receipt_lines(spark, small_dir).count() == jobs.append_receipt_lines(spark, small_dir).count()


def test_received_lines_join_the_present_table(spark, tables):
    run = lambda: jobs.append_receipt_lines(spark, str(tables)).count()
    stored = lambda: spark.read.parquet(str(tables / "receipt_lines.parquet")).count()
    received = run() - stored()
    as_folder(spark, tables, "receipt_lines", 50)
    spark.catalog.refreshByPath(str(tables))
    assert received > 0 and run() == stored() + received


def test_later_copies_replace_received_lines(spark, tmp_path):
    stored = spark.createDataFrame([], SCHEMAS["receipt_lines"])

    def run(*files):
        rows = [(name, dt.datetime(2024, 1, day), n, line) for name, day, lines in files for n, line in enumerate(lines)]
        found = merge.apply_line_files(stored, spark.createDataFrame(rows, FEED), str(tmp_path / "lines"))
        return sorted(r["transaction_id"] for r in found.collect())

    line = lambda receipt: f"{receipt}\t10\t1.0\t5.0\t5.0\t0.0"
    first = ("lines/a", 1, [line(1), line(1), "broken"]), ("lines/b", 1, [line(2)])
    assert run(*first) == run(*first) == [1, 1, 2]
    assert run(("lines/c", 2, [line(3)])) == [1, 1, 2, 3]  # earlier files needn't be sent again
    assert run(("lines/a", 2, [""])) == [2, 3]
    assert run(*first, ("lines/b", 3, ["broken"])) == [3]  # an older copy doesn't come back
    assert run(("lines/a", 4, [line(4)])) == [3, 4]


FEED = "file_name string, received_at timestamp_ntz, line_no long, line string"


def test_average_check_keeps_its_digits(spark):
    visits = [(1, Decimal(x), 1, dt.datetime(2024, 1, 1), 5) for x in ("10", "10", "0.0000000001")]
    frame = spark.createDataFrame(visits, "customer_id long, transaction_summ decimal(20,10), w long, transaction_datetime timestamp_ntz, transaction_store_id long")
    found = visit_summary(frame, dt.datetime(2024, 2, 1)).first()
    assert found["customer_average_check"] == pytest.approx(20.0000000001 / 3, rel=1e-14)


def test_days_do_not_depend_on_the_time_zone(spark):
    day = spark.createDataFrame([(dt.datetime(2024, 3, 30, 12), dt.datetime(2024, 3, 31, 12))], "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        a, b = F.col("a"), F.col("b")
        assert tuple(day.select(fractional_days(a, b), whole_days(a, b), whole_days(b, a)).first()) == (1.0, 1, -1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_discount_share_at_the_limit_is_not_below_it(spark):
    groups = spark.createDataFrame([(1, 1, 0.0, 29 / 50), (2, 1, 0.0, 28 / 50)], "customer_id long, group_id long, group_churn_rate double, group_discount_share double")
    names = spark.createDataFrame([(1, "milk")], "group_id long, group_name string")
    assert [r["customer_id"] for r in eligible_groups(groups, names, max_disc_share=58).collect()] == [2]
