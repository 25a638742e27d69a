"""Laws that hold on the real test tables whatever the data."""

from pyspark.sql import functions as F

from basketlens.operators import basis, customers, groups, history, windows
from basketlens.sources.tables import RetailTables, read_tables


def test_history_totals_equal_line_totals(spark, small_dir):
    sales = basis.sales_lines(read_tables(spark, small_dir))
    hist = history.purchase_history(sales)
    a = sales.agg(F.sum("sku_cost"), F.sum("sku_summ"), F.sum("sku_summ_paid")).first()
    b = hist.agg(F.sum("group_cost"), F.sum("group_summ"), F.sum("group_summ_paid")).first()
    assert tuple(a) == tuple(b)


def test_group_metric_ranges(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    fin = t.analysis_moment()
    g = groups.group_metrics(windows.lines_in_period(basis.sales_lines(t), None, fin), fin)
    bad = g.where((F.col("group_affinity_index") <= 0) | (F.col("group_affinity_index") > 1)
                  | (F.col("group_discount_share") < 0) | (F.col("group_discount_share") > 1)
                  | (F.col("group_stability_index") < 0))
    assert bad.count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, small_dir):
    t = read_tables(spark, small_dir)
    shuffled = RetailTables(**{name: df.repartition(7, F.rand(seed=11)) for name, df in t.items()})
    a = customers.customers(t)
    b = customers.customers(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    fin = t.analysis_moment()
    ga = groups.group_metrics(windows.lines_in_period(basis.sales_lines(t), None, fin), fin)
    gb = groups.group_metrics(windows.lines_in_period(basis.sales_lines(shuffled), None, fin), fin)
    assert ga.exceptAll(gb).count() == 0 and gb.exceptAll(ga).count() == 0


def test_periods_by_transaction_rows_equal_purchases(spark, small_dir):
    t = read_tables(spark, small_dir)
    fin = t.analysis_moment()
    win = windows.lines_in_period(basis.sales_lines(t), None, fin)
    per_pair = history.periods_by_transaction(win).groupBy("customer_id", "group_id").agg(
        F.count(F.lit(1)).alias("rows"), F.first("group_purchase").alias("n"))
    assert per_pair.where(F.col("rows") != F.col("n")).count() == 0


def test_window_modes_agree_when_unbounded(spark, small_dir):
    sales = basis.sales_lines(read_tables(spark, small_dir))
    by_period = history.periods(windows.lines_in_period(sales, None, None))
    by_count = history.periods(windows.lines_last_n(sales, 10_000_000))
    assert by_period.exceptAll(by_count).count() == 0 and by_count.exceptAll(by_period).count() == 0
