"""Hand-worked choices of offer groups and targets, with limits hit exactly and ties."""

from decimal import Decimal

from builders import T0, line, tables
from basketlens.operators import basis, offers, windows

GROUPS = (
    "customer_id long, group_id long, group_affinity_index double, group_churn_rate double, "
    "group_discount_share double, group_minimum_discount decimal(38,18), group_margin decimal(38,18)"
)
NAMES = "group_id long, group_name string"


def test_limits_of_eligible_groups(spark):
    groups = spark.createDataFrame([
        (1, 1, 1.0, 3.0, 0.69, None, Decimal(100)),   # churn at its limit passes
        (1, 2, 1.0, 3.01, 0.10, None, Decimal(100)),
        (1, 3, 1.0, 1.0, 0.70, None, Decimal(100)),   # a share at its limit fails
        (1, 4, 1.0, None, 0.10, None, Decimal(100)),
        (1, 5, 1.0, 1.0, 0.10, None, Decimal(100)),   # has no name
    ], GROUPS)
    names = spark.createDataFrame([(i, f"g{i}") for i in range(1, 5)], NAMES)
    assert [r.group_id for r in offers.eligible_groups(groups, names).collect()] == [1]


def test_reward_is_the_best_funded_group_with_ties(spark):
    names = spark.createDataFrame([(i, f"g{i}") for i in range(1, 5)], NAMES)
    groups = spark.createDataFrame([
        # 30% of 50 is 15, which doesn't exceed the depth of 15.
        (1, 1, 0.9, 1.0, 0.1, Decimal("0.10"), Decimal(50)),
        # Equal once rounded to four places; 30% of 51 is 15.3.
        (1, 2, 0.80001, 1.0, 0.1, Decimal("0.10"), Decimal(51)),
        (1, 3, 0.80004, 1.0, 0.1, None, Decimal(51)),
        (1, 4, 0.7, 1.0, 0.1, None, Decimal(500)),
        (2, 1, 0.9, 1.0, 0.1, None, None),
    ], GROUPS)
    found = {(r.customer_id, r.group_id): r.offer_discount_depth for r in offers.reward_groups(groups, names).collect()}
    assert found == {(1, 2): 15, (1, 3): 5}


def test_target_check_counts_each_receipt_once(spark):
    t = tables(spark, receipts=[(1, 100, 30, T0, 1), (2, 100, 10, T0, 1), (3, 100, 10, T0, 1)],
               lines=[line(1, 10, 10), line(1, 20, 20), line(2, 10, 10), line(3, 10, 10)])
    window = windows.lines_in_period(basis.sales_lines(t), None, t.analysis_moment())
    # (30 + 10 + 10) * 1.15 / 3
    assert [tuple(r) for r in offers.target_average_check(window).collect()] == [(1, Decimal("19.1667"))]
