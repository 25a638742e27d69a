"""Plan checks: no Python evaluation and no Cartesian products in the headline jobs."""

import re

import pytest

from basketlens.operators import cross_sell
from basketlens.plans import campaign, jobs
from basketlens.sources.tables import read_tables

HEADLINE = ["customers", "purchase_history", "periods", "groups", "offer_average_check",
            "offer_visit_frequency", "offer_cross_sell", "customers_line_grain", "segment_transitions"]


@pytest.mark.parametrize("name", HEADLINE)
def test_plan_shape(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _line_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet \[transaction_id#\d+L,sku_id#", plan))


def _moves_by_customer(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning\(customer_id#\d+L,", plan))


@pytest.mark.parametrize("job", ["groups", "groups_last_n", "groups_line_grain", "group_demand_indices", "offer_average_check",
                                 "offer_average_check_last_n", "cross_sell_groups"])
def test_lines_are_read_once_and_move_once_by_customer(spark, small_dir, job):
    plan = _plan(getattr(jobs, job)(spark, small_dir))
    assert _line_scans(plan) == 1
    assert _moves_by_customer(plan) == 1


def test_capped_offers_move_lines_once_by_customer(spark, small_dir):
    assert _moves_by_customer(_plan(jobs.offer_average_check_capped(spark, small_dir))) == 1


def test_all_kinds_of_offers_share_one_reading_of_the_lines(spark, small_dir, monkeypatch):
    plans = []
    for module in (campaign, cross_sell):
        def noted(df, store=module.materialize):
            plans.append(_plan(df))
            return store(df)
        monkeypatch.setattr(module, "materialize", noted)
    plans.append(_plan(campaign.personal_offers(read_tables(spark, small_dir))))
    assert sum(map(_line_scans, plans)) == 1


def test_backtest_moves_the_receipts_once(spark, small_dir):
    found = jobs.campaign_backtest(spark, small_dir)
    assert found.collect()
    final = _plan(found).split("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[transaction_id#\d+L,customer_card_id#", final)) == 1
    assert "ExistingRDD" not in final
