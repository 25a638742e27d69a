"""What customers did after an earlier campaign's offers were made."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.basis import customer_lines
from basketlens.operators.offers import offer_average_check
from basketlens.operators.windows import lines_in_period
from basketlens.sources.tables import RetailTables


def later_visits(tables: RetailTables, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Each customer's receipts with ``since < time <= until`` and the names of the product groups bought on them.

    Lines of unknown products or groups without a name add no name, but their receipts are visits.
    """
    lines = lines_in_period(customer_lines(tables), since, until).where(
        F.col("transaction_datetime") > F.lit(since).cast("timestamp_ntz"))
    names = tables.products.select("sku_id", "group_id").join(tables.sku_groups, "group_id").select("sku_id", "group_name")
    return (lines.select("customer_id", "transaction_id", "transaction_summ", "sku_id").join(names, "sku_id", "left")
            .groupBy("customer_id", "transaction_id", "transaction_summ").agg(F.collect_set("group_name").alias("group_names")))


def visit_totals(visits: DataFrame) -> DataFrame:
    """Per customer of ``later_visits``: their number, their total and the names of all groups bought.

    Names are merged per customer and group first, so that no list grows with the number of visits.
    """
    # One row without a name stands for the visit itself.
    names = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("group_names")))
    is_visit = F.col("group_name").isNull()
    per_name = visits.select("customer_id", "transaction_summ", names.alias("group_name")).groupBy("customer_id", "group_name").agg(
        F.count_if(is_visit).alias("_visits"), F.sum(F.when(is_visit, F.col("transaction_summ"))).alias("_summ"))
    return per_name.groupBy("customer_id").agg(
        F.sum("_visits").alias("_visits"), F.sum("_summ").alias("_summ"), F.collect_set("group_name").alias("_bought"))


def campaign_backtest(tables: RetailTables, days: int = 182, **options) -> DataFrame:
    """The average-check offers of ``days`` before the analysis date beside what each customer did since.

    The offers see only receipts up to their own date. ``target_met`` tells whether
    the mean check since then reached the target, ``group_bought`` whether the
    customer bought the offered group. Customers who never came back stay, with
    0 visits and no mean check. ``options`` go to ``offer_average_check``.
    """
    until = tables.analysis_moment()
    since = until - dt.timedelta(days=days)
    offers = offer_average_check(tables, end=since, **options)
    # Not stored in between: within one query Spark moves the receipts once for the offers and the later visits.
    later = visit_totals(later_visits(tables, since, until))
    # Compared as exact totals, so that a mean equal to the target reaches it.
    met = F.col("_summ") >= F.col("required_check_measure") * F.col("_visits")
    return (offers.join(later, "customer_id", "left")
            .select("customer_id", "group_name", "required_check_measure", "offer_discount_depth",
                    F.coalesce("_visits", F.lit(0).cast("long")).alias("visits_after"),
                    (F.col("_summ").cast("double") / F.col("_visits")).alias("average_check_after"),
                    F.coalesce(met, F.lit(False)).alias("target_met"),
                    F.coalesce(F.array_contains("_bought", F.col("group_name")), F.lit(False)).alias("group_bought")))
