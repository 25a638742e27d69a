"""Removing the personal data of customers who stopped buying long ago."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lapsed_customers(cards: DataFrame, receipts: DataFrame, now: dt.datetime, years: int = 3) -> DataFrame:
    """Ids of card owners whose newest receipt on any of their cards is at least ``years`` calendar years before ``now``.

    Every row of both tables counts, conflicting ones too: a doubtful receipt is
    reason enough to keep someone. Owners who never bought are not in the result.
    """
    newest = receipts.where("customer_card_id IS NOT NULL").groupBy("customer_card_id").agg(F.max("transaction_datetime").alias("newest"))
    last = cards.where("customer_id IS NOT NULL").join(newest, "customer_card_id").groupBy("customer_id").agg(F.max("newest").alias("newest"))
    return last.where(F.col("newest") <= F.lit(now).cast("timestamp_ntz") - F.expr(f"INTERVAL '{years}' YEAR")).select("customer_id")


def without_customers(forgotten: DataFrame, personal_info: DataFrame, cards: DataFrame, feed_lines: DataFrame) -> dict[str, DataFrame]:
    """The three tables that name customers, without the ``forgotten`` ones; all other rows stay as they are.

    Cards stay and lose their owner, so their receipts still count for the chain.
    Received lines are dropped from customer files only, by the id at their start.
    """
    gone = forgotten.select(F.col("customer_id").alias("_gone"))
    owner = F.when(F.col("_gone").isNull(), F.col("customer_id")).alias("customer_id")
    id_in_line = F.when(F.startswith("file_name", F.lit("customers/")), F.regexp_extract("line", r'\A"?(-?[0-9]+)', 1))
    return {
        "personal_info": personal_info.join(gone, F.col("customer_id") == F.col("_gone"), "left_anti"),
        "cards": cards.join(gone, F.col("customer_id") == F.col("_gone"), "left").select(*(owner if c == "customer_id" else c for c in cards.columns)),
        "feed_lines": feed_lines.join(gone, id_in_line == F.col("_gone").cast("string"), "left_anti"),
    }
