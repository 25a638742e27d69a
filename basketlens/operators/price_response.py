"""What happens to sales when a store changes a price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.basis import consistent_rows

SHELF = ["transaction_store_id", "sku_id"]


def lasting_price_changes(price_history: DataFrame, now: dt.datetime, days: int) -> DataFrame:
    """Changes of a retail price with ``days`` of the old price before them and of the new one after them, all by ``now``.

    Of several prices from one moment the highest counts; an entry that repeats
    the price before it changes nothing.
    """
    span = F.expr(f"INTERVAL '{days}' DAY")
    dated = price_history.groupBy(*SHELF, "valid_from").agg(F.max("sku_retail_price").alias("price"))
    order = Window.partitionBy(*SHELF).orderBy("valid_from")
    steps = dated.withColumn("_before", F.lag("price").over(order)).where("_before IS NULL OR price != _before")
    steps = steps.select(*SHELF, "valid_from", "price", F.col("_before").alias("old_price"),
                         F.lag("valid_from").over(order).alias("_old_from"), F.lead("valid_from").over(order).alias("_until"))
    at = F.col("valid_from")
    return steps.where(
        (F.col("price") > 0) & (F.col("old_price") > 0) & (F.col("_old_from") <= at - span)
        & (F.col("_until").isNull() | (F.col("_until") >= at + span)) & (at + span <= F.lit(now).cast("timestamp_ntz"))
    ).select(*SHELF, "valid_from", "old_price", "price")


def price_response(receipts: DataFrame, receipt_lines: DataFrame, products: DataFrame, price_history: DataFrame, now: dt.datetime, days: int = 28) -> DataFrame:
    """Units sold in the ``days`` before and after lasting price changes, per product group and direction.

    Sales and changes meet by store, product and stretch of ``days``. Lasting
    changes are at least ``days`` apart, so a line meets four of them at most,
    and a product with very many lines is spread over its stores and stretches.
    """
    if days < 1:
        raise ValueError("days must be >= 1")
    span = F.expr(f"INTERVAL '{days}' DAY")

    def stretch(ts: Column) -> Column:
        return F.floor(F.datediff(ts, F.lit("1970-01-01").cast("date")) / days)

    changes = lasting_price_changes(price_history, now, days).withColumn("direction", F.when(F.col("price") > F.col("old_price"), "up").otherwise("down"))
    counts = changes.groupBy("sku_id", "direction").agg(
        F.count("*").alias("changes"), F.sum(F.col("price").cast("double") / F.col("old_price").cast("double")).alias("ratios"))
    at, ts = F.col("valid_from"), F.col("transaction_datetime")
    windows = changes.select(*SHELF, "valid_from", "direction", F.explode(F.sequence(stretch(at - span), stretch(at + span))).alias("_stretch"))
    kept = consistent_rows(receipts, "transaction_id").select("transaction_id", "transaction_datetime", "transaction_store_id")
    lines = receipt_lines.select("transaction_id", "sku_id", "sku_amount").join(kept, "transaction_id").withColumn("_stretch", stretch(ts))
    near = lines.join(windows, [*SHELF, "_stretch"]).where((ts >= at - span) & (ts < at + span))
    units = near.groupBy("sku_id", "direction").agg(
        F.sum(F.when(ts < at, F.col("sku_amount"))).alias("before"), F.sum(F.when(ts >= at, F.col("sku_amount"))).alias("after"))
    per_sku = counts.join(units, ["sku_id", "direction"], "left").join(products.select("sku_id", "group_id"), "sku_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,10)")
    return per_sku.groupBy("group_id", "direction").agg(
        F.sum("changes").alias("changes"), (F.sum("ratios") / F.sum("changes")).alias("price_ratio"), total("before").alias("units_before"), total("after").alias("units_after"))
