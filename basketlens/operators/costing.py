"""Margins at the purchase prices in force when goods were sold, from a dated price list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import day_bucket
from basketlens.operators.basis import consistent_rows


def price_in_force(lines: DataFrame, prices: DataFrame, keys: list[str], ts: str, valid_from: str, price: str) -> DataFrame:
    """Adds ``price``: the one of ``prices`` with the latest ``valid_from`` at or before the line's ``ts``.

    Of several prices from that moment the highest counts; a line before the
    first price gets NULL. Lines and price changes are ordered together, so no
    line meets more than one price. They are split by day, and each day starts
    from the last price before it: a product with very many lines is spread
    over as many tasks as it was sold on days.
    """
    day, at = "_day", "_at"
    changes = prices.groupBy(*keys, F.col(valid_from).alias(at)).agg(F.max(price).alias(price)).withColumn(day, day_bucket(F.col(at)))
    timeline = lines.withColumn(at, F.col(ts)).withColumn(day, day_bucket(F.col(ts))).withColumn("_is_line", F.lit(True)).unionByName(
        changes.withColumn("_is_line", F.lit(False)), allowMissingColumns=True)
    in_day = Window.partitionBy(*keys, day).orderBy(at, "_is_line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = lines.select(*keys, day_bucket(F.col(ts)).alias(day)).distinct().withColumn(price, F.lit(None)).unionByName(
        changes.groupBy(*keys, day).agg(F.max_by(price, at).alias(price)))
    earlier = Window.partitionBy(*keys).orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # The price at each day's start: the last one of the days before.
    ends = days.groupBy(*keys, day).agg(F.max(price).alias(price)).withColumn("_end", F.last(price, ignorenulls=True).over(earlier))
    starts = ends.select(*keys, day, F.lag("_end").over(Window.partitionBy(*keys).orderBy(day)).alias("_start"))
    found = timeline.withColumn("_in_day", F.last(price, ignorenulls=True).over(in_day)).where("_is_line")
    return found.join(starts, [*keys, day]).withColumn(price, F.coalesce("_in_day", "_start")).select(*lines.columns, price)


def store_margin_dated(receipts: DataFrame, receipt_lines: DataFrame, products: DataFrame, price_history: DataFrame) -> DataFrame:
    """Lines, paid amount, cost and margin per store, month and product group.

    All lines of kept receipts count, with or without a card. Money is summed
    over lines with a price only; ``unpriced_lines`` counts the others. Lines of
    unknown products are in the NULL group.
    """
    kept = consistent_rows(receipts, "transaction_id").select("transaction_id", "transaction_datetime", "transaction_store_id")
    lines = receipt_lines.join(kept, "transaction_id").select("transaction_store_id", "sku_id", "transaction_datetime", "sku_amount", "sku_summ_paid")
    priced = price_in_force(lines, price_history, ["transaction_store_id", "sku_id"], "transaction_datetime", "valid_from", "sku_purchase_price")
    has_price = F.col("sku_purchase_price").isNotNull()
    per_sku = priced.groupBy("transaction_store_id", "sku_id", F.trunc("transaction_datetime", "month").alias("month")).agg(
        F.count("*").alias("lines"), F.count_if(~has_price).alias("unpriced_lines"),
        F.sum(F.when(has_price, F.col("sku_summ_paid"))).alias("summ_paid"),
        F.sum(F.col("sku_amount") * F.col("sku_purchase_price")).alias("cost"))
    # Products are joined to the reduced rows, of which each store has one for a SKU and month.
    total = per_sku.join(products.select("sku_id", "group_id"), "sku_id", "left").groupBy("transaction_store_id", "month", "group_id").agg(
        F.sum("lines").alias("lines"), F.sum("unpriced_lines").alias("unpriced_lines"),
        F.coalesce(F.sum("summ_paid"), F.lit(0)).cast("decimal(30,10)").alias("summ_paid"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(38,23)").alias("cost"))
    # Of these types the difference keeps all of the cost's decimals.
    return total.withColumn("margin", F.col("summ_paid").cast("decimal(37,23)") - F.col("cost").cast("decimal(37,23)"))
