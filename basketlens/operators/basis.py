"""The cleaned fact rows every metric starts from.

Basis rules: a receipt or card row repeated exactly counts once; an id stored
with differing values is left out entirely. A receipt belongs to a customer when
its card is kept and that card's owner exists. Receipt lines are all kept,
exact repeats included, because a repeated line is indistinguishable from a
SKU scanned twice.

Deduplication is a single ``groupBy`` per table with min/max aggregates, so it
is a hash aggregate with map-side combine rather than a ``distinct`` followed
by a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.tables import RetailTables

CUSTOMER_LINE_COLUMNS = [
    "customer_id", "customer_card_id", "transaction_id", "transaction_datetime",
    "transaction_store_id", "transaction_summ", "sku_id", "sku_amount", "sku_summ",
    "sku_summ_paid", "sku_discount",
]

SALES_LINE_COLUMNS = [
    "customer_id", "transaction_id", "transaction_datetime", "transaction_store_id",
    "transaction_summ", "sku_id", "group_id", "sku_amount", "sku_summ", "sku_summ_paid",
    "sku_discount", "sku_purchase_price", "sku_cost",
]

PRICED_LINE_COLUMNS = [
    "customer_id", "transaction_id", "transaction_datetime", "transaction_store_id",
    "group_id", "sku_id", "sku_amount", "sku_retail_price", "sku_purchase_price",
    "sku_summ_paid", "sku_summ", "sku_discount",
]


def consistent_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose rows are all identical; conflicting keys drop out.

    NULLs count as values: a NULL beside a non-NULL is a conflict.
    """
    others = [c for c in df.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in others:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    grouped = df.groupBy(key).agg(*aggs)
    same: Column = F.lit(True)
    for c in others:
        same = same & F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}")) & (
            (F.col(f"_n_{c}") == 0) | (F.col(f"_n_{c}") == F.col("_rows")))
    return grouped.where(same).select(key, *[F.col(f"_lo_{c}").alias(c) for c in others])


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys stored with more than one distinct row."""
    kept = consistent_rows(df, key).select(key)
    return df.select(key).distinct().join(kept, key, "left_anti")


def card_owners(tables: RetailTables) -> DataFrame:
    """Kept cards whose owner exists: (customer_card_id, customer_id)."""
    customers = tables.personal_info.select("customer_id").where(F.col("customer_id").isNotNull())
    return (consistent_rows(tables.cards, "customer_card_id")
            .where(F.col("customer_id").isNotNull())
            .join(customers, "customer_id", "left_semi"))


def customer_receipts(tables: RetailTables) -> DataFrame:
    """Kept receipts that belong to a customer, with the owner's id (lines not required).

    Owners are looked up first, so that the merged rows already lie by receipt id,
    where the receipt lines join them: each receipt moves twice in all. Every row
    stays until repeated ids are merged, with or without an owner.
    """
    owned = tables.receipts.join(card_owners(tables), "customer_card_id", "left")
    return consistent_rows(owned.repartition("transaction_id"), "transaction_id").where(F.col("customer_id").isNotNull())


def with_receipts(lines: DataFrame, tables: RetailTables) -> DataFrame:
    """``lines`` of any columns joined to their kept receipt, card and customer."""
    return lines.join(customer_receipts(tables), "transaction_id")


def customer_lines(tables: RetailTables) -> DataFrame:
    """Every receipt line joined to its kept receipt, card and customer."""
    return with_receipts(tables.receipt_lines, tables).select(*CUSTOMER_LINE_COLUMNS)


def priced_catalog(tables: RetailTables) -> DataFrame:
    """Every store price row with its SKU's group: (store, sku) may repeat."""
    products = tables.products.select("sku_id", "group_id")
    return tables.store_prices.join(products, "sku_id")


def _priced(tables: RetailTables) -> DataFrame:
    # One join of the lines with the (store, SKU) catalog instead of two
    # separate joins to products and prices: the big side is shuffled once.
    return customer_lines(tables).join(priced_catalog(tables), ["transaction_store_id", "sku_id"])


def sales_lines(tables: RetailTables) -> DataFrame:
    """Customer lines with group, the store's purchase price and cost = amount x price.

    Lines without a product or a price row at their store drop out; a line with
    several price rows appears once per row.
    """
    return (_priced(tables)
            .withColumn("sku_cost", F.col("sku_amount") * F.col("sku_purchase_price"))
            .select(*SALES_LINE_COLUMNS))


def margin_of(paid: Column, cost: Column) -> Column:
    # decimal(37,23) - decimal(37,23) is exactly decimal(38,23): no digit of the
    # cost (amount x price has 23 decimals) is rounded away.
    return paid.cast("decimal(37,23)") - cost.cast("decimal(37,23)")


def line_discount_rate(discount: Column | str = "sku_discount", summ: Column | str = "sku_summ") -> Column:
    """sku_discount / sku_summ as decimal(38,18), rounded half up; NULL for a zero list amount."""
    d = F.col(discount) if isinstance(discount, str) else discount
    s = F.col(summ) if isinstance(summ, str) else summ
    return F.when(s != 0, d / s)


def discount_measures() -> dict[str, Column]:
    """What the metrics need of a line's discount: whether there is one, its rate, and the list amount if so.

    Taken before lines are joined, they make the rows that move smaller: most
    lines have no discount, and zeros and NULLs compress well.
    """
    discounted = F.col("sku_discount") > 0
    return {"discounted": discounted, "discount_rate": line_discount_rate(),
            "discounted_summ": F.when(discounted, F.col("sku_summ"))}


def measured_lines(tables: RetailTables) -> DataFrame:
    """The sales lines with ``discount_measures`` and ``sku_margin`` in place of most amounts, for the group metrics."""
    lines = tables.receipt_lines.select("transaction_id", "sku_id", "sku_amount", "sku_summ_paid",
                                        *(c.alias(name) for name, c in discount_measures().items()))
    margin = margin_of(F.col("sku_summ_paid"), F.col("sku_amount") * F.col("sku_purchase_price"))
    return (with_receipts(lines, tables).join(priced_catalog(tables), ["transaction_store_id", "sku_id"])
            .select("customer_id", "transaction_id", "transaction_datetime", "transaction_store_id", "transaction_summ",
                    "group_id", "sku_summ_paid", margin.alias("sku_margin"), *discount_measures()))


def priced_lines(tables: RetailTables) -> DataFrame:
    """The sales lines showing the store and both of the matched prices."""
    return _priced(tables).select(*PRICED_LINE_COLUMNS)


def customer_visits(tables: RetailTables, grain: str = "transaction") -> DataFrame:
    """One row per customer receipt that has lines, with a weight column ``w``.

    ``w`` is 1 per receipt at ``grain="transaction"`` and the receipt's number
    of lines at ``grain="line"``. Lines are pre-aggregated by receipt before the
    join, so only one small row per receipt moves.
    """
    per_receipt = tables.receipt_lines.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_lines"))
    visits = customer_receipts(tables).join(per_receipt, "transaction_id")
    weight = F.lit(1).cast("long") if grain == "transaction" else F.col("_lines")
    if grain not in ("transaction", "line"):
        raise ValueError(f"unknown grain {grain!r}")
    return visits.withColumn("w", weight).drop("_lines")
