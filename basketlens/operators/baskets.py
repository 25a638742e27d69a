"""Products that sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.reuse import materialize


def basket_rules(receipt_lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Ordered pairs of SKUs that at least ``min_baskets`` baskets hold together, with confidence and lift.

    A basket is the set of SKUs of one receipt. Only SKUs that are in
    ``min_baskets`` baskets themselves can be in such a pair, so the others
    leave before pairs are made. Pairs are made within each basket (smaller SKU
    first) and counted before they are shuffled: a SKU in every basket adds one
    pair for each other item, not a hot join key.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be >= 1")
    items = materialize(receipt_lines.select("transaction_id", "sku_id").distinct())
    n_baskets = items.select("transaction_id").distinct().count()
    support = items.groupBy("sku_id").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= min_baskets)
    frequent = items.join(support.select("sku_id"), "sku_id")
    baskets = frequent.groupBy("transaction_id").agg(F.sort_array(F.collect_list("sku_id")).alias("skus")).where(F.size("skus") > 1)
    firsts = baskets.select("skus", F.posexplode("skus").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("b"))
    both = materialize(pairs.groupBy("a", "b").agg(F.count("*").alias("baskets_both")).where(F.col("baskets_both") >= min_baskets))
    directed = both.select(F.col("a").alias("sku_id"), F.col("b").alias("other_sku_id"), "baskets_both").unionByName(
        both.select(F.col("b").alias("sku_id"), F.col("a").alias("other_sku_id"), "baskets_both"))
    of = lambda key, name: support.select(F.col("sku_id").alias(key), F.col("baskets").alias(name))
    rules = directed.join(of("sku_id", "_mine"), "sku_id").join(of("other_sku_id", "_others"), "other_sku_id")
    # One division of whole numbers, so that both directions get the same lift.
    product = F.col("_mine").cast("double") * F.col("_others")
    return rules.select("sku_id", "other_sku_id", "baskets_both", (F.col("baskets_both") / F.col("_mine")).alias("confidence"),
                        (F.col("baskets_both").cast("double") * F.lit(n_baskets) / product).alias("lift"))
