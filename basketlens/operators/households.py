"""Customers who belong to one household because they share an e-mail or a phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.contacts import REPAIRS
from basketlens.operators.reuse import materialize

CONTACTS = ("customer_primary_email", "customer_primary_phone")


def shared_contacts(personal_info: DataFrame) -> DataFrame:
    """An edge (``a``, ``b``) from each customer to the smallest one with the same repaired e-mail or phone.

    A contact of n customers gives n - 1 edges, not a pair for every two of them.
    Contacts that stay invalid after repair link nobody.
    """
    values = [F.when(valid(repair(F.col(c))), F.concat(F.lit(f"{c}:"), repair(F.col(c)))) for c, (repair, valid) in ((c, REPAIRS[c]) for c in CONTACTS)]
    uses = personal_info.select("customer_id", F.explode(F.array_compact(F.array(*values))).alias("contact"))
    least = uses.groupBy("contact").agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("_last")).where("b < _last")
    return uses.join(least, "contact").where("customer_id > b").select(F.col("customer_id").alias("a"), "b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each node ``a`` of ``edges`` (``a`` > ``b``) that can reach a smaller one, the smallest that it can reach as ``b``.

    Every round hangs all neighbours of a node under the smallest of them, first
    the larger neighbours, then the smaller ones. Chains shrink by half or more,
    so the number of rounds grows with the logarithm of their length.
    """
    edges, before = materialize(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def households(personal_info: DataFrame) -> DataFrame:
    """Each customer with the smallest customer of the household and the household's size.

    Customers are linked by a common e-mail or phone, directly or through others.
    Repeated rows of a customer contribute all of their contacts.
    """
    customers = personal_info.select("customer_id").where("customer_id IS NOT NULL").distinct()
    heads = smallest_reachable(shared_contacts(personal_info.where("customer_id IS NOT NULL")))
    members = customers.join(heads.withColumnRenamed("a", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("b", "customer_id").alias("household_id"))
    # Only households of several have a size to look up.
    sizes = heads.groupBy(F.col("b").alias("household_id")).agg((F.count("*") + 1).alias("household_size"))
    return members.join(sizes, "household_id", "left").select("customer_id", "household_id", F.coalesce("household_size", F.lit(1)).cast("long").alias("household_size"))
