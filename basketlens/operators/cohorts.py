"""How long customers keep buying after their first visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.basis import customer_visits
from basketlens.sources.tables import RetailTables


def cohort_retention(tables: RetailTables) -> DataFrame:
    """Per month of first visit and month of buying: customers, how many of them were active, and what they spent.

    Visits after the analysis date don't count. Visits are reduced to a row per
    customer and month before anything is ordered, so a customer with very many
    visits is as cheap as any other.
    """
    visits = customer_visits(tables).where(F.col("transaction_datetime") <= F.lit(tables.analysis_moment()).cast("timestamp_ntz"))
    months = visits.groupBy("customer_id", F.trunc("transaction_datetime", "month").alias("month")).agg(F.sum("transaction_summ").alias("summ"))
    dated = months.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = dated.groupBy("first_month", "month").agg(F.count("*").alias("active_customers"), F.sum("summ").cast("decimal(30,10)").alias("total_summ"))
    # Everyone is active in the first month, so that cell holds the cohort's size.
    size = F.max(F.when(F.col("month") == F.col("first_month"), F.col("active_customers"))).over(Window.partitionBy("first_month"))
    return cells.withColumn("cohort_customers", size).select(
        "first_month", "month", "cohort_customers", "active_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_summ")
