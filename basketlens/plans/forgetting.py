"""Writing the customer tables anew without customers who stopped buying long ago."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.forgetting import lapsed_customers, without_customers
from basketlens.sources import store
from basketlens.sources.tables import RetailTables


def forget_customers(tables: RetailTables, feed_lines: DataFrame, folder: str, years: int = 3) -> DataFrame:
    """Writes the three tables below ``folder`` and returns a row for each with the rows read, removed and changed.

    The report is committed last and names the folder of its tables, so a run
    that fails leaves the tables of the run before, which fit together. Nothing
    is checkpointed: the removed rows exist only in the tables that were read.
    These, and what earlier runs wrote, are the caller's to delete.
    """
    spark = feed_lines.sparkSession
    read = {"personal_info": tables.personal_info, "cards": tables.cards, "feed_lines": feed_lines}
    forgotten = lapsed_customers(tables.cards, tables.receipts, tables.analysis_moment(), years)
    target, counts = f"{folder.rstrip('/')}/_tables/{uuid.uuid4().hex}", []
    for name, df in without_customers(forgotten, **read).items():
        df.write.parquet(f"{target}/{name}.parquet")
        written = spark.read.schema(df.schema).parquet(f"{target}/{name}.parquet")
        before = _counts(read[name])
        after = _counts(written)
        counts.append((name, before[0], before[0] - after[0], before[1] - after[1] if name == "cards" else 0, target))
    store.publish(spark.createDataFrame(counts, "table_name string, rows_read long, rows_removed long, rows_changed long, folder string"), folder)
    return store.read_current(spark, folder).drop("folder")


def _counts(df: DataFrame) -> tuple[int, int]:
    """Rows, and those with a value in ``customer_id`` if there is such a column."""
    owner = F.count("customer_id") if "customer_id" in df.columns else F.lit(0).cast("long")
    return tuple(df.agg(F.count("*"), owner).first())


def current_tables(spark: SparkSession, folder: str) -> str:
    """The folder of the tables that the last complete run wrote, as ``<folder>/<table>.parquet``."""
    report = store.read_current(spark, folder)
    if report is None:
        raise FileNotFoundError(f"no complete run in {folder}")
    return report.first()["folder"]
