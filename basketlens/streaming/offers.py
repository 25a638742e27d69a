"""Refreshing personal offers as receipt and line files arrive.

Received receipt and line files are parsed on the stream and appended to a
file sink (exactly-once per micro-batch). After each batch the current
receipts (stored rows merged with the latest copy of each receipt file) and
lines (stored lines plus the latest copy of each line file) replace the
inputs of the offer jobs, and the combined campaign table is committed as a
new version. Readers always see the campaign of the last finished batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.plans.campaign import personal_offers
from basketlens.plans.merge import upsert
from basketlens.sources import feeds, store
from basketlens.sources.tables import RetailTables


def _current_tables(tables: RetailTables, records: DataFrame) -> RetailTables:
    latest = feeds.keep_latest_copies(records)
    receipts = feeds.accepted(feeds.parse_receipt_records(latest.where(F.col("file_name").startswith("receipts/"))))
    lines = feeds.accepted(feeds.parse_line_records(latest.where(F.col("file_name").startswith("lines/"))))
    return tables.replace(
        receipts=upsert(tables.receipts, receipts, "transaction_id"),
        receipt_lines=tables.receipt_lines.unionByName(lines.select(*tables.receipt_lines.columns)))


def start_offer_refresh(tables: RetailTables, stream: DataFrame, state_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the refresh; each batch appends the raw feed rows and commits a new campaign."""
    base = state_dir.rstrip("/")
    rows = stream.where(F.col("file_name").startswith("receipts/") | F.col("file_name").startswith("lines/"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{base}/records")
        # A rerun batch appends the same rows again; identical rows are one record.
        records = spark.read.parquet(f"{base}/records").drop("batch_id").distinct()
        current = _current_tables(tables, records)
        # The merged receipts are computed once per batch and released after the commit.
        # The offers read the lines only once, so these are not stored.
        receipts = current.receipts.persist(StorageLevel.DISK_ONLY)
        try:
            store.publish(personal_offers(current.replace(receipts=receipts)), f"{base}/offers")
        finally:
            receipts.unpersist()

    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{base}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def current_offers(spark: SparkSession, state_dir: str) -> DataFrame | None:
    return store.read_current(spark, f"{state_dir.rstrip('/')}/offers")
