"""Continuous ingest of received receipt files into the receipts table.

The stream itself is stateless: each feed row is parsed where it lands and
appended to a parquet file sink, whose commit log makes every micro-batch
atomic and exactly-once across restarts. The receipts table is then read as
the stored receipts merged with the latest copy of every received file
(merge on read), so the result is the same however the feed was split into
batches, whatever order files arrived in, and wherever a restart happened.
Each batch writes only its own rows, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlens.plans.merge import upsert
from basketlens.sources import feeds
from basketlens.sources.tables import FEED_SCHEMA

RECORDS = "records"
CHECKPOINT = "_checkpoint"


def table_stream(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """A stream of the rows of ``<root>/<table>.parquet``, be it one file or a folder of files.

    The path is given as a pattern that only it matches: a plain path must be a folder.
    """
    return spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/{table}.parque[t]")


def feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of feed rows from the parquet files in ``folder`` (optionally only those matching a glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def parsed_receipt_schema() -> T.StructType:
    return T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_card_id", T.LongType()),
        T.StructField("transaction_summ", T.DecimalType(20, 10)),
        T.StructField("transaction_datetime", T.TimestampNTZType()),
        T.StructField("transaction_store_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ])


def start_receipt_ingest(stream: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start parsing receipt files from a feed stream into ``<state_dir>/records``."""
    parsed = feeds.parse_receipt_records(feeds.of_kind(stream, "receipts/"))
    writer = (parsed.writeStream.format("parquet")
              .option("path", f"{state_dir.rstrip('/')}/{RECORDS}")
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/{CHECKPOINT}")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every parsed feed record committed so far (quarantined ones carry a ``reason``)."""
    path = f"{state_dir.rstrip('/')}/{RECORDS}"
    try:
        return spark.read.schema(parsed_receipt_schema()).parquet(path)
    except Exception as err:  # the sink folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], parsed_receipt_schema())
        raise


def current_receipts(receipts: DataFrame, state_dir: str) -> DataFrame:
    """The receipts table as of the last committed batch: stored rows merged with the feed."""
    records = feeds.keep_latest_copies(ingested_records(receipts.sparkSession, state_dir))
    return upsert(receipts, feeds.accepted(records), "transaction_id")


def quarantined_records(spark: SparkSession, state_dir: str) -> DataFrame:
    return feeds.rejected(ingested_records(spark, state_dir).where(F.col("line") != ""))


def run_receipt_ingest(spark: SparkSession, receipts: DataFrame, feed: str | DataFrame, state_dir: str,
                       file_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Process all that is available now of ``feed``, a stream or a folder, then return the merged receipts table."""
    stream = feed_stream(spark, feed, file_glob, files_per_batch) if isinstance(feed, str) else feed
    start_receipt_ingest(stream, state_dir).awaitTermination()
    return current_receipts(receipts, state_dir)
