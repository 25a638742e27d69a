"""Applying received store files to the stored tables.

Merges are expressed as joins: the winning source row per key is an
aggregate (``max_by`` over the arrival order), target rows whose key is
superseded drop out with an anti-join, and the union is the new table. The
result depends only on the target and the whole feed, so rerunning with the
same feed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources import feeds, store
from basketlens.sources.tables import SCHEMAS

# What tells one received copy of a file from others.
COPY = ["file_name", "received_at"]
ARRIVAL_ORDER = ("received_at", "file_name", "line_no")


def latest_per_key(source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each key's row from the latest arrival (received_at, then file_name, then line_no)."""
    winner = source.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct(*ARRIVAL_ORDER)).alias("_row"))
    return winner.select("_row.*")


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Target's distinct rows, with every key present in ``source`` replaced by its latest source row."""
    columns = target.columns
    winners = latest_per_key(source, key, columns)
    kept = target.distinct().join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*columns))


def upsert_receipts(receipts: DataFrame, feed: DataFrame) -> DataFrame:
    """Receipts merged with the received receipt files: corrections replace, new ids are added."""
    return upsert(receipts, feeds.accepted(feeds.parse_receipt_files(feed)), "transaction_id")


def upsert_customers(personal_info: DataFrame, feed: DataFrame) -> DataFrame:
    """Customers merged with the received customer files that pass the contact rules."""
    return upsert(personal_info, feeds.accepted(feeds.parse_customer_files(feed)), "customer_id")


def append_receipt_lines(receipt_lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Receipt lines plus each parsed line of the latest copy of every received line file."""
    added = feeds.accepted(feeds.parse_line_files(feed)).select(*receipt_lines.columns)
    return receipt_lines.unionByName(added)


def write_merge(merged: DataFrame, parsed: DataFrame, folder: str) -> int:
    """Commit a merged table as one new version and its quarantined feed lines beside it."""
    store.publish(feeds.rejected(parsed), f"{folder.rstrip('/')}/_quarantine")
    return store.publish(merged, folder)


def apply_line_files(receipt_lines: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """``receipt_lines`` plus the lines of every line file received so far, each file once.

    A run stores only the files that are new to it, as one version of
    ``<folder>/received``: their lines with file name and received time, and for a
    file without any valid line a row of NULLs, so that it counts as applied
    too. A later copy of a file replaces the earlier one. ``receipt_lines`` itself is
    read anew by each run and never copied.
    """
    spark = receipt_lines.sparkSession
    folder = folder.rstrip("/")
    columns = SCHEMAS["receipt_lines"].fieldNames()
    parsed = feeds.parse_line_files(feed)
    files = feeds.of_kind(feed, "lines/").groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    received = _received(spark, folder)
    if received is not None:
        applied = received.groupBy("file_name").agg(F.max("received_at").alias("_applied_at"))
        files = (files.join(applied, "file_name", "left")
                 .where(F.col("_applied_at").isNull() | (F.col("received_at") > F.col("_applied_at"))).select(*COPY))
    if not files.isEmpty():
        store.publish(feeds.rejected(parsed), f"{folder}/_quarantine")
        store.publish(files.join(feeds.accepted(parsed), COPY, "left").select(*COPY, *columns), f"{folder}/received")
        received = _received(spark, folder)
    if received is None:
        return receipt_lines
    newest = received.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    added = received.where(F.col("transaction_id").isNotNull()).join(newest, COPY, "left_semi")
    return receipt_lines.unionByName(added.select(*columns))


def _received(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rows of all stored versions of received lines, or None if there are none."""
    versions = store.committed_versions(spark, f"{folder}/received")
    return spark.read.parquet(*(store.version_path(f"{folder}/received", v) for v in versions)) if versions else None
