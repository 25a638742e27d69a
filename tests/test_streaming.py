"""Streams give the batch answer however the input is split, and survive a restart."""

import os

from builders import T0, tables
from pyspark.sql import functions as F

from basketlens.operators import basis
from basketlens.plans import merge
from basketlens.sources.tables import FEED_SCHEMA, SCHEMAS, read_feed, read_tables
from basketlens.streaming import ingest, metrics


def _split_feed(spark, small_dir, folder, parts):
    """Write the feed as ``parts`` files, late ones first, to arrive in several batches."""
    feed = read_feed(spark, small_dir)
    days = [r[0] for r in feed.select(F.to_date("received_at").alias("d")).distinct().orderBy(F.desc("d")).collect()]
    for i, day in enumerate(days[:parts - 1] + [None]):
        chunk = feed.where(F.to_date("received_at") == day) if day else \
            feed.where(~F.to_date("received_at").isin(days[:parts - 1]))
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}"))
    return os.path.join(folder, "part*")


def test_receipt_ingest_matches_batch_upsert_across_restart(spark, small_dir, tmp_path):
    t = read_tables(spark, small_dir)
    glob = _split_feed(spark, small_dir, str(tmp_path / "feed"), 4)
    state = str(tmp_path / "state")
    stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(glob)
    q = ingest.start_receipt_ingest(stream, state)
    q.awaitTermination()
    # A second start with the same checkpoint finds nothing new and adds nothing.
    q = ingest.start_receipt_ingest(spark.readStream.schema(FEED_SCHEMA).parquet(glob), state)
    q.awaitTermination()
    got = ingest.current_receipts(t.receipts, state)
    expected = merge.upsert_receipts(t.receipts, read_feed(spark, small_dir))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_customer_metrics_stream_counts_repeats_once(spark, small_dir, tmp_path):
    t = read_tables(spark, small_dir)
    src = str(tmp_path / "receipts")
    t.receipts.repartition(3).write.parquet(src)
    stream = spark.readStream.schema(SCHEMAS["receipts"]).option("maxFilesPerTrigger", 1).parquet(src)
    state = str(tmp_path / "state")
    metrics.start_customer_metrics(stream, basis.card_owners(t), state).awaitTermination()
    got = metrics.current_metrics(spark, state)
    expected = metrics.customer_metrics(basis.consistent_rows(t.receipts, "transaction_id"), basis.card_owners(t))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_receipt_with_three_cards_counts_for_nobody(spark, tmp_path):
    people = [(i, "Anna", "Smith", None, None) for i in (1, 2, 3)]
    first = [(1, 200, 10, T0, 1), (2, 200, 7, T0, 1), (3, 300, 5, T0, 1)]
    # The first receipt comes again with a smaller and a larger card, the second one as it was.
    later = [(1, 100, 10, T0, 1), (1, 300, 10, T0, 1), (2, 200, 7, T0, 1)]
    state, src = str(tmp_path / "state"), str(tmp_path / "receipts")
    visits = []
    for rows in (first, later):
        t = tables(spark, personal=people, cards=[(100, 1), (200, 2), (300, 3)], receipts=rows)
        t.receipts.coalesce(1).write.mode("append").parquet(src)
        metrics.start_customer_metrics(spark.readStream.schema(SCHEMAS["receipts"]).parquet(src), basis.card_owners(t), state).awaitTermination()
        visits.append({r["customer_id"]: (r["visits"], r["total_summ"]) for r in metrics.current_metrics(spark, state).collect()})
    assert visits == [{2: (2, 17), 3: (1, 5)}, {2: (1, 7), 3: (1, 5)}]
