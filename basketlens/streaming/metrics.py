"""Running customer metrics over a stream of receipts.

A streaming aggregation keyed by transaction_id keeps, in the checkpointed
state store, each receipt's row count and the min, max and non-NULL count of
every column, which is enough to tell an exact repeat (counted once) from an
id stored with conflicting values (left out), even when the conflicting row
arrives much later. Each micro-batch's changed receipts are appended, tagged
with the batch id and with the customer whose card they named first, to a table
partitioned by customer bucket; only the touched buckets are recomputed and
committed as a new version. Rerunning a batch after a restart appends
identical rows under the same batch id, which the "latest batch wins" read
collapses, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.sources import store

RECEIPT_COLUMNS = ["customer_card_id", "transaction_summ", "transaction_datetime", "transaction_store_id"]


def receipt_state(receipts: DataFrame) -> DataFrame:
    """Per transaction_id: row count, min/max/non-NULL count of each column, and the card seen first (batch or stream).

    In a stream the current time is that of the micro-batch. A receipt can only
    have counted for the owner of its first card, so that is the one customer to
    correct when other cards turn up later, however many.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.min_by("customer_card_id", "_seen").alias("first_card")]
    for c in RECEIPT_COLUMNS:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"), F.count(c).alias(f"n_{c}")]
    return receipts.withColumn("_seen", F.current_timestamp()).groupBy("transaction_id").agg(*aggs)


def consistent_receipts(state: DataFrame) -> DataFrame:
    """Receipts whose rows are all identical, as (transaction_id, columns...)."""
    same = F.lit(True)
    for c in RECEIPT_COLUMNS:
        same = same & F.col(f"lo_{c}").eqNullSafe(F.col(f"hi_{c}")) & (
            (F.col(f"n_{c}") == 0) | (F.col(f"n_{c}") == F.col("rows")))
    return state.where(same).select("transaction_id", *[F.col(f"lo_{c}").alias(c) for c in RECEIPT_COLUMNS])


def customer_metrics(receipts: DataFrame, owners: DataFrame) -> DataFrame:
    """Visits, spend and first and last visit per customer from kept receipts and card owners."""
    return (receipts.where(F.col("customer_card_id").isNotNull()).join(owners, "customer_card_id")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("visits"), F.sum("transaction_summ").alias("total_summ"),
                 F.min("transaction_datetime").alias("first_visit"),
                 F.max("transaction_datetime").alias("last_visit")))


def _bucket(customer: str = "customer_id", buckets: int = 64):
    return F.pmod(F.xxhash64(F.col(customer)), F.lit(buckets)).cast("int")


def _latest(rows: DataFrame) -> DataFrame:
    """Each (receipt, customer) state row of the newest batch; a replayed batch's copies collapse."""
    cols = [c for c in rows.columns if c not in ("transaction_id", "customer_id", "batch_id", "bucket")]
    return (rows.groupBy("transaction_id", "customer_id")
            .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_s"))
            .select("transaction_id", "customer_id", "_s.*"))


def start_customer_metrics(receipts_stream: DataFrame, owners: DataFrame, state_dir: str,
                           available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """Start the stream; ``owners`` is the static (customer_card_id, customer_id) of kept cards.

    Each micro-batch appends the changed receipt states, tagged with the customer
    whose card they named first, to a table partitioned by customer bucket,
    and recomputes only the buckets it touched; each bucket's metrics are a
    versioned dataset, so a batch costs its buckets, not the whole history.
    """
    base = state_dir.rstrip("/")
    owner_of = owners.select(F.col("customer_card_id").alias("first_card"), "customer_id").distinct()

    def each_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        tagged = (changed.join(owner_of, "first_card").drop("first_card")
                  .withColumn("bucket", _bucket(buckets=buckets)).withColumn("batch_id", F.lit(batch_id)))
        tagged.write.mode("append").partitionBy("bucket").parquet(f"{base}/receipts")
        # At most ``buckets`` small rows reach the driver.
        touched = sorted(r[0] for r in tagged.select("bucket").distinct().collect())
        if not touched:
            return
        state = spark.read.parquet(f"{base}/receipts").where(F.col("bucket").isin(touched))
        latest = consistent_receipts_of(_latest(state))
        per_customer = (latest.groupBy("customer_id")
                        .agg(F.count(F.lit(1)).alias("visits"), F.sum("transaction_summ").alias("total_summ"),
                             F.min("transaction_datetime").alias("first_visit"),
                             F.max("transaction_datetime").alias("last_visit"))
                        .withColumn("bucket", _bucket(buckets=buckets)))
        # One committed version per batch holding the recomputed buckets. A
        # marker row per touched bucket (NULL customer) makes even a bucket left
        # without customers replace its older copy.
        markers = spark.createDataFrame([(b,) for b in touched], "bucket int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in per_customer.schema.fields if f.name != "bucket"],
            "bucket")
        per_customer.unionByName(markers).write.partitionBy("bucket").parquet(
            store.version_path(f"{base}/metrics", _next_version(spark, f"{base}/metrics")))

    writer = (receipt_state(receipts_stream).writeStream.outputMode("update")
              .foreachBatch(each_batch).option("checkpointLocation", f"{base}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def consistent_receipts_of(state: DataFrame) -> DataFrame:
    """Kept receipts with their customer, from (receipt, customer) state rows."""
    return consistent_receipts(state.withColumnRenamed("customer_id", "_customer")).join(
        state.select("transaction_id", F.col("customer_id").alias("_customer")).distinct(), "transaction_id"
    ).withColumnRenamed("_customer", "customer_id")


def _next_version(spark: SparkSession, folder: str) -> int:
    existing = store._all_versions(spark, folder)
    return (existing[-1] + 1) if existing else 1


def current_metrics(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Each customer bucket's metrics from the newest committed batch that recomputed it."""
    folder = f"{state_dir.rstrip('/')}/metrics"
    fs, _, jvm = store._fs(spark, folder)
    newest: dict[str, str] = {}
    for version in store.committed_versions(spark, folder):
        vpath = store.version_path(folder, version)
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(vpath)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("bucket="):
                newest[name] = status.getPath().toString()
    if not newest:
        return None
    schema = "customer_id bigint, visits bigint, total_summ decimal(30,10), first_visit timestamp_ntz, " \
             "last_visit timestamp_ntz"
    return spark.read.schema(schema).parquet(*newest.values()).where(F.col("customer_id").isNotNull())
