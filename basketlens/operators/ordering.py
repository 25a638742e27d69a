"""Order-dependent building blocks that stay balanced when one key is huge.

A window partitioned by customer puts all of a customer's rows into one task.
When a single card or customer holds a large share of all receipts that task
becomes the whole job. The helpers here split such orderings by calendar day:
the per-day level is bounded by the number of days in the history and the
within-day level by the number of distinct instants in a day, whatever the
data volume. Global ranks use a range-partitioned sort plus per-partition
offsets, so no step funnels every row through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.time import day_bucket
from basketlens.operators.reuse import materialize

DAY = "_day"


def with_day(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Add the calendar day of ``ts`` and hash-partition by (keys, day).

    Every later step of the two-level helpers groups or windows by a superset
    of (keys, day), so this is the only shuffle of the full-size rows.
    """
    return df.withColumn(DAY, day_bucket(F.col(ts))).repartition(*keys, DAY)


def running_total(df: DataFrame, keys: Sequence[str], ts: str, weight: str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over the key's rows with ``ts`` <= this row's.

    ``df`` must hold at most one row per (keys, ts) and a ``DAY`` column (see
    ``with_day``); it is added when missing.
    """
    keys = list(keys)
    if DAY not in df.columns:
        df = with_day(df, keys, ts)
    per_day = (df.groupBy(*keys, DAY).agg(F.sum(weight).alias("_day_total"))
               .withColumn("_before_day", F.coalesce(
                   F.sum("_day_total").over(Window.partitionBy(*keys).orderBy(DAY)
                                            .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .drop("_day_total"))
    within = df.withColumn(
        "_within", F.sum(weight).over(Window.partitionBy(*keys, DAY).orderBy(ts)
                                      .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (within.join(per_day, [*keys, DAY])
            .withColumn(out, F.col("_before_day") + F.col("_within"))
            .drop(DAY, "_before_day", "_within"))


def previous_instant(df: DataFrame, keys: Sequence[str], ts: str, out: str) -> DataFrame:
    """Add ``out`` = the key's largest ``ts`` below this row's (NULL for the first).

    ``df`` must hold at most one row per (keys, ts) and a ``DAY`` column (see
    ``with_day``); it is added when missing.
    """
    keys = list(keys)
    if DAY not in df.columns:
        df = with_day(df, keys, ts)
    per_day = (df.groupBy(*keys, DAY).agg(F.max(ts).alias("_day_last"))
               .withColumn("_prev_day_last",
                           F.lag("_day_last").over(Window.partitionBy(*keys).orderBy(DAY)))
               .drop("_day_last"))
    within = df.withColumn(
        "_prev_in_day", F.lag(ts).over(Window.partitionBy(*keys, DAY).orderBy(ts)))
    return (within.join(per_day, [*keys, DAY])
            .withColumn(out, F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last")))
            .drop(DAY, "_prev_in_day", "_prev_day_last"))


def exact_rank(df: DataFrame, order: Sequence[Column], out: str, partitions: int | None = None,
               total_out: str | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order ``order``.

    ``order`` must be a strict order (end it with a unique key). The rows are
    range-partitioned and sorted, each partition's size is counted, and a
    row's rank is the size of all earlier partitions plus its position in its
    own. The offsets table has one row per partition, so broadcasting it is
    safe at any data size. ``total_out`` adds the total row count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialised so the partition sizes and the numbering read the same
    # sorted rows (and the sort runs once).
    ordered = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.sum("_size").over(Window.partitionBy(F.lit(1))).alias("_total"))
    ranked = (ordered.join(F.broadcast(offsets), "_part")
              .withColumn(out, F.col("_offset") + local + F.lit(1)))
    dropped = ["_part", "_mid", "_offset"]
    if total_out:
        ranked = ranked.withColumn(total_out, F.col("_total"))
    if total_out != "_total":
        dropped.append("_total")
    return ranked.drop(*dropped)


def consecutive_ids(df: DataFrame, start: Column | int, out: str) -> DataFrame:
    """Number the rows ``start``, ``start + 1``, ... in no promised order.

    Uses per-partition counts and offsets, like ``RDD.zipWithIndex``, without
    moving rows between tasks.
    """
    tagged = materialize(df.withColumn("_part", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(out, start_col + F.col("_offset") + local)
            .drop("_part", "_mid", "_offset"))


def first_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    out: str = "_pos") -> DataFrame:
    """Keep each key's first ``n`` rows of ``order`` and number them 1..n.

    A ``row_number() <= n`` filter is planned as a group limit applied before
    and after the shuffle, so a hot key sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)
