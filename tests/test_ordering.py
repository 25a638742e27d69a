"""The skew-safe ordering helpers agree with plain single-partition windows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.operators.ordering import consecutive_ids, exact_rank, previous_instant, running_total


def _events(spark, n=400, keys=3, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = {(rnd.randrange(keys), base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 5))) for _ in range(n)}
    return spark.createDataFrame([(k, ts, rnd.randrange(1, 4)) for k, ts in rows], "k int, ts timestamp_ntz, w int")


def test_running_total_and_previous_instant(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("ts")
    expected = df.select("k", "ts", F.sum("w").over(w).alias("cum"), F.lag("ts").over(w).alias("prev"))
    got = previous_instant(running_total(df, ["k"], "ts", "w", "cum"), ["k"], "ts", "prev")
    assert got.select("k", "ts", "cum", "prev").exceptAll(expected).count() == 0
    assert got.count() == expected.count()


def test_exact_rank_matches_row_number(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(i, float(rnd.randrange(20))) for i in range(500)], "id long, v double")
    order = [F.col("v").desc(), F.col("id").asc()]
    expected = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("r"))
    got = exact_rank(df.repartition(5), order, "r", partitions=6).select("id", "r")
    assert got.exceptAll(expected).count() == 0 and got.count() == 500


def test_consecutive_ids(spark):
    ids = [r["n"] for r in consecutive_ids(spark.range(0, 257, numPartitions=7), 10, "n").collect()]
    assert sorted(ids) == list(range(10, 267))
