"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import checkpoint_root

# Text is cut into words at ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Rows that a join side may have to be sent to every executor; with more rows the join shuffles instead.
BROADCAST_ROWS = 500_000


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so they neither repeat the work nor depend
    on executors that may be lost. The folder is the session's
    ``spark.checkpoint.dir``; a session without one (a local run) gets a
    temporary folder.
    """
    if checkpoint_root(df.sparkSession) is None:
        df.sparkSession.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def sized(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` (stored narrow rows) with a broadcast hint if it has at most ``most`` rows, else without."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of the words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash for each run of ``k`` words, in order; of the whole sequence if it is shorter."""
    k = min(k, len(hashes))
    if not k:
        return hashes
    out = np.zeros(len(hashes) - k + 1, np.uint64)
    for j in range(k):
        out = (out + hashes[j : j + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def chunks(values: list, size: int) -> Iterator[list]:
    """``values`` in lists of at most ``size``."""
    for i in range(0, len(values), size):
        yield values[i : i + size]


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder that the driver and all executors can reach, below the checkpoint folder."""
    if checkpoint_root(spark) is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
