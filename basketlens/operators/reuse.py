"""Materialising an intermediate result that several branches of one job read."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame

from basketlens.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for all of its consumers.

    Branches that read different columns of one intermediate are planned as
    different subtrees, so Spark cannot share their shuffles and would
    recompute the whole lineage for each. The result is checkpointed to the
    shared folder named by ``spark.checkpoint.dir``: lost executors cost
    nothing, and a later job never sees it, so each job reads its inputs anew.
    Spark's cleaner removes the files once nothing refers to them
    (``spark.cleaner.referenceTracking.cleanCheckpoints``). A session without
    the setting, such as a local run, gets a temporary folder.
    """
    if checkpoint_root(df.sparkSession) is None:
        df.sparkSession.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint(eager=True)
