"""Nearest neighbours by cosine with a forest of hash prefixes.

Each tree turns a vector into a long string of bits (the sides of random
hyperplanes on which it lies) and keeps the strings sorted. A query descends in
every tree to the strings with which it shares the longest prefix, then ascends
in all trees at once, a bit at a time, until it has met enough candidates; their
cosines are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from basketlens.llm.runtime import durable

BITS = 64


class PrefixForest:
    """Sorted hash strings of unit vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0):
        self.vectors = vectors
        random = np.random.default_rng(seed)
        self.planes = random.standard_normal((trees, vectors.shape[1], BITS))
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.packbits(vectors @ p > 0, axis=1).view(">u8")[:, 0].astype(np.uint64) for p in self.planes])

    def candidates(self, queries: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """For each query the rows that share its longest prefixes: at least ``enough``, counted over all trees."""
        codes = self._codes(queries)
        low, high = np.zeros((2, *codes.shape), np.int64)
        open_ = np.ones(len(queries), bool)
        for length in range(BITS, -1, -1):
            free = np.uint64((1 << (BITS - length)) - 1)
            at = np.flatnonzero(open_)
            for t, own in enumerate(self.codes):
                low[t, at] = np.searchsorted(own, codes[t, at] & ~free, side="left")
                high[t, at] = np.searchsorted(own, codes[t, at] | free, side="right")
            open_[at] = (high[:, at] - low[:, at]).sum(0) < enough
            if not open_.any():
                break
        for q in range(len(queries)):
            met = np.zeros(len(self.vectors), bool)
            for t, order in enumerate(self.order):
                met[order[low[t, q] : high[t, q]]] = True
            yield np.flatnonzero(met)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    trees: int = 32, share: float = 1.2, block_rows: int = 20_000, seed: int = 0,
) -> DataFrame:
    """The ``k`` nearest found of all other vectors for each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the cosine
    in double precision; of equal ones the smaller id comes first. Fewer than
    ``k`` rows if there are fewer candidates.

    Vectors are dealt at random into blocks of about ``block_rows``, each with its
    own forest, and every query looks in every block. It stops there once the
    prefixes that it shares hold ``share`` entries per vector of the block, summed
    over the ``trees``: more finds more of the true neighbours. The defaults find over
    nine tenths of them in 64 dimensions even if vectors are hardly clustered.

    Rows without an id, and vectors that are null, empty, zero or hold null or
    non-finite components take no part. Vectors of another length than most are
    compared among themselves only. Rows that repeat an id count once, with the
    smallest vector.
    """
    good = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = durable(rows.where(F.col("id").isNotNull() & good).groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")).withColumn("width", F.size("v")))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = max(1, -(-n // block_rows)), max(1, -(-asking // block_rows))
    deal = lambda count, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(count)).cast("int")
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored = rows.select("id", "v", "width", deal(blocks, 1).alias("block"), numbers(parts).alias("part"))
    asked = rows.where("asks").select("id", "v", "width", deal(parts, 2).alias("part"), numbers(blocks).alias("block"))

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(queries):
            ids, full, asks = own["id"].to_numpy(), np.stack(own["v"]), np.stack(queries["v"])
            unit = lambda x: (x := x / np.abs(x).max(1, keepdims=True)) / np.linalg.norm(x, axis=1, keepdims=True)
            full, asks = unit(full), unit(asks)
            for query, v, met in zip(queries["id"], asks, PrefixForest(full, trees, seed).candidates(asks, max(int(share * len(own)), trees * (k + 1)))):
                met = met[ids[met] != query]
                # Summed in one fixed order, so that equal vectors get equal cosines.
                score = np.einsum("ij,j->i", full[met], v)
                if len(met) > k:
                    near = np.flatnonzero(score >= np.partition(score, -k)[-k])
                    met, score = met[near], score[near]
                best = np.lexsort((ids[met], -score))[:k]
                found.append(pd.DataFrame({"query_id": query, "id": ids[met[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["width", "block", "part"]
    near = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(lambda q, s: search(s, q), "query_id long, id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), F.least("score", F.lit(1.0)).alias("score"))
