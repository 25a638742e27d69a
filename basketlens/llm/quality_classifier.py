"""A linear classifier of text quality on n-gram indicators scaled by class log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.runtime import window_hashes, word_hashes

BUCKETS = 1 << 18


def ngrams(text: bytes | None) -> np.ndarray:
    """Buckets of the text's distinct n-grams: one to three bytes, and one or two words."""
    signs = np.frombuffer(b" " + (text or b"") + b" ", np.uint8).astype(np.uint64)
    words = word_hashes((text or b"").split())
    grams = [signs, (signs[:-1] << np.uint64(8)) + signs[1:] + np.uint64(1 << 16), words, window_hashes(words, 2)]
    if len(signs) > 2:
        grams.append((signs[:-2] << np.uint64(16)) + (signs[1:-1] << np.uint64(8)) + signs[2:] + np.uint64(1 << 32))
    seen = np.zeros(BUCKETS, bool)
    seen[(np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)] = True
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-gram buckets; the margin becomes a probability by ``slope`` and ``shift``."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, grams: np.ndarray) -> float:
        return (self.weights[grams].sum() + self.bias) / max(len(grams), 1) ** 0.5

    def probability(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.shift, -30, 30))))


def fit(texts: list[bytes | None], labels: np.ndarray, cost: float = 1.0, rounds: int = 12, seed: int = 0) -> QualityModel:
    """Fits on labels 0 and 1.

    Indicators are scaled by the log ratio of the classes' (smoothed, relative)
    counts; a linear model with hinge loss is then fitted by dual coordinate
    descent: one dual variable at a time, within 0 and ``cost``. A fifth of the
    texts is kept out to turn margins into probabilities. With one class only,
    each text scores as that class's smoothed share.
    """
    grams = [ngrams(x) for x in texts]
    sign = np.where(np.asarray(labels) == 1, 1.0, -1.0)
    share = (np.sum(sign > 0) + 1) / (len(sign) + 2)
    plain = QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    own = np.arange(len(sign)) % 5 > 0
    if min(np.sum(sign[own] > 0), np.sum(sign[own] < 0)) < 1:
        return plain
    ratio = np.zeros(BUCKETS)
    for side in (1.0, -1.0):
        counts = np.ones(BUCKETS)
        for i in np.flatnonzero(own & (sign == side)):
            counts[grams[i]] += 1
        ratio += side * np.log(counts / counts.sum())
    scaled = [ratio[g] / max(len(g), 1) ** 0.5 for g in grams]
    square = np.array([x @ x + 1 / max(len(x), 1) for x in scaled])
    weights, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(sign))
    # Errors on the rarer class weigh as much in total as those on the other.
    limit = np.where(sign > 0, 0.5 / share, 0.5 / (1 - share)) * cost
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in random.permutation(np.flatnonzero(own)):
            one = 1 / max(len(grams[i]), 1) ** 0.5
            slack = sign[i] * (weights[grams[i]] @ scaled[i] + bias * one) - 1
            new = min(max(dual[i] - slack / square[i], 0.0), limit[i])
            if new != dual[i]:
                weights[grams[i]] += (new - dual[i]) * sign[i] * scaled[i]
                bias += (new - dual[i]) * sign[i] * one
                dual[i] = new
    model = QualityModel((weights * ratio).astype(np.float32), float(bias), 1.0, 0.0)
    rest = np.flatnonzero(~own)
    slope, shift = _calibrated(np.array([model.margin(grams[i]) for i in rest]), sign[rest] > 0)
    return QualityModel(model.weights, model.bias, slope, shift)


def _calibrated(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits best, by Newton's method with a slight pull to slope 1."""
    w, x = np.array([1.0, 0.0]), np.stack([margins, np.ones(len(margins))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        slope = x @ (p - good) + 0.1 * (w - [1, 0])
        step = np.linalg.solve((x * p * (1 - p)) @ x.T + 0.1 * np.eye(2), slope)
        w = w - step / max(1.0, np.abs(step).max() / 2)
    return float(max(w[0], 0.0)), float(w[1])


def score_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    most_rows: int = 6_000, threshold: float = 0.3,
) -> DataFrame:
    """``id_col``, ``score`` (probability of label 1) and ``predicted`` for each row of ``docs``.

    Learns from the texts of at most ``most_rows`` rows of ``labels`` (``id_col``,
    ``label_col``), chosen by a hash of the id; null labels are left out. Whole
    texts count; a null text counts as empty, and empty texts get a score too.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("id"), "label").limit(most_rows))  # at most most_rows narrow rows
    bare = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    sample = sorted(((bytes(r["text"] or b""), r["label"]) for r in bare.join(chosen, "id").collect()), key=lambda x: (len(x[0]), x))
    model = docs.sparkSession.sparkContext.broadcast(fit([x for x, _ in sample], np.array([y for _, y in sample])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.probability(ngrams(x)) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64())], names=["id", "score"])

    scored = bare.mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
