"""Learned decision lists: readable threshold rules that tell which documents to drop."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.runtime import window_hashes, word_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks")

# What rules may test: ratios of the counts. A ratio over nothing is 0.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "word_length": "word_chars / n_words",
    "upper_share": "n_upper / word_chars",
    "digit_share": "n_digits / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
    "words": "n_words / 1",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.coalesce(F.expr("try_divide({}, {})".format(*FEATURES[self.feature].split(" / "))), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the counts of each whole text, row by row; all 0 for a null text.

    ``n_words`` (cut at ASCII white space), ``word_chars`` (code points in
    words), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in three-word windows that
    the text has twice or more), ``n_lines`` (with a word), ``n_upper`` (A-Z),
    ``n_digits`` and ``n_marks`` (``!`` and ``?``). Columns of ``docs`` with
    these names are replaced.
    """
    keep = [c for c in keep if c not in COUNTS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["_text"].cast(pa.binary()).to_pylist()
            rows = np.array([_counts(x or b"") for x in texts], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *map(pa.array, rows.T)], names=[*keep, *COUNTS])

    schema = T.StructType([*(docs.schema[c] for c in keep), *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def _counts(text: bytes) -> list[int]:
    signs = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeated = 0
    if len(words) >= 3:
        _, back, times = np.unique(window_hashes(word_hashes(words), 3), return_inverse=True, return_counts=True)
        inside = np.zeros(len(words), bool)
        for j in range(3):
            inside[j : len(words) - 2 + j] |= times[back] > 1
        repeated = inside.sum()
    points = len(text) - signs[0x80:0xC0].sum() - signs[9:14].sum() - signs[32]
    return [
        len(words), points, signs[list(b"#*$%&|<>")].sum(), len(lines) - len(set(lines)), repeated,
        len(lines), signs[65:91].sum(), signs[48:58].sum(), signs[list(b"!?")].sum(),
    ]


def learn_rules(
    labelled: DataFrame, label_col: str = "quality", most_rows: int = 20_000, precision: float = 0.9, most_rules: int = 12
) -> list[Rule]:
    """Rules for label 0, learned by sequential covering; a document is dropped if any of them holds.

    ``labelled`` has the counts of :func:`text_statistics` and a 0/1 label. Of
    two thirds of the rows a rule grows condition by condition, each time by the
    one that gains most information; on the other third it is pruned from its
    end. It stays if there at least ``precision`` of the documents that it
    drops have label 0. What it covers is then set aside, and the next rule grows
    on the rest. Learns on at most ``most_rows`` rows, chosen by a hash; without
    rows of both labels there are no rules.
    """
    ratios = [F.coalesce(F.expr("try_divide({}, {})".format(*x.split(" / "))), F.lit(0.0)).alias(k) for k, x in FEATURES.items()]
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).alias("label"), F.xxhash64(*COUNTS).alias("key"), *ratios)
    rows = rows.orderBy("key", "label").limit(most_rows).toPandas()
    bad = rows["label"].to_numpy() == 0
    prune = np.arange(len(rows)) % 3 == 0
    left, rules = np.ones(len(rows), bool), []
    while len(rules) < most_rules and (left & bad & ~prune).any() and (left & ~bad).any():
        rule = _pruned(_grown(rows[left & ~prune], bad[left & ~prune]), rows[left & prune], bad[left & prune])
        hit = _covered(rule, rows) & left
        if not rule or not (hit & prune).any() or bad[hit & prune].mean() < precision or bad[hit].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(rows), bool)
    for condition in rule:
        hit &= condition.holds(rows)
    return hit


def _grown(rows: pd.DataFrame, bad: np.ndarray, most: int = 4) -> Rule:
    """Adds the condition with the largest gain of information on label 0 until only label 0 is left or nothing gains."""
    rule: Rule = ()
    while len(rule) < most and bad.any() and not bad.all():
        before, best = np.log2(bad.mean()), (0.0, None)
        for feature in FEATURES:
            values = rows[feature].to_numpy()
            order = np.argsort(values, kind="stable")
            ends = np.flatnonzero(np.diff(values[order])) + 1  # rows at or below each threshold
            if not len(ends):
                continue
            low_bad = np.cumsum(bad[order])[ends - 1]
            thresholds = (values[order][ends - 1] + values[order][ends]) / 2
            for above, hits, n in ((False, low_bad, ends), (True, bad.sum() - low_bad, len(bad) - ends)):
                gain = np.where(hits > 0, hits * (np.log2(np.maximum(hits, 1) / n) - before), 0)
                if gain.max() > best[0] + 1e-9:
                    best = (gain.max(), Condition(feature, above, float(thresholds[gain.argmax()])))
        if best[1] is None:
            break
        rule += (best[1],)
        hit = best[1].holds(rows)
        rows, bad = rows[hit], bad[hit]
    return rule


def _pruned(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """The beginning of the rule that does best on rows that it has not grown on."""

    def worth(short: Rule) -> float:
        hit = _covered(short, rows)
        return (bad[hit].sum() - (~bad[hit]).sum()) / max(hit.sum(), 1)

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def rejected(rules: list[Rule]) -> Column:
    """The rules as one ordered conditional expression: the number (from 1) of the first that holds, else null."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column()
        out = F.when(holds, i).otherwise(out)
    return out


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, keep: list[str], label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    least_words: int = 50, most_repeated: int = 50, most_rows: int = 20_000, **options,
) -> DataFrame:
    """The columns ``keep`` and the counts of :func:`text_statistics`, with a verdict, for each row of ``docs``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` per cent of them repeated. ``rule``: the first learned rule
    that drops the document, if any. ``kept``: neither. Rules are learned from
    those of at most ``most_rows`` rows of ``labels``, chosen by a hash of the id,
    whose documents pass the base test.
    """
    failed = F.expr(f"n_words < {least_words} or 100 * n_repeat_words > {most_repeated} * n_words")
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    known = F.broadcast(known.orderBy(F.xxhash64("_id"), "_label").limit(most_rows))  # at most most_rows narrow rows
    labelled = text_statistics(docs.join(known, docs[id_col] == F.col("_id")), ["_label"], text_col).where(~failed)
    rule = rejected(learn_rules(labelled, "_label", most_rows, **options))
    stats = text_statistics(docs, keep, text_col)
    return stats.withColumn("base_failed", failed).withColumn("rule", rule).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps; takes its options."""
    return quality_verdicts(docs, labels, docs.columns, **options).where("kept").select(docs.columns)
