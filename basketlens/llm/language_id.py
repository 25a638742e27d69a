"""Language identification by a linear-chain conditional random field over words.

Each word gets a score for each language from its character n-grams (with marks
at both ends, so that some are affixes) and from a lexicon. Learned transitions
say how likely the language changes from word to word. Forward-backward then
gives each word's language probabilities within its text, also where a text
switches languages; their sum decides the text's language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from basketlens.llm.runtime import durable

BUCKETS = 1 << 16
LETTERS = re.compile(r"[^\W\d_]+")
# Words of all texts that are labelled together, and the longest run of words in one chain:
# longer texts are labelled run by run, as a word so far away tells nothing.
BLOCK_WORDS, RUN_WORDS = 1_000_000, 500
# Chains of 200 words that a learning step holds at a time, as each word has a number for every language.
FIT_CHAINS = 1000


def words_of(text: str | None) -> list[str]:
    """The text's runs of letters, in lower case."""
    words = LETTERS.findall((text or "").lower())
    # Some numbers, such as ½ and ², pass for letters in patterns.
    return words if (text or "").isascii() else [w for w in words if any(map(str.isalpha, w))]


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each n-gram (one to four signs) of each word: the word's number and the n-gram's bucket."""
    signs = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    owners, buckets = [], []
    grams = np.zeros(len(signs), np.uint64)
    for n in range(1, 5):
        grams = grams[: len(signs) - n + 1] * np.uint64(1_000_003) + signs[n - 1 :]
        inside = word[: len(grams)] == word[n - 1 :]
        owners.append(word[: len(grams)][inside])
        buckets.append(((grams[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of n-gram buckets, lexicon words and transitions for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray
    lexicon: dict[str, int]
    lexicon_weight: float
    transitions: np.ndarray

    def emissions(self, owner: np.ndarray, bucket: np.ndarray, known: np.ndarray) -> np.ndarray:
        """exp(score) of each word for each language, 1 at most; ``known`` has the words' lexicon languages or -1."""
        size = np.maximum(np.bincount(owner, minlength=len(known)), 1)
        scores = np.stack([np.bincount(owner, self.weights[bucket, i], len(known)) / size for i in range(len(self.languages))], 1)
        scores[known >= 0, known[known >= 0]] += self.lexicon_weight
        return np.exp(scores - scores.max(1, keepdims=True))

    def label(self, texts: list[str | None]) -> list[tuple[str | None, float]]:
        """Each text's language and its share of the words' probabilities; (None, 0) without letters."""
        out: list[tuple[str | None, float]] = []
        waiting, size = [], 0
        for i, text in enumerate(texts):
            waiting.append(words_of(text))
            size += len(waiting[-1])
            if size >= BLOCK_WORDS or i == len(texts) - 1:
                out += self._label_block(waiting)
                waiting, size = [], 0
        return out

    def _label_block(self, texts: list[list[str]]) -> list[tuple[str | None, float]]:
        codes, distinct = pd.factorize(np.array([w for x in texts for w in x], object))
        if not len(codes):
            return [(None, 0.0)] * len(texts)
        lengths = np.array([len(x) for x in texts])
        known = np.fromiter((self.lexicon.get(w, -1) for w in distinct), np.int64, len(distinct))
        runs = np.concatenate([[RUN_WORDS] * (n // RUN_WORDS) + [n % RUN_WORDS] for n in lengths]).astype(np.int64)
        shares = _marginals(self.emissions(*_features(list(distinct)), known)[codes], runs, np.exp(self.transitions))[0]
        ends = np.cumsum(lengths)
        sums = np.concatenate([np.zeros((1, shares.shape[1])), np.cumsum(shares, 0)])
        mean = (sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1)[:, None]
        return [(self.languages[m.argmax()], float(min(m.max(), 1.0))) if n else (None, 0.0) for m, n in zip(mean, lengths)]


def _marginals(emissions: np.ndarray, lengths: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences that stand one after the other.

    Returns each word's label probabilities and the expected number of each
    transition. All sequences take a step at once: words are put in the order of
    their place in the sequence, with the longest sequences first.
    """
    change = change.astype(np.float32)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")  # sequences longer than each step
    first = np.cumsum(active) - active
    nth = np.arange(len(emissions)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = np.empty(len(lengths), np.int64)
    place[order] = np.arange(len(lengths))
    at = first[nth] + np.repeat(place, lengths)
    by_step = np.empty(emissions.shape, np.float32)
    by_step[at] = emissions
    forward, backward = np.empty_like(by_step), np.ones_like(by_step)
    pairs = np.zeros_like(change)
    for t, (i, n) in enumerate(zip(first, active)):
        now = by_step[i : i + n] if t == 0 else (forward[first[t - 1] : first[t - 1] + n] @ change) * by_step[i : i + n]
        forward[i : i + n] = now / now.sum(1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        here, before = slice(first[t], first[t] + active[t]), slice(first[t - 1], first[t - 1] + active[t])
        ahead = by_step[here] * backward[here]
        back = ahead @ change.T
        pairs += change * (forward[before].T @ (ahead / (forward[before] * back).sum(1, keepdims=True)))
        backward[before] = back / back.sum(1, keepdims=True)
    shares = forward * backward
    return (shares / shares.sum(1, keepdims=True))[at], pairs


def fit(texts: list[str], languages: list[str], rounds: int = 20, most_lexicon: int = 50_000, seed: int = 0) -> LanguageModel:
    """Fits on texts of known languages.

    Texts are cut into runs of 5 to 40 words, and runs of different texts are
    joined in random order: code-switched sequences whose words have known
    languages, from which the transitions are learned too. The likelihood is
    climbed by gradient steps of adaptive size.
    """
    names = sorted(set(languages))
    number = {x: i for i, x in enumerate(names)}
    random = np.random.default_rng(seed)
    runs, counts = [], Counter()
    for text, language in zip(texts, languages):
        words = words_of(text)
        counts.update((w, number[language]) for w in words)
        while words:
            n = int(random.integers(5, 41))
            runs.append((words[:n], number[language]))
            words = words[n:]
    if not runs or len(names) < 2:
        return LanguageModel(names, np.zeros((BUCKETS, len(names))), {}, 0.0, np.zeros((len(names), len(names))))
    in_all = Counter()
    for (word, _), n in counts.items():
        in_all[word] += n
    sure = {word: label for (word, label), n in counts.most_common() if n >= 5 and n >= 0.9 * in_all[word]}
    lexicon = dict(list(sure.items())[:most_lexicon])
    runs = [runs[i] for i in random.permutation(len(runs))]
    codes, distinct = pd.factorize(np.array([w for x, _ in runs for w in x], object))
    truth = np.repeat([y for _, y in runs], [len(x) for x, _ in runs])
    lengths = np.array([len(codes) % 200, *[200] * (len(codes) // 200)])
    lengths = lengths[lengths > 0]
    inner = np.ones(len(codes), bool)
    starts = np.cumsum(lengths) - lengths
    inner[starts] = False
    k = len(names)
    seen = np.bincount((truth[:-1] * k + truth[1:])[inner[1:]], minlength=k * k).reshape(k, k)
    target = np.zeros((len(distinct), k))
    np.add.at(target, (codes, truth), 1)
    owner, bucket = _features(list(distinct))
    per_word = 1 / np.maximum(np.bincount(owner, minlength=len(distinct)), 1)
    known = np.fromiter((lexicon.get(w, -1) for w in distinct), np.int64, len(distinct))
    has = np.flatnonzero(known >= 0)

    weights, transitions, bonus = np.zeros((BUCKETS, k)), np.zeros((k, k)), 1.0
    squares: dict[str, np.ndarray] = {}

    def step(name: str, slope: np.ndarray, rate: float) -> np.ndarray:
        squares[name] = squares.get(name, 0) + slope**2
        return rate * slope / np.sqrt(squares[name] + 1e-8)

    for _ in range(rounds):
        model = LanguageModel(names, weights, lexicon, bonus, transitions)
        emissions, expected, pairs = model.emissions(owner, bucket, known), np.zeros((len(distinct), k)), np.zeros((k, k))
        for i in range(0, len(lengths), FIT_CHAINS):
            here = codes[starts[i] :][: lengths[i : i + FIT_CHAINS].sum()]
            shares, changes = _marginals(emissions[here], lengths[i : i + FIT_CHAINS], np.exp(transitions))
            expected += np.stack([np.bincount(here, shares[:, j], len(distinct)) for j in range(k)], 1)
            pairs += changes
        error = (target - expected) / len(codes)
        by_gram = error * per_word[:, None]
        slope = np.stack([np.bincount(bucket, by_gram[owner, i], BUCKETS) for i in range(k)], 1)
        weights = weights + step("grams", slope - 1e-7 * weights, 2.0)
        transitions = transitions + step("transitions", (seen - pairs) / len(codes), 0.5)
        bonus = float(bonus + step("lexicon", error[has, known[has]].sum(), 0.2))
    return LanguageModel(names, weights.astype(np.float32), lexicon, bonus, transitions)


def identify_languages(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most_rows: int = 500,
    rows_per_language: int = 20,
) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for the whole text of each row of ``docs``.

    Learns from ``most_rows`` rows of ``labelled``, chosen by a hash of the id,
    and from more rows of each language that has fewer than
    ``rows_per_language`` among them, up to that number: so every language of
    ``labelled`` is known, however rare. Rows without an id, a language or a
    letter in their text are left out. Texts that are null or
    have no letters are ``und`` with score 0, as all texts are if there is
    nothing to learn from.
    """
    known = labelled.where(F.col(id_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    # Only ids and languages are sorted, so that no long text is.
    ids = known.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang"))
    order = [F.xxhash64("_id"), F.col("_id")]
    nth = F.row_number().over(W.partitionBy("_lang").orderBy(*order))
    of_each = ids.withColumn("nth", nth).where(F.col("nth") <= rows_per_language).drop("nth")
    chosen = F.broadcast(durable(ids.distinct().orderBy(*order).limit(most_rows).union(of_each).distinct()))
    same = (known[id_col] == F.col("_id")) & (known[lang_col] == F.col("_lang"))
    sample = sorted(tuple(r) for r in known.join(chosen, same).select(id_col, text_col, lang_col).collect())
    model = docs.sparkSession.sparkContext.broadcast(fit([r[1] for r in sample], [r[2] for r in sample]) if sample else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.value.label(batch["text"].to_pylist()) if model.value else [(None, 0.0)] * len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([x or "und" for x, _ in found], pa.string()), pa.array([y for _, y in found], pa.float64())],
                names=["id", "lang_pred", "score"],
            )

    bare = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return bare.mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, lang_pred string, score double").withColumnRenamed("id", id_col)
