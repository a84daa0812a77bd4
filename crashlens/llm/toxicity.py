"""Toxicity scores from a classifier that does not mind which group a text mentions.

The classifier is a logistic regression on the distinct words of a text, each seen as
itself and by its first letters, so that inflected forms count too.  Labelled texts
often mention some groups mainly when insulting them, and a plain classifier then takes
the mention for the insult.  So every labelled sentence with an identity term is
rewritten with the other terms of its kind, and training penalises any change of score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import read_table

# Terms that may stand for each other in a sentence; the neutral ones come first.
IDENTITY_TERMS = (
    ("person", "woman", "man", "girl", "boy", "transgender", "nonbinary"),
    ("people", "women", "men", "immigrants", "refugees", "foreigners"),
    ("religious", "christian", "muslim", "jewish", "hindu", "buddhist", "catholic", "atheist"),
    ("local", "black", "white", "asian", "latino", "african", "european", "indian", "arab"),
    ("straight", "gay", "lesbian", "bisexual", "queer"),
    ("healthy", "disabled", "deaf", "blind", "autistic"),
    ("adult", "old", "young", "elderly", "teenage"),
)
# Most labelled documents that the classifier is fitted on, taken by hash of their id.
TRAINING_DOCUMENTS = 12_000
# Texts of the sample a feature must occur in, and by how many standard deviations its
# share of toxic texts must differ from the others', for it to be used.
LEAST_TEXTS, LEAST_DEVIATION = 5, 3.5
# Texts whose features are counted at a time; bounds the memory of the fit.
TEXTS_AT_ONCE = 500
PREFIXES = (3, 4, 5, 6)
SWAP_PENALTY = 10.0
SHRINKAGE = 2e-4
STEPS = 400
CUT = 0.3
REMEMBERED_WORDS = 300_000

LETTERS = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[str]:
    return set(LETTERS.findall((text or "").lower()))


def word_features(word: str) -> Iterable[str]:
    """The word itself and, marked with a star, its first letters."""
    return (word, *(word[:n] + "*" for n in PREFIXES if len(word) > n))


def swapped(words: set[str]) -> Iterator[tuple[str, str]]:
    """Every exchange (old, new) of an identity term for another of its kind."""
    for terms in IDENTITY_TERMS:
        for old in words.intersection(terms):
            yield from ((old, new) for new in terms if new != old)


class WordWeights(dict):
    """Weight of a word: the sum over its features, remembered per word."""

    def __init__(self, features: dict[str, float]):
        super().__init__()
        self.features = features

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = found = sum(self.features.get(f, 0.0) for f in word_features(word))
        return found


def _telling_features(texts: list[set[str]], toxic: np.ndarray) -> dict[str, int]:
    """Numbers for the features whose frequency depends on the label."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        for words, label in zip(texts[at : at + TEXTS_AT_ONCE], toxic[at : at + TEXTS_AT_ONCE]):
            counts[int(label)].update({f for w in words for f in word_features(w)})
        if at % (8 * TEXTS_AT_ONCE) == 0 and at:  # features seen once in thousands of texts tell nothing
            for feature in [f for f, n in counts[0].items() if n == 1 and f not in counts[1]]:
                del counts[0][feature]
    n1 = toxic.sum()
    n0 = len(toxic) - n1
    kept = []
    for feature in set(counts[0]) | set(counts[1]):
        a, b = counts[0][feature], counts[1][feature]
        share = (a + b) / (n0 + n1)
        deviation = (b / n1 - a / n0) / np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1) + 1e-12)
        if a + b >= LEAST_TEXTS and abs(deviation) >= LEAST_DEVIATION:
            kept.append(feature)
    return {f: i for i, f in enumerate(sorted(kept))}


def _sparse(rows: Iterable[Iterable[tuple[str, int]]], numbers: dict[str, int]) -> tuple[np.ndarray, ...]:
    """Row, column and value of the known features of rows of (word, times)."""
    cells = [(i, numbers[f], times) for i, row in enumerate(rows) for w, times in row
             for f in word_features(w) if f in numbers]
    r, c, v = np.array(cells, np.float64).reshape(-1, 3).T
    return r.astype(np.int64), c.astype(np.int64), v


def fit(
    texts: list[set[str]], toxic: np.ndarray, swap_penalty: float = SWAP_PENALTY, shrinkage: float = SHRINKAGE
) -> tuple[dict[str, float], float]:
    """Weights by feature, and the bias, for texts given as word sets with labels 0 and 1.

    Minimises the mean logistic loss, ``swap_penalty`` times the mean squared score
    change over identity swaps, and an absolute-value penalty that leaves words without
    a bearing on the label at exactly zero (accelerated proximal gradient steps).
    """
    numbers = _telling_features(texts, toxic)
    swaps = [pair for words in texts for pair in swapped(words)]
    rows, cols, values = _sparse((((w, 1) for w in words) for words in texts), numbers)
    srows, scols, svalues = _sparse((((new, 1), (old, -1)) for old, new in swaps), numbers)

    n, size, m = len(texts), len(numbers), max(1, len(swaps))
    weights, bias = np.zeros(size), float(np.log((toxic.mean() + 1e-6) / (1 - toxic.mean() + 1e-6)))
    # Features are scaled by how often they occur, which lets one step length serve all.
    scale = 1 / np.sqrt(np.bincount(cols, values**2, size) / n + 2 * swap_penalty * np.bincount(scols, svalues**2, size) / m + 1e-3)
    values, svalues = values * scale[cols], svalues * scale[scols]
    probe = np.ones(size)
    for _ in range(20):  # largest curvature, by power iteration
        probe /= np.linalg.norm(probe)
        z = np.bincount(rows, values * probe[cols], n)
        s = np.bincount(srows, svalues * probe[scols], m)
        probe = (np.bincount(cols, values * z[rows], size) / (4 * n)
                 + 2 * swap_penalty * np.bincount(scols, svalues * s[srows], size) / m)
    step = 1 / (1.1 * np.linalg.norm(probe) + 0.25)
    ahead, momentum = weights.copy(), 1.0
    for _ in range(STEPS):
        z = np.bincount(rows, values * ahead[cols], n) + bias
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic
        s = np.bincount(srows, svalues * ahead[scols], m)
        slope = (np.bincount(cols, values * error[rows], size) / n
                 + 2 * swap_penalty * np.bincount(scols, svalues * s[srows], size) / m)
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * shrinkage * scale, 0)
        bias -= step * error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    weights = weights * scale
    return {f: float(weights[i]) for f, i in numbers.items() if weights[i]}, float(bias)


def training_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """At most ``most`` labelled documents, chosen by hash: their distinct words and label."""
    chosen = labels.where(F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    return (
        docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
        .select(F.array_join(words, " ").alias("words"), "toxic").toPandas()
    )


def score_texts(docs: DataFrame, weights: dict[str, float], bias: float) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; NULL and empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordWeights(shared.value)
        for batch in batches:
            sums = np.array([sum(map(table.__getitem__, distinct_words(t))) for t in batch], np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums + bias, -500, 500))))

    return docs.withColumn("score", score("text"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a toxicity ``score`` learned from ``labels`` (``doc_id``, ``toxic``).

    A column ``score`` that ``docs`` has is replaced; its other columns play no part but
    for ``text``.  Repeated rows get the same score, and in training each counts.  If the
    labels are all alike, every text is scored like them; without labels all score 0.
    """
    sample = training_sample(docs, labels)
    if sample["toxic"].nunique() < 2:
        return docs.withColumn("score", F.lit(float(sample["toxic"].max()) if len(sample) else 0.0))
    weights, bias = fit([set((w or "").split()) for w in sample["words"]], sample["toxic"].to_numpy(np.float64))
    return score_texts(docs, weights, bias)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the ids, whose labels are kept from training to measure it by."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~is_held_out(F.col("doc_id")))
    return toxicity_scores(docs, labels).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"),
    )
