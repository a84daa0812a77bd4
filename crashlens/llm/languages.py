"""Names the language of a text from its letters.

A text is described by its runs of one to four letters, weighted by how often they occur
in it and how few other texts have them.  A multinomial logistic regression learns from
labelled texts one after the other (follow the regularised leader): every weight has its
own learning rate, and weights that do not earn their keep stay exactly zero.  Texts that
the regression has not seen then set a temperature, so that a score of 0.9 is right about
nine times in ten.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import join_per_key, read_table, unit_interval

LONGEST_RUN = 4
FEATURES = 2**16  # letter runs are hashed into this many
UNKNOWN = "und"
# Most labelled documents of one language that the regression is fitted on, taken by hash
# of their id, and how many in each such number set the temperature instead.
DOCUMENTS_PER_LANGUAGE = 600
CALIBRATION_SHARE = 5
PASSES = 4
RATE, STEADINESS = 0.5, 1.0
SPARSITY, SHRINKAGE = 0.02, 0.01  # weights of the absolute and of the squared penalty
SHARPEST, BLUNTEST = 20.0, 0.05  # bounds of the inverse temperature

NOT_LETTERS = re.compile(r"[\W\d_]+")
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(text: str | None) -> np.ndarray:
    """The hashed feature of every run of 1 to 4 characters, words parted by one blank.

    Empty for a text without letters.
    """
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    run, out = codes, []
    for n in range(1, LONGEST_RUN + 1):
        if n > 1:
            run = run[:-1] * np.uint64(1_000_003) + codes[n - 1 :]
        out.append(run * SPREAD >> np.uint64(48))
    return np.concatenate(out).astype(np.int64)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts with letters, and of those that have each feature."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, total = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                runs = letter_runs(text)
                if len(runs):
                    present = np.zeros(FEATURES, bool)
                    present[runs] = True
                    total += present
                    texts += 1
        found = np.flatnonzero(total)
        yield pd.DataFrame({"feature": np.append(found, -1), "n": np.append(total[found], texts)})

    counted = docs.select("text").mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = counted.toPandas().set_index("feature")["n"]
    out = np.zeros(FEATURES, np.int64)
    out[found.index[found.index >= 0]] = found[found.index >= 0]
    return int(found.get(-1, 0)), out


def rarity(texts: int, frequencies: np.ndarray) -> np.ndarray:
    """Inverse document frequency of every feature, smoothed."""
    return np.log((1 + texts) / (1 + frequencies)) + 1


def features(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of ``text`` and their TF-IDF values, which have length 1 together."""
    counts = np.bincount(letter_runs(text), minlength=FEATURES)
    ids = np.flatnonzero(counts)
    values = counts[ids] * idf[ids]
    return ids, values / max(np.linalg.norm(values), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class Leader:
    """Multinomial logistic regression that follows the regularised leader.

    Only sums of gradients (``z``) and of their squares (``n``) are kept; the weights are
    the minimum of all losses so far, taken as linear, plus both penalties.
    """

    def __init__(self, classes: int):
        self.z = np.zeros((FEATURES + 1, classes))  # the last feature is always 1
        self.n = np.zeros_like(self.z)

    def weights(self, ids: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[ids]
        beyond = np.sign(z) * np.maximum(np.abs(z) - SPARSITY, 0)
        return -beyond / ((STEADINESS + np.sqrt(self.n[ids])) / RATE + SHRINKAGE)

    def learn(self, ids: np.ndarray, values: np.ndarray, label: int) -> None:
        ids, values = np.append(ids, FEATURES), np.append(values, 1.0)
        weights = self.weights(ids)
        error = softmax(values @ weights)
        error[label] -= 1
        slope = np.outer(values, error)
        before = self.n[ids]
        self.n[ids] += slope**2
        self.z[ids] += slope - (np.sqrt(self.n[ids]) - np.sqrt(before)) / RATE * weights


def inverse_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The factor on ``logits`` under which ``labels`` are likeliest, by bisection of the slope.

    One further text of every class is assumed behind each, so that a few texts without
    an error do not promise certainty.
    """
    n, classes = logits.shape
    wanted = (n * logits[np.arange(n), labels] + logits.sum(axis=1)) / (n + classes)
    low, high = BLUNTEST, SHARPEST
    for _ in range(40):
        middle = (low + high) / 2
        slope = ((softmax(middle * logits) * logits).sum(axis=1) - wanted).sum()
        low, high = (middle, high) if slope < 0 else (low, middle)
    return low


class LanguageModel(NamedTuple):
    """Everything needed to name the language of a text."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # temperature included; the last row is the bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; 'und' and 0 without letters or languages."""
        ids, values = features(text, self.idf)
        if not len(ids) or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(values @ self.weights[ids] + self.weights[-1])
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit(texts: list[str], languages: list[str], idf: np.ndarray) -> LanguageModel:
    """A model of labelled texts in any order; one in five only sets the temperature."""
    names = sorted(set(languages))
    labels = np.array([names.index(name) for name in languages], np.int64)
    rows = [features(text, idf) for text in texts]
    order = np.random.default_rng(0).permutation(len(rows))
    held = order[::CALIBRATION_SHARE] if len(rows) >= 2 * CALIBRATION_SHARE else order[:0]
    learned = np.setdiff1d(order, held)
    leader = Leader(len(names))
    for turn in range(PASSES):
        for i in np.random.default_rng(turn).permutation(learned):
            leader.learn(*rows[i], labels[i])
    weights = leader.weights()
    if len(held):
        logits = np.array([rows[i][1] @ weights[rows[i][0]] + weights[-1] for i in held])
        weights = weights * inverse_temperature(logits, labels[held])
    return LanguageModel(names, idf, weights.astype(np.float32))


def labelled_sample(docs: DataFrame, most: int = DOCUMENTS_PER_LANGUAGE) -> pd.DataFrame:
    """``text`` and ``lang`` of at most ``most`` documents of each language, those lowest by hash.

    Languages are counted first, so that only about twice as many ids as wanted are sorted
    for any of them, however common it is.
    """
    named = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    sizes = named.groupBy(F.col("lang").alias("key")).agg(F.count("*").alias("n"))
    low = join_per_key(named, F.col("lang"), sizes, "language", F.col("doc_id")).where(
        unit_interval(F.col("doc_id")) * F.col("language.n") < 2 * most)
    by_hash = Window.partitionBy("lang").orderBy(unit_interval(F.col("doc_id")), "doc_id")
    ids = low.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= most).select("doc_id").distinct()
    sample = docs.select("doc_id", "text", "lang").join(F.broadcast(ids), "doc_id", "left_semi")
    return sample.where(F.col("lang").isNotNull()).orderBy("doc_id").select("text", "lang").toPandas()


PREDICTED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def predict_languages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``lang_pred`` and the ``score`` of that language, 0 to 1.

    The languages are learned from ``known`` (``doc_id``, ``text``, ``lang``); rows of it
    without a language only help to tell common letter runs from rare ones.  Texts that
    are NULL or have no letter get 'und' and 0, as do all if ``known`` names no language.
    """
    sample = labelled_sample(known)
    model = fit(list(sample["text"]), list(sample["lang"]), rarity(*document_frequencies(known)))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf(PREDICTED)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        for batch in batches:
            yield pd.DataFrame([model.predict(text) for text in batch], columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the ids, which no model learns from, to measure it by."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = predict_languages(docs, docs.where(~is_held_out(F.col("doc_id"))))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
