"""Draws the documents that most resemble a target collection.

Every run of one or two words falls into one of 10,000 buckets.  A bucket's gain is the
logarithm of its share of the target over its share of the documents; the mean gain of a
document's runs is its importance weight, and a fixed random term per document turns the
highest sums into a draw without replacement.

Weights are exact sums of whole numbers, computed on bits: a document's bucket counts are
10,000-bit planes, one for each power of two, and so are the gains.  Where both planes have
a bit, the product of their powers counts, so a weight is a sum of popcounts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import read_table, written

BUCKETS = 10_000
PLANE = -(-BUCKETS // 64) * 64  # bits of a plane, in whole machine words
GAIN_UNIT = 1000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
# Bounds on what is turned into planes together.
TEXTS_AT_ONCE, RUNS_AT_ONCE = 64, 1_000_000

# Bytes of a word: digits, letters (capitals of A-Z made small) and all of longer characters.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def run_buckets(text: str | None) -> np.ndarray:
    """The bucket of every word and of every two neighbouring words of ``text``."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    ones = list(map(zlib.crc32, words))
    pairs = map(zlib.crc32, words[1:], map(zlib.crc32, repeat(b" "), ones))
    return np.fromiter(chain(ones, pairs), np.int64) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of all texts of ``docs`` fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(run_buckets(text), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    counted = docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log-ratio of each bucket's smoothed shares."""
    s_all, t_all = int(source.sum()), int(target.sum())
    ratio = lambda s, t: ((t + 1) * (s_all + BUCKETS)) / ((s + 1) * (t_all + BUCKETS))
    return np.array([math.floor(GAIN_UNIT * math.log(ratio(int(s), int(t)))) for s, t in zip(source, target)])


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.reshape(-1, PLANE), axis=1).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The bit planes of ``gains`` and what a bit of each is worth.

    Gains are in two's complement: the highest plane, their sign, is worth a negative power.
    """
    n = int(np.abs(gains).max()).bit_length() + 1
    bits = np.zeros((n, PLANE), bool)
    bits[:, : len(gains)] = gains >> np.arange(n)[:, None] & 1
    return _packed(bits), [2**i for i in range(n - 1)] + [-(2 ** (n - 1))]


def count_planes(buckets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Each power of two with the planes, one per text, of the buckets whose count has that bit."""
    owner = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    counts = np.bincount(owner * PLANE + np.concatenate(buckets), minlength=len(buckets) * PLANE)
    cells = np.flatnonzero(counts)
    counts = counts[cells]
    for i in range(int(counts.max(initial=0)).bit_length()):
        bits = np.zeros(len(buckets) * PLANE, bool)
        bits[cells[counts >> i & 1 == 1]] = True
        yield 2**i, _packed(bits)


def gain_sums(buckets: list[np.ndarray], gains: tuple[np.ndarray, list[int]]) -> np.ndarray:
    """The sum of gains over the runs of each text."""
    sums = np.zeros(len(buckets), np.int64)
    for times, planes in count_planes(buckets):
        for plane, worth in zip(*gains):
            sums += times * worth * np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64)
    return sums


def _groups(texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
    group, size = [], 0
    for text in texts:
        group.append(run_buckets(text))
        size += len(group[-1])
        if len(group) == TEXTS_AT_ONCE or size >= RUNS_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


WEIGHED = T.StructType([T.StructField("n_features", T.LongType()), T.StructField("weight", T.LongType())])


def importance_draw(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` percent of the documents with 20 words or more are drawn, those with the
    highest scores, ties to the smaller ``doc_id``; ``rank`` numbers them from 1 and is
    NULL for all others.  NULL and empty texts have no runs and weigh 0.  Rows without a
    ``doc_id`` have no score and are never drawn; repeated rows are ranked one after the
    other.  An empty target is fine: then every bucket is equally likely in it.
    """
    planes = gain_planes(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    @F.pandas_udf(WEIGHED)
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for group in _groups(batch):
                n.append(np.array([len(b) for b in group]))
                sums.append(gain_sums(group, planes))
            runs = np.concatenate(n)
            yield pd.DataFrame({"n_features": runs, "weight": np.concatenate(sums) // np.maximum(runs, 1)})

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    luck = F.floor(-GAIN_UNIT * F.log(-F.log((draw.cast("double") + 0.5) / 2.0**32)))
    weighed = docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")
    return ranked(written(weighed.withColumn("score", F.col("weight") + luck), "importance"), percent)


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with the ``rank`` of its best ``percent`` percent.

    Scores are whole numbers within a narrow range, so counting them tells how many
    documents lie above each; only documents of equal score are sorted together.
    """
    # n words make 2 n - 1 runs
    able = (F.col("n_features") >= 2 * LEAST_WORDS - 1) & F.col("score").isNotNull()
    down = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    levels = written(levels.select("score", "n", (F.sum("n").over(down) - F.col("n")).alias("above")), "score-levels")
    drawn = (levels.agg(F.sum("n")).first()[0] or 0) * percent // 100
    lowest = levels.where(F.col("above") < drawn).agg(F.min("score")).first()[0]
    high = able & (F.col("score") >= F.lit(lowest)) if lowest is not None else F.lit(False)
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = [*scored.columns, "rank"]
    top = scored.where(high).join(levels, "score").withColumn("rank", F.when(place <= drawn, place)).select(*columns)
    return top.union(scored.where(~F.coalesce(high, F.lit(False))).withColumn("rank", F.lit(None).cast("bigint")))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_draw` draws, with all their columns."""
    drawn = importance_draw(docs, target, percent, seed).where(F.col("rank").isNotNull())
    return docs.join(drawn.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def documents_resampled(spark: SparkSession, folder: str) -> DataFrame:
    """Importance and place in the draw of every document, with the benchmark texts as target."""
    draw = importance_draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return draw.select("doc_id", "n_features", "weight", "score", "rank")
