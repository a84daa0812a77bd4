"""Document scores by masked pseudo-likelihood.

A small network sees the words on both sides of a position and predicts the class of the
word that belongs there.  A word's share of its class comes from a table that counts every
word of the corpus.  Both together give the word's probability, and the sum of their
logarithms over a document's words is its score: fluent text scores high, word salad,
noise and invented words score low.

The network is trained on the whole corpus by local steps: in every round each block of
documents improves its own copy of the weights, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import BETWEEN_WORDS, read_table, text_or_empty, written

# Words are hashed into GROUPS x MEMBERS classes, or symbols; symbol 0 stands outside the text.
GROUPS, MEMBERS = 32, 32
SYMBOLS = GROUPS * MEMBERS
SIDE = 2  # words seen to the left and to the right
WIDTH, HIDDEN = 12, 24
# Each round trains on one position in this many, always others: together they take every word.
ROUNDS = 8
BLOCK_TOKENS = 400_000
BATCH = 2_048
RATE = 0.01
# Words that make up at least one in this many of all words are looked up in every task;
# there are at most as many of them.  The others are too rare to burden one task.
COMMON = 10_000

SHAPES = {
    "embed": (SYMBOLS, WIDTH), "inner": (2 * SIDE * WIDTH, HIDDEN), "inner_bias": (HIDDEN,),
    "group": (HIDDEN, GROUPS), "group_bias": (GROUPS,), "member": (HIDDEN, MEMBERS), "member_bias": (GROUPS, MEMBERS),
}
N_WEIGHTS = sum(int(np.prod(shape)) for shape in SHAPES.values())


def unpacked(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the flat weights by name."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at : at + size].reshape(shape)
        at += size
    return out


def first_weights(seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    flat = np.zeros(N_WEIGHTS, np.float32)
    for name, values in unpacked(flat).items():
        if not name.endswith("bias"):
            values[:] = rng.normal(0, 1 / np.sqrt(values.shape[0] if name != "embed" else 4), values.shape)
    return flat


def with_context(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All symbols with ``SIDE`` zeros around each text, the words' positions, and their texts."""
    gap = np.zeros(SIDE, np.int16)
    padded = np.concatenate([gap, *(part for text in texts for part in (text, gap))])
    return padded, np.flatnonzero(padded), np.repeat(np.arange(len(texts)), [len(text) for text in texts])


OFFSETS = np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])


def _softmax(x: np.ndarray) -> np.ndarray:
    """Each column of ``x`` as probabilities."""
    x = np.exp(x - x.max(axis=0))
    x /= x.sum(axis=0)
    return x


def _forward(w: dict[str, np.ndarray], around: np.ndarray, group: np.ndarray):
    """The layers' values, with a column for each position (``seen``: a row).

    ``mine`` marks each position's group.
    """
    mine = np.zeros((GROUPS, len(group)), np.float32)
    mine[group, np.arange(len(group))] = 1
    seen = w["embed"].take(around.ravel(), axis=0).reshape(len(around), -1)
    hidden = np.tanh(w["inner"].T @ seen.T + w["inner_bias"][:, None])
    groups = _softmax(w["group"].T @ hidden + w["group_bias"][:, None])
    members = _softmax(w["member"].T @ hidden + w["member_bias"].T @ mine)
    return mine, seen, hidden, groups, members


def log_probabilities(flat: np.ndarray, padded: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Log-probability of the symbol at each of ``place`` given its neighbours."""
    w, out = unpacked(flat), np.zeros(len(place), np.float32)
    for at in range(0, len(place), BATCH):
        here = place[at : at + BATCH]
        group, member = np.divmod(padded[here], MEMBERS)
        _, _, _, groups, members = _forward(w, padded[here[:, None] + OFFSETS], group)
        column = np.arange(len(here))
        out[at : at + len(here)] = np.log(groups[group, column] * members[member, column] + 1e-30)
    return out


def _sums_per_symbol(around: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums (``SYMBOLS`` x ``WIDTH``) of ``values``, which has ``WIDTH`` rows for each column of ``around``."""
    symbols = around.T.ravel().astype(np.intp)
    by_width = values.reshape(-1, WIDTH, len(around)).transpose(1, 0, 2).reshape(WIDTH, -1)
    return np.stack([np.bincount(symbols, row, SYMBOLS) for row in by_width], axis=1)


def train(flat: np.ndarray, padded: np.ndarray, place: np.ndarray, seed: int) -> np.ndarray:
    """``flat`` after one pass over the targets ``place`` (Adam steps on the log-loss)."""
    flat = flat.copy()
    w, slope = unpacked(flat), np.zeros_like(flat)
    g, mean, square = unpacked(slope), np.zeros_like(flat), np.zeros_like(flat)
    place = np.random.default_rng(seed).permutation(place)
    for t, at in enumerate(range(0, len(place), BATCH), 1):
        here = place[at : at + BATCH]
        around = padded[here[:, None] + OFFSETS]
        group, member = np.divmod(padded[here], MEMBERS)
        mine, seen, hidden, groups, members = _forward(w, around, group)
        groups -= mine
        members[member, np.arange(len(here))] -= 1
        groups /= len(here)
        members /= len(here)
        g["group"][:], g["group_bias"][:] = hidden @ groups.T, groups.sum(axis=1)
        g["member"][:], g["member_bias"][:] = hidden @ members.T, mine @ members.T
        back = (w["group"] @ groups + w["member"] @ members) * (1 - hidden**2)
        g["inner"][:], g["inner_bias"][:] = (back @ seen).T, back.sum(axis=1)
        g["embed"][:] = _sums_per_symbol(around, w["inner"] @ back)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        flat -= RATE * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-7)
    return flat


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[list[np.ndarray]]:
    """Texts as symbol arrays, in lists of about ``BLOCK_TOKENS`` words."""
    block, size = [], 0
    for batch in batches:
        for symbols in batch["symbols"]:
            block.append(np.asarray(symbols))
            size += len(symbols)
            if size >= BLOCK_TOKENS:
                yield block
                block, size = [], 0
    if size:
        yield block


def targets_of(place: np.ndarray, turn: int) -> np.ndarray:
    """The positions that round ``turn`` is trained on."""
    return place[turn::ROUNDS]


def trained_weights(texts: DataFrame) -> np.ndarray:
    """Weights fitted to all rows of ``texts`` (``symbols``)."""
    flat = first_weights()
    for turn in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(flat)

        def improve(batches: Iterator[pd.DataFrame], turn: int = turn, shared=shared) -> Iterator[pd.DataFrame]:
            for i, block in enumerate(_blocks(batches)):
                padded, place, _ = with_context(block)
                targets = targets_of(place, turn)
                if len(targets):
                    yield pd.DataFrame({"weights": [train(shared.value, padded, targets, i)], "n": [len(targets)]})

        copies = texts.select("symbols").mapInPandas(improve, "weights array<float>, n bigint")
        averaged = (
            copies.select("n", F.posexplode("weights").alias("i", "value")).groupBy("i")
            .agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value")).toPandas()
        )
        if len(averaged):
            flat = averaged.sort_values("i")["value"].to_numpy(np.float32)
    return flat


def _symbol(word: Column) -> Column:
    return (F.pmod(word, F.lit(SYMBOLS - 1)) + 1).cast("smallint")


def symbols_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, a number for the ``row``, its text's ``words`` as hashes and as symbols from 1."""
    words = F.filter(F.split(F.lower(text_or_empty(F.col("text"))), BETWEEN_WORDS), lambda w: w != "")
    hashed = docs.select("doc_id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    return hashed.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), "words", F.transform("words", _symbol).alias("symbols")
    )


def word_shares(texts: DataFrame) -> DataFrame:
    """Per distinct ``word`` of ``texts`` its count ``n`` and the logarithm of its share of its symbol."""
    counts = written(texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")), "words")
    counts = counts.withColumn("symbol", _symbol(F.col("word")))
    totals = counts.groupBy("symbol").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "symbol").select("word", "n", F.log(F.col("n") / F.col("total")).alias("share"))
    return written(shares, "word-shares")


def share_sums(texts: DataFrame) -> DataFrame:
    """Per ``row`` of ``texts`` with words the sum of their log-shares (``shares``)."""
    shares = word_shares(texts)
    least = (shares.agg(F.sum("n")).first()[0] or 0) / COMMON
    common = F.broadcast(shares.where(F.col("n") >= least).select("word", "share"))
    rare = shares.where(F.col("n") < least).select("word", "share")
    words = texts.select("row", F.explode("words").alias("word"))
    sums = lambda found: found.groupBy("row").agg(F.sum("share").alias("shares"))
    both = sums(words.join(common, "word")).union(sums(words.join(common, "word", "left_anti").join(rare, "word")))
    return both.groupBy("row").agg(F.sum("shares").alias("shares"))


SCORES = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("log_likelihood", T.DoubleType())])


def score_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``log_likelihood`` and its mean per word.

    The sum is 0 for NULL and empty texts, which have no mean (NULL).
    """
    texts = written(symbols_of(docs), "symbols")
    shared = docs.sparkSession.sparkContext.broadcast(trained_weights(texts))

    @F.pandas_udf(SCORES)
    def score(batch: pd.Series) -> pd.DataFrame:
        sums, at = np.zeros(len(batch)), 0
        sizes = batch.map(len).to_numpy(np.int64)
        while at < len(batch):  # as many texts at a time as fit the bound, one at least
            upto = max(at + 1, at + int(np.searchsorted(np.cumsum(sizes[at:]), BLOCK_TOKENS)))
            padded, place, owner = with_context(list(batch.iloc[at:upto]))
            sums[at:upto] = np.bincount(owner, log_probabilities(shared.value, padded, place), upto - at)
            at = upto
        return pd.DataFrame({"n_words": sizes, "log_likelihood": sums})

    scored = (
        texts.select("doc_id", "row", score("symbols").alias("s")).join(share_sums(texts), "row", "left")
        .select("doc_id", "s.n_words", (F.col("s.log_likelihood") + F.coalesce("shares", F.lit(0.0))).alias("log_likelihood"))
    )
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return score_documents(read_table(spark, folder, "documents"))
