"""Near-duplicate documents from weighted dart signatures.

Each element of a document (a run of five words) owns a region as wide as its weight.
Darts, placed by hashing alone, hit every region in order of rank; of the darts that hit
a document, the earliest of each coordinate forms its signature.  Two documents agree in
a coordinate with the probability of their weighted Jaccard similarity.  Throwing stops
once every coordinate has its dart, so a signature costs about as many hashes as the
document has elements, plus a constant.

Documents that agree in a whole band of coordinates are candidates.  Each is compared
with the first and the last document of its band, which joins most groups.  Documents of a
band that are still in different groups are compared too, but for those whose runs rule a
link out: two texts that share no rare run have only their frequent runs in common, and
counting those shows that most texts on the fringe of a large group are too different from
all of it.  Clear cases are decided by their signatures, the others by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import BETWEEN_WORDS, read_table, text_or_empty, written
from crashlens.operators.groups import connected

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
COORDINATES = 256
BANDS, BAND_ROWS = 24, 5
# Agreement of signatures from which, and up to which, the texts need not be compared:
# four standard deviations of the estimate on either side of the similarity asked for.
SURE_ABOVE, SURE_BELOW = 0.90, 0.70
# Darts thrown together, about one for each word and DARTS_EACH for a text's signature;
# bounds a worker's memory.
DARTS_AT_ONCE, DARTS_EACH = 400_000, 2_000
# Most texts that may hold a run for it to count as rare.  All texts with a rare run in
# common are looked at in pairs.
RARE = 16
# Texts of a band on either side of a comparison between groups that one task takes together.
BLOCK = 256

SIGNATURE = T.StructType([
    T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType()),
])
GOLD = np.uint64(0x9E3779B97F4A7C15)


def _step(n: int) -> np.uint64:
    """The ``n``-th of a sequence of well-spread offsets, to tell throws and regions apart."""
    return np.uint64(int(GOLD) * n % 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (xor-shift and multiply) that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _cells(elements: np.ndarray, owner: np.ndarray, weights: np.ndarray):
    """The regions [0, 1), [1, 2), [2, 4), [4, 8)... that each element's weight reaches into."""
    level = 0
    low, width = 0.0, 1.0
    while len(elements):
        yield mix(elements + _step(level + 1)), owner, weights, low, width
        low, width, level = low + width, max(1.0, low + width), level + 1
        more = weights > low
        elements, owner, weights = elements[more], owner[more], weights[more]


def dart_signatures(
    elements: np.ndarray, owner: np.ndarray, weights: np.ndarray, owners: int, coordinates: int = COORDINATES
) -> np.ndarray:
    """Signatures (``owners`` x ``coordinates``, 64-bit darts) of weighted sets.

    ``elements`` are hashes, ``owner`` the set of each, numbered from 0; every set needs
    an element of positive weight.  Sets that still lack a dart after the expected number
    of throws are thrown again up to twice the rank.
    """
    out = np.zeros((owners, coordinates), np.uint64)
    total = np.bincount(owner, weights, owners)
    todo = np.flatnonzero(total > 0)
    reach = (np.log(coordinates) + 2.0) / np.where(total > 0, total, 1.0)
    while len(todo):
        chosen = np.zeros(owners, bool)
        chosen[todo] = True
        mine = chosen[owner]
        slots, ranks, darts = [], [], []
        for cell, whose, weight, low, width in _cells(elements[mine], owner[mine], weights[mine]):
            rank, limit, throw = np.zeros(len(cell)), reach[whose], 0
            while len(cell):
                throw += 1
                dart = mix(cell + _step(throw))
                rank = rank - np.log(_uniform(dart)) / (coordinates * width)
                flying = rank <= limit
                cell, whose, weight, rank, limit, dart = (
                    x[flying] for x in (cell, whose, weight, rank, limit, dart)
                )
                place = mix(dart + GOLD)
                hit = low + width * _uniform(place) < weight
                slots.append((whose * coordinates + (mix(place) % np.uint64(coordinates)).astype(np.int64))[hit])
                ranks.append(rank[hit])
                darts.append(dart[hit])
        slot, rank, dart = np.concatenate(slots), np.concatenate(ranks), np.concatenate(darts)
        late_first = np.argsort(-rank, kind="stable")
        best = np.zeros(owners * coordinates, np.uint64)
        best[slot[late_first]] = dart[late_first]  # the earliest is written last
        best = best.reshape(owners, coordinates)
        complete = (best[todo] != 0).all(axis=1)
        out[todo[complete]] = best[todo[complete]]
        todo = todo[~complete]
        reach[todo] *= 2.0
    return out


def _shingles(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct five-word hashes of each document and the document each belongs to.

    A text of fewer words than that is one shingle.
    """
    sizes = np.array([len(w) for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    flat = np.concatenate(words).astype(np.int64).view(np.uint64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.repeat(sizes, sizes) - place
    hashes = np.zeros(len(flat), np.uint64)
    for i in range(SHINGLE_WORDS):
        there = left > i
        hashes[there] = mix(hashes[there] * np.uint64(3) + flat[i:][there[: len(flat) - i]] + GOLD)
    first = (left >= SHINGLE_WORDS) | (place == 0)
    hashes, owner = hashes[first], owner[first]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


@F.pandas_udf(SIGNATURE)
def word_signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Band keys, and eight bits of each coordinate, for arrays of word hashes."""
    for batch in batches:
        rows: list[tuple] = [(None, None)] * len(batch)
        waiting: list[int] = []
        size = 0
        for i, words in enumerate(batch):
            if len(words):
                waiting.append(i)
                size += len(words) + DARTS_EACH
            if waiting and (size >= DARTS_AT_ONCE or i == len(batch) - 1):
                hashes, owner = _shingles([batch.iloc[j] for j in waiting])
                found = dart_signatures(hashes, owner, np.ones(len(hashes)), len(waiting))
                keys = np.zeros((len(waiting), BANDS), np.uint64)
                for r in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(3) + found[:, r : BANDS * BAND_ROWS : BAND_ROWS] + GOLD)
                keys = mix(keys + np.arange(1, BANDS + 1, dtype=np.uint64)).view(np.int64)
                sketch = (found >> np.uint64(3)).astype(np.uint8)
                for j, key, low in zip(waiting, keys, sketch):
                    rows[j] = (key, low.tobytes())
                waiting, size = [], 0
        yield pd.DataFrame(rows, columns=["bands", "sketch"])


@F.pandas_udf(T.DoubleType())
def sketch_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated similarity; one in 256 coordinates agrees in eight bits by chance."""
    if not len(left):
        return pd.Series([], dtype="float64")
    a = np.frombuffer(b"".join(left), np.uint8).reshape(len(left), -1)
    b = np.frombuffer(b"".join(right), np.uint8).reshape(len(right), -1)
    return pd.Series(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


# Spark copies a deterministic function into a filter on its result; every task would then
# compute it twice, in two more Python workers that stay in memory.
sketch_similarity = sketch_similarity.asNondeterministic()


@F.pandas_udf(T.DoubleType())
def word_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of the sets of five-word runs of two arrays of word hashes."""
    out = []
    for pair in zip(left, right):
        hashes, _ = _shingles(list(pair))
        distinct = len(np.unique(hashes))
        out.append((len(hashes) - distinct) / max(distinct, 1))
    return pd.Series(out, dtype="float64")


def _word_hashes(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text_or_empty(text)), BETWEEN_WORDS), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _pairs_with_ends(entries: DataFrame) -> DataFrame:
    """Every text (``doc_id``) with the first and the last one of each of its bands."""
    ends = (
        entries.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where(F.col("low") < F.col("high"))
    )
    return (
        entries.join(ends, "band").select(F.col("doc_id").alias("a"), F.explode(F.array("low", "high")).alias("b"))
        .where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


@F.pandas_udf(T.ArrayType(T.LongType()))
def word_runs(texts: pd.Series) -> pd.Series:
    """The distinct five-word runs of arrays of word hashes."""
    return pd.Series([_shingles([words])[0].view(np.int64) for words in texts], dtype=object)


def _open_bands(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of every band that still has several groups: ``band``, ``doc_id``, ``label``.

    ``main`` is the band's largest group, ``n`` its texts and ``others`` those outside
    ``main``.  Bands of up to three texts were compared in full with their ends.
    """
    crowded = entries.groupBy("band").count().where(F.col("count") > 3).select("band")
    named = (
        entries.join(crowded, "band").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("band", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    )
    shapes = (
        named.groupBy("band", "label").count().groupBy("band")
        .agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.sum("count").alias("n"),
             (F.sum("count") - F.max("count")).alias("others"))
        .where(F.col("others") > 0)
    )
    return written(named.join(shapes, "band"), "open-bands")


def _enough(common: Column, sizes: Column) -> Column:
    """Whether texts with ``sizes`` runs together can be similar with ``common`` runs in common."""
    return (1 + MIN_SIMILARITY) * common >= MIN_SIMILARITY * sizes - 1e-6


def _pairs_between_groups(docs: DataFrame, entries: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs of texts that share a band but no group and may be similar.

    Pairs with a rare run in common come from the runs.  Any other pair has at most the
    frequent runs of either text in common, so it is only listed where these suffice.
    """
    members = _open_bands(entries, labels)
    wanted = members.select("doc_id", "label").distinct()
    texts = written(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(wanted, "doc_id").dropDuplicates(["doc_id"])
        .select("doc_id", "label", word_runs(_word_hashes(F.col("text"))).alias("runs")), "open-runs")
    runs = texts.select("doc_id", F.explode("runs").alias("run"))
    holders = runs.groupBy("run").agg(F.count("*").alias("holders")).where(F.col("holders") > 1)
    shared = written(runs.join(holders, "run"), "shared-runs")
    counted = shared.groupBy("doc_id").agg(
        F.count("*").alias("shared"), F.count_if(F.col("holders") > RARE).alias("frequent"))
    facts = written(
        texts.select("doc_id", "label", F.size("runs").alias("size")).join(counted, "doc_id")
        .where(_enough(F.col("shared"), F.col("size") + F.col("shared"))), "open-texts")
    return _pairs_by_rare_runs(shared, facts).union(_pairs_by_frequent_runs(members, facts)).distinct()


def _pairs_by_rare_runs(shared: DataFrame, facts: DataFrame) -> DataFrame:
    """Pairs of ``facts`` in different groups that have a rare run in common."""
    together = (
        shared.where(F.col("holders") <= RARE).groupBy("run").agg(F.array_sort(F.collect_set("doc_id")).alias("texts"))
        .select("texts").distinct().select("texts", F.explode("texts").alias("a"))
        .select("a", F.explode(F.filter("texts", lambda b: b > F.col("a"))).alias("b")).distinct()
    )
    side = lambda i: facts.select(F.col("doc_id").alias("ab"[i]), *[F.col(c).alias(f"{c}_{i}") for c in ("label", "size", "shared")])
    likely = (F.col("label_0") != F.col("label_1")) & _enough(F.least("shared_0", "shared_1"), F.col("size_0") + F.col("size_1"))
    return together.join(side(0), "a").join(side(1), "b").where(likely).select("a", "b")


def _pairs_by_frequent_runs(members: DataFrame, facts: DataFrame) -> DataFrame:
    """Pairs of a band in different groups whose frequent runs alone could make them similar.

    Members of a band's largest group meet only those outside it, so a band that is one
    group costs nothing.  Both sides are dealt over blocks: no task gets a whole band.
    """
    able = facts.where(_enough(F.col("frequent"), F.col("size") + F.col("frequent"))).drop("label")
    members = members.join(able, "doc_id")
    blocks = lambda size: F.ceil(F.col(size) / BLOCK)
    block_of = lambda size: F.pmod(F.xxhash64("doc_id"), blocks(size))
    every = lambda size: F.explode(F.sequence(F.lit(0).cast("bigint"), blocks(size) - 1))
    outside = members.where(F.col("label") != F.col("main")).select(
        "band", block_of("others").alias("i"), every("n").alias("j"), F.col("doc_id").alias("a"), F.col("label").alias("la"),
        F.col("size").alias("sa"), F.col("frequent").alias("fa"))
    anyone = members.select(
        "band", every("others").alias("i"), block_of("n").alias("j"), F.col("doc_id").alias("b"), F.col("label").alias("lb"),
        F.col("size").alias("sb"), F.col("frequent").alias("fb"), (F.col("label") == F.col("main")).alias("in_main"))
    return (
        outside.join(anyone, ["band", "i", "j"])
        .where((F.col("la") != F.col("lb")) & (F.col("in_main") | (F.col("a") < F.col("b"))))
        .where(_enough(F.least("fa", "fb"), F.col("sa") + F.col("sb")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )


def _estimated(firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that may be similar, with the ``estimate`` of their signatures."""
    sketches = firsts.select("doc_id", "sketch")
    return (
        pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
        .select("a", "b", sketch_similarity("x", "y").alias("estimate")).where(F.col("estimate") >= SURE_BELOW)
    )


def _similar(docs: DataFrame, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are similar enough."""
    judged = written(_estimated(firsts, pairs), "near-pairs")
    unsure = judged.where(F.col("estimate") < SURE_ABOVE).select("a", "b")
    needed = unsure.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = written(docs.select("doc_id", "text").join(needed, "doc_id"), "near-texts")
    checked = (
        unsure.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
        .where(word_similarity(_word_hashes(F.col("x")), _word_hashes(F.col("y"))) >= MIN_SIMILARITY).select("a", "b")
    )
    return judged.where(F.col("estimate") >= SURE_ABOVE).select("a", "b").union(checked)


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``group_id`` and ``links``.

    ``group_id`` is the smallest ``doc_id`` among the documents connected by equal texts
    or by a similarity of 0.8 or more of their five-word runs, ignoring case; ``links``
    counts the other texts a document's text was compared with and found similar to; texts
    already known to be of one group are not compared again.  NULL and empty texts
    equal each other.  ``doc_id`` has to identify a text: repeated rows are fine, rows
    with a NULL ``doc_id`` belong to no group (NULL).
    """
    hashed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(F.md5(text_or_empty(F.col("text")).cast("binary"))).alias("text_key"),
        word_signatures(_word_hashes(F.col("text"))).alias("s"),
    )
    signed = written(hashed.select("doc_id", "text_key", "s.*"), "signatures")
    known = signed.where(F.col("doc_id").isNotNull())
    copies = written(known.groupBy("text_key").agg(F.min("doc_id").alias("first")), "exact-copies")
    firsts = written(
        known.join(copies.select(F.col("first").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"]), "distinct-texts")
    entries = firsts.where(F.col("bands").isNotNull()).select("doc_id", F.explode("bands").alias("band"))
    links = written(_similar(docs, firsts, _pairs_with_ends(entries)), "similar")
    labels = connected(links)
    missed = written(_pairs_between_groups(docs, entries, labels), "unchecked-pairs")
    if not missed.isEmpty():
        links = written(links.union(_similar(docs, firsts, missed)).distinct(), "similar")
        labels = connected(links)
    counts = (
        links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    )
    grouped = (
        copies.join(labels.join(counts, "node"), F.col("first") == F.col("node"), "left")
        .select("text_key", F.coalesce("label", "first").alias("group_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    rows = signed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("text_key")).alias("text_key"))
    return rows.join(grouped, "text_key", "left").select("doc_id", "group_id", "links")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies: of each group the document with the smallest id.

    Rows with a NULL ``doc_id`` stay; of repeated rows one stays.
    """
    groups = near_copy_groups(docs).where(F.col("group_id") < F.col("doc_id")).select("doc_id").distinct()
    kept = docs.join(groups, "doc_id", "left_anti").dropDuplicates(["doc_id"]).where(F.col("doc_id").isNotNull())
    return kept.select(*docs.columns).union(docs.where(F.col("doc_id").isNull()))


def documents_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copy_groups(read_table(spark, folder, "documents"))
