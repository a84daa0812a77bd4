"""Mixing sources to target weights by repeating documents.

Each source gets a target number of words; its repetition rate is that target divided
by its size.  Every document is emitted floor(rate) times, plus once more with the
probability left over, decided by a hash of its id.  So the decision needs nothing but
the document and its source's rate, and a rerun takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import WORD, free_name, join_per_key, read_table, text_or_empty, unit_interval, written

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
# Seeds tried per source; the one whose copies add up closest to the target is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """Target words per source for ``sizes`` (one row per source: ``key``, ``source_size``).

    Sources in code-point order, NULL last, take ``weights`` in turn and share ``share``
    times all words.  No target exceeds ``most`` times its source; what a source cannot
    take goes to the others by weight.  A source is full exactly if giving every source
    words up to its level of words per weight would need no more than there are to share.
    """
    by_name = Window.orderBy(F.col("key").isNull(), "key")
    full_first = Window.orderBy("level", F.col("key").isNull(), "key")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.withColumn("weight", F.get(turn, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(whole) * F.lit(float(share)))
        .withColumn("caps_before", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", F.col("caps_before") + F.col("level") * F.col("weight_left") <= F.col("words"))
    )
    full_caps = F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    return ranked.select(
        "key", "source_size",
        F.when(F.col("full"), F.col("cap"))
        .otherwise((F.col("words") - full_caps) * F.col("weight") / open_weight).alias("target"),
    )


def _copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    extra = unit_interval(doc_id, seed) < rate - F.floor(rate)
    return F.floor(rate) + F.when(extra, 1).otherwise(0)


def source_rates(sized: DataFrame, **options) -> DataFrame:
    """Per source (``key``): its size, target, repetition rate and hash seed.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  Independent draws miss a target
    by chance; the seed is chosen among ``SEEDS`` so that the sum comes closest to it.
    """
    sizes = sized.groupBy(F.col("source").alias("key")).agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = written(source_targets(sizes, **options).withColumn("rate", rate), "source-rates")
    drawn = join_per_key(sized, F.col("source"), rates, "plan", F.col("doc_id"))
    taken = drawn.groupBy(F.col("source").alias("key")).agg(
        F.any_value("plan").alias("plan"),
        *[F.sum(F.col("size") * _copies(F.col("plan.rate"), F.col("doc_id"), F.lit(s))).alias(f"taken_{s}")
          for s in range(SEEDS)],
    )
    misses = [F.struct(F.abs(F.col(f"taken_{s}") - F.col("plan.target")).alias("miss"), F.lit(s).alias("seed"))
              for s in range(SEEDS)]
    return written(taken.select("key", "plan.*", F.array_min(F.array(*misses))["seed"].alias("seed")), "source-seeds")


def sized_documents(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def copies_to_take(sized: DataFrame, **options) -> DataFrame:
    """``sized`` with its source's size and target, and ``copies``, how often it is taken."""
    rates = source_rates(sized, **options)
    planned = join_per_key(sized, F.col("source"), rates, "plan", F.col("doc_id"))
    return planned.select(
        *sized.columns, "plan.source_size", "plan.target",
        _copies(F.col("plan.rate"), F.col("doc_id"), F.col("plan.seed")).cast("bigint").alias("copies"),
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated, or left out, as its source's target asks.

    Options are those of :func:`source_targets`.  Columns stay as they are.  Rows with
    the same ``doc_id`` share their draw; sources without words are left out.
    """
    plan = free_name(docs, "_plan")
    rates = source_rates(sized_documents(docs), **options)
    planned = join_per_key(docs, F.col("source"), rates, plan, F.col("doc_id"))
    copies = _copies(F.col(plan)["rate"], F.col("doc_id"), F.col(plan)["seed"])
    copy = free_name(planned, "_copy")
    return (
        planned.withColumn(copy, F.explode(F.array_repeat(F.lit(True), copies.cast("int")))).select(*docs.columns)
    )


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size in words, its source's size and target, and the words taken."""
    planned = copies_to_take(sized_documents(read_table(spark, folder, "documents")))
    return planned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
