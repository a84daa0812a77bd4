"""How text filters overlap, for every order in which they could run.

Each document fails some of five filters.  Spark counts the documents of every part of
the corpus per set of failed filters; from then on a part is at most 32 counts, however
large it is.  These become a decision diagram: each level asks one filter, its branches
lead to the documents that pass and to those that fail, and the ends hold the counts.
Swapping two neighbouring levels gives the diagram of another order, and a chain of such
swaps visits all 120 of them.  The path on which every filter passes then tells what each
step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import BETWEEN_WORDS, read_table, text_or_empty, written

LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKS = "[#$%&*|]"
COPY = "E"  # the filter that a text's first document passes and its copies fail


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that judge a text alone: whether ``text`` (not NULL) fails each."""
    words = F.filter(F.split(text, BETWEEN_WORDS), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(MARKS),
    }


FILTERS = "ABCDE"
COUNTS = ["documents", "good", "toxic"]


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` and set of ``failed`` filters (letters in order) the counts of documents.

    All documents with one text are first counted as copies, then the one with the
    smallest ``doc_id`` is counted back as their first: no text's documents meet in a task.
    """
    text = text_or_empty(F.col("text"))
    failed = F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in text_failures(text).items()])
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
    )
    marks = labels.groupBy("doc_id").agg(*[
        F.max((F.col(c) == 1).cast("bigint")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))
    ])
    marked = rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    # Documents of a text share its failures, but not their part or labels.
    texts = written(marked.groupBy("text_key", "failed", "part", "good", "toxic").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("doc_id")), "text-counts")
    first = texts.groupBy("text_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")).alias("first"))
    as_copy = F.concat("failed", F.lit(COPY)).alias("failed")
    counted = texts.select("part", as_copy, "documents", "good", "toxic")
    moved = first.select("first.*").select(
        "part", F.explode(F.create_map(as_copy, F.lit(-1).cast("bigint"), F.col("failed"), F.lit(1).cast("bigint")))
        .alias("failed", "documents"), "good", "toxic")
    return counted.union(moved).groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("good")).alias("good"),
        F.sum(F.col("documents") * F.col("toxic")).alias("toxic"),
    )


class Diagram:
    """A decision diagram over failure sets; equal branches are stored once.

    A branch is a pair (pass, fail) of branches of the next level, or at the end the
    counts of one failure set.
    """

    def __init__(self, counts: dict[str, tuple[int, ...]], filters: str = FILTERS):
        self.order = list(filters)
        self._known: dict[tuple, tuple] = {}
        self._sums: dict[int, tuple[int, ...]] = {}
        none = (0,) * len(COUNTS)

        def build(level: int, failed: str) -> tuple:
            if level == len(filters):
                return self._one(counts.get(failed, none))
            return self._one((build(level + 1, failed), build(level + 1, failed + filters[level])))

        self.top = build(0, "")

    def _one(self, branch: tuple) -> tuple:
        return self._known.setdefault(branch, branch)

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and the one below it."""
        done: dict[int, tuple] = {}

        def rebuilt(branch: tuple, above: int) -> tuple:
            if id(branch) not in done:
                passed, failed = branch
                if above:
                    new = rebuilt(passed, above - 1), rebuilt(failed, above - 1)
                else:
                    new = self._one((passed[0], failed[0])), self._one((passed[1], failed[1]))
                done[id(branch)] = self._one(new)
            return done[id(branch)]

        self.top = rebuilt(self.top, level)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def total(self, branch: tuple, levels: int) -> tuple[int, ...]:
        """The counts of all documents below ``branch``, which has ``levels`` levels."""
        if not levels:
            return branch
        if id(branch) not in self._sums:
            self._sums[id(branch)] = tuple(map(sum, zip(*(self.total(b, levels - 1) for b in branch))))
        return self._sums[id(branch)]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Along the path of passed filters: the filter, the counts it keeps and those it removes."""
        branch = self.top
        for left, name in zip(range(len(self.order) - 1, -1, -1), self.order):
            yield name, self.total(branch[0], left), self.total(branch[1], left)
            branch = branch[0]


def neighbour_swaps(n: int) -> list[int]:
    """Positions at which to swap neighbours, one after the other, to visit all orders of ``n`` items.

    The last item wanders through all places between any two orders of the others.
    """
    if n < 2:
        return []
    swaps: list[int] = []
    for turn, between in enumerate([*neighbour_swaps(n - 1), None]):
        down = turn % 2 == 0
        swaps += range(n - 2, -1, -1) if down else range(n - 1)
        if between is not None:
            swaps.append(between + down)  # the wandering item stands before the others or after them
    return swaps


AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,"
         " good_lost long, toxic_lost long, shapley long")


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of the one part whose failure counts are given."""
    numbers = {r.failed: tuple(int(getattr(r, c)) for c in COUNTS) for r in counts.itertuples()}
    fails = {f: sum(n[0] for failed, n in numbers.items() if f in failed) for f in FILTERS}
    alone = {f: numbers.get(f, (0,))[0] for f in FILTERS}
    diagram, rows = Diagram(numbers), []
    for swap in [None, *neighbour_swaps(len(FILTERS))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(diagram.order)
        for step, (f, kept, removed) in enumerate(diagram.steps(), 1):
            rows.append((order, step, f, kept[0], removed[0], fails[f] - removed[0], alone[f], removed[1], removed[2]))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
                                      "good_lost", "toxic_lost"])
    out["shapley"] = out.groupby("filter")["removed"].transform("sum")
    out.insert(0, "part", counts["part"].iloc[0])
    return out.drop(columns="filter")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part of the corpus (its ``lang``), order of the filters and step.

    ``labels`` tells good and toxic documents (``doc_id``, ``quality``, ``toxic``);
    unlabelled documents are neither, and of a document labelled more than once any 1
    counts.  A NULL text is empty and a NULL language is the part ''.  Of equal texts the
    one with the smallest ``doc_id`` is no copy, rows without one coming last; of rows
    that repeat a ``doc_id`` one is the first.  An empty table gives no rows.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit_part, AUDIT)


def documents_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes from the documents of every language, in every order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
