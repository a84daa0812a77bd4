"""Line deduplication within a site: menus, notices and footers that many of its pages carry.

A line is boilerplate of its site when it stands on more than a given share of the
site's pages.  Frequency is relative to the site, so a small site's footer is found as
well as a large one's, and a phrase common on one site survives on the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import free_name, join_per_key, read_table, text_or_empty, written

MAX_PAGE_SHARE = 0.02
# A line on fewer pages than this says nothing about the site, however small the site is.
MIN_PAGES = 4
# On fewer pages than this a line may exceed the share by chance, so the lower bound of its
# share (Wilson's, at DEVIATIONS standard deviations) has to exceed it too.
SURE_PAGES, DEVIATIONS = 10, 1.96


def _lines(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n", -1)


def _line_keys(text: Column) -> Column:
    """Hashes of the text's lines without outer blanks; NULL for blank lines."""
    return F.transform(_lines(text), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def _least_share(pages: Column, of: Column) -> Column:
    """Lower confidence bound of the share ``pages`` / ``of``."""
    z2 = DEVIATIONS**2
    spread = DEVIATIONS * F.sqrt(pages * (of - pages) / of + z2 / 4)
    return (pages + z2 / 2 - spread) / (of + z2)


def boilerplate_lines(
    pages: DataFrame, site: str, max_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per site (``key``) the hashes of its boilerplate lines (``lines``).

    Exact copies of a page count as one page.  A site's list holds at most its mean
    number of lines a page divided by ``max_share``, however many pages it has.
    """
    texts = (
        pages.groupBy(F.col(site).alias("key"), F.xxhash64(text_or_empty(F.col("text"))).alias("page"))
        .agg(F.any_value(F.array_compact(F.array_distinct(_line_keys(F.col("text"))))).alias("lines"))
    )
    texts = written(texts, "page-lines")
    totals = texts.groupBy("key").agg(F.count(F.lit(1)).alias("site_pages"))
    counts = (
        texts.select("key", F.explode("lines").alias("line"))
        .groupBy("key", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages)
    )
    return (
        counts.join(totals, counts["key"].eqNullSafe(totals["key"]))
        .where(F.col("pages") > F.col("site_pages") * F.lit(max_share))
        .where((F.col("pages") >= SURE_PAGES) | (_least_share(F.col("pages"), F.col("site_pages")) > max_share))
        .groupBy(counts["key"]).agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    pages: DataFrame, site: str = "source", max_share: float = MAX_PAGE_SHARE, min_pages: int = MIN_PAGES,
    dropped: str | None = None,
) -> DataFrame:
    """``pages`` with the boilerplate lines of their site taken out of ``text``.

    All rows and columns stay, also pages that lose every line (their text is then
    empty); ``n_chars``, where present, is set to the new length of changed texts.
    NULL texts stay NULL, pages without a site form a site of their own.  ``dropped``
    names a column to add with the number of lines taken out.
    """
    found = free_name(pages, "_boilerplate")
    bad = free_name(pages, "_bad")
    listed = written(boilerplate_lines(pages, site, max_share, min_pages), "boilerplate")
    joined = join_per_key(pages, F.col(site), listed, found, F.col("text"))
    marked = joined.withColumn(
        bad,
        F.when(F.col(found).isNotNull(), F.array_intersect(_line_keys(F.col("text")), F.col(found)["lines"])),
    )
    changed = F.coalesce(F.size(bad), F.lit(0)) > 0
    is_bad = lambda line: F.array_contains(F.col(bad), F.xxhash64(F.trim(line)))
    out = {"text": F.when(changed, F.array_join(F.filter(_lines(F.col("text")), lambda x: ~is_bad(x)), "\n"))
                    .otherwise(F.col("text"))}
    if dropped:
        out[dropped] = F.when(changed, F.size(F.filter(_lines(F.col("text")), is_bad))).otherwise(F.lit(0))
    if "n_chars" in pages.columns:
        out["n_chars"] = F.when(changed, F.length(out["text"]).cast("bigint")).otherwise(F.col("n_chars"))
    return marked.withColumns(out).drop(found, bad)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that its source repeats on many documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, "source", dropped="dropped_lines")
