"""Deterministic ordering operators: top-k, position slices and best rows per group.

Every ordering is total: the measure descending with NULLs last, then the key columns
ascending with NULLs last, so results never depend on partitioning or row order.
Spark plans ``orderBy(...).limit(k)`` as a single ``TakeOrderedAndProject``: each task
keeps its k best rows and only those reach the final merge, so no full sort happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last(measure)] + [F.asc_nulls_last(k) for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The k rows with the largest ``measure``, ties by ``keys`` ascending, NULLs last."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*_order(measure, keys)).limit(k)


def rank_slice(
    df: DataFrame, measure: str, keys: Sequence[str], first: int, last: int,
    position: str | None = None,
) -> DataFrame:
    """Rows at sorted positions ``first`` to ``last`` inclusive (positions, not ranks).

    With ``position`` set, the output gets that int column numbering rows from 1.  Only
    ``last`` rows ever leave the tasks; numbering happens on that bounded set.
    """
    if first < 1 or last < first:
        raise ValueError("positions must satisfy 1 <= first <= last")
    order = _order(measure, keys)
    if position is None:
        return df.orderBy(*order).offset(first - 1).limit(last - first + 1)
    head = df.orderBy(*order).limit(last)
    numbered = head.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col(position) >= first)


def top_per_group(
    df: DataFrame, groups: Sequence[str], measure: str, rank_col: str | None = None
) -> DataFrame:
    """Rows whose ``measure`` is the highest within their group; all ties are kept.

    ``rank_col`` keeps the (int) rank, always 1, as an output column.  Spark pushes the
    rank filter into the window (``WindowGroupLimit``), so each task keeps only the best
    rows of each group before the window shuffle.
    """
    name = rank_col or "_rank"
    w = Window.partitionBy(*groups).orderBy(F.desc(measure))
    ranked = df.withColumn(name, F.rank().over(w)).where(F.col(name) == 1)
    return ranked if rank_col else ranked.drop(name)


def rank_in_group(df: DataFrame, groups: Sequence[str], measure: str, rank_col: str = "rank") -> DataFrame:
    """Descending rank of ``measure`` within each group, ties sharing a rank with gaps."""
    w = Window.partitionBy(*groups).orderBy(F.desc(measure))
    return df.withColumn(rank_col, F.rank().over(w))


def most_frequent(
    df: DataFrame, keys: Sequence[str], k: int, count_col: str = "frequency"
) -> DataFrame:
    """The k most frequent value combinations of ``keys`` (NULL is a value), with counts."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return top_k(counts, count_col, keys, k)
