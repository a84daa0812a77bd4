"""Tables for publication in which small counts stay secret."""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counts from 1 to this one could point to single people.
MOST_SMALL = 4


def derivable(hidden: set[tuple[int, int]]) -> set[tuple[int, int]]:
    """Those hidden cells (row, column) that follow from the row and column totals.

    Rows and columns are the ends of a graph whose edges are the hidden cells.  A cell on
    a closed circuit of hidden cells can grow while its neighbours on it shrink, so it
    stays secret.  A cell on none follows from the totals.  These are the bridges, found
    by walking the graph and noting how far back each branch returns.
    """
    around = defaultdict(list)
    for row, column in hidden:
        around["r", row].append(("c", column))
        around["c", column].append(("r", row))
    seen, back, bridges = {}, {}, set()
    for start in around:
        if start in seen:
            continue
        seen[start] = back[start] = len(seen)
        path = [(start, None, iter(around[start]))]
        while path:
            node, origin, ends = path[-1]
            for end in ends:
                if end not in seen:
                    seen[end] = back[end] = len(seen)
                    path.append((end, node, iter(around[end])))
                    break
                if end != origin:
                    back[node] = min(back[node], seen[end])
            else:
                path.pop()
                if origin is not None:
                    back[origin] = min(back[origin], back[node])
                    if back[node] > seen[origin]:
                        (_, row), (_, column) = sorted((node, origin), reverse=True)
                        bridges.add((row, column))
    return bridges


def cells_to_hide(counts: dict[tuple[int, int], int]) -> set[tuple[int, int]]:
    """The cells of a full grid to hide so that no small count can be worked out.

    Starting with all cells hidden, cells are shown, the largest count first, as long as
    nothing hidden becomes derivable.  What is left hides nothing needlessly: a cell that
    could not be shown then can't be shown later either.
    """
    small = {cell for cell, n in counts.items() if 1 <= n <= MOST_SMALL}
    if not small:
        return set()
    hidden = set(counts)
    if derivable(hidden):  # a single row or column: its totals tell every count shown alone
        return hidden
    for cell in sorted(hidden - small, key=lambda cell: (-counts[cell], cell)):
        if not derivable(hidden - {cell}):
            hidden.remove(cell)
    return hidden


def _with_hidden(counted: pd.DataFrame) -> pd.DataFrame:
    """The full grid of counties and severities, each with its count if that may be shown."""
    rows, columns = (list(counted[c].drop_duplicates()) for c in ("COUNTY_ID", "CRASH_SEV_ID"))
    counts = {(i, j): 0 for i in range(len(rows)) for j in range(len(columns))}
    row_of, column_of = ({v: i for i, v in enumerate(values)} for values in (rows, columns))
    for r in counted.itertuples():
        counts[row_of[r.COUNTY_ID], column_of[r.CRASH_SEV_ID]] = r.n
    secret = cells_to_hide(counts)
    table = [(rows[i], columns[j], None if (i, j) in secret else n, (i, j) in secret) for (i, j), n in counts.items()]
    return pd.DataFrame(table, columns=["COUNTY_ID", "CRASH_SEV_ID", "crashes", "hidden"]).astype({"crashes": "Int64"})


def severity_totals(crashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Crashes per county and crashes per severity, which are published as they are."""
    return tuple(crashes.groupBy(c).agg(F.count("*").alias("crashes")) for c in ("COUNTY_ID", "CRASH_SEV_ID"))


def published_severity_table(crashes: DataFrame) -> DataFrame:
    """Crashes per county and severity, small counts and some others hidden (NULL).

    Spark counts the crashes; which of the counts to hide depends on all of them together
    and is decided on the finished table, which has one row per county and severity.
    """
    counted = crashes.groupBy("COUNTY_ID", "CRASH_SEV_ID").agg(F.count("*").alias("n"))
    return counted.groupBy().applyInPandas(
        _with_hidden, "COUNTY_ID string, CRASH_SEV_ID string, crashes long, hidden boolean")
