"""Join operators that stay safe when one crash holds a large share of all rows.

The crash extracts are related only through ``CRASH_ID``, so many questions count
*pairs* (a units row and a persons row of the same crash) or *triples* (adding a
charges row).  A crash with u units, p persons and c charges yields u*p*c rows; one
mass-casualty crash can make that product dominate the whole job and land in one task.

* :func:`fanout_count` never builds the product.  Each side is first counted per crash
  and output key (partial aggregation collapses a hot crash inside every map task), the
  small per-crash counts are joined, and the products of the counts are summed.  This
  is eager aggregation; it is exact because no filter compares columns of two sides.
* :func:`pair_rows` returns the pair rows themselves.  Copies are first collapsed into
  counted rows; the rows of a crash are dealt over up to a fixed number of sub-keys, so
  a hot one is joined by several tasks; and each joined row is expanded back into its
  multiplicity in bounded chunks spread over tasks.
* :func:`semi_join_small` filters by a list whose size is bounded by construction
  (such as a top-k list), broadcasting it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most output rows one expansion task generates from a single counted row.
EXPANSION_CHUNK_ROWS = 100_000


def fanout_count(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    on: Sequence[str],
    name: str,
    keep_on: bool = False,
) -> DataFrame:
    """Count rows of the inner join of ``sides`` on ``on`` per all sides' output keys.

    ``sides`` lists ``(frame, keys)``; the result has one row per combination of keys
    that occurs in the join, with ``name`` the number of joined rows (bigint).  With
    ``keep_on`` the join key is an output key too.  Filters must be applied to each
    side beforehand.
    """
    on = list(on)
    counted = [
        (df.groupBy(*on, *keys).agg(F.count(F.lit(1)).alias("_n")), keys, "_n") for df, keys in sides
    ]
    return fanout_sum(counted, on, name, keep_on)


def fanout_sum(
    sides: Sequence[tuple[DataFrame, Sequence[str], str]],
    on: Sequence[str],
    name: str,
    keep_on: bool = False,
) -> DataFrame:
    """Like :func:`fanout_count` for sides already counted per ``on`` and keys.

    ``sides`` lists ``(frame, keys, count column)``; each frame holds at most one row per
    value of ``on`` + keys.  The result sums, per all keys, the product of the sides'
    counts over matching ``on`` values.
    """
    on = list(on)
    renamed = [
        df.select(*on, *keys, F.col(n).alias(f"_n{i}")) for i, (df, keys, n) in enumerate(sides)
    ]
    joined = reduce(lambda a, b: a.join(b, on, "inner"), renamed)
    product: Column = reduce(lambda a, b: a * b, [F.col(f"_n{i}") for i in range(len(sides))])
    all_keys = (on if keep_on else []) + [k for _, keys, _ in sides for k in keys]
    return joined.groupBy(*all_keys).agg(F.sum(product).alias(name))


def expand_counts(df: DataFrame, count_col: str, chunk_rows: int = EXPANSION_CHUNK_ROWS) -> DataFrame:
    """Turn counted rows back into that many copies, in chunks of at most ``chunk_rows``.

    Each counted row first becomes one row per chunk; chunks are hash-partitioned on the
    row's values and chunk number, so a row with a huge count is expanded by many tasks.
    """
    data_cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.ceil(n / F.lit(chunk_rows)).cast("bigint") - 1))
    ).withColumn(
        "_size", F.least(F.lit(chunk_rows).cast("bigint"), n - F.col("_chunk") * F.lit(chunk_rows))
    )
    spread = chunks.repartition(*[F.col(c) for c in data_cols], F.col("_chunk"))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size")))).select(*data_cols)


# Most tasks that share the left rows of one join key; the right rows go to each of them.
PAIR_SALTS = 32


def pair_rows(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    chunk_rows: int = EXPANSION_CHUNK_ROWS,
    salts: int = PAIR_SALTS,
) -> DataFrame:
    """The multiset of joined rows ``on`` + ``left_cols`` + ``right_cols``, copies kept.

    Equal to ``left.join(right, on).select(...)`` for a right side with few distinct
    ``right_cols`` per key, such as a short list of codes.  Each side is first counted
    per distinct value combination, so copies never travel; the left rows of every key
    are dealt over ``salts`` sub-keys; the right rows are copied to those that hold left
    rows, so a key with one left row gets one copy; and each joined row is expanded back
    to its multiplicity in chunks spread over tasks.
    """
    on = list(on)
    lc = left.groupBy(*on, *left_cols).agg(F.count(F.lit(1)).alias("_nl"))
    rc = right.groupBy(*on, *right_cols).agg(F.count(F.lit(1)).alias("_nr"))
    ls = lc.withColumn("_salt", F.pmod(F.xxhash64(*on, *left_cols), F.lit(salts)).cast("int"))
    rs = rc.join(ls.select(*on, "_salt").distinct(), on, "inner")
    joined = ls.join(rs, [*on, "_salt"], "inner").select(
        *on, *left_cols, *right_cols, (F.col("_nl") * F.col("_nr")).alias("_n")
    )
    return expand_counts(joined, "_n", chunk_rows)


def semi_join_small(df: DataFrame, small: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep rows of ``df`` matching a row of ``small``; ``small`` must be bounded.

    ``on`` pairs a column of ``df`` with a column of ``small``.  NULL never matches.
    Only pass lists whose size is fixed by construction (a ``limit``), as ``small`` is
    broadcast to every task.
    """
    keyed = small.select(*[F.col(b).alias(f"_sj{i}") for i, (_, b) in enumerate(on)])
    cond = reduce(lambda x, y: x & y, [df[a] == keyed[f"_sj{i}"] for i, (a, _) in enumerate(on)])
    return df.join(F.broadcast(keyed), cond, "left_semi")


def distinct_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of ``cols``; copies collapse in each map task before the shuffle."""
    return df.select(*cols).distinct()
