"""Helpers the text operators share: reading tables, written intermediates, joins to small per-key tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.sink import fresh_dir

# One word: a run without the blank and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"

# Copies of a per-key table, so that the rows of one hot key meet it in as many tasks.
SALTS = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder of ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing the rows again, also after an
    executor is lost, and Spark knows the table's true size when it plans a join.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def unit_interval(*cols: Column) -> Column:
    """A reproducible number in [0, 1) from the hash of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") * F.lit(2.0**-53)


def join_per_key(rows: DataFrame, key: Column, per_key: DataFrame, name: str, spread: Column) -> DataFrame:
    """Left-join ``rows`` to ``per_key``, which has one row per value of its column ``key``.

    The matched row arrives as the struct column ``name``; NULL is a key like any other.
    ``spread`` deals the rows of a key over ``SALTS`` sub-keys, so a key holding a large
    share of all rows is joined by many tasks when ``per_key`` is too large to broadcast.
    """
    values = [c for c in per_key.columns if c != "key"]
    no_key, of_key, salt = on = [free_name(rows, c) for c in ("_no_key", "_key", "_salt")]
    right = per_key.select(
        F.struct(*values).alias(name),
        F.col("key").isNull().alias(no_key),
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias(of_key),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias(salt),
    )
    left = rows.withColumns({
        no_key: key.isNull(),
        of_key: F.coalesce(key.cast("string"), F.lit("")),
        salt: F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"),
    })
    return left.join(right, on, "left").drop(*on)
