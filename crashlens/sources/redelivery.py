"""Bringing a stored extract up to date with a redelivery of whole crashes.

The stored table is a folder of complete versions.  A merge writes the next version and
leaves the current one alone; readers take the newest version that Spark has committed.
A merge that stops half-way therefore loses nothing and can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.sink import list_names, path_exists, write_parquet


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of all versions, newest first, complete or not."""
    names = [n for n in list_names(spark, table) if n.startswith("version=")]
    return sorted((int(n.split("=", 1)[1]) for n in names), reverse=True)


def store_version(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as the next version of ``table`` and return the rows read back."""
    spark = df.sparkSession
    number = next(iter(_versions(spark, table)), 0) + 1
    write_parquet(df, f"{table}/version={number}")
    return current_version(spark, table)


def current_version(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the newest complete version of ``table``."""
    for number in _versions(spark, table):
        if path_exists(spark, f"{table}/version={number}/_SUCCESS"):
            return spark.read.parquet(f"{table}/version={number}")
    raise FileNotFoundError(f"{table} has no complete version")


def merge_redelivery(table: str, redelivery: DataFrame) -> DataFrame:
    """Replace the crashes that ``redelivery`` names, add new ones, and return the merged table.

    A redelivery holds its crashes whole: all stored rows of the same ``CRASH_ID`` go
    (rows without one form a crash of their own).  Repeated rows stay repeated, and
    merging the same redelivery again changes nothing.
    """
    stored = current_version(redelivery.sparkSession, table)
    named = redelivery.select(F.col("CRASH_ID").alias("_redelivered")).distinct()
    untouched = stored.join(named, F.col("CRASH_ID").eqNullSafe(F.col("_redelivered")), "left_anti")
    return store_version(untouched.unionByName(redelivery.select(*stored.columns)), table)
