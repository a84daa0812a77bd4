"""Alerts on crashes whose unit-person pairs cross a threshold while both extracts stream in.

Every units and persons row adds to its crash's counts, one row of state per crash in
Spark's state store; rows of a hot crash are added up in the map tasks first.  A crash is
emitted in the micro-batch that brings it above the threshold, and again when its counts
change, so the latest emission per crash is the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.streaming.common import Changelog, read_stream, trigger_options

MIN_PAIRS = 100


def crash_fanout(units: DataFrame, persons: DataFrame, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Crashes with more than ``min_pairs`` pairs of a units and a persons row.

    Repeated rows count; rows without a crash number belong to no crash.
    """
    sides = units.select("CRASH_ID", F.lit(1).alias("unit"), F.lit(0).alias("person")).unionByName(
        persons.select("CRASH_ID", F.lit(0).alias("unit"), F.lit(1).alias("person"))
    )
    counts = sides.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        F.sum("unit").alias("unit_rows"), F.sum("person").alias("person_rows")
    )
    return counts.withColumn("pairs", F.col("unit_rows") * F.col("person_rows")).where(F.col("pairs") > min_pairs)


def alerts_changelog(target: str) -> Changelog:
    return Changelog(
        target, ["CRASH_ID"], ["unit_rows", "person_rows", "pairs"],
        schema="CRASH_ID bigint, unit_rows bigint, person_rows bigint, pairs bigint",
    )


def start_crash_fanout_alerts(
    spark: SparkSession,
    units_source: str,
    persons_source: str,
    target: str,
    checkpoint: str,
    min_pairs: int = MIN_PAIRS,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emit crashes above ``min_pairs`` pairs to ``target`` as units and persons files arrive."""
    alerts = crash_fanout(
        read_stream(spark, units_source, "units", max_files_per_trigger),
        read_stream(spark, persons_source, "persons", max_files_per_trigger),
        min_pairs,
    )
    return (
        alerts.writeStream.outputMode("update")
        .foreachBatch(alerts_changelog(target).write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def crash_fanout_alerts_result(spark: SparkSession, target: str) -> DataFrame:
    """Every alerted crash with its latest counts."""
    return alerts_changelog(target).read(spark)
