"""Running aggregates over one streamed extract, kept in Spark's state store.

* Casualty totals per make: a streaming aggregation whose state holds one row per make.
* Crashes with more than two killed males: killed males are deduplicated on all columns
  in state (a row repeating an earlier one counts once, whichever micro-batch brings
  it), then counted per crash; a crash is emitted as soon as its third killed male
  arrives, including late rows for earlier crashes.

Both emit changed rows per micro-batch into a compacting changelog (see :mod:`common`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.plans.analyses import MALE_DEATHS_ABOVE
from crashlens.streaming.common import CHANGELOG_COMPACT_EVERY, Changelog, read_stream, trigger_options


def casualty_totals_by_make(units: DataFrame) -> DataFrame:
    """Units rows and injuries plus deaths (rows with both counts only) per make."""
    both = F.col("TOT_INJRY_CNT").isNotNull() & F.col("DEATH_CNT").isNotNull()
    return units.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.sum(F.when(both, F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).otherwise(F.lit(0))).alias("casualties"),
    )


def casualties_changelog(target: str, compact_every: int = CHANGELOG_COMPACT_EVERY) -> Changelog:
    return Changelog(
        target, ["VEH_MAKE_ID"], ["unit_rows", "casualties"], "latest", compact_every,
        schema="VEH_MAKE_ID string, unit_rows bigint, casualties bigint",
    )


def start_casualties_by_make(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = CHANGELOG_COMPACT_EVERY,
) -> StreamingQuery:
    """Keep running unit and casualty totals per make over the units stream."""
    totals = casualty_totals_by_make(read_stream(spark, source, "units", max_files_per_trigger))
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(casualties_changelog(target, compact_every).write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def casualties_by_make_result(spark: SparkSession, target: str) -> DataFrame:
    return casualties_changelog(target).read(spark)


def male_fatality_counts(persons: DataFrame) -> DataFrame:
    """Crashes with more than two distinct killed-male persons rows."""
    killed_males = persons.where(
        (F.col("PRSN_GNDR_ID") == "MALE") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
    ).dropDuplicates()
    return (
        killed_males.groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("count_accident_male_deaths_over_two"))
        .where(F.col("count_accident_male_deaths_over_two") > MALE_DEATHS_ABOVE)
    )


def male_fatality_changelog(target: str, compact_every: int = CHANGELOG_COMPACT_EVERY) -> Changelog:
    return Changelog(
        target, ["CRASH_ID"], ["count_accident_male_deaths_over_two"], "latest", compact_every,
        schema="CRASH_ID bigint, count_accident_male_deaths_over_two bigint",
    )


def start_male_fatality_crashes(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = CHANGELOG_COMPACT_EVERY,
) -> StreamingQuery:
    """Maintain the crashes with more than two killed males over the persons stream."""
    counts = male_fatality_counts(read_stream(spark, source, "persons", max_files_per_trigger))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(male_fatality_changelog(target, compact_every).write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def male_fatality_crashes_result(spark: SparkSession, target: str) -> DataFrame:
    return male_fatality_changelog(target).read(spark)
