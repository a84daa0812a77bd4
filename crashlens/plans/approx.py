"""Approximate summaries for very large crash extracts.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summaries of ``percentile_approx``, and frequent makes a merged
Misra-Gries sketch; each is a single pass with memory bounded per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Relative standard deviation asked of HyperLogLog++; 1% keeps a 5% error far out in the tail.
DISTINCT_RSD = 0.01

# Accuracy of percentile_approx: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_vins(units: DataFrame) -> DataFrame:
    """Estimated number of distinct non-NULL VINs."""
    return units.agg(
        F.approx_count_distinct("VIN", rsd=DISTINCT_RSD).cast("double").alias("distinct_vins_estimate")
    )


def approx_crashes_per_make(units: DataFrame) -> DataFrame:
    """Per make: exact units rows and an estimate of its distinct crashes."""
    return units.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.approx_count_distinct("CRASH_ID", rsd=DISTINCT_RSD).cast("double").alias("crashes_estimate"),
    )


def approx_age_quantiles_by_severity(persons: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile age per injury severity."""
    q = F.percentile_approx("PRSN_AGE", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        persons.where(F.col("PRSN_AGE").isNotNull())
        .groupBy("PRSN_INJRY_SEV_ID")
        .agg(F.count(F.lit(1)).alias("age_rows"), q.alias("_q"))
        .select(
            "PRSN_INJRY_SEV_ID",
            "age_rows",
            F.col("_q")[0].cast("double").alias("age_p50"),
            F.col("_q")[1].cast("double").alias("age_p90"),
        )
    )


# Share of rows that makes a make frequent, and the items the sketch keeps track of.
FREQUENT_SHARE = 0.01
TRACKED_MAKES = 10_000


def approx_frequent_makes(
    units: DataFrame, share: float = FREQUENT_SHARE, tracked: int = TRACKED_MAKES
) -> DataFrame:
    """Makes holding at least ``share`` of all units rows, with estimated row counts.

    One aggregation counts the rows and keeps a frequent-items sketch of bounded size;
    its estimates are off by a few rows in ``tracked`` at most.  No more than 1 / share
    makes can be that frequent, which bounds the list taken from the sketch.
    """
    most = int(1 / share) + 1
    top = F.expr(f"approx_top_k(VEH_MAKE_ID, {most}, {tracked}) FILTER (WHERE VEH_MAKE_ID IS NOT NULL)")
    found = units.agg(F.count(F.lit(1)).alias("n"), top.alias("makes"))
    return (
        found.select("n", F.explode("makes").alias("m"))
        .where(F.col("m.count") >= F.col("n") * F.lit(share))
        .select(F.col("m.item").alias("VEH_MAKE_ID"), F.col("m.count").cast("double").alias("unit_rows_estimate"))
    )
