"""Hit-and-run units paired with licensed persons as both extracts stream in.

A stream-stream inner join on the crash number, without a watermark, because a late
row for a crash seen long ago must still find its partners; both sides' rows stay in
the join state (RocksDB is the recommended state store at scale).  Each pair is
produced once, when the later of its two rows arrives, and appended to a Parquet
table through the exactly-once file sink.

A crash with many licensed persons would put all of its state in one state-store
partition, so persons are spread over ``salts`` sub-keys at random (seeded, so a task
retried on the same input draws the same sub-keys; exact copies of a row spread too),
and each hit-and-run unit (a small share of units) is copied once per sub-key.  Each
unit copy meets only the persons of its sub-key, so every pair still appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.predicates import has_valid_licence
from crashlens.streaming.common import read_stream, trigger_options

# Sub-keys per crash in the join state, and the seed that draws them.
JOIN_SALTS = 8
SALT_SEED = 7


def hit_and_run_pairs(units: DataFrame, persons: DataFrame, salts: int = JOIN_SALTS) -> DataFrame:
    """Pairs of hit-and-run units and validly licensed persons of the same crash."""
    hnr = (
        units.where(F.col("VEH_HNR_FL") == "Y")
        .select("CRASH_ID", "VEH_HNR_FL", "VIN")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    licensed = persons.where(has_valid_licence()).select(
        "CRASH_ID",
        "DRVR_LIC_TYPE_ID",
        F.floor(F.rand(SALT_SEED) * salts).cast("int").alias("_salt"),
    )
    return hnr.join(licensed, ["CRASH_ID", "_salt"], "inner").select(
        "CRASH_ID", "VEH_HNR_FL", "DRVR_LIC_TYPE_ID", "VIN"
    )


def start_hit_and_run_pairs(
    spark: SparkSession,
    units_source: str,
    persons_source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    salts: int = JOIN_SALTS,
) -> StreamingQuery:
    """Append new hit-and-run pairs to ``target`` as units and persons files arrive."""
    pairs = hit_and_run_pairs(
        read_stream(spark, units_source, "units"), read_stream(spark, persons_source, "persons"), salts
    )
    return (
        pairs.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start(target)
    )


def hit_and_run_pairs_result(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
