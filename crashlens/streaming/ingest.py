"""Append-only ingest of arriving units files into a Parquet table.

The Parquet file sink records every committed micro-batch in its metadata log, and
the source offsets live in the checkpoint, so across stops and restarts every file is
applied exactly once: rows are neither lost nor doubled.  Rows are not deduplicated;
repeated and late rows are appended like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.streaming.common import read_stream, trigger_options


def start_units_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending the units files arriving in ``source`` to the table at ``target``."""
    stream = read_stream(spark, source, "units", max_files_per_trigger)
    return (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start(target)
    )


def ingested_units(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table; reading through the sink's log skips uncommitted files."""
    return spark.read.parquet(target)
