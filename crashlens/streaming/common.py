"""Shared pieces of the streaming jobs: file streams, triggers and a changelog sink.

Extracts arrive as Parquet files in a folder per extract; each job reads them with the
extract's fixed schema and keeps its progress and state in a checkpoint folder, so a
stopped job restarts where it stopped.

Aggregating jobs emit only the rows that changed in each micro-batch into a
:class:`Changelog`, which a replayed micro-batch overwrites instead of adding to, and
which folds itself into snapshots so reading the current result stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.sources.sink import list_names, path_exists
from crashlens.sources.tables import table_schema


def read_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` as rows of the extract ``table``."""
    reader = spark.readStream.schema(table_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def trigger_options(available_now: bool, interval: str | None) -> dict:
    """``availableNow`` processes what has arrived and stops; otherwise run every interval."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": interval or "30 seconds"}


# Micro-batches between two compactions of a changelog.
CHANGELOG_COMPACT_EVERY = 32


class Changelog:
    """Changed rows per micro-batch, folded into a snapshot every few micro-batches.

    Micro-batch ``N`` is stored in ``<root>/batches/batch_id=N`` with overwrite, so a
    replay after a failure replaces its own output.  After micro-batch ``N`` with
    ``(N + 1) % compact_every == 0`` the snapshot ``<root>/snapshots/upto=N`` folds the
    previous snapshot and the micro-batches since, so readers never scan the whole
    history.  ``how`` is 'latest' (each key keeps its row from the latest micro-batch)
    or 'sum' (values are added up per key).  Read after the query has stopped or between
    triggers.
    """

    def __init__(
        self,
        root: str,
        keys: Sequence[str],
        values: Sequence[str],
        how: str = "latest",
        compact_every: int = CHANGELOG_COMPACT_EVERY,
        schema: str | None = None,
    ):
        if how not in ("latest", "sum"):
            raise ValueError("how must be 'latest' or 'sum'")
        if compact_every < 1:
            raise ValueError("compact_every must be positive")
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.how = how
        self.compact_every = compact_every
        self.schema = schema

    def _batches(self) -> str:
        return f"{self.root}/batches"

    def _snapshot(self, upto: int) -> str:
        return f"{self.root}/snapshots/upto={upto}"

    def _fold(self, rows: DataFrame) -> DataFrame:
        """Combine rows carrying a ``batch_id`` into one row per key."""
        if self.how == "sum":
            return rows.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in self.values])
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values])

    def _since(self, spark: SparkSession, upto: int, until: int) -> DataFrame:
        """Snapshot ``upto`` (if any) and the micro-batches after it, with ``batch_id``.

        Only these folders are opened, however many micro-batches came before.
        """
        parts = [(self._snapshot(upto), upto)] if upto >= 0 else []
        parts += [(f"{self._batches()}/batch_id={b}", b) for b in range(upto + 1, until + 1)]
        rows = [
            spark.read.parquet(path).select(*self.keys, *self.values, F.lit(b).alias("batch_id")) for path, b in parts
        ]
        return reduce(DataFrame.unionByName, rows)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: store the changed rows, compacting on schedule."""
        batch.write.mode("overwrite").parquet(f"{self._batches()}/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            spark = batch.sparkSession
            previous = batch_id - self.compact_every
            folded = self._fold(self._since(spark, previous, batch_id))
            folded.write.mode("overwrite").parquet(self._snapshot(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current result: one row per key (empty, given a ``schema``, before any micro-batch)."""
        snapshots = sorted(
            (int(n.split("=", 1)[1]) for n in list_names(spark, f"{self.root}/snapshots") if n.startswith("upto=")),
            reverse=True,
        )
        # A snapshot or micro-batch counts only once Spark has committed it completely.
        upto = next((u for u in snapshots if path_exists(spark, f"{self._snapshot(u)}/_SUCCESS")), -1)
        until = upto
        while path_exists(spark, f"{self._batches()}/batch_id={until + 1}/_SUCCESS"):
            until += 1
        if until < 0:
            if self.schema is None:
                raise FileNotFoundError(f"no micro-batch has been written to {self.root} yet")
            return spark.createDataFrame([], self.schema)
        return self._fold(self._since(spark, upto, until))


def wait(query: StreamingQuery) -> StreamingQuery:
    """Block until an ``availableNow`` query has processed everything and stopped."""
    query.awaitTermination()
    return query
