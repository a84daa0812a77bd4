"""Incremental pair and triple counts over several streamed extracts.

Batch analyses count pairs and triples of a crash by eager aggregation: per crash,
the product of each extract's counts per output key.  Streaming keeps exactly that
per-crash state, as Parquet written under the job's state folder, and maintains the
totals per output key incrementally in ``foreachBatch``:

* the micro-batch's new rows of each extract are counted per crash and key (partial
  aggregation collapses a hot crash before any shuffle) and stored as that extract's
  delta for micro-batch ``N``;
* for the crashes the micro-batch touches, the counts before it (deltas of earlier
  micro-batches) and after it are combined into per-crash products, and the total
  change per key, after minus before, is stored as the micro-batch's change;
* the totals are the sums of all changes, and the job's result (such as the top five
  ZIPs) is computed from them and published after every micro-batch.

Rows of any extract may arrive in any order and late rows still meet their partners.
Every file written for micro-batch ``N`` is overwritten when ``N`` is replayed after a
failure, and state reads only take micro-batches before ``N``, so each input row is
counted exactly once across stops and restarts.  A micro-batch reads back only the
stored state of the hash buckets its crashes fall in, from the latest compacted
snapshot and the deltas after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.predicates import alcohol_factor, has_valid_licence, is_non_numeric
from crashlens.operators.joins import fanout_sum, semi_join_small
from crashlens.operators.topk import top_k
from crashlens.plans.analyses import TOP_COLOURS, TOP_STATES
from crashlens.sources.sink import list_names, path_exists
from crashlens.sources.tables import table_schema
from crashlens.streaming.common import Changelog, read_stream, trigger_options


@dataclass(frozen=True)
class Side:
    """One streamed extract: its folder, the rows that count, and its output keys."""

    table: str
    source: str
    keep: Column | None
    keys: tuple[str, ...] = ()


# Hash buckets of the per-crash state, and micro-batches between compactions.
STATE_BUCKETS = 64
COMPACT_EVERY = 16


class IncrementalFanout:
    """Exact running totals of the fan-out join of several streams, per output key.

    Per-crash state is stored per side as micro-batch deltas, partitioned by a hash
    bucket of the crash number, and folded every ``compact_every`` micro-batches into a
    base snapshot.  A micro-batch reads only the base and later deltas of the buckets
    its crashes fall in (partition pruning), never the whole history.
    """

    def __init__(
        self,
        state_root: str,
        sides: Sequence[Side],
        name: str,
        on: Sequence[str] = ("CRASH_ID",),
        buckets: int = STATE_BUCKETS,
        compact_every: int = COMPACT_EVERY,
        result: Callable[[SparkSession, IncrementalFanout], DataFrame] | None = None,
    ):
        if buckets < 1 or compact_every < 1:
            raise ValueError("buckets and compact_every must be positive")
        self.root = state_root.rstrip("/")
        self.sides = list(sides)
        self.name = name
        self.on = list(on)
        self.all_keys = [k for s in self.sides for k in s.keys]
        self.buckets = buckets
        self.compact_every = compact_every
        self.result = result

    def _side_dir(self, i: int) -> str:
        return f"{self.root}/state/side={i}"

    def _key_counts(self, i: int) -> Changelog:
        return Changelog(f"{self.root}/keys/side={i}", list(self.sides[i].keys), ["n"], "sum", self.compact_every)

    def _changes(self) -> Changelog:
        return Changelog(f"{self.root}/changes", self.all_keys, ["change"], "sum", self.compact_every)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(c) for c in self.on]), F.lit(self.buckets)).cast("int")

    def _state_schema(self, i: int, with_batch: bool) -> T.StructType:
        side = self.sides[i]
        types = {f.name: f.dataType for f in table_schema(side.table).fields}
        fields = [T.StructField(c, types[c]) for c in [*self.on, *side.keys]]
        fields.append(T.StructField("n", T.LongType()))
        if with_batch:
            fields.append(T.StructField("batch_id", T.IntegerType()))
        fields.append(T.StructField("bucket", T.IntegerType()))
        return T.StructType(fields)

    def _read(self, spark: SparkSession, i: int, path: str) -> DataFrame:
        return spark.read.schema(self._state_schema(i, False)).parquet(path)

    def _deltas(self, spark: SparkSession, i: int, after: int, upto: int) -> DataFrame:
        """Stored counts of side ``i`` from the micro-batches after ``after`` up to ``upto``; opens no others."""
        folder, schema = f"{self._side_dir(i)}/delta", self._state_schema(i, True)
        paths = [f"{folder}/batch_id={b}" for b in range(after + 1, upto + 1)]
        if not paths:
            return spark.createDataFrame([], schema).drop("batch_id")
        return spark.read.schema(schema).option("basePath", folder).parquet(*paths).drop("batch_id")

    def _last_compaction(self, batch_id: int) -> int:
        """The latest micro-batch before ``batch_id`` whose state was compacted, or -1."""
        return (batch_id // self.compact_every) * self.compact_every - 1

    def _state_before(self, spark: SparkSession, i: int, batch_id: int, buckets: list[int]) -> DataFrame:
        """Stored per-crash counts of side ``i`` from micro-batches before ``batch_id``."""
        keys = [*self.on, *self.sides[i].keys]
        upto = self._last_compaction(batch_id)
        deltas = self._deltas(spark, i, upto, batch_id - 1).where(F.col("bucket").isin(*buckets))
        if upto >= 0:
            base = self._read(spark, i, f"{self._side_dir(i)}/base/upto={upto}")
            deltas = base.where(F.col("bucket").isin(*buckets)).unionByName(deltas)
        return deltas.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))

    def _compact(self, spark: SparkSession, i: int, batch_id: int) -> None:
        """Fold the deltas since the last compaction into a new base snapshot."""
        keys = [*self.on, *self.sides[i].keys]
        upto = batch_id - self.compact_every
        parts = self._deltas(spark, i, upto, batch_id)
        if upto >= 0:
            parts = self._read(spark, i, f"{self._side_dir(i)}/base/upto={upto}").unionByName(parts)
        (
            parts.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))
            .write.mode("overwrite").partitionBy("bucket")
            .parquet(f"{self._side_dir(i)}/base/upto={batch_id}")
        )

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """All sides as one tagged stream: ``_side``, the join key and every output key."""
        parts = []
        for i, side in enumerate(self.sides):
            df = read_stream(spark, side.source, side.table, max_files_per_trigger)
            if side.keep is not None:
                df = df.where(side.keep)
            cols = [F.lit(i).alias("_side"), *[F.col(c) for c in self.on]]
            cols += [F.col(k) if k in side.keys else F.lit(None).cast("string").alias(k) for k in self.all_keys]
            parts.append(df.select(*cols))
        return reduce(DataFrame.unionByName, parts)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: store the micro-batch's deltas and the change per key."""
        spark = batch.sparkSession
        batch.persist()
        try:
            deltas = []
            for i, side in enumerate(self.sides):
                keys = [*self.on, *side.keys]
                path = f"{self._side_dir(i)}/delta/batch_id={batch_id}"
                (
                    batch.where(F.col("_side") == i)
                    .groupBy(*keys)
                    .agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("bucket", self._bucket())
                    .write.mode("overwrite")
                    .partitionBy("bucket")
                    .parquet(path)
                )
                deltas.append(self._read(spark, i, path))
                if side.keys:
                    self._key_counts(i).write(deltas[i].groupBy(*side.keys).agg(F.sum("n").alias("n")), batch_id)
            touched = reduce(DataFrame.unionByName, [d.select(*self.on, "bucket") for d in deltas]).distinct()
            # At most `buckets` small integers, used for partition pruning of the state.
            buckets = sorted(r.bucket for r in touched.select("bucket").distinct().collect())
            before, after = [], []
            for i, side in enumerate(self.sides):
                keys = [*self.on, *side.keys]
                old = self._state_before(spark, i, batch_id, buckets).join(
                    touched.select(*self.on), self.on, "left_semi"
                ).drop("bucket")
                new = old.unionByName(deltas[i].drop("bucket")).groupBy(*keys).agg(F.sum("n").alias("n"))
                before.append((old, side.keys, "n"))
                after.append((new, side.keys, "n"))
            gained = fanout_sum(after, self.on, "change")
            lost = fanout_sum(before, self.on, "change").withColumn("change", -F.col("change"))
            change = (
                gained.unionByName(lost)
                .groupBy(*self.all_keys)
                .agg(F.sum("change").alias("change"))
                .where(F.col("change") != 0)
            )
            self._changes().write(change, batch_id)
            if (batch_id + 1) % self.compact_every == 0:
                for i in range(len(self.sides)):
                    self._compact(spark, i, batch_id)
            if self.result is not None:
                self.result(spark, self).write.mode("overwrite").parquet(f"{self.root}/published/batch_id={batch_id}")
        finally:
            batch.unpersist()

    def start(
        self,
        spark: SparkSession,
        checkpoint: str,
        available_now: bool = True,
        interval: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        return (
            self.stream(spark, max_files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now, interval))
            .start()
        )

    def totals(self, spark: SparkSession) -> DataFrame:
        """Joined rows per output key over everything processed so far."""
        totals = self._changes().read(spark).withColumnRenamed("change", self.name)
        return totals.where(F.col(self.name) > 0)

    def published(self, spark: SparkSession) -> DataFrame:
        """The result as emitted after the latest committed micro-batch."""
        folder = f"{self.root}/published"
        done = sorted(
            (int(n.split("=", 1)[1]) for n in list_names(spark, folder) if n.startswith("batch_id=")), reverse=True
        )
        latest = next((b for b in done if path_exists(spark, f"{folder}/batch_id={b}/_SUCCESS")), None)
        if latest is None:
            raise FileNotFoundError(f"no result has been published under {folder} yet")
        return spark.read.parquet(f"{folder}/batch_id={latest}")

    def key_counts(self, spark: SparkSession, side: int) -> DataFrame:
        """Rows of one side per its output keys over everything processed so far."""
        return self._key_counts(side).read(spark)


def alcohol_zip_fanout(state_root: str, units_source: str, persons_source: str, **options) -> IncrementalFanout:
    """Pairs of alcohol-related units and persons with a driver ZIP, per ZIP."""
    return IncrementalFanout(
        state_root,
        [
            Side("units", units_source, alcohol_factor()),
            Side("persons", persons_source, F.col("DRVR_ZIP").isNotNull(), ("DRVR_ZIP",)),
        ],
        name="crash_count",
        result=alcohol_crash_zips_result,
        **options,
    )


def alcohol_crash_zips_result(spark: SparkSession, fan: IncrementalFanout, k: int = 5) -> DataFrame:
    """The current top five ZIPs, with the batch analysis's tie order."""
    return top_k(fan.totals(spark), "crash_count", ["DRVR_ZIP"], k)


def speeding_fanout(
    state_root: str, units_source: str, persons_source: str, charges_source: str, **options
) -> IncrementalFanout:
    """Speeding triples per make, colour and plate state; units kept whole for the lists."""
    return IncrementalFanout(
        state_root,
        [
            Side("charges", charges_source, F.col("CHARGE").contains("SPEED")),
            Side("persons", persons_source, has_valid_licence()),
            Side("units", units_source, None, ("VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")),
        ],
        name="num_of_speeding_offenses",
        result=speeding_makes_result,
        **options,
    )


def speeding_makes_result(spark: SparkSession, fan: IncrementalFanout, k: int = 5) -> DataFrame:
    """The current speeding makes: lists from all units seen, triples counted per make."""
    unit_keys = fan.key_counts(spark, 2)
    colour_counts = (
        unit_keys.where(F.col("VEH_COLOR_ID") != "NA")
        .groupBy(F.col("VEH_COLOR_ID").alias("value"))
        .agg(F.sum("n").alias("frequency"))
    )
    state_counts = (
        unit_keys.where(is_non_numeric("VEH_LIC_STATE_ID"))
        .groupBy(F.col("VEH_LIC_STATE_ID").alias("value"))
        .agg(F.sum("n").alias("frequency"))
    )
    listed = semi_join_small(
        semi_join_small(fan.totals(spark), top_k(colour_counts, "frequency", ["value"], TOP_COLOURS),
                        [("VEH_COLOR_ID", "value")]),
        top_k(state_counts, "frequency", ["value"], TOP_STATES),
        [("VEH_LIC_STATE_ID", "value")],
    )
    per_make = listed.groupBy("VEH_MAKE_ID").agg(
        F.sum("num_of_speeding_offenses").cast("bigint").alias("num_of_speeding_offenses")
    )
    return top_k(per_make, "num_of_speeding_offenses", ["VEH_MAKE_ID"], k)
