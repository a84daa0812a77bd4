"""Connected groups of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.sink import fresh_dir, store_and_reload


def connected(links: DataFrame) -> DataFrame:
    """Per ``node`` of ``links`` (``a``, ``b``) the smallest node of its group (``label``).

    Labels spread over links and jump to their label's label, so the number of passes
    grows with the logarithm of a chain's length.  Every pass is a table written to the
    shared folder of ``spark.checkpoint.dir``; the driver only learns whether a label
    still changed.
    """
    def stored(df: DataFrame, purpose: str) -> DataFrame:
        return store_and_reload(df, fresh_dir(df.sparkSession, purpose))

    both_ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(links.select(F.explode(both_ways).alias("e")).select("e.*").distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        around = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        lower = labels.join(around, "node").select("node", "label", F.least("label", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("far"))
        lowest = F.least("low", "far")
        after = stored(
            lower.join(jump, "low").select("node", lowest.alias("label"), (lowest < F.col("label")).alias("changed")),
            "labels",
        )
        labels = after.drop("changed")
        if after.where("changed").isEmpty():
            return labels
