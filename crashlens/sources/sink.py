"""Parquet result folders and the shared working folder of a job."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = ("error", "errorifexists", "overwrite")


def write_parquet(df: DataFrame, path: str, mode: str = "error", folders: Sequence[str] = ()) -> None:
    """Store ``df`` as a Parquet folder, with one subfolder per value of the columns ``folders``.

    ``error`` (the default) refuses an existing folder and leaves it untouched;
    ``overwrite`` replaces the old contents entirely.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
    df.write.mode(mode).partitionBy(*folders).parquet(path)


def store_and_reload(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write ``df`` to ``path`` and return the rows read back from the folder."""
    write_parquet(df, path, mode)
    return df.sparkSession.read.parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small file, used to mark an output as complete."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    p, fs = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        line = reader.readLine()
        return "" if line is None else str(line)
    finally:
        stream.close()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress put their files under it, so that
    they survive the loss of any executor.  The session must set it, or the context's
    checkpoint folder must have been set with ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared working folder."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(status.getPath().getName()) for status in fs.listStatus(p)]
