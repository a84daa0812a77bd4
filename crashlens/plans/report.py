"""The crash report: run the ten analyses, or a chosen subset, as one batch job.

Each chosen analysis is computed once and written to ``<output root>/<analysis>`` as
Parquet; the job returns one ``(analysis, row_count)`` row per analysis.  Extracts that
several analyses share are read once; the columns in use are kept on the executors' disks meanwhile.

A restartable run marks each analysis complete only after its folder is fully
written, by a marker file holding the row count under ``<output root>/_complete``.  A
rerun with the same parameters keeps completed analyses without recomputing them and
rewrites any folder that a stopped run left unfinished.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans.analyses import ANALYSES, ANALYSIS_COLUMNS, COUNT_ANSWERS
from crashlens.sources.sink import (
    WRITE_MODES,
    path_exists,
    read_marker,
    store_and_reload,
    write_marker,
    write_parquet,
)
from crashlens.sources.tables import CrashTables

SUMMARY_SCHEMA = "analysis string, row_count bigint"
COMPLETE_DIR, STARTED_DIR = "_complete", "_started"
NOT_COMPLETE = "started"


def check_analysis_names(names: Sequence[str] | None) -> list[str]:
    """The chosen analyses in the given order; unknown names fail before any work."""
    chosen = list(ANALYSES) if names is None else list(names)
    unknown = [n for n in chosen if n not in ANALYSES]
    if unknown:
        raise ValueError(f"unknown analysis name(s): {', '.join(unknown)}")
    if len(set(chosen)) != len(chosen):
        raise ValueError("an analysis is chosen more than once")
    return chosen


def needed_columns(table: DataFrame, name: str, chosen: Sequence[str]) -> DataFrame:
    """The extract ``name`` with the columns that any of the ``chosen`` analyses reads."""
    readers = [n for n in chosen if name in ANALYSES[n][1]]
    if any(n not in ANALYSIS_COLUMNS for n in readers):
        return table
    read = {"CRASH_ID"}.union(*(ANALYSIS_COLUMNS[n] for n in readers))
    return table.select(*[c for c in table.columns if c in read])


@contextmanager
def _inputs(tables: CrashTables, chosen: Sequence[str]) -> Iterator[dict[str, DataFrame]]:
    """The extracts that the chosen analyses read, each read from its source once.

    Several analyses share an extract, so the columns they use are kept on the executors'
    disks while they run; partitions lost with an executor are read again.
    """
    names = sorted({t for n in chosen for t in ANALYSES[n][1]})
    frames = {t: needed_columns(tables.table(t), t, chosen) for t in names}
    kept = [df.persist(StorageLevel.DISK_ONLY) for df in frames.values()] if len(chosen) > 1 else []
    try:
        for df in kept:
            df.count()
        yield frames
    finally:
        for df in kept:
            df.unpersist()


def analysis_result(name: str, frames: dict[str, DataFrame]) -> DataFrame:
    fn, inputs = ANALYSES[name]
    return fn(*[frames[t] for t in inputs])


def store_analysis(tables: CrashTables, name: str, path: str, mode: str = "error") -> DataFrame:
    """Run one analysis, store its rows in the folder ``path`` and return them as stored."""
    check_analysis_names([name])
    result = analysis_result(name, {t: tables.table(t) for t in ANALYSES[name][1]})
    return store_and_reload(result, path, mode)


def _summary(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


# Analyses submitted to Spark at the same time; each is an independent set of jobs.
REPORT_PARALLELISM = 4


def _run_each(names: list[str], run: Callable[[str], int], parallelism: int) -> dict[str, int]:
    """Run ``run`` for every name, up to ``parallelism`` at once; counts by name."""
    if parallelism <= 1 or len(names) <= 1:
        return {n: run(n) for n in names}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(zip(names, pool.map(run, names)))


def _write(spark: SparkSession, root: str, name: str, frames: dict[str, DataFrame], mode: str) -> int:
    """Store an analysis under ``root`` and mark it complete with its number of rows.

    Before anything is written, the analysis is marked as started by a report and an
    older completion mark is taken back, so a folder that is only partly written never
    counts as complete.
    """
    write_marker(spark, f"{root}/{STARTED_DIR}/{name}")
    write_marker(spark, f"{root}/{COMPLETE_DIR}/{name}", NOT_COMPLETE)
    write_parquet(analysis_result(name, frames), f"{root}/{name}", mode)
    count = spark.read.parquet(f"{root}/{name}").count()
    write_marker(spark, f"{root}/{COMPLETE_DIR}/{name}", str(count))
    return count


def _refuse_existing(spark: SparkSession, root: str, names: Sequence[str]) -> None:
    existing = [n for n in names if path_exists(spark, f"{root}/{n}")]
    if existing:
        raise FileExistsError(f"output already exists for: {', '.join(existing)}")


def _check_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")


def crash_report(
    tables: CrashTables,
    output_root: str,
    analyses: Sequence[str] | None = None,
    mode: str = "error",
    parallelism: int = REPORT_PARALLELISM,
) -> DataFrame:
    """Write each chosen analysis under ``output_root`` and return the row counts.

    ``mode`` is 'error' (default: an existing output folder fails the job before
    anything is written) or 'overwrite'.  Up to ``parallelism`` analyses run at once
    (with the FAIR scheduler they share the cluster); rows come in the chosen order.
    """
    _check_mode(mode)
    chosen = check_analysis_names(analyses)
    spark, root = tables.spark, output_root.rstrip("/")
    if mode != "overwrite":
        _refuse_existing(spark, root, chosen)
    with _inputs(tables, chosen) as frames:
        counts = _run_each(chosen, lambda n: _write(spark, root, n, frames, mode), parallelism)
    return _summary(spark, [(n, counts[n]) for n in chosen])


def completed_count(spark: SparkSession, root: str, name: str) -> int | None:
    """Row count recorded for a completed analysis, or None if it is not complete."""
    marker = f"{root}/{COMPLETE_DIR}/{name}"
    if not path_exists(spark, marker) or not path_exists(spark, f"{root}/{name}"):
        return None
    text = read_marker(spark, marker).strip()
    return int(text) if text.isdigit() else None


def crash_report_restartable(
    tables: CrashTables,
    output_root: str,
    analyses: Sequence[str] | None = None,
    mode: str = "error",
    parallelism: int = REPORT_PARALLELISM,
) -> DataFrame:
    """Run or resume a crash report so every chosen analysis ends written exactly once.

    Completed analyses are kept as they are; every other chosen folder is written in
    full.  A folder that a stopped report started is replaced; one that no report
    started fails the job in mode 'error' before anything is written.
    """
    _check_mode(mode)
    chosen = check_analysis_names(analyses)
    spark, root = tables.spark, output_root.rstrip("/")
    done = {n: completed_count(spark, root, n) for n in chosen}
    todo = [n for n in chosen if done[n] is None]
    if mode != "overwrite":
        _refuse_existing(spark, root, [n for n in todo if not path_exists(spark, f"{root}/{STARTED_DIR}/{n}")])
    with _inputs(tables, todo) as frames:
        done.update(_run_each(todo, lambda n: _write(spark, root, n, frames, "overwrite"), parallelism))
    return _summary(spark, [(n, done[n]) for n in chosen])


ANSWER_COLUMNS = ("analysis", "position", "subject", "answer", "amount")


def answer_rows(name: str, stored: DataFrame) -> DataFrame:
    """The answer that the stored rows of an analysis give, as ``ANSWER_COLUMNS``.

    Counting analyses answer with their number of rows.  The others have one
    whole-number column, the amount, and the answer as text; answers per group have the
    group as a text column before it.
    """
    if name in COUNT_ANSWERS:
        rows = stored.agg(F.count(F.lit(1)).alias("amount")).select(
            F.lit(1).alias("position"), F.lit(None).cast("string").alias("subject"),
            F.lit(None).cast("string").alias("answer"), "amount",
        )
    else:
        *groups, answer = [c for c, kind in stored.dtypes if kind == "string"]
        amount = next(c for c, kind in stored.dtypes if kind == "bigint")
        subject = F.col(groups[0]) if groups else F.lit(None).cast("string")
        named = stored.select(subject.alias("subject"), F.col(answer).alias("answer"),
                              F.col(amount).cast("bigint").alias("amount"))
        order = Window.orderBy(F.asc_nulls_last("subject"), F.desc_nulls_last("amount"), F.asc_nulls_last("answer"))
        rows = named.withColumn("position", F.row_number().over(order))
    return rows.withColumn("analysis", F.lit(name)).select(*ANSWER_COLUMNS)


def analysis_answers(
    tables: CrashTables, output_root: str, analyses: Sequence[str] | None = None, mode: str = "error"
) -> DataFrame:
    """Store each chosen analysis like :func:`crash_report` and return all answers."""
    chosen = check_analysis_names(analyses)
    crash_report(tables, output_root, chosen, mode)
    root = output_root.rstrip("/")
    return reduce(DataFrame.union, [answer_rows(n, tables.spark.read.parquet(f"{root}/{n}")) for n in chosen])


def _report_sql() -> str:
    from crashlens.plans import analyses as a

    parts = [
        f"SELECT '{name}' AS analysis, count(*) AS row_count FROM ({getattr(a, name.upper() + '_SQL')})"
        for name in ANALYSES
    ]
    return "\nUNION ALL\n".join(parts)


# Rows the full report writes per analysis, from each analysis's own DuckDB statement.
REPORT_ROW_COUNTS_SQL = _report_sql()


def _answers_sql() -> str:
    from crashlens.plans import analyses as a

    parts = []
    for name in ANALYSES:
        rows = getattr(a, name.upper() + "_SQL").strip()
        if name in COUNT_ANSWERS:
            parts.append(f"SELECT '{name}' AS analysis, 1 AS position, NULL AS subject, NULL AS answer, "
                         f"count(*) AS amount FROM ({rows})")
            continue
        names = "subject, answer, amount, place" if name == "top_ethnicity_by_body_style" else "answer, amount"
        subject = "subject" if "subject" in names else "NULL"
        parts.append(
            f"SELECT '{name}', row_number() OVER (ORDER BY {subject} ASC NULLS LAST, amount DESC, answer ASC NULLS LAST), "
            f"{subject}, answer, amount FROM ({rows}) AS t({names})"
        )
    return "\nUNION ALL\n".join(parts)


# The answers that each analysis's own DuckDB statement leads to.
ANALYSIS_ANSWERS_SQL = _answers_sql()
