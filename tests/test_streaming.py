"""Streaming jobs end equal to the batch analyses, across micro-batches and restarts."""

import os
import tempfile

import pytest

from crash_rows import data_dir
from crashlens.plans import analyses
from crashlens.sources.tables import CrashTables
from crashlens.streaming import aggregates, alerts, ingest, pairs
from crashlens.streaming.common import Changelog, wait
from crashlens.streaming.incremental import (
    alcohol_crash_zips_result,
    alcohol_zip_fanout,
    speeding_fanout,
    speeding_makes_result,
)

DELIVERIES = 3


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark):
    return CrashTables(spark, data_dir("odd"))


def _run_in_deliveries(tables, names, start):
    """Deliver each extract in three random parts; run to completion after each delivery, restarting."""
    work = tempfile.mkdtemp(prefix="stream-")
    splits = {n: tables.table(n).randomSplit([1.0] * DELIVERIES, seed=5 + i) for i, n in enumerate(names)}
    for d in range(DELIVERIES):
        for n in names:
            # Two files per extract and delivery, read one file per micro-batch.
            splits[n][d].repartition(2).write.mode("append").parquet(f"{work}/source/{n}")
        wait(start(work))
    return work


def test_units_ingest_equals_units(spark, tables):
    work = _run_in_deliveries(
        tables, ["units"],
        lambda w: ingest.start_units_ingest(spark, f"{w}/source/units", f"{w}/out", f"{w}/ck", max_files_per_trigger=1),
    )
    got = ingest.ingested_units(spark, f"{work}/out")
    assert got.schema == tables.units.schema
    assert got.exceptAll(tables.units).count() == 0 and tables.units.exceptAll(got).count() == 0


def test_casualties_by_make_equal_batch_totals(spark, tables):
    work = _run_in_deliveries(
        tables, ["units"],
        lambda w: aggregates.start_casualties_by_make(
            spark, f"{w}/source/units", f"{w}/out", f"{w}/ck", max_files_per_trigger=1, compact_every=2
        ),
    )
    got = aggregates.casualties_by_make_result(spark, f"{work}/out")
    assert _rows(got) == _rows(aggregates.casualty_totals_by_make(tables.units))


def test_male_fatality_crashes_equal_batch(spark, tables):
    work = _run_in_deliveries(
        tables, ["persons"],
        lambda w: aggregates.start_male_fatality_crashes(
            spark, f"{w}/source/persons", f"{w}/out", f"{w}/ck", max_files_per_trigger=1, compact_every=2
        ),
    )
    got = aggregates.male_fatality_crashes_result(spark, f"{work}/out")
    assert _rows(got) == _rows(analyses.multi_male_fatality_crashes(tables.persons))


def test_fanout_alerts_equal_batch_and_come_before_the_end(spark, tables):
    work = _run_in_deliveries(
        tables, ["units", "persons"],
        lambda w: alerts.start_crash_fanout_alerts(
            spark, f"{w}/source/units", f"{w}/source/persons", f"{w}/out", f"{w}/ck", min_pairs=3, max_files_per_trigger=1
        ),
    )
    want = _rows(alerts.crash_fanout(tables.units, tables.persons, 3))
    assert want and _rows(alerts.crash_fanout_alerts_result(spark, f"{work}/out")) == want
    emitted = spark.read.parquet(f"{work}/out/batches").groupBy("batch_id").count().where("count > 0")
    assert emitted.count() > 1


def test_hit_and_run_pairs_equal_batch(spark, tables):
    work = _run_in_deliveries(
        tables, ["units", "persons"],
        lambda w: pairs.start_hit_and_run_pairs(
            spark, f"{w}/source/units", f"{w}/source/persons", f"{w}/out", f"{w}/ck", salts=3
        ),
    )
    got = pairs.hit_and_run_pairs_result(spark, f"{work}/out")
    assert _rows(got) == _rows(analyses.licensed_hit_and_run(tables.units, tables.persons))


def test_alcohol_zips_equal_batch(spark, tables):
    fans = []

    def start(w):
        fans.append(alcohol_zip_fanout(f"{w}/out", f"{w}/source/units", f"{w}/source/persons", buckets=4, compact_every=2))
        return fans[-1].start(spark, f"{w}/ck", max_files_per_trigger=1)

    work = _run_in_deliveries(tables, ["units", "persons"], start)
    assert os.path.isdir(f"{work}/out/state/side=1/base")
    got = alcohol_crash_zips_result(spark, fans[-1])
    want = [tuple(r) for r in analyses.alcohol_crash_zips(tables.units, tables.persons).collect()]
    assert [tuple(r) for r in got.collect()] == want
    # The top five published after the last micro-batch is the same.
    assert sorted(tuple(r) for r in fans[-1].published(spark).collect()) == sorted(want)


def test_speeding_makes_equal_batch(spark, tables):
    fans = []

    def start(w):
        fans.append(speeding_fanout(f"{w}/out", f"{w}/source/units", f"{w}/source/persons", f"{w}/source/charges",
                                    compact_every=1))
        return fans[-1].start(spark, f"{w}/ck", max_files_per_trigger=2)

    _run_in_deliveries(tables, ["units", "persons", "charges"], start)
    got = speeding_makes_result(spark, fans[-1])
    want = [tuple(r) for r in analyses.speeding_makes(tables.units, tables.persons, tables.charges).collect()]
    assert [tuple(r) for r in got.collect()] == want
    assert sorted((tuple(r) for r in fans[-1].published(spark).collect()), key=repr) == sorted(want, key=repr)


def test_changelog_folds_snapshots_and_replays(spark):
    root = tempfile.mkdtemp(prefix="changelog-")
    latest = Changelog(f"{root}/latest", ["k"], ["v"], "latest", compact_every=2)
    summed = Changelog(f"{root}/sum", ["k"], ["v"], "sum", compact_every=2)
    # Made-up micro-batches of changed rows; batch 3 is written twice, as a replay would.
    batches = [
        [("a", 1), (None, 5)],
        [("b", 2)],
        [("a", 3)],
        [("c", 9)],
        [("c", 4), ("b", 7)],
    ]
    for batch_id, rows in [(0, batches[0]), (1, batches[1]), (2, batches[2]), (3, batches[3]), (3, batches[3]),
                           (4, batches[4])]:
        df = spark.createDataFrame(rows, "k string, v long")
        latest.write(df, batch_id)
        summed.write(df, batch_id)
    assert os.path.isdir(f"{root}/latest/snapshots/upto=3")
    # A snapshot left half-written by a crash has no _SUCCESS marker and is ignored.
    spark.createDataFrame([("a", 100)], "k string, v long").write.parquet(f"{root}/latest/snapshots/upto=5")
    os.remove(f"{root}/latest/snapshots/upto=5/_SUCCESS")
    assert _rows(latest.read(spark)) == _rows(spark.createDataFrame([("a", 3), ("b", 7), ("c", 4), (None, 5)], "k string, v long"))
    # Only the snapshot and the micro-batch after it are opened.
    opened = {name.split("/latest/")[1].rsplit("/", 1)[0] for name in latest.read(spark).inputFiles()}
    assert opened == {"snapshots/upto=3", "batches/batch_id=4"}
    assert _rows(summed.read(spark)) == _rows(spark.createDataFrame([("a", 4), ("b", 9), ("c", 13), (None, 5)], "k string, v long"))


def test_incremental_counts_survive_a_failed_micro_batch(spark, tables):
    from crashlens.streaming.incremental import IncrementalFanout

    class FailsOnce(IncrementalFanout):
        failed = False

        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            if batch_id == 1 and not FailsOnce.failed:
                FailsOnce.failed = True
                raise RuntimeError("stopped after writing micro-batch 1, before it was committed")

    work = tempfile.mkdtemp(prefix="stream-")
    for part in tables.units.randomSplit([1.0, 1.0], seed=3):
        part.write.mode("append").parquet(f"{work}/source/units")
    tables.persons.write.mode("append").parquet(f"{work}/source/persons")
    base = alcohol_zip_fanout(f"{work}/out", f"{work}/source/units", f"{work}/source/persons")
    fan = FailsOnce(base.root, base.sides, base.name)
    with pytest.raises(Exception):
        wait(fan.start(spark, f"{work}/ck", max_files_per_trigger=1))
    assert FailsOnce.failed
    wait(fan.start(spark, f"{work}/ck", max_files_per_trigger=1))
    got = alcohol_crash_zips_result(spark, fan)
    want = analyses.alcohol_crash_zips(tables.units, tables.persons)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_results_before_any_micro_batch(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    assert aggregates.casualties_by_make_result(spark, f"{root}/out").collect() == []
    with pytest.raises(FileNotFoundError):
        Changelog(f"{root}/other", ["k"], ["v"]).read(spark)
    with pytest.raises(FileNotFoundError):
        alcohol_zip_fanout(f"{root}/fan", f"{root}/units", f"{root}/persons").published(spark)


def test_units_ingest_on_a_processing_time_trigger(spark, tables):
    work = tempfile.mkdtemp(prefix="stream-")
    first, second = tables.units.randomSplit([1.0, 1.0], seed=11)
    for part in (first, second):
        part.write.mode("append").parquet(f"{work}/source/units")
        query = ingest.start_units_ingest(
            spark, f"{work}/source/units", f"{work}/out", f"{work}/ck", available_now=False, interval="1 second"
        )
        query.processAllAvailable()
        query.stop()
    got = ingest.ingested_units(spark, f"{work}/out")
    assert got.exceptAll(tables.units).count() == 0 and tables.units.exceptAll(got).count() == 0
