"""The batch crash report and its restartable form."""

import os
import tempfile

import pytest

from crash_rows import data_dir
from crashlens.plans import report
from crashlens.plans.analyses import ANALYSES
from crashlens.sources.tables import CrashTables

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark):
    return CrashTables(spark, data_dir(SCALE))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _alone(tables, name):
    fn, inputs = ANALYSES[name]
    return fn(*[tables.table(t) for t in inputs])


def test_report_writes_every_analysis_as_run_alone(spark, tables):
    out = tempfile.mkdtemp(prefix="report-")
    summary = {r.analysis: r.row_count for r in report.crash_report(tables, out).collect()}
    assert list(summary) == list(ANALYSES)
    for name in ANALYSES:
        stored = spark.read.parquet(os.path.join(out, name))
        assert summary[name] == stored.count()
        assert _rows(stored) == _rows(_alone(tables, name))


def test_report_keeps_only_columns_in_use(tables):
    kept = lambda name, *chosen: set(report.needed_columns(tables.table(name), name, chosen).columns)
    assert kept("damages", *ANALYSES) == {"CRASH_ID", "DAMAGED_PROPERTY"}
    assert kept("charges", *ANALYSES) == {"CRASH_ID", "CHARGE"}
    assert kept("persons", *ANALYSES) == set(tables.persons.columns)  # repeated rows are compared whole
    assert kept("persons", "top_non_female_state") == {"CRASH_ID", "PRSN_GNDR_ID", "DRVR_LIC_STATE_ID"}
    assert "VEH_MOD_ID" not in kept("units", *ANALYSES) and len(kept("units", *ANALYSES)) < 18


def test_unknown_name_fails_before_writing(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="report-"), "root")
    with pytest.raises(ValueError, match="no_such_analysis"):
        report.crash_report(tables, out, ["two_wheeler_vins", "no_such_analysis"])
    assert not os.path.exists(out)


def test_existing_output_fails_unless_overwrite(spark, tables):
    out = tempfile.mkdtemp(prefix="report-")
    chosen = ["top_non_female_state", "casualty_makes_3_to_5"]
    report.crash_report(tables, out, chosen)
    with pytest.raises(FileExistsError):
        report.crash_report(tables, out, chosen)
    again = report.crash_report(tables, out, chosen, mode="overwrite")
    assert [r.analysis for r in again.collect()] == chosen


def test_restart_keeps_completed_and_rewrites_partial(spark, tables):
    out = tempfile.mkdtemp(prefix="report-")
    first = ["multi_male_fatality_crashes", "two_wheeler_vins"]
    report.crash_report_restartable(tables, out, first)
    marker = os.path.join(out, report.COMPLETE_DIR, "two_wheeler_vins")
    stamp = os.path.getmtime(marker)
    # A run stopped while writing: started, a folder holding made-up rows, not complete.
    report.write_marker(spark, os.path.join(out, report.STARTED_DIR, "licensed_hit_and_run"))
    spark.createDataFrame([(1, "Y", "DRIVER LICENSE", "PARTIAL")], "CRASH_ID long, VEH_HNR_FL string, "
                          "DRVR_LIC_TYPE_ID string, VIN string").write.parquet(os.path.join(out, "licensed_hit_and_run"))
    summary = report.crash_report_restartable(tables, out)
    assert os.path.getmtime(marker) == stamp
    expected = report.crash_report(tables, tempfile.mkdtemp(prefix="report-"))
    assert _rows(summary) == _rows(expected)
    stored = spark.read.parquet(os.path.join(out, "licensed_hit_and_run"))
    assert _rows(stored) == _rows(_alone(tables, "licensed_hit_and_run"))


def test_sequential_and_concurrent_reports_agree(spark, tables):
    chosen = ["two_wheeler_vins", "speeding_makes", "licensed_hit_and_run"]
    one = report.crash_report(tables, tempfile.mkdtemp(prefix="report-"), chosen, parallelism=1)
    four = report.crash_report(tables, tempfile.mkdtemp(prefix="report-"), chosen, parallelism=4)
    assert [tuple(r) for r in one.collect()] == [tuple(r) for r in four.collect()]
    assert [r.analysis for r in one.collect()] == chosen


def test_restart_after_overwrite_reports_the_stored_rows(spark, tables):
    out = tempfile.mkdtemp(prefix="report-")
    chosen = ["two_wheeler_vins", "insured_high_damage_crashes"]
    report.crash_report_restartable(tables, out, chosen)
    smaller = CrashTables(spark, data_dir("sf0.001"))
    report.crash_report(smaller, out, chosen, mode="overwrite")
    again = {r.analysis: r.row_count for r in report.crash_report_restartable(tables, out, chosen).collect()}
    assert again == {n: spark.read.parquet(os.path.join(out, n)).count() for n in chosen}


def test_overwrite_stopped_half_way_is_written_again(spark, tables, monkeypatch):
    out = tempfile.mkdtemp(prefix="report-")
    report.crash_report_restartable(tables, out, ["two_wheeler_vins"])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(report, "write_parquet", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            report.crash_report(tables, out, ["two_wheeler_vins"], mode="overwrite")
    assert report.completed_count(spark, out, "two_wheeler_vins") is None
    report.crash_report_restartable(tables, out, ["two_wheeler_vins"])
    assert _rows(spark.read.parquet(os.path.join(out, "two_wheeler_vins"))) == _rows(_alone(tables, "two_wheeler_vins"))


def test_restart_refuses_a_folder_that_no_report_started(spark, tables):
    out = tempfile.mkdtemp(prefix="report-")
    spark.range(3).write.parquet(os.path.join(out, "two_wheeler_vins"))
    with pytest.raises(FileExistsError):
        report.crash_report_restartable(tables, out, ["two_wheeler_vins"])
    assert spark.read.parquet(os.path.join(out, "two_wheeler_vins")).count() == 3
    report.crash_report_restartable(tables, out, ["two_wheeler_vins"], mode="overwrite")


def test_single_analysis_is_stored_and_not_overwritten_unasked(spark, tables):
    out = os.path.join(tempfile.mkdtemp(prefix="analysis-"), "states")
    stored = report.store_analysis(tables, "top_non_female_state", out)
    assert _rows(stored) == _rows(_alone(tables, "top_non_female_state"))
    with pytest.raises(Exception, match="exist"):
        report.store_analysis(tables, "top_non_female_state", out)
