"""Properties of the analyses: repeated input, row order and plan shape."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from crash_rows import data_dir
from crashlens import jobs
from crashlens.plans import analyses
from crashlens.sources.tables import CrashTables


@pytest.fixture(scope="module")
def tables(spark):
    return CrashTables(spark, data_dir("odd"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_doubling_persons_keeps_male_fatalities(spark, tables):
    doubled = tables.persons.unionAll(tables.persons)
    assert _rows(analyses.multi_male_fatality_crashes(doubled)) == _rows(
        analyses.multi_male_fatality_crashes(tables.persons)
    )


@pytest.mark.parametrize(
    "name,count_col",
    [
        ("fatal_no_airbag_makes", "CRASH_COUNT"),
        ("top_non_female_state", "driver_count"),
        ("alcohol_crash_zips", "crash_count"),
        ("speeding_makes", "num_of_speeding_offenses"),
    ],
)
def test_doubling_persons_doubles_pair_counts(spark, tables, name, count_col):
    fn, inputs = analyses.ANALYSES[name]
    frames = {t: tables.table(t) for t in inputs}
    base = _rows(fn(*[frames[t] for t in inputs]))
    frames["persons"] = tables.persons.unionAll(tables.persons)
    doubled = fn(*[frames[t] for t in inputs])
    halved = doubled.withColumn(count_col, (F.col(count_col) / 2).cast("bigint"))
    assert _rows(halved) == base


def test_doubling_persons_doubles_hit_and_run_rows(spark, tables):
    once = analyses.licensed_hit_and_run(tables.units, tables.persons).count()
    twice = analyses.licensed_hit_and_run(tables.units, tables.persons.unionAll(tables.persons)).count()
    assert twice == 2 * once


def test_ethnicity_ranking_survives_doubling(spark, tables):
    base = analyses.top_ethnicity_by_body_style(tables.units, tables.persons)
    doubled = analyses.top_ethnicity_by_body_style(tables.units, tables.persons.unionAll(tables.persons))
    halved = doubled.withColumn("ethnicity_count", (F.col("ethnicity_count") / 2).cast("bigint"))
    assert _rows(halved) == _rows(base)


@pytest.mark.parametrize("name", list(analyses.ANALYSES))
def test_row_order_and_partitioning_do_not_matter(spark, tables, name):
    fn, inputs = analyses.ANALYSES[name]
    plain = fn(*[tables.table(t) for t in inputs])
    shuffled = fn(*[tables.table(t).repartition(7).orderBy(F.rand(3)) for t in inputs])
    assert _rows(shuffled) == _rows(plain)


BATCH_JOBS = [
    "multi_male_fatality_crashes", "two_wheeler_vins", "fatal_no_airbag_makes", "licensed_hit_and_run",
    "top_non_female_state", "casualty_makes_3_to_5", "top_ethnicity_by_body_style", "alcohol_crash_zips",
    "insured_high_damage_crashes", "speeding_makes", "speeding_makes_by_charge_states", "make_scorecard",
    "crash_fanout_profile", "orphan_crash_rows", "unit_licence_conditions", "person_key_conflicts",
    "own_vehicle_ethnicity_by_body_style", "three_way_join", "inner_join",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_have_no_cartesian_product_or_python(spark, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(jobs, name)(spark, data_dir("odd")).explain()
    plan = out.getvalue()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_building_analyses_starts_no_job(spark, tables):
    frames = {t: tables.table(t) for t in ("units", "persons", "charges", "damages")}
    sc = spark.sparkContext
    sc.setJobGroup("plans-only", "build every analysis without running it")
    try:
        for fn, inputs in analyses.ANALYSES.values():
            fn(*[frames[t] for t in inputs])
        assert list(sc.statusTracker().getJobIdsForGroup("plans-only")) == []
    finally:
        sc.setJobGroup("", "")
