"""How many rows jobs send between tasks when no table is small enough to copy to every task."""

from datetime import date

import pytest

from crashlens.operators.joins import pair_rows
from crashlens.plans import places, trends, vehicles


@pytest.fixture
def large_joins(spark):
    """Joins are planned as for large tables."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shuffled(df, metric="shuffleRecordsWritten"):
    """Runs ``df``; the rows (or another metric) that its shuffles wrote."""
    df.collect()
    total, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif kind != "ReusedExchangeExec":
            if plan.metrics().contains(metric):
                total += plan.metrics().apply(metric).value()
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total


def test_vin_typos_send_a_vin_a_few_times_not_once_per_character(spark, large_joins):
    units = spark.range(3000).selectExpr("id AS CRASH_ID", "upper(substring(sha2(string(id), 256), 1, 17)) AS VIN")
    assert 0 < shuffled(vehicles.vin_typo_matches(units)) <= 6 * 3000


def test_pair_rows_copies_the_right_side_only_where_left_rows_are(spark, large_joins):
    left, right = spark.range(2000).selectExpr("id AS k", "id AS a"), spark.range(2000).selectExpr("id AS k", "1 AS b")
    assert 0 < shuffled(pair_rows(left, right, ["k"], ["a"], ["b"])) <= 10 * 2000


def test_close_places_send_a_place_to_few_cubes(spark, large_joins):
    at = spark.range(3000).selectExpr("id AS place", "1 AS crashes", "6e6 + id % 50 * 997 AS x", "id DIV 50 * 991 AS y", "id * 13.0 AS z")
    assert 0 < shuffled(places.close_places(at, 100.0, "place", "crashes")) <= 6 * 3000


def test_code_drift_sends_rows_as_one_text(spark, large_joins):
    crashes = spark.range(3000).selectExpr("id AS CRASH_ID", "make_date(2015 + id % 3, 1, 1) AS CRASH_DATE")
    units = spark.range(3000).selectExpr("id AS CRASH_ID", *[f"string(id * {i} % 7) AS C{i}" for i in range(1, 31)])
    assert 0 < shuffled(trends.yearly_code_drift(crashes, {"units": units}), "dataSize") <= 3000 * 200


def test_code_drift_tells_similar_texts_apart(spark):
    crashes = spark.createDataFrame([(1, date(2015, 1, 1)), (2, date(2016, 1, 1))], "CRASH_ID long, CRASH_DATE date")
    before, now = ["a\x1fb", "\\n", "", "\\", "\\e"], ["a\\sb", None, "\x1f", "\\e", "\\e"]
    names = [f"C{i}" for i in range(5)]
    units = spark.createDataFrame([(1, *before), (2, *now)], "CRASH_ID long, " + ", ".join(f"{c} string" for c in names))
    got = {r.column_name: (r.drift, r.new_values, r.lost_values) for r in trends.yearly_code_drift(crashes, {"units": units}).collect()}
    assert got == {"C0": (1, 1, 1), "C1": (1, 0, 1), "C2": (1, 1, 1), "C3": (1, 1, 1), "C4": (0, 0, 0)}
