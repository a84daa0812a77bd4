"""Approximate summaries checked against exact brute-force answers."""

import math

import pandas as pd
import pytest

from crash_rows import data_dir
from crashlens import jobs
from crashlens.sources.tables import CrashTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_distinct_vins_within_five_percent(spark, root):
    est = jobs.approx_distinct_vins(spark, root).collect()[0][0]
    exact = jobs.distinct_vin_count(spark, root).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_crashes_per_make_within_five_percent(spark, root):
    got = jobs.approx_crashes_per_make(spark, root).toPandas()
    units = CrashTables(spark, root).units.select("VEH_MAKE_ID", "CRASH_ID").toPandas()
    exact_rows = units.groupby("VEH_MAKE_ID", dropna=False).size()
    exact_crashes = units.groupby("VEH_MAKE_ID", dropna=False)["CRASH_ID"].nunique()
    assert len(got) == len(exact_rows)
    for _, r in got.iterrows():
        key = r.VEH_MAKE_ID if r.VEH_MAKE_ID is not None else float("nan")
        rows = exact_rows[key] if r.VEH_MAKE_ID is not None else exact_rows[exact_rows.index.isna()].iloc[0]
        crashes = exact_crashes[key] if r.VEH_MAKE_ID is not None else exact_crashes[exact_crashes.index.isna()].iloc[0]
        assert r.unit_rows == rows
        assert abs(r.crashes_estimate - crashes) <= 0.05 * crashes


def test_age_quantiles_within_rank_error(spark, root):
    got = jobs.approx_age_quantiles_by_severity(spark, root).toPandas()
    persons = CrashTables(spark, root).persons.select("PRSN_INJRY_SEV_ID", "PRSN_AGE").toPandas()
    persons = persons[persons.PRSN_AGE.notna()]
    groups = {k: g.PRSN_AGE.sort_values().to_numpy() for k, g in persons.groupby("PRSN_INJRY_SEV_ID", dropna=False)}
    assert len(got) == len(groups)
    for _, r in got.iterrows():
        key = r.PRSN_INJRY_SEV_ID if r.PRSN_INJRY_SEV_ID is not None else next(k for k in groups if pd.isna(k))
        ages = groups[key]
        n = len(ages)
        assert r.age_rows == n
        for q, value in ((0.5, r.age_p50), (0.9, r.age_p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(ages) if a == value]
            assert positions, "quantile must be an age of the group"
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_frequent_makes_report_every_heavy_make(spark, root):
    got = jobs.approx_frequent_makes(spark, root).toPandas()
    makes = CrashTables(spark, root).units.select("VEH_MAKE_ID").toPandas().VEH_MAKE_ID
    n = len(makes)
    counts = makes.dropna().value_counts()
    reported = dict(zip(got.VEH_MAKE_ID, got.unit_rows_estimate))
    for make, c in counts.items():
        if c >= 0.01 * n:
            assert make in reported
        if c < 0.009 * n:
            assert make not in reported
    for make, est in reported.items():
        assert abs(est - counts[make]) <= 0.001 * n
