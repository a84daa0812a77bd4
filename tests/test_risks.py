"""Risk factors, unusual makes, combinations, hotspots, hidden counts and VIN typos against plain computations."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from crash_rows import assert_same_rows, data_dir
from crashlens import jobs
from crashlens.plans import places, publishing, risks, trends, vehicles


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("crash_hours", trends.CRASH_HOURS_SQL), ("county_month_report", trends.COUNTY_MONTH_REPORT_SQL),
    ("yearly_code_drift", trends.YEARLY_CODE_DRIFT_SQL),
], ids=["hours", "months", "drift"])
def test_trends_match_sql(spark, scale, name, sql):
    root = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql)


def test_county_report_refuses_an_existing_folder(spark, tmp_path):
    t = jobs.CrashTables(spark, data_dir("odd"))
    report, path = trends.county_month_report(t.crashes, t.persons), str(tmp_path / "report")
    first = trends.store_county_months(report, path).count()
    assert (tmp_path / "report" / "year=2019").is_dir()
    with pytest.raises(Exception, match="already exists"):
        trends.store_county_months(report, path)
    assert trends.store_county_months(report.limit(5), path, "overwrite").count() == 5 < first


def test_risk_factors_are_the_penalised_optimum(spark):
    root = data_dir("odd")
    rows = jobs.fatality_risk_factors(spark, root).collect()
    places_of = {(r.factor, r.level): i for i, r in enumerate(rows)}
    persons = jobs.CrashTables(spark, root).persons.distinct().toPandas()
    persons = persons[persons.PRSN_INJRY_SEV_ID.notna() & ~persons.PRSN_INJRY_SEV_ID.isin(["NA", "UNKNOWN"])]
    band = [None if math.isnan(a) else str(int(a // 10 * 10)) for a in persons.PRSN_AGE]
    on = np.zeros((len(persons), len(rows)))
    for factor in risks.RISK_FACTORS:
        values = band if factor == "age_band" else persons[factor]
        on[np.arange(len(persons)), [places_of[factor, v if isinstance(v, str) else None] for v in values]] = 1
    killed = (persons.PRSN_INJRY_SEV_ID == "KILLED").to_numpy(float)
    assert [r.persons for r in rows] == list(on.sum(axis=0)) and [r.killed for r in rows] == list(killed @ on)
    effects = np.log([r.odds_ratio for r in rows])
    low, high = -30.0, 30.0
    for _ in range(100):  # the base that fits these effects best
        base = (low + high) / 2
        error = 1 / (1 + np.exp(-(on @ effects + base))) - killed
        low, high = (base, high) if error.sum() < 0 else (low, base)
    assert np.abs(on.T @ error + effects).max() < 1e-5  # no effect can be improved
    for factor in risks.RISK_FACTORS:
        assert math.prod(r.odds_ratio for r in rows if r.factor == factor) == pytest.approx(1)
    survivors = jobs.CrashTables(spark, root).persons.where("PRSN_INJRY_SEV_ID <> 'KILLED'")
    assert {r.odds_ratio for r in risks.fatality_risk_factors(survivors).collect()} == {1.0}


@pytest.mark.parametrize("k,n,p", [(0, 5, 0.3), (5, 5, 0.3), (3, 40, 0.01), (12, 40, 0.5), (30, 40, 0.5), (2, 3000, 0.002), (1, 9, 1.0)])
def test_binomial_tail(k, n, p):
    fewer = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k))
    assert risks.at_least(k, n, p) == pytest.approx(1 - fewer, rel=1e-9)


def test_unusual_makes(spark):
    # Made-up units: people die in one make of ten far more often than in the others.
    makes = [f"M{i % 10}" for i in range(2000)] + ["NA", None]
    units = spark.createDataFrame([(i, 1, m) for i, m in enumerate(makes)] * 2, "CRASH_ID long, UNIT_NBR long, VEH_MAKE_ID string")
    dead = [i for i in range(2000) if (i % 10 == 3 and i % 50 == 3) or i % 400 == 0]
    persons = spark.createDataFrame([(i, 1, "KILLED") for i in dead] * 2, "CRASH_ID long, UNIT_NBR long, PRSN_INJRY_SEV_ID string")
    got = {r.VEH_MAKE_ID: r for r in risks.unusual_make_risks(units, persons).collect()}
    assert len(got) == 10 and [m for m, r in got.items() if r.unusual] == ["M3"]
    assert got["M3"].units == 200 and got["M3"].fatal_units == 40 and got["M3"].expected == pytest.approx(len(dead) / 10)
    ordered = sorted(got.values(), key=lambda r: r.p_value)
    for i, r in enumerate(ordered):
        want = min(1.0, *(s.p_value * 10 / (j + 1) for j, s in enumerate(ordered) if j >= i))
        assert r.q_value == pytest.approx(0 if want < 1e-12 else want)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_combinations_match_growing_sets_by_hand(spark, scale):
    root = data_dir(scale)
    t = jobs.CrashTables(spark, root)
    crashes = defaultdict(set)
    for r in risks.crash_items(t.units, t.persons, t.charges).collect():
        crashes[r.CRASH_ID].add(r.item)
    n = len(crashes)
    count = lambda sets: {s: c for s, c in Counter(s for items in crashes.values() for s in sets(items)).items() if c / n >= 0.01}
    level = count(lambda items: [(i,) for i in items])
    single, want, size = {s[0]: c / n for s, c in level.items()}, {}, 1
    while level:
        size += 1
        usable = {i for s in level for i in s}
        level = count(lambda items: combinations(sorted(items & usable), size))
        want |= level
    got = {tuple(r["items"]): r for r in jobs.factor_combinations(spark, root).collect()}
    assert {s: r.crashes for s, r in got.items()} == want and want
    for s, r in got.items():
        assert r.share == r.crashes / n and r.lift == pytest.approx(r.share / math.prod(single[i] for i in s))


def test_combinations_at_exactly_the_least_share(spark):
    units = spark.createDataFrame([(i, "A" if i < 7 else None, "B" if i < 7 else None, "C") for i in range(700)],
                                  "CRASH_ID long, CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, CONTRIB_FACTR_P1_ID string")
    none = spark.createDataFrame([], "CRASH_ID long, PRSN_INJRY_SEV_ID string, CHARGE string")
    assert risks.factor_combinations(units, none, none).count() == 4
    assert risks.factor_combinations(units.limit(0), none, none).count() == 0


def test_hotspots_match_comparing_all_crashes(spark):
    rng = np.random.default_rng(6)
    centres = [(30.0, -97.0), (30.0, 179.9999), (89.9999, 20.0)]
    rows = [(i, *(np.round(np.array(centres[i % 3]) + rng.normal(0, 0.0006, 2) * (1, 1 if i % 3 < 2 else 9e4), 5).tolist()))
            for i in range(400)]
    rows = [(i, lat, (lon + 180) % 360 - 180) for i, lat, lon in rows if abs(lat) <= 90]
    rows += [(500 + i, 31.5, -97.5) for i in range(12)] + [(600, None, 1.0), (601, 95.0, 1.0), (602, float("nan"), 1.0)]
    rows += [(700 + i, 0.0, 0.0) for i in range(20)]
    crashes = spark.createDataFrame(rows, "CRASH_ID long, LATITUDE double, LONGITUDE double")
    persons = spark.createDataFrame([(i, "KILLED") for i in range(0, 600, 5)] * 2, "CRASH_ID long, PRSN_INJRY_SEV_ID string")
    good = [r for r in rows if r[1] is not None and r[1] <= 90 and r[1:] != (0.0, 0.0)]
    phi, lam = np.radians([r[1] for r in good]), np.radians([r[2] for r in good])
    half = np.sin((phi[:, None] - phi) / 2) ** 2 + np.cos(phi[:, None]) * np.cos(phi) * np.sin((lam[:, None] - lam) / 2) ** 2
    near = 2 * places.EARTH_RADIUS * np.arcsin(np.sqrt(half)) <= 100
    dense = near.sum(axis=1) >= 10
    label = np.array([r[0] for r in good])
    for _ in range(len(good)):
        lower = np.array([min(label[i], *label[near[i] & dense]) if dense[i] else label[i] for i in range(len(good))])
        if (lower == label).all():
            break
        label = lower
    want = Counter(label[dense])
    got = {r.hotspot_id: r for r in places.crash_hotspots(crashes, persons).collect()}
    assert {k: r.crashes for k, r in got.items()} == want and len(want) >= 4
    assert all(r.fatal_crashes == sum(g[0] % 5 == 0 and g[0] < 600 for g, l, d in zip(good, label, dense) if d and l == k)
               for k, r in got.items())
    assert got[500].latitude == pytest.approx(31.5) and got[500].longitude == pytest.approx(-97.5)


def can_be_worked_out(hidden):
    """Hidden cells fixed by the totals: those in no direction that leaves all totals as they are."""
    cells = sorted(hidden)
    rows, columns = sorted({r for r, _ in cells}), sorted({c for _, c in cells})
    totals = np.zeros((len(rows) + len(columns), len(cells)))
    for i, (r, c) in enumerate(cells):
        totals[rows.index(r), i] = totals[len(rows) + columns.index(c), i] = 1
    free = np.linalg.svd(totals)[2][np.linalg.matrix_rank(totals):]
    return {cell for cell, moves in zip(cells, free.T) if not np.abs(moves).max(initial=0) > 1e-9}


def test_hidden_counts_stay_hidden_and_none_is_hidden_needlessly():
    rng = np.random.default_rng(2)
    for shape in [(2, 2), (3, 4), (6, 5), (9, 3), (1, 4)] * 4:
        counts = {(i, j): int(rng.choice([0, 2, 9, 40], p=[0.2, 0.15, 0.3, 0.35])) for i in range(shape[0]) for j in range(shape[1])}
        hidden, small = publishing.cells_to_hide(counts), {c for c, n in counts.items() if 1 <= n <= 4}
        assert small <= hidden and bool(hidden) == bool(small)
        assert publishing.derivable(hidden) == (can_be_worked_out(hidden) if hidden else set())
        if 1 in shape:
            assert not small or hidden == set(counts)
            continue
        assert not publishing.derivable(hidden)
        assert all(can_be_worked_out(hidden - {cell}) for cell in hidden - small)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_table_covers_the_grid(spark, scale):
    root = data_dir(scale)
    rows = jobs.published_severity_table(spark, root).collect()
    true = Counter((r.COUNTY_ID, r.CRASH_SEV_ID) for r in jobs.CrashTables(spark, root).crashes.collect())
    assert len(rows) == len({c for c, _ in true}) * len({s for _, s in true})
    assert all(r.crashes is None if r.hidden else r.crashes == true[r.COUNTY_ID, r.CRASH_SEV_ID] for r in rows)
    assert all(r.hidden for r in rows if 1 <= true[r.COUNTY_ID, r.CRASH_SEV_ID] <= 4)


def test_vin_typos_match_comparing_all_pairs(spark):
    base = "1HGCM82633A004352"
    vins = [base, base.lower(), f" {base} ", base[:4] + "X" + base[5:], base[1:], base[:-1], base + "9", base[:8] + "3" + base[8:],
            "AAAAAAAAAAAAAAAA", "A" * 17, "A" * 18, "A" * 15, base[::-1], "1HGCM8263ı3A00435", None, base[1:] + "Z"]
    units = spark.createDataFrame([(i % 13, v) for i, v in enumerate(vins)] * 2, "CRASH_ID long, VIN string")

    def one_apart(a, b):
        short, long = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    crashes = defaultdict(set)
    for i, v in enumerate(vins):
        v = (v or "").strip(" ")
        if 16 <= len(v) <= 18 and v.isascii() and v.isalnum():
            crashes[v.upper()].add(i % 13)
    want = {(a, b, len(crashes[a]), len(crashes[b])) for a in crashes for b in crashes if a < b and one_apart(a, b)}
    rows = [tuple(r) for r in vehicles.vin_typo_matches(units).collect()]
    assert sorted(rows) == sorted(want) and len(want) > 6
