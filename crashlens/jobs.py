"""Ready-to-run jobs: each takes a session and the folder holding the crash extracts.

The folder holds ``units.parquet``, ``persons.parquet``, ``charges.parquet``,
``damages.parquet``, ``endorsements.parquet`` and ``restrictions.parquet``.  Every
function returns the job's result as a DataFrame; jobs that store results write them
under the session's shared working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import (
    analyses, approx, building_blocks, cleaning, patterns, places, profiles, publishing, quality, report, risks, safety,
    trends, vehicles, worded,
)
from crashlens.sources.sink import fresh_dir, store_and_reload, write_parquet
from crashlens.sources.tables import CRASH_TABLES, CrashTables


def _tables(spark: SparkSession, root: str) -> CrashTables:
    return CrashTables(spark, root)


# The ten crash analyses: each stores its rows in a new folder and returns them as stored.

def _analysis(name: str, about: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return report.store_analysis(_tables(spark, root), name, fresh_dir(spark, name))

    job.__name__, job.__doc__ = name, about
    return job


multi_male_fatality_crashes = _analysis(
    "multi_male_fatality_crashes", "Crashes in which more than two male persons were killed."
)
two_wheeler_vins = _analysis(
    "two_wheeler_vins", "Distinct VINs of units whose body style contains 'MOTORCYCLE' (case-sensitive)."
)
fatal_no_airbag_makes = _analysis(
    "fatal_no_airbag_makes", "Top five makes by pairs in crashes where a driver died with no airbag deployed."
)
licensed_hit_and_run = _analysis(
    "licensed_hit_and_run", "Hit-and-run units paired with validly licensed persons of the same crash."
)
top_non_female_state = _analysis(
    "top_non_female_state", "Driver licence state with the most persons rows of recorded, non-female gender."
)
casualty_makes_3_to_5 = _analysis(
    "casualty_makes_3_to_5", "Makes at sorted positions 3 to 5 by injuries plus deaths (positions, not ranks)."
)
top_ethnicity_by_body_style = _analysis(
    "top_ethnicity_by_body_style", "For each body style, the most frequent ethnicity among pairs, ties kept."
)
alcohol_crash_zips = _analysis(
    "alcohol_crash_zips", "Top five driver ZIPs by pairs with a unit whose factors mention alcohol or drinking."
)
insured_high_damage_crashes = _analysis(
    "insured_high_damage_crashes", "Crashes with no property damage recorded and an insured, badly damaged unit."
)
speeding_makes = _analysis(
    "speeding_makes", "Top five makes by speeding-charge triples with licensed persons."
)


def speeding_filter_lists(spark: SparkSession, root: str) -> DataFrame:
    """The colour and plate-state lists that :func:`speeding_makes` filters on."""
    return analyses.speeding_filter_lists(_tables(spark, root).units)


# Analyses as their questions are worded.

def fatal_no_airbag_makes_by_crash(spark: SparkSession, root: str) -> DataFrame:
    """Top five makes by distinct crashes in which a driver died with no airbag deployed."""
    t = _tables(spark, root)
    return worded.fatal_no_airbag_makes_by_crash(t.units, t.persons)


def licensed_hit_and_run_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (crash, VIN) of hit-and-run vehicles whose crash has a validly licensed person."""
    t = _tables(spark, root)
    return worded.licensed_hit_and_run_vehicles(t.units, t.persons)


def female_free_crash_states(spark: SparkSession, root: str) -> DataFrame:
    """Licence state with the most crashes that involved no female person."""
    return worded.female_free_crash_states(_tables(spark, root).persons)


def alcohol_crash_zips_by_crash(spark: SparkSession, root: str) -> DataFrame:
    """Top five driver ZIPs by distinct crashes with an alcohol-related unit."""
    t = _tables(spark, root)
    return worded.alcohol_crash_zips_by_crash(t.units, t.persons)


def insured_high_damage_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Crashes with no property damage and an insured unit whose numeric level is above 4."""
    t = _tables(spark, root)
    return worded.insured_high_damage_numeric(t.units, t.damages)


def speeding_makes_by_charge_states(spark: SparkSession, root: str) -> DataFrame:
    """Top five makes by speeding offences, plate states ranked by offences."""
    t = _tables(spark, root)
    return worded.speeding_makes_by_charge_states(t.units, t.persons, t.charges)


# Profiles and summaries.

def make_unit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Units rows per make; NULL is its own group and variants are distinct makes."""
    return profiles.make_unit_counts(_tables(spark, root).units)


def crashes_with_many_persons(spark: SparkSession, root: str) -> DataFrame:
    """Crashes with strictly more than ``min_persons`` persons rows, repeats included."""
    return profiles.crashes_with_many_persons(_tables(spark, root).persons)


def distinct_vin_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-NULL VINs, compared exactly."""
    return profiles.distinct_vin_count(_tables(spark, root).units)


def body_style_make_rank(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every make within its body style by units rows (ties share, gaps follow)."""
    return profiles.body_style_make_rank(_tables(spark, root).units)


def top_make_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent non-NULL make per plate state (NULL state a group), ties kept."""
    return profiles.top_make_per_state(_tables(spark, root).units)


def top_charges(spark: SparkSession, root: str) -> DataFrame:
    """The k most frequent charge texts exactly as written, ties in binary order."""
    return profiles.top_charges(_tables(spark, root).charges)


def most_common_licence_state(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent licence state over all persons rows; NULL can win."""
    return profiles.most_common_licence_state(_tables(spark, root).persons)


def casualty_make_positions(spark: SparkSession, root: str) -> DataFrame:
    """Makes at sorted positions ``first`` to ``last`` by injuries plus deaths, numbered."""
    return profiles.casualty_make_positions(_tables(spark, root).units)


def lenient_state_code_cast(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct plate state with its lenient integer reading and units rows."""
    return profiles.lenient_state_code_cast(_tables(spark, root).units)


def keyword_factor_units(spark: SparkSession, root: str) -> DataFrame:
    """Units rows with any contributing factor containing any of ``words``."""
    return profiles.keyword_factor_units(_tables(spark, root).units)


def top_colour_units_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Units rows per make among vehicles in the ten commonest colours."""
    return profiles.top_colour_units_by_make(_tables(spark, root).units)


def crash_fanout_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per crash: rows of each extract and the pair and triple join sizes they imply."""
    t = _tables(spark, root)
    return profiles.crash_fanout_profile(t.units, t.persons, t.charges, t.damages)


def make_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per make: volume, crashes, vehicles, casualties, hit-and-run, alcohol."""
    return profiles.make_scorecard(_tables(spark, root).units)


def licence_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per licence state: persons, genders, deaths, valid licences, crashes."""
    return profiles.licence_state_summary(_tables(spark, root).persons)


def crash_severity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per crash present in units or persons, with its severity counts."""
    t = _tables(spark, root)
    return profiles.crash_severity_summary(t.units, t.persons, t.charges, t.damages)


def own_vehicle_fatal_no_airbag_makes(spark: SparkSession, root: str) -> DataFrame:
    """Top five makes of the very vehicles in which a driver died with no airbag deployed."""
    t = _tables(spark, root)
    return profiles.own_vehicle_fatal_no_airbag_makes(t.units, t.persons)


def own_vehicle_ethnicity_by_body_style(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent ethnicity per body style among persons of that very vehicle, ties kept."""
    t = _tables(spark, root)
    return profiles.own_vehicle_ethnicity_by_body_style(t.units, t.persons)


def body_style_injury_profile(spark: SparkSession, root: str) -> DataFrame:
    """Persons per body style of their own vehicle and injury severity (NULL a group)."""
    t = _tables(spark, root)
    return profiles.body_style_injury_profile(t.units, t.persons)


def speeding_charges_by_licence_type(spark: SparkSession, root: str) -> DataFrame:
    """Speed-related charges per licence type of the charged person (matched by person key)."""
    t = _tables(spark, root)
    return profiles.speeding_charges_by_licence_type(t.charges, t.persons)


def unit_licence_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, the endorsement and restriction entries recorded for its driver."""
    t = _tables(spark, root)
    return profiles.unit_licence_conditions(t.units, t.endorsements, t.restrictions)


def age_band_fatalities(spark: SparkSession, root: str) -> DataFrame:
    """Killed persons per ten-year age band and gender (NULL a group in each)."""
    return profiles.age_band_fatalities(_tables(spark, root).persons)


def vin_repeat_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL VINs occurring in at least two distinct crashes, with that number."""
    return profiles.vin_repeat_crashes(_tables(spark, root).units)


def charge_text_counts_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Charge counts after trimming, collapsing white space and upper-casing."""
    return profiles.charge_text_counts_normalized(_tables(spark, root).charges)


def no_damage_property_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Crashes with a damages row recording no damaged property, with all their damage rows."""
    return profiles.no_damage_property_crashes(_tables(spark, root).damages)


# Data quality.

def orphan_crash_rows(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows and crashes of each child extract; all five always present."""
    t = _tables(spark, root)
    return quality.orphan_crash_rows({name: t.table(name) for name in CRASH_TABLES})


def crashes_without_persons(spark: SparkSession, root: str) -> DataFrame:
    """Crashes that have units rows but no persons row at all."""
    t = _tables(spark, root)
    return quality.crashes_without_persons(t.units, t.persons)


def persons_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Write persons without exact repeats as a Parquet table and return it as stored."""
    deduped = quality.persons_dedup(_tables(spark, root).persons)
    return store_and_reload(deduped, fresh_dir(spark, "persons_dedup"))


def clean_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Store clean and quarantined rows of every extract and account for each input row."""
    return cleaning.clean_extracts(_tables(spark, root), fresh_dir(spark, "clean_extracts"))


def person_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Person keys that occur with more than one distinct set of values."""
    return quality.person_key_conflicts(_tables(spark, root).persons)


def sentinel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sentinel counts for every text column of every given extract."""
    t = _tables(spark, root)
    return quality.sentinel_profile({name: t.table(name) for name in CRASH_TABLES})


# Approximate summaries.

def approx_distinct_vins(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct non-NULL VINs."""
    return approx.approx_distinct_vins(_tables(spark, root).units)


def approx_crashes_per_make(spark: SparkSession, root: str) -> DataFrame:
    """Per make: exact units rows and an estimate of its distinct crashes."""
    return approx.approx_crashes_per_make(_tables(spark, root).units)


def approx_age_quantiles_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile age per injury severity."""
    return approx.approx_age_quantiles_by_severity(_tables(spark, root).persons)


def approx_frequent_makes(spark: SparkSession, root: str) -> DataFrame:
    """Makes holding at least ``share`` of all units rows, with estimated row counts."""
    return approx.approx_frequent_makes(_tables(spark, root).units)


# Batch report and storage.

def crash_report(spark: SparkSession, root: str) -> DataFrame:
    """Run all ten analyses as one batch job into a new folder; return the row counts."""
    return report.crash_report(_tables(spark, root), fresh_dir(spark, "crash-report"))


def analysis_answers(spark: SparkSession, root: str) -> DataFrame:
    """Run and store all ten analyses in a new folder; return the answer to each question."""
    return report.analysis_answers(_tables(spark, root), fresh_dir(spark, "analysis-answers"))


def contributing_factor_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Units and crashes per contributing factor, and the share of fatal crashes."""
    t = _tables(spark, root)
    return patterns.contributing_factor_outcomes(t.units, t.persons)


def body_style_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Crashes in which two body styles meet, and in which of the two people died."""
    t = _tables(spark, root)
    return patterns.body_style_collisions(t.units, t.persons)


def linked_crash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of crashes connected through vehicles that appear in several of them."""
    return patterns.linked_crash_groups(_tables(spark, root).units)


def crash_report_restart(spark: SparkSession, root: str) -> DataFrame:
    """Run the ten analyses as a restartable report into a new folder; return the row counts."""
    return report.crash_report_restartable(_tables(spark, root), fresh_dir(spark, "crash-report"))


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    """Store the units table in a new Parquet folder and return the rows read back."""
    return store_and_reload(_tables(spark, root).units, fresh_dir(spark, "units-copy"))


# Reading the stored units back gives exactly the units rows.
PARQUET_SINK_SQL = "SELECT * FROM units"


# Building blocks of the analyses, each run alone over the extracts.

def project(spark: SparkSession, root: str) -> DataFrame:
    """Keep named columns of every units row."""
    return building_blocks.project(_tables(spark, root).units)


def derive_column(spark: SparkSession, root: str) -> DataFrame:
    """Add a computed column: the ten-year age band of each person."""
    return building_blocks.derive_column(_tables(spark, root).persons)


def rename_column(spark: SparkSession, root: str) -> DataFrame:
    """Name outputs: the licence state and ZIP of each person under report names."""
    return building_blocks.rename_column(_tables(spark, root).persons)


def filter_equal(spark: SparkSession, root: str) -> DataFrame:
    """Exact match: hit-and-run units ('Y' only, not 'y')."""
    return building_blocks.filter_equal(_tables(spark, root).units)


def filter_not_equal(spark: SparkSession, root: str) -> DataFrame:
    """Drop one value and NULLs: persons whose gender is recorded and not 'FEMALE'."""
    return building_blocks.filter_not_equal(_tables(spark, root).persons)


def filter_string_above(spark: SparkSession, root: str) -> DataFrame:
    """Binary text comparison: first damage level sorting above 'DAMAGED 4'."""
    return building_blocks.filter_string_above(_tables(spark, root).units)


def filter_in(spark: SparkSession, root: str) -> DataFrame:
    """List membership: persons with a valid licence type."""
    return building_blocks.filter_in(_tables(spark, root).persons)


def filter_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Drop sentinels and NULLs: units with a usable body style."""
    return building_blocks.filter_not_in(_tables(spark, root).units)


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Drop rows with a NULL: units with a VIN."""
    return building_blocks.filter_not_null(_tables(spark, root).units)


def filter_non_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Keep plate states that do not read as integers, NULL included."""
    return building_blocks.filter_non_numeric(_tables(spark, root).units)


def filter_boolean(spark: SparkSession, root: str) -> DataFrame:
    """Nested AND, OR and NOT: insured units with a real damage level above 'DAMAGED 4'."""
    return building_blocks.filter_boolean(_tables(spark, root).units)


def string_contains(spark: SparkSession, root: str) -> DataFrame:
    """Literal, case-sensitive substring test on the body style."""
    return building_blocks.string_contains(_tables(spark, root).units)


def add_columns(spark: SparkSession, root: str) -> DataFrame:
    """Injuries plus deaths of each unit; NULL when either count is NULL."""
    return building_blocks.add_columns(_tables(spark, root).units)


def inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Persons joined to the units rows of their own unit, copies kept."""
    t = _tables(spark, root)
    return building_blocks.inner_join(t.units, t.persons)


def three_way_join(spark: SparkSession, root: str) -> DataFrame:
    """Speeding charges, licensed persons and units of the same crash, as counted triples."""
    t = _tables(spark, root)
    return building_blocks.three_way_join(t.units, t.persons, t.charges)


def top_n_membership(spark: SparkSession, root: str) -> DataFrame:
    """Units rows whose colour is among the ten most frequent colours."""
    return building_blocks.top_n_membership(_tables(spark, root).units)


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum that skips NULLs: injuries plus deaths per known make."""
    return building_blocks.group_sum(_tables(spark, root).units)


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each extract, repeats included."""
    t = _tables(spark, root)
    return building_blocks.row_count({name: t.table(name) for name in CRASH_TABLES})


def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Persons without rows that repeat another row in every column (NULL equals NULL)."""
    return quality.persons_dedup(_tables(spark, root).persons)


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct body styles, NULL included."""
    return building_blocks.distinct_values(_tables(spark, root).units)


def sort_desc(spark: SparkSession, root: str) -> DataFrame:
    """Makes by units rows, sorted descending with ties by make (a range-partitioned sort)."""
    return building_blocks.sort_desc(_tables(spark, root).units)


def except_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Set difference: the top five casualty makes minus the top two."""
    return building_blocks.except_distinct(_tables(spark, root).units)


# Road-safety breakdowns.

def motorcycle_helmet_fatalities(spark: SparkSession, root: str) -> DataFrame:
    """Killed persons of motorcycle units (own unit, body style containing 'MOTORCYCLE') per helmet use."""
    t = _tables(spark, root)
    return safety.motorcycle_helmet_fatalities(t.units, t.persons)


def hit_and_run_by_plate_state(spark: SparkSession, root: str) -> DataFrame:
    """Hit-and-run units per plate state, and how many belong to a crash with a licensed person."""
    t = _tables(spark, root)
    return safety.hit_and_run_by_plate_state(t.units, t.persons)


def alcohol_result_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Drivers per alcohol test result and injury severity (NULL a group in each)."""
    return safety.alcohol_result_by_severity(_tables(spark, root).persons)


def endorsements_in_fatal_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Licence endorsement entries per type among crashes where a person was killed."""
    t = _tables(spark, root)
    return safety.endorsements_in_fatal_crashes(t.endorsements, t.persons)


def pedestrian_fatalities_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Killed pedestrians (person type exactly 'PEDESTRIAN') per ten-year age band (NULL a band)."""
    return safety.pedestrian_fatalities_by_age_band(_tables(spark, root).persons)


def hit_and_run_by_unit_type(spark: SparkSession, root: str) -> DataFrame:
    """Units rows and hit-and-run units (flag exactly 'Y') per kind of unit (NULL a kind)."""
    return safety.hit_and_run_by_unit_type(_tables(spark, root).units)


# Jobs that also read the crash list (``crashes.parquet``), and risks over all crashes.

def crash_hours(spark: SparkSession, root: str) -> DataFrame:
    """All, alcohol-related and fatal crashes per weekday and hour of the day."""
    t = _tables(spark, root)
    return trends.crash_hours(t.crashes, t.units, t.persons)


def county_month_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly safety report per county, stored with one folder per year."""
    t = _tables(spark, root)
    return trends.store_county_months(trends.county_month_report(t.crashes, t.persons), fresh_dir(spark, "county-months"))


def yearly_code_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the recorded values of every text column of units and persons moved from year to year."""
    t = _tables(spark, root)
    return trends.yearly_code_drift(t.crashes, {"units": t.units, "persons": t.persons})


def crash_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Places where crashes cluster within 100 metres, with their size, fatal crashes and centre."""
    t = _tables(spark, root)
    return places.crash_hotspots(t.crashes, t.persons)


def published_severity_table(spark: SparkSession, root: str) -> DataFrame:
    """Crashes per county and severity with small counts hidden; the totals are stored beside it."""
    crashes = _tables(spark, root).crashes
    for name, totals in zip(("county-totals", "severity-totals"), publishing.severity_totals(crashes)):
        write_parquet(totals, fresh_dir(spark, name))
    return publishing.published_severity_table(crashes)


def fatality_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """Odds of being killed by person type, gender, age, airbag and helmet, each adjusted for the others."""
    return risks.fatality_risk_factors(_tables(spark, root).persons)


def unusual_make_risks(spark: SparkSession, root: str) -> DataFrame:
    """Makes in whose vehicles people are killed more often than chance explains."""
    t = _tables(spark, root)
    return risks.unusual_make_risks(t.units, t.persons)


def factor_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Contributing factors, charges and injuries that occur together in one percent of crashes or more."""
    t = _tables(spark, root)
    return risks.factor_combinations(t.units, t.persons, t.charges)


def vin_typo_matches(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles recorded under two VINs that differ by one typing error."""
    return vehicles.vin_typo_matches(_tables(spark, root).units)
