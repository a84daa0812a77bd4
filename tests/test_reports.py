"""As-worded analyses, profiles and data-quality jobs against DuckDB queries."""

import pytest

from crash_rows import assert_same_rows, data_dir
from crashlens import jobs
from crashlens.plans import cleaning, patterns, profiles, quality, report, safety, worded

CASES = [
    ("fatal_no_airbag_makes_by_crash", worded.FATAL_NO_AIRBAG_MAKES_BY_CRASH_SQL),
    ("licensed_hit_and_run_vehicles", worded.LICENSED_HIT_AND_RUN_VEHICLES_SQL),
    ("female_free_crash_states", worded.FEMALE_FREE_CRASH_STATES_SQL),
    ("alcohol_crash_zips_by_crash", worded.ALCOHOL_CRASH_ZIPS_BY_CRASH_SQL),
    ("insured_high_damage_numeric", worded.INSURED_HIGH_DAMAGE_NUMERIC_SQL),
    ("speeding_makes_by_charge_states", worded.SPEEDING_MAKES_BY_CHARGE_STATES_SQL),
    ("make_unit_counts", profiles.MAKE_UNIT_COUNTS_SQL),
    ("crashes_with_many_persons", profiles.CRASHES_WITH_MANY_PERSONS_SQL),
    ("distinct_vin_count", profiles.DISTINCT_VIN_COUNT_SQL),
    ("body_style_make_rank", profiles.BODY_STYLE_MAKE_RANK_SQL),
    ("top_make_per_state", profiles.TOP_MAKE_PER_STATE_SQL),
    ("top_charges", profiles.TOP_CHARGES_SQL),
    ("most_common_licence_state", profiles.MOST_COMMON_LICENCE_STATE_SQL),
    ("casualty_make_positions", profiles.CASUALTY_MAKE_POSITIONS_SQL),
    ("lenient_state_code_cast", profiles.LENIENT_STATE_CODE_CAST_SQL),
    ("keyword_factor_units", profiles.KEYWORD_FACTOR_UNITS_SQL),
    ("top_colour_units_by_make", profiles.TOP_COLOUR_UNITS_BY_MAKE_SQL),
    ("crash_fanout_profile", profiles.CRASH_FANOUT_PROFILE_SQL),
    ("make_scorecard", profiles.MAKE_SCORECARD_SQL),
    ("licence_state_summary", profiles.LICENCE_STATE_SUMMARY_SQL),
    ("crash_severity_summary", profiles.CRASH_SEVERITY_SUMMARY_SQL),
    ("own_vehicle_fatal_no_airbag_makes", profiles.OWN_VEHICLE_FATAL_NO_AIRBAG_MAKES_SQL),
    ("own_vehicle_ethnicity_by_body_style", profiles.OWN_VEHICLE_ETHNICITY_BY_BODY_STYLE_SQL),
    ("body_style_injury_profile", profiles.BODY_STYLE_INJURY_PROFILE_SQL),
    ("speeding_charges_by_licence_type", profiles.SPEEDING_CHARGES_BY_LICENCE_TYPE_SQL),
    ("unit_licence_conditions", profiles.UNIT_LICENCE_CONDITIONS_SQL),
    ("age_band_fatalities", profiles.AGE_BAND_FATALITIES_SQL),
    ("vin_repeat_crashes", profiles.VIN_REPEAT_CRASHES_SQL),
    ("charge_text_counts_normalized", profiles.CHARGE_TEXT_COUNTS_NORMALIZED_SQL),
    ("no_damage_property_crashes", profiles.NO_DAMAGE_PROPERTY_CRASHES_SQL),
    ("clean_extracts", cleaning.CLEAN_EXTRACTS_SQL),
    ("orphan_crash_rows", quality.ORPHAN_CRASH_ROWS_SQL),
    ("crashes_without_persons", quality.CRASHES_WITHOUT_PERSONS_SQL),
    ("persons_dedup", quality.PERSONS_DEDUP_SQL),
    ("person_key_conflicts", quality.PERSON_KEY_CONFLICTS_SQL),
    ("sentinel_profile", quality.SENTINEL_PROFILE_SQL),
    ("contributing_factor_outcomes", patterns.CONTRIBUTING_FACTOR_OUTCOMES_SQL),
    ("body_style_collisions", patterns.BODY_STYLE_COLLISIONS_SQL),
    ("linked_crash_groups", patterns.LINKED_CRASH_GROUPS_SQL),
    ("analysis_answers", report.ANALYSIS_ANSWERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, root, sql)


SAFETY = [
    ("motorcycle_helmet_fatalities", safety.MOTORCYCLE_HELMET_FATALITIES_SQL),
    ("hit_and_run_by_plate_state", safety.HIT_AND_RUN_BY_PLATE_STATE_SQL),
    ("alcohol_result_by_severity", safety.ALCOHOL_RESULT_BY_SEVERITY_SQL),
    ("endorsements_in_fatal_crashes", safety.ENDORSEMENTS_IN_FATAL_CRASHES_SQL),
    ("pedestrian_fatalities_by_age_band", safety.PEDESTRIAN_FATALITIES_BY_AGE_BAND_SQL),
    ("hit_and_run_by_unit_type", safety.HIT_AND_RUN_BY_UNIT_TYPE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", SAFETY, ids=[c[0] for c in SAFETY])
def test_safety_matches_sql(spark, scale, name, sql):
    root = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql)
