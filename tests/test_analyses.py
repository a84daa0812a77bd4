"""The ten crash analyses against plain row-level DuckDB queries."""

import pytest

from crash_rows import assert_same_rows, data_dir
from crashlens import jobs
from crashlens.plans import analyses

CASES = [
    ("multi_male_fatality_crashes", analyses.MULTI_MALE_FATALITY_CRASHES_SQL),
    ("two_wheeler_vins", analyses.TWO_WHEELER_VINS_SQL),
    ("fatal_no_airbag_makes", analyses.FATAL_NO_AIRBAG_MAKES_SQL),
    ("licensed_hit_and_run", analyses.LICENSED_HIT_AND_RUN_SQL),
    ("top_non_female_state", analyses.TOP_NON_FEMALE_STATE_SQL),
    ("casualty_makes_3_to_5", analyses.CASUALTY_MAKES_3_TO_5_SQL),
    ("top_ethnicity_by_body_style", analyses.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    ("alcohol_crash_zips", analyses.ALCOHOL_CRASH_ZIPS_SQL),
    ("insured_high_damage_crashes", analyses.INSURED_HIGH_DAMAGE_CRASHES_SQL),
    ("speeding_makes", analyses.SPEEDING_MAKES_SQL),
    ("speeding_filter_lists", analyses.SPEEDING_FILTER_LISTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_row_level_sql(spark, scale, name, sql):
    root = data_dir(scale)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, root, sql)
