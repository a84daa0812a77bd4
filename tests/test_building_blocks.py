"""Each building block of the analyses, run alone, against its DuckDB statement."""

import pytest

from crash_rows import assert_same_rows, data_dir
from crashlens import jobs
from crashlens.plans import building_blocks

NAMES = [
    "project", "derive_column", "rename_column", "filter_equal", "filter_not_equal", "filter_string_above",
    "filter_in", "filter_not_in", "filter_not_null", "filter_non_numeric", "filter_boolean", "string_contains",
    "add_columns", "inner_join", "three_way_join", "top_n_membership", "group_sum", "row_count",
    "distinct_values", "sort_desc", "except_distinct",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, scale, name):
    root = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, root), root, getattr(building_blocks, name.upper() + "_SQL"))


def test_sort_desc_returns_rows_in_order(spark):
    rows = jobs.sort_desc(spark, data_dir("odd")).collect()
    keys = [(-r.unit_rows, r.VEH_MAKE_ID is None, r.VEH_MAKE_ID or "") for r in rows]
    assert keys == sorted(keys)
