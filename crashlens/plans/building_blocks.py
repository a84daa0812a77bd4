"""The building blocks of the crash analyses, each applied on its own to the extracts.

Every analysis is composed of a few reusable steps: projections, exact filters, joins
on the crash number, grouped counts and sums, ranking windows, ordered slices and set
differences.  Each function here runs one such step over the whole extracts, so it can
be checked and timed alone; most are one DataFrame call, as a Spark user writes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import (
    EXCLUDED_BODY_STYLES,
    above_damage_bound,
    has_valid_licence,
    is_non_numeric,
)
from crashlens.operators.joins import distinct_keys, fanout_count, semi_join_small
from crashlens.operators.topk import top_k
from crashlens.plans.analyses import NON_NUMERIC_STATE_SQL, casualty_totals, speeding_charges, top_colours
from crashlens.sources.tables import CRASH_TABLES


def project(units: DataFrame) -> DataFrame:
    """Keep named columns of every units row."""
    return units.select("CRASH_ID", "UNIT_NBR", "VIN", "VEH_MAKE_ID")


PROJECT_SQL = "SELECT CRASH_ID, UNIT_NBR, VIN, VEH_MAKE_ID FROM units"


def derive_column(persons: DataFrame) -> DataFrame:
    """Add a computed column: the ten-year age band of each person."""
    return persons.select(
        "CRASH_ID", "PRSN_NBR", "PRSN_AGE", (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("bigint").alias("age_band")
    )


DERIVE_COLUMN_SQL = """
SELECT CRASH_ID, PRSN_NBR, PRSN_AGE, CAST(floor(PRSN_AGE / 10) * 10 AS BIGINT) AS age_band FROM persons
"""


def rename_column(persons: DataFrame) -> DataFrame:
    """Name outputs: the licence state and ZIP of each person under report names."""
    return persons.select(
        "CRASH_ID",
        F.col("DRVR_LIC_STATE_ID").alias("licence_state"),
        F.col("DRVR_ZIP").alias("driver_zip"),
    )


RENAME_COLUMN_SQL = "SELECT CRASH_ID, DRVR_LIC_STATE_ID AS licence_state, DRVR_ZIP AS driver_zip FROM persons"


def filter_equal(units: DataFrame) -> DataFrame:
    """Exact match: hit-and-run units ('Y' only, not 'y')."""
    return units.where(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID", "UNIT_NBR", "VEH_HNR_FL")


FILTER_EQUAL_SQL = "SELECT CRASH_ID, UNIT_NBR, VEH_HNR_FL FROM units WHERE VEH_HNR_FL = 'Y'"


def filter_not_equal(persons: DataFrame) -> DataFrame:
    """Drop one value and NULLs: persons whose gender is recorded and not 'FEMALE'."""
    return persons.where(F.col("PRSN_GNDR_ID") != "FEMALE").select("CRASH_ID", "PRSN_NBR", "PRSN_GNDR_ID")


FILTER_NOT_EQUAL_SQL = "SELECT CRASH_ID, PRSN_NBR, PRSN_GNDR_ID FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'"


def filter_string_above(units: DataFrame) -> DataFrame:
    """Binary text comparison: first damage level sorting above 'DAMAGED 4'."""
    return units.where(F.col("VEH_DMAG_SCL_1_ID") > "DAMAGED 4").select("CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_1_ID")


FILTER_STRING_ABOVE_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID FROM units WHERE VEH_DMAG_SCL_1_ID > 'DAMAGED 4'
"""


def filter_in(persons: DataFrame) -> DataFrame:
    """List membership: persons with a valid licence type."""
    return persons.where(has_valid_licence()).select("CRASH_ID", "PRSN_NBR", "DRVR_LIC_TYPE_ID")


FILTER_IN_SQL = """
SELECT CRASH_ID, PRSN_NBR, DRVR_LIC_TYPE_ID FROM persons
WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""


def filter_not_in(units: DataFrame) -> DataFrame:
    """Drop sentinels and NULLs: units with a usable body style."""
    return units.where(~F.col("VEH_BODY_STYL_ID").isin(*EXCLUDED_BODY_STYLES)).select(
        "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID"
    )


FILTER_NOT_IN_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units
WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
"""


def filter_not_null(units: DataFrame) -> DataFrame:
    """Drop rows with a NULL: units with a VIN."""
    return units.where(F.col("VIN").isNotNull()).select("CRASH_ID", "UNIT_NBR", "VIN")


FILTER_NOT_NULL_SQL = "SELECT CRASH_ID, UNIT_NBR, VIN FROM units WHERE VIN IS NOT NULL"


def filter_non_numeric(units: DataFrame) -> DataFrame:
    """Keep plate states that do not read as integers, NULL included."""
    return units.where(is_non_numeric("VEH_LIC_STATE_ID")).select("CRASH_ID", "UNIT_NBR", "VEH_LIC_STATE_ID")


FILTER_NON_NUMERIC_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, VEH_LIC_STATE_ID FROM units WHERE {NON_NUMERIC_STATE_SQL}
"""


def filter_boolean(units: DataFrame) -> DataFrame:
    """Nested AND, OR and NOT: insured units with a real damage level above 'DAMAGED 4'."""
    cond = F.col("FIN_RESP_TYPE_ID").contains("INSURANCE") & (
        above_damage_bound("VEH_DMAG_SCL_1_ID") | above_damage_bound("VEH_DMAG_SCL_2_ID")
    )
    return units.where(cond).select("CRASH_ID", "UNIT_NBR")


FILTER_BOOLEAN_SQL = """
SELECT CRASH_ID, UNIT_NBR FROM units
WHERE contains(FIN_RESP_TYPE_ID, 'INSURANCE')
  AND ((VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
"""


def string_contains(units: DataFrame) -> DataFrame:
    """Literal, case-sensitive substring test on the body style."""
    return units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")).select(
        "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID"
    )


STRING_CONTAINS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""


def add_columns(units: DataFrame) -> DataFrame:
    """Injuries plus deaths of each unit; NULL when either count is NULL."""
    return units.select("CRASH_ID", "UNIT_NBR", (F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("casualties"))


ADD_COLUMNS_SQL = "SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT + DEATH_CNT AS casualties FROM units"


def inner_join(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons joined to the rows of their own unit, copies kept.

    The unit is part of the key, so the result grows with the persons, also for a crash
    with very many units and persons.
    """
    key = ["CRASH_ID", "UNIT_NBR"]
    return units.select(*key, "VEH_MAKE_ID").join(persons.select(*key, "PRSN_NBR"), key)


INNER_JOIN_SQL = """
SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID, p.PRSN_NBR
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
"""


def three_way_join(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Speeding charges, licensed persons and units of the same crash, as counted triples.

    One row per crash, charge text, licence type and make with its number of triples;
    a mass-casualty crash can imply billions of triple rows, so they stay counted.
    """
    return fanout_count(
        [
            (speeding_charges(charges), ["CHARGE"]),
            (persons.where(has_valid_licence()), ["DRVR_LIC_TYPE_ID"]),
            (units, ["VEH_MAKE_ID"]),
        ],
        on=["CRASH_ID"],
        name="triples",
        keep_on=True,
    )


THREE_WAY_JOIN_SQL = """
SELECT c.CRASH_ID, c.CHARGE, p.DRVR_LIC_TYPE_ID, u.VEH_MAKE_ID, count(*) AS triples
FROM charges c JOIN persons p ON c.CRASH_ID = p.CRASH_ID JOIN units u ON u.CRASH_ID = c.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED') AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
GROUP BY ALL
"""


def top_n_membership(units: DataFrame) -> DataFrame:
    """Units rows whose colour is among the ten most frequent colours."""
    return semi_join_small(units, top_colours(units), [("VEH_COLOR_ID", "value")]).select(
        "CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID"
    )


TOP_N_MEMBERSHIP_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM units
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
                       GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10)
"""


def group_sum(units: DataFrame) -> DataFrame:
    """Sum that skips NULLs: injuries plus deaths per known make."""
    return casualty_totals(units)


GROUP_SUM_SQL = """
SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_CASUALTIES_COUNT
FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID
"""


def row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each extract, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in CRASH_TABLES
)


def distinct_values(units: DataFrame) -> DataFrame:
    """Distinct body styles, NULL included."""
    return distinct_keys(units, ["VEH_BODY_STYL_ID"])


DISTINCT_VALUES_SQL = "SELECT DISTINCT VEH_BODY_STYL_ID FROM units"


def sort_desc(units: DataFrame) -> DataFrame:
    """Makes by units rows, sorted descending with ties by make (a range-partitioned sort)."""
    counts = units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("unit_rows"))
    return counts.orderBy(F.desc_nulls_last("unit_rows"), F.asc_nulls_last("VEH_MAKE_ID"))


SORT_DESC_SQL = """
SELECT VEH_MAKE_ID, count(*) AS unit_rows FROM units GROUP BY VEH_MAKE_ID
ORDER BY unit_rows DESC, VEH_MAKE_ID ASC NULLS LAST
"""


def except_distinct(units: DataFrame) -> DataFrame:
    """Set difference: the top five casualty makes minus the top two."""
    totals = casualty_totals(units)
    return top_k(totals, "TOTAL_CASUALTIES_COUNT", ["VEH_MAKE_ID"], 5).subtract(
        top_k(totals, "TOTAL_CASUALTIES_COUNT", ["VEH_MAKE_ID"], 2)
    )


EXCEPT_DISTINCT_SQL = """
(SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_CASUALTIES_COUNT
 FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID
 ORDER BY TOTAL_CASUALTIES_COUNT DESC NULLS LAST, VEH_MAKE_ID ASC LIMIT 5)
EXCEPT
(SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_CASUALTIES_COUNT
 FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID
 ORDER BY TOTAL_CASUALTIES_COUNT DESC NULLS LAST, VEH_MAKE_ID ASC LIMIT 2)
"""
