"""The ten crash analyses.

Each analysis is a lazy DataFrame transformation of the crash extracts; nothing runs
until the caller acts on the result.  The analyses count exactly what their
definitions say, including two habits of the original questions' answers that differ
from their wording:

* A *pair* is a units row and a persons row with the same ``CRASH_ID``, whether or not
  the person was in that unit, and repeated input rows give repeated pairs; a *triple*
  adds a charges row of the same crash.  Pair and triple counts are computed by eager
  aggregation (:func:`crashlens.operators.joins.fanout_count`), never by building the
  product rows.
* Text tests are exact: case-sensitive and untrimmed.

Every top-k breaks ties by key ascending with NULLs last, so results are stable under
any partitioning.  Each analysis is followed by a DuckDB query over views named after
the extracts that states the same result with plain row-level joins; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import (
    CONTRIBUTING_FACTOR_COLUMNS,
    EXCLUDED_BODY_STYLES,
    UNAVAILABLE_ETHNICITIES,
    above_damage_bound,
    alcohol_factor,
    has_valid_licence,
    is_non_numeric,
    no_property_damage,
)
from crashlens.operators.joins import distinct_keys, fanout_count, pair_rows, semi_join_small
from crashlens.operators.topk import rank_slice, top_k, top_per_group

# Threshold of killed males above which a crash is reported.
MALE_DEATHS_ABOVE = 2


def multi_male_fatality_crashes(persons: DataFrame) -> DataFrame:
    """Crashes in which more than two male persons were killed.

    Rows repeating another persons row in every column are removed first (NULL equal to
    NULL), so restated persons that differ in any column still count.  The filter is
    pushed below the deduplication by Catalyst, so only killed males are shuffled.
    Answer: the number of rows.
    """
    killed_males = persons.dropDuplicates().where(
        (F.col("PRSN_GNDR_ID") == "MALE") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
    )
    return (
        killed_males.groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("count_accident_male_deaths_over_two"))
        .where(F.col("count_accident_male_deaths_over_two") > MALE_DEATHS_ABOVE)
    )


MULTI_MALE_FATALITY_CRASHES_SQL = """
SELECT CRASH_ID, count(*) AS count_accident_male_deaths_over_two
FROM (SELECT DISTINCT * FROM persons) p
WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY CRASH_ID
HAVING count(*) > 2
"""


def two_wheeler_vins(units: DataFrame) -> DataFrame:
    """Distinct VINs of units whose body style contains 'MOTORCYCLE' (case-sensitive).

    A vehicle in several crashes appears once.  Answer: the number of rows.
    """
    return distinct_keys(
        units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE") & F.col("VIN").isNotNull()),
        ["VIN"],
    )


TWO_WHEELER_VINS_SQL = """
SELECT DISTINCT VIN FROM units
WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE') AND VIN IS NOT NULL
"""


def killed_drivers_no_airbag(persons: DataFrame) -> DataFrame:
    return persons.where(
        (F.col("PRSN_TYPE_ID") == "DRIVER")
        & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    )


def known_make(units: DataFrame) -> DataFrame:
    return units.where(F.col("VEH_MAKE_ID") != "NA")


def fatal_no_airbag_makes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top five makes by pairs in crashes where a driver died with no airbag deployed.

    ``CRASH_COUNT`` counts pairs, not crashes: every unit of such a crash counts once
    per qualifying driver of the crash, whatever its body style.  Makes NULL or 'NA'
    are left out.  Answer: the makes.
    """
    counts = fanout_count(
        [
            (killed_drivers_no_airbag(persons), []),
            (known_make(units), ["VEH_MAKE_ID"]),
        ],
        on=["CRASH_ID"],
        name="CRASH_COUNT",
    )
    return top_k(counts, "CRASH_COUNT", ["VEH_MAKE_ID"], k)


FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT u.VEH_MAKE_ID, count(*) AS CRASH_COUNT
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
  AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
GROUP BY u.VEH_MAKE_ID
ORDER BY CRASH_COUNT DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


def licensed_hit_and_run(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Hit-and-run units paired with validly licensed persons of the same crash.

    One row per pair, nothing deduplicated: a vehicle appears once per licensed person
    of its crash, NULL VINs included.  Answer: the number of rows.
    """
    hnr = units.where(F.col("VEH_HNR_FL") == "Y")
    licensed = persons.where(has_valid_licence())
    # Counted per crash and licence type, the persons side has at most two rows per crash.
    return pair_rows(
        hnr, licensed, ["CRASH_ID"], ["VEH_HNR_FL", "VIN"], ["DRVR_LIC_TYPE_ID"]
    ).select("CRASH_ID", "VEH_HNR_FL", "DRVR_LIC_TYPE_ID", "VIN")


LICENSED_HIT_AND_RUN_SQL = """
SELECT u.CRASH_ID, u.VEH_HNR_FL, p.DRVR_LIC_TYPE_ID, u.VIN
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
WHERE u.VEH_HNR_FL = 'Y'
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""


def top_non_female_state(persons: DataFrame) -> DataFrame:
    """Driver licence state with the most persons rows of recorded, non-female gender.

    Counts persons rows (repeats included), NULL and 'NA' states are groups like any
    other, and persons of crashes that also involved a female still count.  Empty
    input gives no row.  Answer: the state.
    """
    counts = (
        persons.where(F.col("PRSN_GNDR_ID") != "FEMALE")
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("driver_count"))
    )
    return top_k(counts, "driver_count", ["DRVR_LIC_STATE_ID"], 1)


TOP_NON_FEMALE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS driver_count
FROM persons WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY driver_count DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""


def casualty_totals(units: DataFrame) -> DataFrame:
    """Injuries plus deaths per make (makes neither NULL nor 'NA').

    A row with either count NULL contributes nothing; a make with no contributing row
    gets a NULL total.
    """
    return known_make(units).groupBy("VEH_MAKE_ID").agg(
        F.sum(F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("TOTAL_CASUALTIES_COUNT")
    )


def casualty_makes_3_to_5(units: DataFrame) -> DataFrame:
    """Makes at sorted positions 3 to 5 by injuries plus deaths (positions, not ranks)."""
    return rank_slice(casualty_totals(units), "TOTAL_CASUALTIES_COUNT", ["VEH_MAKE_ID"], 3, 5)


CASUALTY_MAKES_3_TO_5_SQL = """
SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_CASUALTIES_COUNT
FROM units WHERE VEH_MAKE_ID <> 'NA'
GROUP BY VEH_MAKE_ID
ORDER BY TOTAL_CASUALTIES_COUNT DESC NULLS LAST, VEH_MAKE_ID ASC
LIMIT 3 OFFSET 2
"""


def usable_body_style(units: DataFrame) -> DataFrame:
    return units.where(~F.col("VEH_BODY_STYL_ID").isin(*EXCLUDED_BODY_STYLES))


def usable_ethnicity(persons: DataFrame) -> DataFrame:
    return persons.where(~F.col("PRSN_ETHNICITY_ID").isin(*UNAVAILABLE_ETHNICITIES))


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """For each body style, the most frequent ethnicity among pairs, ties kept.

    People in other vehicles of the crash count as users of the style.  Styles and
    ethnicities that record no usable value are left out.
    """
    counts = fanout_count(
        [
            (usable_body_style(units), ["VEH_BODY_STYL_ID"]),
            (usable_ethnicity(persons), ["PRSN_ETHNICITY_ID"]),
        ],
        on=["CRASH_ID"],
        name="ethnicity_count",
    )
    return top_per_group(counts, ["VEH_BODY_STYL_ID"], "ethnicity_count", rank_col="rank")


TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
SELECT * FROM (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS ethnicity_count,
         CAST(rank() OVER (PARTITION BY u.VEH_BODY_STYL_ID ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN', 'OTHER')
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
) WHERE rank = 1
"""


def alcohol_crash_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top five driver ZIPs by pairs with a unit whose factors mention alcohol or drinking.

    A pair counts once however many factors match, and a sober driver of the same crash
    counts too.  ZIPs compare as text.
    """
    counts = fanout_count(
        [
            (units.where(alcohol_factor()), []),
            (persons.where(F.col("DRVR_ZIP").isNotNull()), ["DRVR_ZIP"]),
        ],
        on=["CRASH_ID"],
        name="crash_count",
    )
    return top_k(counts, "crash_count", ["DRVR_ZIP"], k)


ALCOHOL_CRASH_ZIPS_SQL = """
SELECT p.DRVR_ZIP, count(*) AS crash_count
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
WHERE p.DRVR_ZIP IS NOT NULL
  AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_1_ID, 'DRINKING')
    OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'DRINKING')
    OR contains(u.CONTRIB_FACTR_P1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_P1_ID, 'DRINKING'))
GROUP BY p.DRVR_ZIP
ORDER BY crash_count DESC, p.DRVR_ZIP ASC
LIMIT 5
"""


def no_damage_crash_ids(damages: DataFrame) -> DataFrame:
    """Distinct crashes with a damages row recording that no property was damaged."""
    return distinct_keys(damages.where(no_property_damage()), ["CRASH_ID"])


def insured_high_damage_crashes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes with no property damage recorded and an insured, badly damaged unit.

    The unit's insurance and damage tests hold on the same units row; a damage level
    passes when it sorts above 'DAMAGED 4' in binary text order and names real damage,
    so 'UNKNOWN' passes and 'DAMAGED 10' fails.  A crash without damages rows is left
    out.  Both sides are reduced to distinct crash numbers before the semi-join, so a
    crash with many rows never skews it.  Answer: the number of rows.
    """
    insured = units.where(
        F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")
        & (above_damage_bound("VEH_DMAG_SCL_1_ID") | above_damage_bound("VEH_DMAG_SCL_2_ID"))
    )
    return distinct_keys(insured, ["CRASH_ID"]).join(no_damage_crash_ids(damages), "CRASH_ID", "left_semi")


INSURED_HIGH_DAMAGE_CRASHES_SQL = """
SELECT DISTINCT u.CRASH_ID
FROM units u
WHERE contains(u.FIN_RESP_TYPE_ID, 'INSURANCE')
  AND ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE'))
    OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE', 'INVALID VALUE')))
  AND u.CRASH_ID IN (SELECT CRASH_ID FROM damages
                     WHERE DAMAGED_PROPERTY = 'NONE' OR contains(DAMAGED_PROPERTY, 'NO DAMAGE'))
"""

# Sizes of the two data-derived lists the speeding analysis filters on.
TOP_COLOURS = 10
TOP_STATES = 25


def top_colours(units: DataFrame, k: int = TOP_COLOURS) -> DataFrame:
    """The k most frequent colours over all units rows, NULL and 'NA' excluded.

    Columns ``value`` and ``frequency``; ties by colour ascending.
    """
    counts = (
        units.where(F.col("VEH_COLOR_ID") != "NA")
        .groupBy(F.col("VEH_COLOR_ID").alias("value"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return top_k(counts, "frequency", ["value"], k)


def top_plate_states(units: DataFrame, k: int = TOP_STATES) -> DataFrame:
    """The k most frequent plate states over all units rows that are not integers.

    NULL competes as a group; ties by state ascending, NULL last.  Columns ``value``
    and ``frequency``.
    """
    counts = (
        units.where(is_non_numeric("VEH_LIC_STATE_ID"))
        .groupBy(F.col("VEH_LIC_STATE_ID").alias("value"))
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return top_k(counts, "frequency", ["value"], k)


def speeding_charges(charges: DataFrame) -> DataFrame:
    return charges.where(F.col("CHARGE").contains("SPEED"))


def speeding_makes(units: DataFrame, persons: DataFrame, charges: DataFrame, k: int = 5) -> DataFrame:
    """Top five makes by speeding-charge triples with licensed persons.

    Units count only when their colour is among the ten commonest colours and their
    plate state among the 25 commonest non-numeric states, both ranked by units rows.
    The two lists are bounded by construction and broadcast as semi-joins; the triples
    are counted per crash and never built.  'NA' and NULL makes stay in the result.
    """
    listed = semi_join_small(
        semi_join_small(units, top_colours(units), [("VEH_COLOR_ID", "value")]),
        top_plate_states(units),
        [("VEH_LIC_STATE_ID", "value")],
    )
    counts = fanout_count(
        [
            (speeding_charges(charges), []),
            (persons.where(has_valid_licence()), []),
            (listed, ["VEH_MAKE_ID"]),
        ],
        on=["CRASH_ID"],
        name="num_of_speeding_offenses",
    )
    return top_k(counts, "num_of_speeding_offenses", ["VEH_MAKE_ID"], k)


# DuckDB form of the lenient integer test on plate states.
NON_NUMERIC_STATE_SQL = (
    "(VEH_LIC_STATE_ID IS NULL OR NOT regexp_matches(trim(VEH_LIC_STATE_ID), '^[+-]?[0-9]+(\\.[0-9]+)?$') "
    "OR TRY_CAST(regexp_extract(trim(VEH_LIC_STATE_ID), '^([+-]?[0-9]+)', 1) AS INTEGER) IS NULL)"
)

SPEEDING_MAKES_SQL = f"""
WITH colours AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
), states AS (
  SELECT VEH_LIC_STATE_ID FROM units WHERE {NON_NUMERIC_STATE_SQL}
  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
)
SELECT u.VEH_MAKE_ID, count(*) AS num_of_speeding_offenses
FROM charges c
JOIN persons p ON c.CRASH_ID = p.CRASH_ID
JOIN units u ON u.CRASH_ID = c.CRASH_ID
WHERE contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
GROUP BY u.VEH_MAKE_ID
ORDER BY num_of_speeding_offenses DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""


def speeding_filter_lists(units: DataFrame) -> DataFrame:
    """The colour and plate-state lists that :func:`speeding_makes` filters on.

    One row per entry: ``list_name`` ('colour' or 'state'), ``position`` from 1 in the
    lists' own order, ``value`` and ``frequency`` (units rows).
    """
    colours = rank_slice(top_colours(units), "frequency", ["value"], 1, TOP_COLOURS, position="position")
    states = rank_slice(top_plate_states(units), "frequency", ["value"], 1, TOP_STATES, position="position")
    cols = [F.col("position").cast("int").alias("position"), "value", "frequency"]
    return colours.select(F.lit("colour").alias("list_name"), *cols).unionByName(
        states.select(F.lit("state").alias("list_name"), *cols)
    )


SPEEDING_FILTER_LISTS_SQL = f"""
SELECT 'colour' AS list_name, CAST(row_number() OVER (ORDER BY count(*) DESC, VEH_COLOR_ID ASC) AS INTEGER) AS position,
       VEH_COLOR_ID AS value, count(*) AS frequency
FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID
QUALIFY position <= 10
UNION ALL
SELECT 'state', CAST(row_number() OVER (ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST) AS INTEGER),
       VEH_LIC_STATE_ID, count(*)
FROM units WHERE {NON_NUMERIC_STATE_SQL} GROUP BY VEH_LIC_STATE_ID
QUALIFY row_number() OVER (ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST) <= 25
"""


# The ten analyses in their usual order, each with the extracts it reads.
ANALYSES = {
    "multi_male_fatality_crashes": (multi_male_fatality_crashes, ("persons",)),
    "two_wheeler_vins": (two_wheeler_vins, ("units",)),
    "fatal_no_airbag_makes": (fatal_no_airbag_makes, ("units", "persons")),
    "licensed_hit_and_run": (licensed_hit_and_run, ("units", "persons")),
    "top_non_female_state": (top_non_female_state, ("persons",)),
    "casualty_makes_3_to_5": (casualty_makes_3_to_5, ("units",)),
    "top_ethnicity_by_body_style": (top_ethnicity_by_body_style, ("units", "persons")),
    "alcohol_crash_zips": (alcohol_crash_zips, ("units", "persons")),
    "insured_high_damage_crashes": (insured_high_damage_crashes, ("units", "damages")),
    "speeding_makes": (speeding_makes, ("units", "persons", "charges")),
}

# Columns that each analysis reads, beside CRASH_ID.  multi_male_fatality_crashes is missing:
# it compares whole persons rows to find repeated ones, so it needs every column.
ANALYSIS_COLUMNS = {
    "two_wheeler_vins": ("VEH_BODY_STYL_ID", "VIN"),
    "fatal_no_airbag_makes": ("VEH_MAKE_ID", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID"),
    "licensed_hit_and_run": ("VEH_HNR_FL", "VIN", "DRVR_LIC_TYPE_ID"),
    "top_non_female_state": ("PRSN_GNDR_ID", "DRVR_LIC_STATE_ID"),
    "casualty_makes_3_to_5": ("VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT"),
    "top_ethnicity_by_body_style": ("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
    "alcohol_crash_zips": (*CONTRIBUTING_FACTOR_COLUMNS, "DRVR_ZIP"),
    "insured_high_damage_crashes": (
        "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "DAMAGED_PROPERTY"),
    "speeding_makes": ("VEH_COLOR_ID", "VEH_LIC_STATE_ID", "VEH_MAKE_ID", "DRVR_LIC_TYPE_ID", "CHARGE"),
}

# Analyses whose answer is the number of output rows; the others answer with a column.
COUNT_ANSWERS = (
    "multi_male_fatality_crashes",
    "two_wheeler_vins",
    "licensed_hit_and_run",
    "insured_high_damage_crashes",
)
