"""Crash analyses answered as their questions are worded.

The standard analyses count pairs of units and persons rows of a crash; these variants
count what the questions ask for: distinct crashes, distinct vehicles, crashes with no
female involved, numeric damage levels, and plate states ranked by speeding offences.
Every join here is between distinct crash-level keys, so no crash, however large, is
handled by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import (
    alcohol_factor,
    damage_level,
    flag,
    has_valid_licence,
    is_non_numeric,
)
from crashlens.operators.joins import distinct_keys, fanout_count, semi_join_small
from crashlens.operators.topk import top_k
from crashlens.plans.analyses import (
    NON_NUMERIC_STATE_SQL,
    TOP_STATES,
    killed_drivers_no_airbag,
    known_make,
    no_damage_crash_ids,
    speeding_charges,
    top_colours,
)


def fatal_no_airbag_makes_by_crash(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top five makes by distinct crashes in which a driver died with no airbag deployed."""
    crashes = distinct_keys(killed_drivers_no_airbag(persons), ["CRASH_ID"])
    makes = distinct_keys(known_make(units), ["CRASH_ID", "VEH_MAKE_ID"])
    counts = (
        makes.join(crashes, "CRASH_ID", "left_semi")
        .groupBy("VEH_MAKE_ID")
        .agg(F.count(F.lit(1)).alias("crash_count"))
    )
    return top_k(counts, "crash_count", ["VEH_MAKE_ID"], k)


FATAL_NO_AIRBAG_MAKES_BY_CRASH_SQL = """
SELECT u.VEH_MAKE_ID, count(DISTINCT u.CRASH_ID) AS crash_count
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
  AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
GROUP BY u.VEH_MAKE_ID
ORDER BY crash_count DESC, u.VEH_MAKE_ID ASC
LIMIT 5
"""


def licensed_hit_and_run_vehicles(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Distinct (crash, VIN) of hit-and-run vehicles whose crash has a validly licensed person."""
    vehicles = distinct_keys(
        units.where((F.col("VEH_HNR_FL") == "Y") & F.col("VIN").isNotNull()), ["CRASH_ID", "VIN"]
    )
    licensed = distinct_keys(persons.where(has_valid_licence()), ["CRASH_ID"])
    return vehicles.join(licensed, "CRASH_ID", "left_semi")


LICENSED_HIT_AND_RUN_VEHICLES_SQL = """
SELECT DISTINCT CRASH_ID, VIN FROM units
WHERE VEH_HNR_FL = 'Y' AND VIN IS NOT NULL
  AND CRASH_ID IN (SELECT CRASH_ID FROM persons
                   WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
"""


def female_free_crash_states(persons: DataFrame) -> DataFrame:
    """Licence state with the most crashes that involved no female person.

    A crash is female-free when it has persons rows and none has gender exactly
    'FEMALE'; it counts once for each distinct non-NULL licence state among its persons.
    """
    free = (
        persons.groupBy("CRASH_ID")
        .agg(F.max(flag(F.col("PRSN_GNDR_ID") == "FEMALE")).alias("_female"))
        .where(~F.col("_female"))
        .select("CRASH_ID")
    )
    states = distinct_keys(persons.where(F.col("DRVR_LIC_STATE_ID").isNotNull()), ["CRASH_ID", "DRVR_LIC_STATE_ID"])
    counts = (
        states.join(free, "CRASH_ID", "left_semi")
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("crash_count"))
    )
    return top_k(counts, "crash_count", ["DRVR_LIC_STATE_ID"], 1)


FEMALE_FREE_CRASH_STATES_SQL = """
WITH free AS (
  SELECT CRASH_ID FROM persons GROUP BY CRASH_ID
  HAVING count(*) FILTER (WHERE PRSN_GNDR_ID = 'FEMALE') = 0
)
SELECT DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crash_count
FROM persons
WHERE DRVR_LIC_STATE_ID IS NOT NULL AND CRASH_ID IN (SELECT CRASH_ID FROM free)
GROUP BY DRVR_LIC_STATE_ID
ORDER BY crash_count DESC, DRVR_LIC_STATE_ID ASC
LIMIT 1
"""


def alcohol_crash_zips_by_crash(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top five driver ZIPs by distinct crashes with an alcohol-related unit."""
    crashes = distinct_keys(units.where(alcohol_factor()), ["CRASH_ID"])
    zips = distinct_keys(persons.where(F.col("DRVR_ZIP").isNotNull()), ["CRASH_ID", "DRVR_ZIP"])
    counts = (
        zips.join(crashes, "CRASH_ID", "left_semi")
        .groupBy("DRVR_ZIP")
        .agg(F.count(F.lit(1)).alias("crash_count"))
    )
    return top_k(counts, "crash_count", ["DRVR_ZIP"], k)


ALCOHOL_CRASH_ZIPS_BY_CRASH_SQL = """
SELECT p.DRVR_ZIP, count(DISTINCT p.CRASH_ID) AS crash_count
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID
WHERE p.DRVR_ZIP IS NOT NULL
  AND (contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_1_ID, 'DRINKING')
    OR contains(u.CONTRIB_FACTR_2_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_2_ID, 'DRINKING')
    OR contains(u.CONTRIB_FACTR_P1_ID, 'ALCOHOL') OR contains(u.CONTRIB_FACTR_P1_ID, 'DRINKING'))
GROUP BY p.DRVR_ZIP
ORDER BY crash_count DESC, p.DRVR_ZIP ASC
LIMIT 5
"""

# Numeric damage level a unit must exceed.
NUMERIC_DAMAGE_ABOVE = 4


def insured_high_damage_numeric(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes with no property damage and an insured unit whose numeric level is above 4.

    The level is the whole number after a leading 'DAMAGED ' ('DAMAGED 10' is 10);
    other texts have no level.
    """
    insured = units.where(
        F.col("FIN_RESP_TYPE_ID").contains("INSURANCE")
        & (
            (damage_level("VEH_DMAG_SCL_1_ID") > NUMERIC_DAMAGE_ABOVE)
            | (damage_level("VEH_DMAG_SCL_2_ID") > NUMERIC_DAMAGE_ABOVE)
        )
    )
    return distinct_keys(insured, ["CRASH_ID"]).join(no_damage_crash_ids(damages), "CRASH_ID", "left_semi")


INSURED_HIGH_DAMAGE_NUMERIC_SQL = """
SELECT DISTINCT u.CRASH_ID
FROM units u
WHERE contains(u.FIN_RESP_TYPE_ID, 'INSURANCE')
  AND (TRY_CAST(regexp_extract(u.VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1) AS BIGINT) > 4
    OR TRY_CAST(regexp_extract(u.VEH_DMAG_SCL_2_ID, '^DAMAGED ([0-9]+)', 1) AS BIGINT) > 4)
  AND u.CRASH_ID IN (SELECT CRASH_ID FROM damages
                     WHERE DAMAGED_PROPERTY = 'NONE' OR contains(DAMAGED_PROPERTY, 'NO DAMAGE'))
"""


def speeding_makes_by_charge_states(
    units: DataFrame, persons: DataFrame, charges: DataFrame, k: int = 5
) -> DataFrame:
    """Top five makes by speeding offences, plate states ranked by offences.

    An offence is a triple of a speeding charge, a validly licensed person and a unit
    of the same crash.  The state list holds the 25 non-NULL, non-numeric plate states
    with the most offences; the colour list is the ten commonest colours by units rows.
    Offences per state and per make are counted per crash, never built.
    """
    speed = speeding_charges(charges)
    licensed = persons.where(has_valid_licence())
    state_offences = fanout_count(
        [
            (speed, []),
            (licensed, []),
            (units.where(F.col("VEH_LIC_STATE_ID").isNotNull() & is_non_numeric("VEH_LIC_STATE_ID")),
             ["VEH_LIC_STATE_ID"]),
        ],
        on=["CRASH_ID"],
        name="offences",
    )
    states = top_k(state_offences, "offences", ["VEH_LIC_STATE_ID"], TOP_STATES)
    listed = semi_join_small(
        semi_join_small(units, top_colours(units), [("VEH_COLOR_ID", "value")]),
        states,
        [("VEH_LIC_STATE_ID", "VEH_LIC_STATE_ID")],
    )
    counts = fanout_count(
        [(speed, []), (licensed, []), (listed, ["VEH_MAKE_ID"])],
        on=["CRASH_ID"],
        name="num_of_speeding_offenses",
    )
    return top_k(counts, "num_of_speeding_offenses", ["VEH_MAKE_ID"], k)


SPEEDING_MAKES_BY_CHARGE_STATES_SQL = f"""
WITH colours AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10
), offences AS (
  SELECT u.VEH_MAKE_ID, u.VEH_COLOR_ID, u.VEH_LIC_STATE_ID
  FROM charges c
  JOIN persons p ON c.CRASH_ID = p.CRASH_ID
  JOIN units u ON u.CRASH_ID = c.CRASH_ID
  WHERE contains(c.CHARGE, 'SPEED')
    AND p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
), states AS (
  SELECT VEH_LIC_STATE_ID FROM offences
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND {NON_NUMERIC_STATE_SQL}
  GROUP BY VEH_LIC_STATE_ID ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC LIMIT 25
)
SELECT VEH_MAKE_ID, count(*) AS num_of_speeding_offenses
FROM offences
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
GROUP BY VEH_MAKE_ID
ORDER BY num_of_speeding_offenses DESC, VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""
