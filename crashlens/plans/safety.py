"""Road-safety breakdowns: helmets in motorcycle deaths, hit-and-run by plate state and
by kind of unit, alcohol test results of drivers by injury severity, licence
endorsements in fatal crashes, and pedestrian deaths by age.

Each is a grouped count over the extracts; matches of persons to their own unit and
of units to crashes with a licensed person are made on pre-aggregated keys, so no
crash or state, however large, is handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import has_valid_licence
from crashlens.operators.joins import distinct_keys, fanout_count

# Person types that drove the unit.
DRIVER_TYPES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")


def motorcycle_helmet_fatalities(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Killed persons of motorcycle units (own unit, body style containing 'MOTORCYCLE') per helmet use."""
    return fanout_count(
        [
            (units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")), []),
            (persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED"), ["PRSN_HELMET_ID"]),
        ],
        on=["CRASH_ID", "UNIT_NBR"],
        name="killed",
    )


MOTORCYCLE_HELMET_FATALITIES_SQL = """
SELECT p.PRSN_HELMET_ID, count(*) AS killed
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE contains(u.VEH_BODY_STYL_ID, 'MOTORCYCLE') AND p.PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY p.PRSN_HELMET_ID
"""


def hit_and_run_by_plate_state(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Hit-and-run units per plate state, and how many belong to a crash with a licensed person."""
    hnr = (
        units.where(F.col("VEH_HNR_FL") == "Y")
        .groupBy("CRASH_ID", "VEH_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    licensed = distinct_keys(persons.where(has_valid_licence()), ["CRASH_ID"]).withColumn("_licensed", F.lit(True))
    return (
        hnr.join(licensed, "CRASH_ID", "left")
        .groupBy("VEH_LIC_STATE_ID")
        .agg(
            F.sum("n").alias("hit_and_run_units"),
            F.coalesce(F.sum(F.when(F.col("_licensed"), F.col("n"))), F.lit(0)).cast("bigint")
            .alias("with_licensed_person"),
        )
    )


HIT_AND_RUN_BY_PLATE_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, count(*) AS hit_and_run_units,
       count(*) FILTER (WHERE CRASH_ID IN (SELECT CRASH_ID FROM persons
                        WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))) AS with_licensed_person
FROM units WHERE VEH_HNR_FL = 'Y' GROUP BY VEH_LIC_STATE_ID
"""


def alcohol_result_by_severity(persons: DataFrame) -> DataFrame:
    """Drivers per alcohol test result and injury severity (NULL a group in each)."""
    return (
        persons.where(F.col("PRSN_TYPE_ID").isin(*DRIVER_TYPES))
        .groupBy("PRSN_ALC_RSLT_ID", "PRSN_INJRY_SEV_ID")
        .agg(F.count(F.lit(1)).alias("drivers"))
    )


ALCOHOL_RESULT_BY_SEVERITY_SQL = """
SELECT PRSN_ALC_RSLT_ID, PRSN_INJRY_SEV_ID, count(*) AS drivers
FROM persons WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
GROUP BY ALL
"""


def endorsements_in_fatal_crashes(endorsements: DataFrame, persons: DataFrame) -> DataFrame:
    """Licence endorsement entries per type among crashes where a person was killed.

    ``entries`` counts endorsements rows (repeats included), ``units`` their distinct
    (crash, unit) pairs and ``crashes`` their distinct crashes; NULL is a type.
    """
    fatal = distinct_keys(persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED"), ["CRASH_ID"])
    per_unit = (
        endorsements.groupBy("DRVR_LIC_ENDORS_ID", "CRASH_ID", "UNIT_NBR")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(fatal, "CRASH_ID", "left_semi")
    )
    per_crash = per_unit.groupBy("DRVR_LIC_ENDORS_ID", "CRASH_ID").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("u")
    )
    return per_crash.groupBy("DRVR_LIC_ENDORS_ID").agg(
        F.sum("n").alias("entries"), F.sum("u").alias("units"), F.count(F.lit(1)).alias("crashes")
    )


ENDORSEMENTS_IN_FATAL_CRASHES_SQL = """
SELECT DRVR_LIC_ENDORS_ID, count(*) AS entries, count(DISTINCT (CRASH_ID, UNIT_NBR)) AS units,
       count(DISTINCT CRASH_ID) AS crashes
FROM endorsements
WHERE CRASH_ID IN (SELECT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
GROUP BY DRVR_LIC_ENDORS_ID
"""


def pedestrian_fatalities_by_age_band(persons: DataFrame) -> DataFrame:
    """Killed pedestrians (person type exactly 'PEDESTRIAN') per ten-year age band (NULL a band)."""
    killed = persons.where((F.col("PRSN_TYPE_ID") == "PEDESTRIAN") & (F.col("PRSN_INJRY_SEV_ID") == "KILLED"))
    band = (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("bigint").alias("age_band")
    return killed.groupBy(band).agg(F.count(F.lit(1)).alias("killed"))


PEDESTRIAN_FATALITIES_BY_AGE_BAND_SQL = """
SELECT CAST(floor(PRSN_AGE / 10) * 10 AS BIGINT) AS age_band, count(*) AS killed
FROM persons WHERE PRSN_TYPE_ID = 'PEDESTRIAN' AND PRSN_INJRY_SEV_ID = 'KILLED'
GROUP BY ALL
"""


def hit_and_run_by_unit_type(units: DataFrame) -> DataFrame:
    """Units rows and hit-and-run units (flag exactly 'Y') per kind of unit (NULL a kind)."""
    return units.groupBy("UNIT_DESC_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.count_if(F.col("VEH_HNR_FL") == "Y").alias("hit_and_run_units"),
    )


HIT_AND_RUN_BY_UNIT_TYPE_SQL = """
SELECT UNIT_DESC_ID, count(*) AS unit_rows, count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS hit_and_run_units
FROM units GROUP BY UNIT_DESC_ID
"""
