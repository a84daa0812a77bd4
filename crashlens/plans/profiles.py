"""Profiles and summaries of the crash extracts.

Counts per make, state, body style and crash; own-vehicle matches of persons to their
unit; and per-crash fan-out.  Summaries over several extracts aggregate a union of the
extracts once instead of joining them, and every join matches pre-aggregated keys, so
skewed makes, states and crashes are collapsed inside the map tasks before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import (
    ALCOHOL_WORDS,
    CONTRIBUTING_FACTOR_COLUMNS,
    alcohol_factor,
    contains_any,
    flag,
    has_valid_licence,
    lenient_int,
    normalize_text,
    no_property_damage,
)
from crashlens.operators.joins import distinct_keys, fanout_count, semi_join_small
from crashlens.operators.topk import rank_in_group, rank_slice, top_k, top_per_group
from crashlens.plans.analyses import (
    casualty_totals,
    killed_drivers_no_airbag,
    known_make,
    speeding_charges,
    top_colours,
    usable_body_style,
    usable_ethnicity,
)

# DuckDB test for a unit with an alcohol-related contributing factor.
ALCOHOL_FACTOR_SQL = " OR ".join(
    f"contains({c}, '{w}')" for c in CONTRIBUTING_FACTOR_COLUMNS for w in ALCOHOL_WORDS
)


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def make_unit_counts(units: DataFrame) -> DataFrame:
    """Units rows per make; NULL is its own group and variants are distinct makes."""
    return units.groupBy("VEH_MAKE_ID").agg(_count("unit_rows"))


MAKE_UNIT_COUNTS_SQL = "SELECT VEH_MAKE_ID, count(*) AS unit_rows FROM units GROUP BY VEH_MAKE_ID"

# Default persons-row threshold for a crash to count as large.
MANY_PERSONS = 10


def crashes_with_many_persons(persons: DataFrame, min_persons: int = MANY_PERSONS) -> DataFrame:
    """Crashes with strictly more than ``min_persons`` persons rows, repeats included."""
    return persons.groupBy("CRASH_ID").agg(_count("person_rows")).where(F.col("person_rows") > min_persons)


CRASHES_WITH_MANY_PERSONS_SQL = """
SELECT CRASH_ID, count(*) AS person_rows FROM persons GROUP BY CRASH_ID HAVING count(*) > 10
"""


def distinct_vin_count(units: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL VINs, compared exactly."""
    return units.agg(F.count_distinct("VIN").alias("distinct_vins"))


DISTINCT_VIN_COUNT_SQL = "SELECT count(DISTINCT VIN) AS distinct_vins FROM units"


def body_style_make_rank(units: DataFrame) -> DataFrame:
    """Rank of every make within its body style by units rows (ties share, gaps follow)."""
    counts = units.groupBy("VEH_BODY_STYL_ID", "VEH_MAKE_ID").agg(_count("unit_rows"))
    return rank_in_group(counts, ["VEH_BODY_STYL_ID"], "unit_rows", "rank")


BODY_STYLE_MAKE_RANK_SQL = """
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, count(*) AS unit_rows,
       CAST(rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM units GROUP BY VEH_BODY_STYL_ID, VEH_MAKE_ID
"""


def top_make_per_state(units: DataFrame) -> DataFrame:
    """Most frequent non-NULL make per plate state (NULL state a group), ties kept."""
    counts = (
        units.where(F.col("VEH_MAKE_ID").isNotNull())
        .groupBy("VEH_LIC_STATE_ID", "VEH_MAKE_ID")
        .agg(_count("unit_rows"))
    )
    return top_per_group(counts, ["VEH_LIC_STATE_ID"], "unit_rows")


TOP_MAKE_PER_STATE_SQL = """
SELECT VEH_LIC_STATE_ID, VEH_MAKE_ID, count(*) AS unit_rows
FROM units WHERE VEH_MAKE_ID IS NOT NULL
GROUP BY VEH_LIC_STATE_ID, VEH_MAKE_ID
QUALIFY rank() OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY count(*) DESC) = 1
"""

# Default length of the top charges report.
TOP_CHARGES = 10


def top_charges(charges: DataFrame, k: int = TOP_CHARGES) -> DataFrame:
    """The k most frequent charge texts exactly as written, ties in binary order."""
    counts = charges.where(F.col("CHARGE").isNotNull()).groupBy("CHARGE").agg(_count("charge_count"))
    return top_k(counts, "charge_count", ["CHARGE"], k)


TOP_CHARGES_SQL = """
SELECT CHARGE, count(*) AS charge_count FROM charges WHERE CHARGE IS NOT NULL
GROUP BY CHARGE ORDER BY charge_count DESC, CHARGE ASC LIMIT 10
"""


def most_common_licence_state(persons: DataFrame) -> DataFrame:
    """The most frequent licence state over all persons rows; NULL can win."""
    counts = persons.groupBy("DRVR_LIC_STATE_ID").agg(_count("person_rows"))
    return top_k(counts, "person_rows", ["DRVR_LIC_STATE_ID"], 1)


MOST_COMMON_LICENCE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS person_rows FROM persons
GROUP BY DRVR_LIC_STATE_ID ORDER BY person_rows DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""


def casualty_make_positions(units: DataFrame, first: int = 1, last: int = 10) -> DataFrame:
    """Makes at sorted positions ``first`` to ``last`` by injuries plus deaths, numbered."""
    sliced = rank_slice(
        casualty_totals(units), "TOTAL_CASUALTIES_COUNT", ["VEH_MAKE_ID"], first, last, position="position"
    )
    return sliced.select(F.col("position").cast("int"), "VEH_MAKE_ID", "TOTAL_CASUALTIES_COUNT")


CASUALTY_MAKE_POSITIONS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sum(TOT_INJRY_CNT + DEATH_CNT) DESC NULLS LAST, VEH_MAKE_ID ASC) AS INTEGER) AS position,
         VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_CASUALTIES_COUNT
  FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID
) WHERE position BETWEEN 1 AND 10
"""


def lenient_state_code_cast(units: DataFrame) -> DataFrame:
    """Each distinct plate state with its lenient integer reading and units rows."""
    return (
        units.groupBy("VEH_LIC_STATE_ID")
        .agg(_count("unit_rows"))
        .select("VEH_LIC_STATE_ID", lenient_int("VEH_LIC_STATE_ID").alias("state_code"), "unit_rows")
    )


LENIENT_STATE_CODE_CAST_SQL = """
SELECT VEH_LIC_STATE_ID,
       CASE WHEN regexp_matches(trim(VEH_LIC_STATE_ID), '^[+-]?[0-9]+(\\.[0-9]*)?$')
            THEN TRY_CAST(regexp_extract(trim(VEH_LIC_STATE_ID), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS state_code,
       count(*) AS unit_rows
FROM units GROUP BY VEH_LIC_STATE_ID
"""


def keyword_factor_units(units: DataFrame, words=ALCOHOL_WORDS) -> DataFrame:
    """Units rows with any contributing factor containing any of ``words``."""
    return units.where(contains_any(CONTRIBUTING_FACTOR_COLUMNS, words)).select(
        "CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID"
    )


KEYWORD_FACTOR_UNITS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units WHERE {ALCOHOL_FACTOR_SQL}
"""


def top_colour_units_by_make(units: DataFrame) -> DataFrame:
    """Units rows per make among vehicles in the ten commonest colours."""
    listed = semi_join_small(units, top_colours(units), [("VEH_COLOR_ID", "value")])
    return listed.groupBy("VEH_MAKE_ID").agg(_count("unit_rows"))


TOP_COLOUR_UNITS_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, count(*) AS unit_rows FROM units
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
                       GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID ASC LIMIT 10)
GROUP BY VEH_MAKE_ID
"""


def _tagged(df: DataFrame, keys: list[str], values: dict[str, Column], names: list[str]) -> DataFrame:
    """Project ``df`` to ``keys`` plus every name in ``names``, 0 where not given."""
    return df.select(*keys, *[(values.get(n, F.lit(0))).cast("bigint").alias(n) for n in names])


def crash_fanout_profile(
    units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """Per crash: rows of each extract and the pair and triple join sizes they imply.

    One aggregation over the union of the four extracts; no join is built.
    """
    names = ["unit_rows", "person_rows", "charge_rows", "damage_rows"]
    one = F.lit(1)
    stacked = (
        _tagged(units, ["CRASH_ID"], {"unit_rows": one}, names)
        .unionByName(_tagged(persons, ["CRASH_ID"], {"person_rows": one}, names))
        .unionByName(_tagged(charges, ["CRASH_ID"], {"charge_rows": one}, names))
        .unionByName(_tagged(damages, ["CRASH_ID"], {"damage_rows": one}, names))
    )
    counts = stacked.groupBy("CRASH_ID").agg(*[F.sum(n).alias(n) for n in names])
    return counts.select(
        "CRASH_ID", *names,
        (F.col("unit_rows") * F.col("person_rows")).alias("pairs"),
        (F.col("charge_rows") * F.col("person_rows") * F.col("unit_rows")).alias("triples"),
    )


CRASH_FANOUT_PROFILE_SQL = """
WITH u AS (SELECT CRASH_ID, count(*) AS n FROM units GROUP BY CRASH_ID),
     p AS (SELECT CRASH_ID, count(*) AS n FROM persons GROUP BY CRASH_ID),
     c AS (SELECT CRASH_ID, count(*) AS n FROM charges GROUP BY CRASH_ID),
     d AS (SELECT CRASH_ID, count(*) AS n FROM damages GROUP BY CRASH_ID),
     ids AS (SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p UNION SELECT CRASH_ID FROM c UNION SELECT CRASH_ID FROM d)
SELECT ids.CRASH_ID, coalesce(u.n, 0) AS unit_rows, coalesce(p.n, 0) AS person_rows,
       coalesce(c.n, 0) AS charge_rows, coalesce(d.n, 0) AS damage_rows,
       coalesce(u.n, 0) * coalesce(p.n, 0) AS pairs,
       coalesce(c.n, 0) * coalesce(p.n, 0) * coalesce(u.n, 0) AS triples
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID)
         LEFT JOIN c USING (CRASH_ID) LEFT JOIN d USING (CRASH_ID)
"""


def _null_safe_lookup(left: DataFrame, right: DataFrame, key: str, value: str) -> DataFrame:
    """Attach ``right.value`` to ``left`` by ``key`` with NULL matching NULL, 0 if absent."""
    r = right.select(F.col(key).alias("_key"), F.col(value).alias("_value"))
    joined = left.join(r, left[key].eqNullSafe(r["_key"]), "left")
    return joined.drop("_key").withColumn(value, F.coalesce(F.col("_value"), F.lit(0))).drop("_value")


def make_scorecard(units: DataFrame) -> DataFrame:
    """One summary row per make: volume, crashes, vehicles, casualties, hit-and-run, alcohol.

    Rows are first combined per (make, crash), which collapses any hot crash or make in
    the map tasks; distinct crashes are then the rows per make.  Distinct VINs come from
    a second pre-aggregated pass and are attached per make.
    """
    per_crash = units.groupBy("VEH_MAKE_ID", "CRASH_ID").agg(
        _count("n"),
        F.sum("TOT_INJRY_CNT").alias("inj"),
        F.sum("DEATH_CNT").alias("dead"),
        F.count_if(F.col("VEH_HNR_FL") == "Y").alias("hnr"),
        F.count_if(alcohol_factor()).alias("alc"),
    )
    per_make = per_crash.groupBy("VEH_MAKE_ID").agg(
        F.sum("n").alias("unit_rows"),
        _count("crashes"),
        F.coalesce(F.sum("inj"), F.lit(0)).cast("bigint").alias("injuries"),
        F.coalesce(F.sum("dead"), F.lit(0)).cast("bigint").alias("deaths"),
        F.sum("hnr").alias("hit_and_run_units"),
        F.sum("alc").alias("alcohol_units"),
    )
    vins = (
        distinct_keys(units.where(F.col("VIN").isNotNull()), ["VEH_MAKE_ID", "VIN"])
        .groupBy("VEH_MAKE_ID")
        .agg(_count("vins"))
    )
    return _null_safe_lookup(per_make, vins, "VEH_MAKE_ID", "vins").select(
        "VEH_MAKE_ID", "unit_rows", "crashes", "vins", "injuries", "deaths",
        "hit_and_run_units", "alcohol_units",
    )


MAKE_SCORECARD_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS unit_rows, count(DISTINCT CRASH_ID) AS crashes,
       count(DISTINCT VIN) AS vins,
       CAST(coalesce(sum(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
       count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS hit_and_run_units,
       count(*) FILTER (WHERE {ALCOHOL_FACTOR_SQL}) AS alcohol_units
FROM units GROUP BY VEH_MAKE_ID
"""


def licence_state_summary(persons: DataFrame) -> DataFrame:
    """One summary row per licence state: persons, genders, deaths, valid licences, crashes."""
    per_crash = persons.groupBy("DRVR_LIC_STATE_ID", "CRASH_ID").agg(
        _count("n"),
        F.count_if(F.col("PRSN_GNDR_ID") == "MALE").alias("m"),
        F.count_if(F.col("PRSN_GNDR_ID") == "FEMALE").alias("f"),
        F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("k"),
        F.count_if(has_valid_licence()).alias("v"),
    )
    return per_crash.groupBy("DRVR_LIC_STATE_ID").agg(
        F.sum("n").alias("person_rows"),
        F.sum("m").alias("males"),
        F.sum("f").alias("females"),
        F.sum("k").alias("killed"),
        F.sum("v").alias("valid_licences"),
        _count("crashes"),
    )


LICENCE_STATE_SUMMARY_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS person_rows,
       count(*) FILTER (WHERE PRSN_GNDR_ID = 'MALE') AS males,
       count(*) FILTER (WHERE PRSN_GNDR_ID = 'FEMALE') AS females,
       count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed,
       count(*) FILTER (WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')) AS valid_licences,
       count(DISTINCT CRASH_ID) AS crashes
FROM persons GROUP BY DRVR_LIC_STATE_ID
"""


def crash_severity_summary(
    units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """One row per crash present in units or persons, with its severity counts."""
    names = ["unit_rows", "person_rows", "killed_persons", "unit_deaths", "damage_rows", "charge_rows"]
    one = F.lit(1)
    stacked = (
        _tagged(units, ["CRASH_ID"], {"unit_rows": one, "unit_deaths": F.col("DEATH_CNT")}, names)
        .unionByName(
            _tagged(
                persons, ["CRASH_ID"],
                {"person_rows": one,
                 "killed_persons": F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", 1).otherwise(0)},
                names,
            )
        )
        .unionByName(_tagged(charges, ["CRASH_ID"], {"charge_rows": one}, names))
        .unionByName(_tagged(damages, ["CRASH_ID"], {"damage_rows": one}, names))
    )
    counts = stacked.groupBy("CRASH_ID").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    )
    return counts.where((F.col("unit_rows") > 0) | (F.col("person_rows") > 0)).select(
        "CRASH_ID", "unit_rows", "person_rows", "killed_persons", "unit_deaths", "damage_rows", "charge_rows"
    )


CRASH_SEVERITY_SUMMARY_SQL = """
WITH u AS (SELECT CRASH_ID, count(*) AS n, CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths
           FROM units GROUP BY CRASH_ID),
     p AS (SELECT CRASH_ID, count(*) AS n, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS killed
           FROM persons GROUP BY CRASH_ID),
     c AS (SELECT CRASH_ID, count(*) AS n FROM charges GROUP BY CRASH_ID),
     d AS (SELECT CRASH_ID, count(*) AS n FROM damages GROUP BY CRASH_ID),
     ids AS (SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM p)
SELECT ids.CRASH_ID, coalesce(u.n, 0) AS unit_rows, coalesce(p.n, 0) AS person_rows,
       coalesce(p.killed, 0) AS killed_persons, coalesce(u.deaths, 0) AS unit_deaths,
       coalesce(d.n, 0) AS damage_rows, coalesce(c.n, 0) AS charge_rows
FROM ids LEFT JOIN u USING (CRASH_ID) LEFT JOIN p USING (CRASH_ID)
         LEFT JOIN c USING (CRASH_ID) LEFT JOIN d USING (CRASH_ID)
"""

OWN_UNIT = ["CRASH_ID", "UNIT_NBR"]


def own_vehicle_fatal_no_airbag_makes(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Top five makes of the very vehicles in which a driver died with no airbag deployed."""
    counts = fanout_count(
        [(killed_drivers_no_airbag(persons), []), (known_make(units), ["VEH_MAKE_ID"])],
        on=OWN_UNIT,
        name="driver_deaths",
    )
    return top_k(counts, "driver_deaths", ["VEH_MAKE_ID"], k)


OWN_VEHICLE_FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT u.VEH_MAKE_ID, count(*) AS driver_deaths
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
  AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED' AND u.VEH_MAKE_ID <> 'NA'
GROUP BY u.VEH_MAKE_ID
ORDER BY driver_deaths DESC, u.VEH_MAKE_ID ASC
LIMIT 5
"""


def own_vehicle_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Most frequent ethnicity per body style among persons of that very vehicle, ties kept."""
    counts = fanout_count(
        [(usable_body_style(units), ["VEH_BODY_STYL_ID"]), (usable_ethnicity(persons), ["PRSN_ETHNICITY_ID"])],
        on=OWN_UNIT,
        name="ethnicity_count",
    )
    return top_per_group(counts, ["VEH_BODY_STYL_ID"], "ethnicity_count", rank_col="rank")


OWN_VEHICLE_ETHNICITY_BY_BODY_STYLE_SQL = """
SELECT * FROM (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS ethnicity_count,
         CAST(rank() OVER (PARTITION BY u.VEH_BODY_STYL_ID ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN', 'OTHER')
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
) WHERE rank = 1
"""


def body_style_injury_profile(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons per body style of their own vehicle and injury severity (NULL a group)."""
    return fanout_count(
        [(units, ["VEH_BODY_STYL_ID"]), (persons, ["PRSN_INJRY_SEV_ID"])],
        on=OWN_UNIT,
        name="persons",
    )


BODY_STYLE_INJURY_PROFILE_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_INJRY_SEV_ID, count(*) AS persons
FROM units u JOIN persons p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_INJRY_SEV_ID
"""


def speeding_charges_by_licence_type(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Speed-related charges per licence type of the charged person (matched by person key)."""
    return fanout_count(
        [(persons, ["DRVR_LIC_TYPE_ID"]), (speeding_charges(charges), [])],
        on=["CRASH_ID", "UNIT_NBR", "PRSN_NBR"],
        name="charges",
    )


SPEEDING_CHARGES_BY_LICENCE_TYPE_SQL = """
SELECT p.DRVR_LIC_TYPE_ID, count(*) AS charges
FROM charges c JOIN persons p
  ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
WHERE contains(c.CHARGE, 'SPEED')
GROUP BY p.DRVR_LIC_TYPE_ID
"""

# Restriction entries that record no actual restriction.
NO_RESTRICTION = ("NONE", "NA", "UNKNOWN")


def unit_licence_conditions(units: DataFrame, endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per unit, the endorsement and restriction entries recorded for its driver."""
    names = ["_unit", "endorsement_rows", "restriction_rows"]
    real = flag(F.col("DRVR_LIC_RESTRIC_ID").isNotNull() & ~F.col("DRVR_LIC_RESTRIC_ID").isin(*NO_RESTRICTION))
    stacked = (
        _tagged(units.withColumn("_restricted", F.lit(False)), OWN_UNIT + ["_restricted"], {"_unit": F.lit(1)}, names)
        .unionByName(
            _tagged(endorsements.withColumn("_restricted", F.lit(False)), OWN_UNIT + ["_restricted"],
                    {"endorsement_rows": F.lit(1)}, names)
        )
        .unionByName(
            _tagged(restrictions.withColumn("_restricted", real), OWN_UNIT + ["_restricted"],
                    {"restriction_rows": F.lit(1)}, names)
        )
    )
    return (
        stacked.groupBy(*OWN_UNIT)
        .agg(
            F.sum("_unit").alias("_unit"),
            F.sum("endorsement_rows").alias("endorsement_rows"),
            F.sum("restriction_rows").alias("restriction_rows"),
            F.bool_or("_restricted").alias("restricted"),
        )
        .where(F.col("_unit") > 0)
        .drop("_unit")
    )


UNIT_LICENCE_CONDITIONS_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units),
     e AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM endorsements GROUP BY ALL),
     r AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n,
                  coalesce(bool_or(DRVR_LIC_RESTRIC_ID IS NOT NULL
                                   AND DRVR_LIC_RESTRIC_ID NOT IN ('NONE', 'NA', 'UNKNOWN')), false) AS restricted
           FROM restrictions GROUP BY ALL)
SELECT u.CRASH_ID, u.UNIT_NBR, coalesce(e.n, 0) AS endorsement_rows, coalesce(r.n, 0) AS restriction_rows,
       coalesce(r.restricted, false) AS restricted
FROM u LEFT JOIN e USING (CRASH_ID, UNIT_NBR) LEFT JOIN r USING (CRASH_ID, UNIT_NBR)
"""


def age_band_fatalities(persons: DataFrame) -> DataFrame:
    """Killed persons per ten-year age band and gender (NULL a group in each)."""
    killed = persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
    band = (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("bigint").alias("age_band")
    return killed.groupBy(band, "PRSN_GNDR_ID").agg(_count("killed"))


AGE_BAND_FATALITIES_SQL = """
SELECT CAST(floor(PRSN_AGE / 10) * 10 AS BIGINT) AS age_band, PRSN_GNDR_ID, count(*) AS killed
FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY ALL
"""


def vin_repeat_crashes(units: DataFrame) -> DataFrame:
    """Non-NULL VINs occurring in at least two distinct crashes, with that number."""
    pairs = distinct_keys(units.where(F.col("VIN").isNotNull()), ["VIN", "CRASH_ID"])
    return pairs.groupBy("VIN").agg(_count("crashes")).where(F.col("crashes") >= 2)


VIN_REPEAT_CRASHES_SQL = """
SELECT VIN, count(DISTINCT CRASH_ID) AS crashes FROM units WHERE VIN IS NOT NULL
GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
"""


def charge_text_counts_normalized(charges: DataFrame) -> DataFrame:
    """Charge counts after trimming, collapsing white space and upper-casing."""
    normalized = normalize_text("CHARGE").alias("normalized")
    return (
        charges.where(F.col("CHARGE").isNotNull())
        .groupBy(normalized)
        .agg(_count("charge_count"))
        .where(F.col("normalized") != "")
    )


CHARGE_TEXT_COUNTS_NORMALIZED_SQL = """
SELECT upper(trim(regexp_replace(CHARGE, '[\\s\\p{Z}]+', ' ', 'g'))) AS normalized, count(*) AS charge_count
FROM charges WHERE CHARGE IS NOT NULL GROUP BY 1 HAVING normalized <> ''
"""


def no_damage_property_crashes(damages: DataFrame) -> DataFrame:
    """Crashes with a damages row recording no damaged property, with all their damage rows."""
    return (
        damages.groupBy("CRASH_ID")
        .agg(_count("damage_rows"), F.bool_or(flag(no_property_damage())).alias("_none"))
        .where(F.col("_none"))
        .drop("_none")
    )


NO_DAMAGE_PROPERTY_CRASHES_SQL = """
SELECT CRASH_ID, count(*) AS damage_rows FROM damages GROUP BY CRASH_ID
HAVING bool_or(DAMAGED_PROPERTY = 'NONE' OR contains(DAMAGED_PROPERTY, 'NO DAMAGE'))
"""
