"""Patterns across crashes: linked crashes, colliding body styles, outcomes of factors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import CONTRIBUTING_FACTOR_COLUMNS, EXCLUDED_BODY_STYLES
from crashlens.operators.groups import connected
from crashlens.plans.vehicles import usable_vins


def contributing_factor_outcomes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per contributing factor its units rows, crashes and fatal crashes.

    A row counts once for a factor that several of its columns hold.  Rows are counted
    per factor and crash first, so a large crash collapses before the join.
    """
    factors = F.array_distinct(F.array(*CONTRIBUTING_FACTOR_COLUMNS))
    per_crash = (
        units.select("CRASH_ID", F.explode(factors).alias("factor")).where(F.col("factor") != "NA")
        .groupBy("factor", "CRASH_ID").agg(F.count(F.lit(1)).alias("n"))
    )
    fatal = persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID", F.lit(1).alias("fatal")).distinct()
    return (
        per_crash.join(fatal, "CRASH_ID", "left").groupBy("factor")
        .agg(F.sum("n").alias("unit_rows"), F.count(F.lit(1)).alias("crashes"), F.count("fatal").alias("fatal_crashes"))
        .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes"))
    )


CONTRIBUTING_FACTOR_OUTCOMES_SQL = """
WITH f AS (
  SELECT CRASH_ID, unnest(list_distinct([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID])) AS factor
  FROM units),
k AS (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')
SELECT factor, count(*) AS unit_rows, count(DISTINCT f.CRASH_ID) AS crashes,
       count(DISTINCT k.CRASH_ID) AS fatal_crashes,
       count(DISTINCT k.CRASH_ID) / count(DISTINCT f.CRASH_ID) AS fatal_share
FROM f LEFT JOIN k ON f.CRASH_ID = k.CRASH_ID WHERE factor <> 'NA' GROUP BY factor
"""


def body_style_collisions(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes in which two body styles meet, and in which of the two people were killed.

    Each crash is first reduced to one row per style, of which there are a few dozen at
    most, so pairs stay few however many vehicles a crash has.  Two styles meet unless
    both occur on one and the same unit only.
    """
    kept = (
        units.where(~F.col("VEH_BODY_STYL_ID").isin(*EXCLUDED_BODY_STYLES))
        .select("CRASH_ID", "UNIT_NBR", F.col("VEH_BODY_STYL_ID").alias("style")).distinct()
    )
    killed = (
        persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED")
        .select("CRASH_ID", "UNIT_NBR", F.lit(1).alias("killed")).distinct()
    )
    styles = kept.join(killed, ["CRASH_ID", "UNIT_NBR"], "left").groupBy("CRASH_ID", "style").agg(
        F.min("UNIT_NBR").alias("low"), F.max("UNIT_NBR").alias("high"), F.max("killed").alias("killed")
    )
    one, two = (styles.select("CRASH_ID", *[F.col(c).alias(f"{c}_{i}") for c in styles.columns[1:]]) for i in (1, 2))
    meet = (F.col("style_1") <= F.col("style_2")) & (
        F.least("low_1", "low_2") < F.greatest("high_1", "high_2")
    )
    return one.join(two, "CRASH_ID").where(meet).groupBy("style_1", "style_2").agg(
        F.count(F.lit(1)).alias("crashes"), F.count("killed_1").alias("killed_in_1"),
        F.count("killed_2").alias("killed_in_2"),
    )


BODY_STYLE_COLLISIONS_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID AS s FROM units
           WHERE VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')),
k AS (SELECT DISTINCT u.CRASH_ID, u.s FROM u JOIN persons p
      ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR AND p.PRSN_INJRY_SEV_ID = 'KILLED'),
m AS (SELECT DISTINCT a.CRASH_ID, a.s AS style_1, b.s AS style_2 FROM u a JOIN u b
      ON a.CRASH_ID = b.CRASH_ID AND a.UNIT_NBR <> b.UNIT_NBR AND a.s <= b.s)
SELECT style_1, style_2, count(*) AS crashes, count(x.s) AS killed_in_1, count(y.s) AS killed_in_2
FROM m LEFT JOIN k x ON m.CRASH_ID = x.CRASH_ID AND m.style_1 = x.s
       LEFT JOIN k y ON m.CRASH_ID = y.CRASH_ID AND m.style_2 = y.s
GROUP BY style_1, style_2
"""


def linked_crash_groups(units: DataFrame) -> DataFrame:
    """Crashes connected through vehicles that appear in several of them.

    Each vehicle links its crashes to the smallest of them, not to each other, so a
    vehicle in n crashes gives n - 1 links.
    """
    seen = usable_vins(units)
    shared = seen.groupBy("vin").agg(F.min("CRASH_ID").alias("first"), F.max("CRASH_ID").alias("last"))
    shared = seen.join(shared.where(F.col("first") < F.col("last")), "vin")
    labels = connected(
        shared.where(F.col("CRASH_ID") != F.col("first")).select(F.col("CRASH_ID").alias("a"), F.col("first").alias("b"))
    )
    vehicles = shared.groupBy(F.col("CRASH_ID").alias("node")).agg(F.count(F.lit(1)).alias("shared_vehicles"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_crashes"))
    return labels.join(vehicles, "node").join(sizes, "label").select(
        F.col("node").alias("CRASH_ID"), F.col("label").alias("group_id"), "group_crashes", "shared_vehicles"
    )


LINKED_CRASH_GROUPS_SQL = """
WITH RECURSIVE v AS (
  SELECT DISTINCT CRASH_ID, upper(trim(VIN)) AS vin FROM units
  WHERE regexp_full_match(trim(VIN), '[A-Za-z0-9]{17}')),
s AS (SELECT * FROM v WHERE vin IN (SELECT vin FROM v GROUP BY vin HAVING count(*) > 1)),
e AS (SELECT DISTINCT a.CRASH_ID AS x, b.CRASH_ID AS y FROM s a JOIN s b ON a.vin = b.vin),
r AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x)
SELECT x AS CRASH_ID, min(y) AS group_id, count(DISTINCT y) AS group_crashes,
       (SELECT count(*) FROM s WHERE s.CRASH_ID = x) AS shared_vehicles
FROM r GROUP BY x
"""
