"""Clean copies of the crash extracts, with rows that refer to nothing set aside.

Exact repeats go.  What is left of an extract is split into clean rows and quarantined
rows, whose crash, unit or person does not exist; both keep their columns and values, and
the summary accounts for every row.  Persons are cleaned before charges, so charges
against a quarantined person are quarantined too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import distinct_keys
from crashlens.plans.quality import ORPHAN_RULES
from crashlens.sources.sink import fresh_dir, path_exists, store_and_reload, write_parquet
from crashlens.sources.tables import CrashTables


def clean_extracts(tables: CrashTables, folder: str, mode: str = "error") -> DataFrame:
    """Split every extract into ``<folder>/clean`` and ``<folder>/quarantined``.

    Returns one row per extract: its input, repeated, quarantined and clean rows.  The
    clean folder can be read as crash extracts again.  An existing ``folder`` is refused
    unless ``mode`` is 'overwrite'.
    """
    spark = tables.spark
    if mode != "overwrite" and path_exists(spark, folder):
        raise FileExistsError(f"{folder} exists; pass mode='overwrite' to replace its tables")
    clean: dict[str, DataFrame] = {}
    summaries = []
    for name, parent, keys in (("units", None, ()), *ORPHAN_RULES):  # parents come first
        rows = tables.table(name)
        distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        if parent is None:
            judged = distinct.withColumn("_known", F.lit(True))
        else:
            known = distinct_keys(clean[parent], list(keys)).withColumn("_known", F.lit(True))
            judged = distinct.join(known, list(keys), "left").select(*distinct.columns, "_known")
        judged = store_and_reload(judged, fresh_dir(spark, f"judged-{name}"))
        path = f"{folder}/clean/{name}.parquet"
        clean[name] = store_and_reload(judged.where("_known").select(*rows.columns), path, mode)
        write_parquet(judged.where("_known IS NULL").select(*rows.columns), f"{folder}/quarantined/{name}.parquet", mode)
        summaries.append(judged.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("input_rows"),
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_rows"),
            F.count_if(F.col("_known").isNull()).alias("quarantined_rows"),
            F.count_if(F.col("_known")).alias("clean_rows"),
        ))
    return reduce(DataFrame.unionByName, summaries)


CLEAN_EXTRACTS_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
p AS (SELECT DISTINCT *, EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = persons.CRASH_ID
                                 AND u.UNIT_NBR = persons.UNIT_NBR) AS known FROM persons),
c AS (SELECT DISTINCT *, EXISTS (SELECT 1 FROM p WHERE known AND p.CRASH_ID = charges.CRASH_ID
                                 AND p.UNIT_NBR = charges.UNIT_NBR AND p.PRSN_NBR = charges.PRSN_NBR) AS known
      FROM charges),
d AS (SELECT DISTINCT *, EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = damages.CRASH_ID) AS known FROM damages),
e AS (SELECT DISTINCT *, EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = endorsements.CRASH_ID
                                 AND u.UNIT_NBR = endorsements.UNIT_NBR) AS known FROM endorsements),
r AS (SELECT DISTINCT *, EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = restrictions.CRASH_ID
                                 AND u.UNIT_NBR = restrictions.UNIT_NBR) AS known FROM restrictions),
counted AS (
  SELECT 'units' AS table_name, (SELECT count(*) FROM units) AS input_rows, count(*) AS kept, count(*) AS clean_rows FROM u
  UNION ALL SELECT 'persons', (SELECT count(*) FROM persons), count(*), count(*) FILTER (known) FROM p
  UNION ALL SELECT 'charges', (SELECT count(*) FROM charges), count(*), count(*) FILTER (known) FROM c
  UNION ALL SELECT 'damages', (SELECT count(*) FROM damages), count(*), count(*) FILTER (known) FROM d
  UNION ALL SELECT 'endorsements', (SELECT count(*) FROM endorsements), count(*), count(*) FILTER (known) FROM e
  UNION ALL SELECT 'restrictions', (SELECT count(*) FROM restrictions), count(*), count(*) FILTER (known) FROM r
)
SELECT table_name, input_rows, input_rows - kept AS repeated_rows, kept - clean_rows AS quarantined_rows, clean_rows
FROM counted
"""
