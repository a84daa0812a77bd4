"""Data-quality checks on the crash extracts: orphans, repeats, conflicts, sentinels.

The extracts are delivered as they were typed: rows repeat, persons are restated
with another severity, rows refer to units or persons missing from their parent
extract, and text carries 'NA', NULL and padding.  These jobs measure that, and
produce a persons table without exact repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import distinct_keys
from crashlens.sources.tables import TABLE_COLUMNS

# Which parent each child extract refers to, and by which key.
ORPHAN_RULES = (
    ("persons", "units", ("CRASH_ID", "UNIT_NBR")),
    ("charges", "persons", ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")),
    ("damages", "units", ("CRASH_ID",)),
    ("endorsements", "units", ("CRASH_ID", "UNIT_NBR")),
    ("restrictions", "units", ("CRASH_ID", "UNIT_NBR")),
)


def orphan_rows(child: DataFrame, parent: DataFrame, keys, table_name: str) -> DataFrame:
    """One row: rows of ``child`` whose key has no ``parent`` row, and their crashes.

    The child is counted per key before the anti-join, so repeated rows and hot keys
    collapse in the map tasks; the parent contributes its distinct keys.
    """
    keys = list(keys)
    counted = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    missing = counted.join(distinct_keys(parent, keys), keys, "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_distinct("CRASH_ID").alias("orphan_crashes"),
    ).select(F.lit(table_name).alias("table_name"), "orphan_rows", "orphan_crashes")


def orphan_crash_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and crashes of each child extract; all five always present."""
    parts = [orphan_rows(tables[c], tables[p], k, c) for c, p, k in ORPHAN_RULES]
    return reduce(DataFrame.unionByName, parts)


ORPHAN_CRASH_ROWS_SQL = """
SELECT 'persons' AS table_name, count(*) AS orphan_rows, count(DISTINCT CRASH_ID) AS orphan_crashes
FROM persons p WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
UNION ALL
SELECT 'charges', count(*), count(DISTINCT CRASH_ID)
FROM charges c WHERE NOT EXISTS (SELECT 1 FROM persons p WHERE p.CRASH_ID = c.CRASH_ID
                                 AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR)
UNION ALL
SELECT 'damages', count(*), count(DISTINCT CRASH_ID)
FROM damages d WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = d.CRASH_ID)
UNION ALL
SELECT 'endorsements', count(*), count(DISTINCT CRASH_ID)
FROM endorsements e WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = e.CRASH_ID AND u.UNIT_NBR = e.UNIT_NBR)
UNION ALL
SELECT 'restrictions', count(*), count(DISTINCT CRASH_ID)
FROM restrictions r WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = r.CRASH_ID AND u.UNIT_NBR = r.UNIT_NBR)
"""


def crashes_without_persons(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes that have units rows but no persons row at all."""
    return distinct_keys(units, ["CRASH_ID"]).join(distinct_keys(persons, ["CRASH_ID"]), "CRASH_ID", "left_anti")


CRASHES_WITHOUT_PERSONS_SQL = """
SELECT DISTINCT CRASH_ID FROM units WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM persons)
"""


def persons_dedup(persons: DataFrame) -> DataFrame:
    """Persons without rows that repeat another row in every column (NULL equals NULL)."""
    return persons.dropDuplicates()


PERSONS_DEDUP_SQL = "SELECT DISTINCT * FROM persons"

PERSON_KEY = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]


def person_key_conflicts(persons: DataFrame) -> DataFrame:
    """Person keys that occur with more than one distinct set of values.

    ``versions`` counts distinct rows of the key, ``row_count`` all its rows and
    ``severities`` its distinct non-NULL injury severities (a set drawn from the small
    severity vocabulary, so collecting it per key stays bounded and needs no extra
    distinct-aggregation stage).
    """
    # Dealt by person key once, the rows need no further shuffle for either grouping.
    versions = persons.repartition(*PERSON_KEY).groupBy(*persons.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*PERSON_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_n").alias("row_count"),
            F.size(F.collect_set("PRSN_INJRY_SEV_ID")).cast("bigint").alias("severities"),
        )
        .where(F.col("versions") >= 2)
    )


PERSON_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM persons GROUP BY ALL)
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS versions, CAST(sum(n) AS BIGINT) AS row_count,
       count(DISTINCT PRSN_INJRY_SEV_ID) AS severities
FROM d GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR HAVING count(*) >= 2
"""


def sentinel_profile_of(df: DataFrame, table_name: str) -> DataFrame:
    """Per text column: rows, NULLs, exact 'NA' values and values padded with a blank."""
    text_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    metrics = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(text_cols):
        v = F.col(c)
        metrics += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(v == "NA").alias(f"a{i}"),
            F.count_if(v.startswith(" ") | v.endswith(" ")).alias(f"p{i}"),
        ]
    wide = df.agg(*metrics)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("nulls"),
            F.col(f"a{i}").alias("na_values"),
            F.col(f"p{i}").alias("padded_values"),
        )
        for i, c in enumerate(text_cols)
    ]
    return wide.select(F.col("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "rows", "e.nulls", "e.na_values", "e.padded_values"
    )


def sentinel_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Sentinel counts for every text column of every given extract."""
    return reduce(DataFrame.unionByName, [sentinel_profile_of(df, name) for name, df in tables.items()])


def _sentinel_sql() -> str:
    parts = []
    for table, cols in TABLE_COLUMNS.items():
        for c in cols:
            if c in ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "VEH_MOD_YEAR", "PRSN_AGE", "TOT_INJRY_CNT", "DEATH_CNT"):
                continue
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                f"count(*) FILTER (WHERE {c} = 'NA') AS na_values, "
                f"count(*) FILTER (WHERE starts_with({c}, ' ') OR ends_with({c}, ' ')) AS padded_values "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


SENTINEL_PROFILE_SQL = _sentinel_sql()


def load_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loaded extract and column: its type ('bigint' or 'string') and non-NULL values."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
        entries = [
            F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"c{i}").alias("non_null_count"))
            for i, (c, t) in enumerate(df.dtypes)
        ]
        parts.append(
            counts.select(F.explode(F.array(*entries)).alias("e")).select(
                F.lit(name).alias("table_name"), "e.column_name", "e.data_type", "e.non_null_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)
