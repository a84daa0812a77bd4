"""When crashes happen: hours of the week, months per county, and drifting codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.predicates import ALCOHOL_WORDS, CONTRIBUTING_FACTOR_COLUMNS, contains_any
from crashlens.sources.sink import write_parquet

CLOCK_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def fatal_crashes(persons: DataFrame) -> DataFrame:
    """``CRASH_ID`` of every crash with a killed person, once."""
    return persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID").distinct()


def crash_hours(crashes: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """All, alcohol-related and fatal crashes per weekday (1 is Monday) and hour.

    Crashes without a date are left out; those without a readable time have the hour NULL.
    """
    alcohol = units.where(contains_any(CONTRIBUTING_FACTOR_COLUMNS, ALCOHOL_WORDS)).select("CRASH_ID").distinct()
    return (
        crashes.where(F.col("CRASH_DATE").isNotNull())
        .select(
            "CRASH_ID", (F.weekday("CRASH_DATE") + 1).alias("weekday"),
            F.when(F.col("CRASH_TIME").rlike(CLOCK_TIME), F.substring("CRASH_TIME", 1, 2).cast("int")).alias("hour"),
        )
        .join(alcohol.withColumn("alcohol", F.lit(1)), "CRASH_ID", "left")
        .join(fatal_crashes(persons).withColumn("fatal", F.lit(1)), "CRASH_ID", "left")
        .groupBy("weekday", "hour")
        .agg(F.count("*").alias("crashes"), F.count("alcohol").alias("alcohol_crashes"), F.count("fatal").alias("fatal_crashes"))
    )


CRASH_HOURS_SQL = """
SELECT isodow(CRASH_DATE) AS weekday,
       CASE WHEN regexp_full_match(CRASH_TIME, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN CAST(CRASH_TIME[1:2] AS INT) END AS hour,
       count(*) AS crashes,
       count(*) FILTER (CRASH_ID IN (
         SELECT CRASH_ID FROM units WHERE concat_ws('|', CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID)
         SIMILAR TO '(.|\n)*(ALCOHOL|DRINKING)(.|\n)*')) AS alcohol_crashes,
       count(*) FILTER (CRASH_ID IN (SELECT CRASH_ID FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED')) AS fatal_crashes
FROM crashes WHERE CRASH_DATE IS NOT NULL GROUP BY ALL
"""


def county_name(county: Column) -> Column:
    """A county without outer blanks and in capitals; 'UNKNOWN' if none is recorded."""
    name = F.upper(F.trim(county))
    return F.when(name.isin("NA", ""), "UNKNOWN").otherwise(F.coalesce(name, F.lit("UNKNOWN")))


def county_month_report(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes and killed persons per county and month, with twelve-month totals and last year's crashes.

    A person counts as killed once, however often a row says so.
    """
    killed = (
        persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct()
        .groupBy("CRASH_ID").agg(F.count("*").alias("killed"))
    )
    months = (
        crashes.where(F.col("CRASH_DATE").isNotNull())
        .select("CRASH_ID", county_name(F.col("COUNTY_ID")).alias("county"), F.trunc("CRASH_DATE", "month").alias("month"))
        .join(killed, "CRASH_ID", "left").groupBy("county", "month")
        .agg(F.count("*").alias("crashes"), F.coalesce(F.sum("killed"), F.lit(0)).alias("killed"))
    )
    # Months are numbered, so a range of numbers also passes over months without crashes.
    by_month = Window.partitionBy("county").orderBy(F.year("month") * 12 + F.month("month"))
    year_to_date, year_ago = by_month.rangeBetween(-11, 0), by_month.rangeBetween(-12, -12)
    return months.withColumns({
        "crashes_12m": F.sum("crashes").over(year_to_date), "killed_12m": F.sum("killed").over(year_to_date),
        "crashes_year_ago": F.coalesce(F.sum("crashes").over(year_ago), F.lit(0)),
    })


def store_county_months(report: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Store the county report with one folder per year, and return its rows as stored."""
    write_parquet(report.withColumn("year", F.year("month")), path, mode, ["year"])
    return report.sparkSession.read.parquet(path).select(*report.columns)


COUNTY_MONTH_REPORT_SQL = """
WITH k AS (SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR)) AS killed FROM persons
           WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY CRASH_ID),
m AS (SELECT CASE WHEN COUNTY_ID IS NULL OR upper(trim(COUNTY_ID)) IN ('NA', '') THEN 'UNKNOWN'
             ELSE upper(trim(COUNTY_ID)) END AS county, CAST(date_trunc('month', CRASH_DATE) AS DATE) AS month,
             count(*) AS crashes, coalesce(sum(killed), 0) AS killed
      FROM crashes LEFT JOIN k USING (CRASH_ID) WHERE CRASH_DATE IS NOT NULL GROUP BY ALL)
SELECT a.*, sum(b.crashes) FILTER (b.month > a.month - INTERVAL 12 MONTH) AS crashes_12m,
       sum(b.killed) FILTER (b.month > a.month - INTERVAL 12 MONTH) AS killed_12m,
       coalesce(sum(b.crashes) FILTER (b.month = a.month - INTERVAL 12 MONTH), 0) AS crashes_year_ago
FROM m a JOIN m b ON a.county = b.county AND b.month BETWEEN a.month - INTERVAL 12 MONTH AND a.month
GROUP BY a.county, a.month, a.crashes, a.killed
"""


def _values_per_year(table: DataFrame, name: str, years: DataFrame) -> DataFrame:
    """Rows of ``table`` per text column, value and year of the crash.

    A row's texts meet its crash as one text, which is half as large as separate columns.
    For that, backslashes and separators inside ``value`` are written as ``\\e`` and ``\\s``.
    """
    texts = [c for c, kind in table.dtypes if kind == "string"]
    between, missing = "\x1f", "\\n"

    def written(c: str) -> Column:
        plain = F.replace(F.replace(F.col(c), F.lit("\\"), F.lit("\\e")), F.lit(between), F.lit("\\s"))
        return F.coalesce(plain, F.lit(missing))

    row = F.concat_ws(between, *[written(c) for c in texts]).alias("row")
    value = F.when(F.col("text") != missing, F.col("text")).alias("value")
    return (
        table.select("CRASH_ID", row).join(years, "CRASH_ID")
        .select("year", F.posexplode(F.split("row", between)).alias("i", "text"))
        .select("year", F.array(*[F.lit(c) for c in texts])[F.col("i")].alias("column_name"), value)
        .groupBy(F.lit(name).alias("table_name"), "column_name", "value", "year").agg(F.count("*").alias("n"))
    )


def yearly_code_drift(crashes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """How far each text column's mix of values moved from one year to the next, 0 to 1.

    Every count enters twice, as its own year's and as the next year's earlier one, so
    one grouping by value compares all years at once.
    """
    years = crashes.where(F.col("CRASH_DATE").isNotNull()).select("CRASH_ID", F.year("CRASH_DATE").alias("year"))
    keys = ["table_name", "column_name", "year"]
    counts = None
    for name, table in tables.items():
        found = _values_per_year(table, name, years)
        counts = found if counts is None else counts.union(found)
    none = F.lit(0).cast("bigint")
    twice = F.explode(F.array(
        F.struct("year", F.col("n").alias("now"), none.alias("before")),
        F.struct((F.col("year") + 1).alias("year"), none.alias("now"), F.col("n").alias("before")),
    ))
    paired = (
        counts.select("table_name", "column_name", "value", twice.alias("t")).groupBy("table_name", "column_name", "value", "t.year")
        .agg(F.sum("t.now").alias("now"), F.sum("t.before").alias("before"))
    )
    totals = paired.groupBy(*keys).agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
    both = totals.where((F.col("all_now") > 0) & (F.col("all_before") > 0))
    moved = F.abs(F.col("now") / F.col("all_now") - F.col("before") / F.col("all_before"))
    return paired.join(both, keys).groupBy(*keys).agg(
        (F.sum(moved) / 2).alias("drift"),
        F.count_if(F.col("value").isNotNull() & (F.col("before") == 0)).alias("new_values"),
        F.count_if(F.col("value").isNotNull() & (F.col("now") == 0)).alias("lost_values"),
    )


def _drift_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, value, year, count(*) AS n
FROM (SELECT year(CRASH_DATE) AS year, {table}.* FROM {table} JOIN crashes USING (CRASH_ID) WHERE CRASH_DATE IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(lambda c: c NOT IN (
  'year', 'CRASH_ID', 'UNIT_NBR', 'PRSN_NBR', 'VEH_MOD_YEAR', 'PRSN_AGE', 'TOT_INJRY_CNT', 'DEATH_CNT'))))
GROUP BY ALL"""


YEARLY_CODE_DRIFT_SQL = f"""
WITH c AS ({_drift_sql('units')} UNION ALL {_drift_sql('persons')}),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY table_name, column_name, year) AS share FROM c),
y AS (SELECT DISTINCT a.table_name, a.column_name, a.year FROM s a JOIN s b
      ON a.table_name = b.table_name AND a.column_name = b.column_name AND b.year = a.year - 1),
v AS (SELECT DISTINCT y.*, s.value FROM y JOIN s ON s.table_name = y.table_name AND s.column_name = y.column_name
      AND s.year IN (y.year, y.year - 1))
SELECT v.table_name, v.column_name, v.year, sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS drift,
       count(v.value) FILTER (b.n IS NULL) AS new_values, count(v.value) FILTER (a.n IS NULL) AS lost_values
FROM v LEFT JOIN s a ON a.table_name = v.table_name AND a.column_name = v.column_name AND a.year = v.year
                    AND a.value IS NOT DISTINCT FROM v.value
       LEFT JOIN s b ON b.table_name = v.table_name AND b.column_name = v.column_name AND b.year = v.year - 1
                    AND b.value IS NOT DISTINCT FROM v.value
GROUP BY v.table_name, v.column_name, v.year
"""
