"""Crash extracts: column definitions, typed loading from Parquet or headered CSV.

A crash is reported in six extracts that share ``CRASH_ID``: ``units`` (vehicles and
other units), ``persons`` (primary persons), ``charges``, ``damages`` (property other
than vehicles), ``endorsements`` and ``restrictions`` (licence details of unit
drivers).  Coded fields are text labels; ``NA`` is an ordinary string, distinct from
NULL, and no value is trimmed or case-folded on load, because every analysis decides
for itself which sentinels and variants it excludes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-number columns; every other column is text.
INTEGER_COLUMNS = (
    "CRASH_ID",
    "UNIT_NBR",
    "PRSN_NBR",
    "VEH_MOD_YEAR",
    "PRSN_AGE",
    "TOT_INJRY_CNT",
    "DEATH_CNT",
)

# Columns each extract must carry, in their usual order.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "units": (
        "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL",
        "VEH_LIC_STATE_ID", "VIN", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID",
        "VEH_MOD_ID", "VEH_BODY_STYL_ID", "OWNR_ZIP", "FIN_RESP_TYPE_ID",
        "VEH_DMAG_AREA_1_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_AREA_2_ID",
        "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID",
        "CONTRIB_FACTR_P1_ID", "TOT_INJRY_CNT", "DEATH_CNT",
    ),
    "persons": (
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID",
        "PRSN_INJRY_SEV_ID", "PRSN_AGE", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID",
        "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID",
        "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP", "TOT_INJRY_CNT", "DEATH_CNT",
    ),
    "charges": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
    "endorsements": ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_ENDORS_ID"),
    "restrictions": ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID"),
}

CRASH_TABLES = tuple(TABLE_COLUMNS)

# The four extracts the crash analyses read.
ANALYSIS_TABLES = ("units", "persons", "charges", "damages")


def column_type(name: str) -> T.DataType:
    return T.LongType() if name in INTEGER_COLUMNS else T.StringType()


def table_schema(table: str) -> T.StructType:
    """Spark schema of an extract, for readers that need one up front (streams)."""
    return T.StructType([T.StructField(c, column_type(c), True) for c in TABLE_COLUMNS[table]])


def lenient_bigint(col: Column | str) -> Column:
    """Text to bigint; anything that is not a whole number (such as 'NA') becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("bigint")


def check_columns(df: DataFrame, table: str) -> None:
    missing = [c for c in TABLE_COLUMNS[table] if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required column(s) {', '.join(missing)}")


def type_columns(df: DataFrame, table: str) -> DataFrame:
    """Bind by name: required columns get their declared type, extra columns are kept."""
    check_columns(df, table)
    out = []
    for name, dtype in df.dtypes:
        if name in INTEGER_COLUMNS and dtype != "bigint":
            out.append(lenient_bigint(name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


# Options for headered crash CSVs: all fields read as text (no inference pass), NULL as
# an empty field, blanks kept, quotes doubled inside quoted fields.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def has_records_over_lines(spark: SparkSession, path: str, quote: str = '"') -> bool:
    """Whether a quoted value in the CSV files under ``path`` may hold a line break.

    The first line of such a record has an odd number of quotes, since quotes inside a
    value are doubled.  The lines are searched in parallel, without parsing them.
    """
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit(quote), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def csv_scan(
    spark: SparkSession, path: str, infer_schema: bool = False, options: dict[str, str] | None = None
) -> DataFrame:
    """Read any headered CSV, columns named by the header.

    By default every field is text; ``infer_schema`` adds Spark's inference pass, which
    reads the data twice and may turn codes such as ZIPs with leading zeros into numbers.

    Where every record is one line, many tasks share a large file.  Files with a line
    break inside a value are read by one task each.  Which of the two holds is found out
    by :func:`has_records_over_lines`; give the option ``multiLine`` to save that search.
    """
    chosen = {**CSV_READ_OPTIONS, "inferSchema": str(infer_schema).lower(), **(options or {})}
    if "multiline" not in {name.lower() for name in chosen}:
        chosen["multiLine"] = str(has_records_over_lines(spark, path, chosen["quote"])).lower()
    return spark.read.options(**chosen).csv(path)


def read_crash_csv(
    spark: SparkSession, path: str, table: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Read one headered crash CSV, binding columns by header name with no inference pass.

    Integer columns are cast by name, malformed values becoming NULL; every other column
    stays text exactly as written.  A missing required column fails with its name.
    """
    return type_columns(csv_scan(spark, path, options=options), table)


def read_crash_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    return type_columns(spark.read.parquet(path), table)


class CrashTables:
    """The crash extracts under one folder, as ``<root>/<table>.<fmt>``.

    Each extract is defined once per instance and shared by every analysis that uses
    it, so a batch report parses each input once.  Parquet inputs are read lazily with
    column pruning and pushed filters per analysis.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        csv_options: dict[str, str] | None = None,
    ):
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unsupported format {fmt!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.csv_options = csv_options
        self._frames: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.{self.fmt}"

    def table(self, table: str) -> DataFrame:
        if table not in TABLE_COLUMNS:
            raise KeyError(f"unknown crash table {table!r}")
        if table not in self._frames:
            if self.fmt == "csv":
                df = read_crash_csv(self.spark, self.path(table), table, self.csv_options)
            else:
                df = read_crash_parquet(self.spark, self.path(table), table)
            self._frames[table] = df
        return self._frames[table]

    @property
    def units(self) -> DataFrame:
        return self.table("units")

    @property
    def persons(self) -> DataFrame:
        return self.table("persons")

    @property
    def charges(self) -> DataFrame:
        return self.table("charges")

    @property
    def damages(self) -> DataFrame:
        return self.table("damages")

    @property
    def endorsements(self) -> DataFrame:
        return self.table("endorsements")

    @property
    def restrictions(self) -> DataFrame:
        return self.table("restrictions")

    @property
    def crashes(self) -> DataFrame:
        """The crash list: date, time, place and first severity of every crash (Parquet)."""
        return self.spark.read.parquet(f"{self.root}/crashes.parquet")
