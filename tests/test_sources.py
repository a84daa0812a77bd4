"""Loading crash CSVs by header name, and storing results as Parquet."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from crash_rows import data_dir
from crashlens.plans.quality import load_profile
from crashlens.sources.sink import store_and_reload, write_parquet
from crashlens.sources.tables import CrashTables, csv_scan, read_crash_csv, table_schema


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_binds_by_header_name_and_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "damages.csv")
    # Made-up rows: columns out of order, an extra column, 'NA' and blanks in values,
    # a quoted comma and doubled quotes, a value spanning two lines, and an empty field.
    _write(
        path,
        'EXTRA,DAMAGED_PROPERTY,CRASH_ID\n'
        'x, NONE ,101\n'
        'y,"FENCE, ""OLD""",102\n'
        'z,"POLE\nDOWN",NA\n'
        'w,,00103\n',
    )
    df = read_crash_csv(spark, path, "damages")
    assert dict(df.dtypes) == {"EXTRA": "string", "DAMAGED_PROPERTY": "string", "CRASH_ID": "bigint"}
    rows = sorted((r.CRASH_ID if r.CRASH_ID is not None else -1, r.DAMAGED_PROPERTY, r.EXTRA) for r in df.collect())
    assert rows == [(-1, "POLE\nDOWN", "z"), (101, " NONE ", "x"), (102, 'FENCE, "OLD"', "y"), (103, None, "w")]


def test_large_csv_without_line_breaks_in_values_is_read_by_many_tasks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "damages.csv")
    _write(path, "CRASH_ID,DAMAGED_PROPERTY\n" + "".join(f'{i},"FENCE, ""{i}"""\n' for i in range(60_000)))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        plain = read_crash_csv(spark, path, "damages")
        assert plain.rdd.getNumPartitions() > 4 and plain.distinct().count() == 60_000
        with open(path, "a", encoding="utf-8") as f:  # one value over two lines, far behind the header
            f.write('60000,"POLE\nDOWN"\n')
        broken = read_crash_csv(spark, path, "damages")
        assert broken.count() == 60_001
        assert broken.where("CRASH_ID = 60000").collect()[0].DAMAGED_PROPERTY == "POLE\nDOWN"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_csv_missing_required_column_names_it(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "charges.csv")
    _write(path, "CRASH_ID,UNIT_NBR,CHARGE,CITATION_NBR\n1,1,SPEEDING,\n")
    with pytest.raises(ValueError, match="PRSN_NBR"):
        read_crash_csv(spark, path, "charges")


def test_load_profile_counts_non_null_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "endorsements.csv")
    _write(path, "DRVR_LIC_ENDORS_ID,UNIT_NBR,CRASH_ID\nNONE,1,5\n,NA,6\nNA,2,7\n")
    df = read_crash_csv(spark, path, "endorsements")
    got = {(r.column_name, r.data_type, r.non_null_count) for r in load_profile({"endorsements": df}).collect()}
    assert got == {("DRVR_LIC_ENDORS_ID", "string", 2), ("UNIT_NBR", "bigint", 2), ("CRASH_ID", "bigint", 3)}


def test_parquet_tables_round_trip(spark):
    units = CrashTables(spark, data_dir("odd")).units
    assert units.schema == table_schema("units")
    target = os.path.join(tempfile.mkdtemp(prefix="sink-"), "units")
    back = store_and_reload(units, target)
    assert back.schema == units.schema
    assert back.exceptAll(units).count() == 0 and units.exceptAll(back).count() == 0


def test_sink_refuses_existing_folder_unless_overwrite(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="sink-"), "out")
    first = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    write_parquet(first, target)
    with pytest.raises(AnalysisException):
        write_parquet(spark.createDataFrame([(2, "b")], "k long, v string"), target)
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, "a"), (1, "a")]
    write_parquet(spark.createDataFrame([(3, "c")], "k long, v string"), target, "overwrite")
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(3, "c")]
    with pytest.raises(ValueError):
        write_parquet(first, target, "append")


def test_csv_scan_can_infer_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    _write(path, "CRASH_ID,DRVR_ZIP\n1,07030\n2,75001\n")
    assert dict(csv_scan(spark, path).dtypes) == {"CRASH_ID": "string", "DRVR_ZIP": "string"}
    inferred = csv_scan(spark, path, infer_schema=True)
    assert dict(inferred.dtypes)["CRASH_ID"] == "int"
    assert sorted(r.DRVR_ZIP for r in inferred.collect()) == [7030, 75001]


def test_report_over_csv_extracts_equals_parquet(spark):
    from crashlens.plans import report

    folder = tempfile.mkdtemp(prefix="csv-")
    parquet = CrashTables(spark, data_dir("odd"))
    for t in ("units", "persons", "charges", "damages"):
        parquet.table(t).write.options(header="true", escape='"', nullValue="", ignoreLeadingWhiteSpace="false",
                                       ignoreTrailingWhiteSpace="false").csv(os.path.join(folder, f"{t}.csv"))
    from_csv = report.crash_report(CrashTables(spark, folder, fmt="csv"), tempfile.mkdtemp(prefix="rep-"))
    from_parquet = report.crash_report(parquet, tempfile.mkdtemp(prefix="rep-"))
    assert sorted(tuple(r) for r in from_csv.collect()) == sorted(tuple(r) for r in from_parquet.collect())
