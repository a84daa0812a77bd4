"""Clean extracts can be cleaned again; redeliveries replace whole crashes and survive a stop."""

import os
import tempfile

import pytest

from crash_rows import data_dir
from crashlens.plans.cleaning import clean_extracts
from crashlens.sources.redelivery import current_version, merge_redelivery, store_version
from crashlens.sources.tables import CRASH_TABLES, CrashTables


def test_clean_extracts_are_clean_and_complete(spark):
    tables = CrashTables(spark, data_dir("odd"))
    folder = f"{tempfile.mkdtemp(prefix='clean-')}/out"
    first = {r.table_name: r for r in clean_extracts(tables, folder).collect()}
    assert set(first) == set(CRASH_TABLES)
    assert sum(r.quarantined_rows for r in first.values()) and sum(r.repeated_rows for r in first.values())
    for name in CRASH_TABLES:
        clean = spark.read.parquet(f"{folder}/clean/{name}.parquet")
        both = clean.unionByName(spark.read.parquet(f"{folder}/quarantined/{name}.parquet"))
        assert clean.schema == tables.table(name).schema
        assert both.exceptAll(tables.table(name).distinct()).isEmpty() and both.count() == tables.table(name).distinct().count()
    again = clean_extracts(CrashTables(spark, f"{folder}/clean"), f"{folder}-again").collect()
    assert all(r.repeated_rows == r.quarantined_rows == 0 and r.clean_rows == first[r.table_name].clean_rows for r in again)
    with pytest.raises(FileExistsError):
        clean_extracts(tables, folder)
    assert {tuple(r) for r in clean_extracts(tables, folder, "overwrite").collect()} == {tuple(r) for r in first.values()}


def test_redelivery_replaces_whole_crashes(spark):
    table = f"{tempfile.mkdtemp(prefix='stored-')}/persons"
    schema = "CRASH_ID long, PRSN_NBR long, PRSN_INJRY_SEV_ID string"
    stored = [(1, 1, "KILLED"), (1, 2, "NA"), (2, 1, "NA"), (2, 1, "NA"), (None, 1, "NA")]
    store_version(spark.createDataFrame(stored, schema), table)
    fresh = spark.createDataFrame([(1, 1, "UNKNOWN"), (3, 1, None), (3, 1, None), (None, 2, "NA")], schema)
    want = sorted([(1, 1, "UNKNOWN"), (2, 1, "NA"), (2, 1, "NA"), (3, 1, None), (3, 1, None), (None, 2, "NA")], key=repr)

    def rows():
        return sorted((tuple(r) for r in current_version(spark, table).collect()), key=repr)

    # A merge that stopped half-way left a version without its completion marker.
    spark.createDataFrame(stored[:1], schema).write.parquet(f"{table}/version=2")
    os.remove(f"{table}/version=2/_SUCCESS")
    assert rows() == sorted(stored, key=repr)
    for _ in range(2):
        merge_redelivery(table, fresh)
        assert rows() == want
    with pytest.raises(FileNotFoundError):
        current_version(spark, f"{table}-missing")
