"""The ten analyses on a small hand-made fixture whose answers were worked out by hand.

All rows below are made up for the test.  An empty field is NULL; 'NA' is a string.
EXTRA_COL stands for columns no analysis names (it takes part in whole-row dedup).
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses
from crashlens.sources.tables import INTEGER_COLUMNS, csv_scan

UNITS = """CRASH_ID,VIN,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,VEH_HNR_FL,TOT_INJRY_CNT,DEATH_CNT,CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,CONTRIB_FACTR_P1_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,V1,SEDAN,FORD,RED,TX,Y,6,3,ALCOHOL,NA,NA,DAMAGED 5,,INSURANCE POLICY
1,V2,MOTORCYCLE,HONDA,BLK,TX,N,7,0,NA,NA,NA,DAMAGED 6,NA,INSURANCE POLICY
2,V2,MOTORCYCLE,HONDA,BLK,98,N,1,0,,,HAD BEEN DRINKING,DAMAGED 4,NO DAMAGE,INSURANCE POLICY
2,V3,POLICE MOTORCYCLE,NA,WHI,OK,N,20,2,NA,NA,NA,INVALID VALUE,NA,INSURANCE POLICY
3,,MOTORCYCLE,BMW,NA,TX,Y,5,0,NA,ALCOHOL,NA,NA,UNKNOWN,NO INSURANCE
3,V4,OTHER  (EXPLAIN IN NARRATIVE),KIA,RED,,N,4,0,NA,NA,NA,NA,NA,NA
4,V5,SEDAN,AUDI,RED,NA,N,3,1,NA,NA,NA,DAMAGED 7,NA,INSURANCE POLICY
4,V6,VAN,,BLK,TX,N,30,0,NA,NA,NA,NA,NA,NA
5,V7,TRUCK,JEEP,WHI,TX,Y,4,0,ALCOHOL,NA,NA,DAMAGED 10,NA,INSURANCE POLICY
5,V8,,JEEP,WHI,TX,N,9,,NA,NA,NA,NA,NA,NA
"""

PERSONS = """CRASH_ID,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_INJRY_SEV_ID,PRSN_AIRBAG_ID,PRSN_ETHNICITY_ID,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP,EXTRA_COL
1,DRIVER,MALE,KILLED,NOT DEPLOYED,E1,DRIVER LICENSE,TX,07030,a
1,PASSENGER,MALE,KILLED,DEPLOYED,E2,NA,TX,,b
1,PASSENGER,MALE,KILLED,DEPLOYED,E2,NA,TX,,c
1,DRIVER,FEMALE,INJURED,DEPLOYED,E1,COMMERCIAL DRIVER LIC.,TX,75001-1234,d
2,DRIVER,MALE,KILLED,NOT DEPLOYED,E1,DRIVER LICENSE,OK,07030,a
2,DRIVER,MALE,KILLED,NOT DEPLOYED,E1,DRIVER LICENSE,OK,07030,a
2,PASSENGER,MALE,KILLED,NOT DEPLOYED,OTHER,NA,NM,,b
3,DRIVER,UNKNOWN,INJURED,NA,E2,DRIVER LICENSE,LA,70112,a
4,MOTORCYCLE DRIVER,,KILLED,NOT DEPLOYED,UNKNOWN,DRIVER LICENSE,OK,73301,a
6,DRIVER,,INJURED,NA,,UNLICENSED,OK,73301,a
"""

CHARGES = """CRASH_ID,CHARGE
1,SPEEDING
1,UNSAFE SPEED
2,SPEEDING
3,SPEEDING
4,SPEEDING
4,speeding
5,SPEEDING
"""

DAMAGES = """CRASH_ID,DAMAGED_PROPERTY
1,NONE
1,POLE - NO DAMAGE
2,NONE
3,NO DAMAGE
5,NONE
"""


@pytest.fixture(scope="module")
def fx(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    frames = {}
    for name, text in (("units", UNITS), ("persons", PERSONS), ("charges", CHARGES), ("damages", DAMAGES)):
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        df = csv_scan(spark, path)
        frames[name] = df.select(
            *[F.col(c).try_cast("bigint").alias(c) if c in INTEGER_COLUMNS else F.col(c) for c in df.columns]
        )
    return frames


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_multi_male_fatality_crashes(fx):
    assert rows(analyses.multi_male_fatality_crashes(fx["persons"])) == [(1, 3)]


def test_two_wheeler_vins(fx):
    assert rows(analyses.two_wheeler_vins(fx["units"])) == [("V2",), ("V3",)]


def test_fatal_no_airbag_makes(fx):
    got = [tuple(r) for r in analyses.fatal_no_airbag_makes(fx["units"], fx["persons"]).collect()]
    assert got == [("HONDA", 3), ("FORD", 1)]


def test_licensed_hit_and_run(fx):
    assert rows(analyses.licensed_hit_and_run(fx["units"], fx["persons"])) == sorted(
        [(1, "Y", "DRIVER LICENSE", "V1"), (1, "Y", "COMMERCIAL DRIVER LIC.", "V1"), (3, "Y", "DRIVER LICENSE", None)],
        key=repr,
    )


def test_top_non_female_state(fx):
    assert rows(analyses.top_non_female_state(fx["persons"])) == [("TX", 3)]


def test_casualty_makes_3_to_5(fx):
    got = [tuple(r) for r in analyses.casualty_makes_3_to_5(fx["units"]).collect()]
    assert got == [("BMW", 5), ("AUDI", 4), ("JEEP", 4)]


def test_top_ethnicity_by_body_style(fx):
    assert rows(analyses.top_ethnicity_by_body_style(fx["units"], fx["persons"])) == sorted(
        [("MOTORCYCLE", "E1", 4, 1), ("POLICE MOTORCYCLE", "E1", 2, 1), ("SEDAN", "E1", 2, 1), ("SEDAN", "E2", 2, 1)],
        key=repr,
    )


def test_alcohol_crash_zips(fx):
    got = [tuple(r) for r in analyses.alcohol_crash_zips(fx["units"], fx["persons"]).collect()]
    assert got == [("07030", 3), ("70112", 1), ("75001-1234", 1)]


def test_insured_high_damage_crashes(fx):
    assert rows(analyses.insured_high_damage_crashes(fx["units"], fx["damages"])) == [(1,), (3,)]


def test_speeding_makes(fx):
    got = [tuple(r) for r in analyses.speeding_makes(fx["units"], fx["persons"], fx["charges"]).collect()]
    assert got == [("FORD", 4), ("HONDA", 4), ("NA", 2), ("AUDI", 1), (None, 1)]


@pytest.mark.parametrize("name", list(analyses.ANALYSES))
def test_empty_extracts_give_empty_results(spark, name):
    from crashlens.sources.tables import table_schema

    fn, inputs = analyses.ANALYSES[name]
    out = fn(*[spark.createDataFrame([], table_schema(t)) for t in inputs])
    assert out.collect() == []
