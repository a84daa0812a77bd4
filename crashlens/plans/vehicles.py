"""Vehicles that were recorded under more than one VIN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vins(units: DataFrame, lengths: str = "17") -> DataFrame:
    """Distinct ``CRASH_ID`` and ``vin`` of units whose VIN has one of ``lengths`` ('17', '16,18').

    A VIN consists of ASCII letters and digits; outer blanks and letter case are ignored.
    """
    trimmed = units.select("CRASH_ID", F.trim("VIN").alias("vin"))
    return trimmed.where(F.col("vin").rlike(rf"\A[A-Za-z0-9]{{{lengths}}}\z")).select("CRASH_ID", F.upper("vin").alias("vin")).distinct()


def vin_typo_matches(units: DataFrame) -> DataFrame:
    """Pairs of VINs that one changed, added or missing character turns into each other.

    VINs that differ in one place are equal without it, and a VIN that lacks a character
    equals the longer one without it.  So VINs meet at what is left after taking out each
    character in turn.  To send each VIN four times only, not once per character, VINs are
    first dealt by all but about four neighbouring characters, which holds them together
    for every gap among those four.
    """
    vins = usable_vins(units, "16,18").groupBy("vin").agg(F.count("*").alias("crashes"))
    dealt = (
        vins.select("vin", "crashes", F.explode(F.array(*[F.lit(n) for n in (0, 4, 8, 12)])).alias("before"))
        .select(F.expr("concat(left(vin, before), '-', right(vin, 12 - before))").alias("frame"),
                F.struct(F.expr("substring(vin, before + 1, length(vin) - 12)").alias("part"), "crashes").alias("v"))
    )
    shared = dealt.groupBy("frame").agg(F.collect_list("v").alias("all")).where(F.size("all") > 1)
    # Grouping by the frame and more needs no second shuffle.  Gap 0 takes out nothing.
    before = F.instr("frame", F.lit("-")) - 1
    last = F.when(before == 12, F.length("v.vin")).otherwise(before + 4)
    cut = (
        shared.select("frame", F.explode("all").alias("v"))
        .select("frame", F.struct(F.expr("replace(frame, '-', v.part)").alias("vin"), "v.crashes").alias("v"))
        .select("frame", "v", F.explode(F.concat(F.array(F.lit(0)), F.sequence(before + 1, last))).alias("gap"))
        .select("frame", F.expr("concat(left(v.vin, gap - 1), substring(v.vin, gap + 1))").alias("rest"), F.struct(
            "v", "gap",  # of equal neighbours only the first counts as the added one
            F.expr("gap > 1 AND substring(v.vin, gap - 1, 1) = substring(v.vin, gap, 1)").alias("again"),
        ).alias("c"))
    )
    alike = cut.groupBy("frame", "rest").agg(F.array_sort(F.collect_list("c")).alias("all")).where(F.size("all") > 1)
    pairs = (
        alike.select("all", F.posexplode("all").alias("i", "a"))
        .select("a", F.explode(F.expr("slice(all, i + 2, size(all))")).alias("b"))
    )
    changed = (F.col("a.gap") == F.col("b.gap")) & (F.col("a.gap") > 0)
    added = (F.least("a.gap", "b.gap") == 0) & ~F.col("a.again") & ~F.col("b.again")
    return pairs.where(changed | added).select(
        F.col("a.v.vin").alias("vin_1"), F.col("b.v.vin").alias("vin_2"),
        F.col("a.v.crashes").alias("crashes_1"), F.col("b.v.crashes").alias("crashes_2"),
    )
