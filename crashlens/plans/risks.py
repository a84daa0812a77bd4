"""What goes with deaths in crashes: adjusted risk factors, unusual makes, recurring combinations."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from crashlens.functions.predicates import CONTRIBUTING_FACTOR_COLUMNS
from crashlens.sources.sink import fresh_dir, store_and_reload

RISK_FACTORS = ("PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "age_band")
NO_SEVERITY = ("NA", "UNKNOWN")
NEGLIGIBLE = 1e-12


def _newton_sums(profiles: DataFrame, places: dict, effects: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature of the log-likelihood at ``effects``, summed over all profiles."""
    size = len(effects)

    def sums(batches):
        loss, slope, bend = 0.0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            on = np.zeros((len(batch), size))
            on[:, -1] = 1  # the base
            for factor in RISK_FACTORS:
                levels = [places[factor, None if pd.isna(v) else v] for v in batch[factor]]
                on[np.arange(len(batch)), levels] = 1
            n, killed = batch["persons"].to_numpy(float), batch["killed"].to_numpy(float)
            score = on @ effects
            chance = 1 / (1 + np.exp(-score))
            loss += float((n * np.logaddexp(0, score) - killed * score).sum())
            slope += on.T @ (n * chance - killed)
            bend += on.T @ (on * (n * chance * (1 - chance))[:, None])
        values = np.concatenate([[loss], slope, bend.ravel()])
        yield pd.DataFrame({"i": np.arange(len(values)), "value": values})

    found = profiles.mapInPandas(sums, "i long, value double").groupBy("i").agg(F.sum("value").alias("value")).toPandas()
    total = found.sort_values("i")["value"].to_numpy()
    return total[0], total[1 : size + 1], total[size + 1 :].reshape(size, size)


def fitted_effects(profiles: DataFrame, places: dict, base: float) -> np.ndarray:
    """The effects with the smallest penalised loss, by Newton's method; the last one is the base.

    Every step is one pass over the profiles; a step that makes things worse is halved.
    """
    penalty = np.append(np.ones(len(places)), 0.0)
    effects, step, best = np.append(np.zeros(len(places)), base), np.zeros(len(places) + 1), math.inf
    for _ in range(100):
        loss, slope, bend = _newton_sums(profiles, places, effects + step)
        loss += float((penalty * (effects + step) ** 2).sum()) / 2
        if loss > best + 1e-9 * abs(best):
            step = step / 2
            continue
        effects, best = effects + step, loss
        step = -np.linalg.solve(bend + np.diag(penalty), slope + penalty * effects)
        if np.abs(step).max() < 1e-9:
            break
    return effects + step


def fatality_risk_factors(persons: DataFrame) -> DataFrame:
    """Odds of being killed per level of each factor, adjusted for the other factors.

    A penalised logistic regression over distinct persons rows of known severity.  Persons
    who agree in all factors are counted together first, so the regression works on as
    many rows as there are combinations of codes.
    """
    spark = persons.sparkSession
    known = persons.where(F.col("PRSN_INJRY_SEV_ID").isNotNull() & ~F.col("PRSN_INJRY_SEV_ID").isin(*NO_SEVERITY)).distinct()
    age_band = (F.col("PRSN_AGE") - F.pmod("PRSN_AGE", F.lit(10))).cast("string")
    profiles = store_and_reload(
        known.withColumn("age_band", age_band).groupBy(*RISK_FACTORS)
        .agg(F.count("*").alias("persons"), F.count_if(F.col("PRSN_INJRY_SEV_ID") == "KILLED").alias("killed")),
        fresh_dir(spark, "person-profiles"),
    )
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in RISK_FACTORS]))
    levels = (
        profiles.select(cells.alias("c"), "persons", "killed").groupBy("c")
        .agg(F.sum("persons").alias("persons"), F.sum("killed").alias("killed"))
        .select("c.factor", "c.level", "persons", "killed").collect()  # one row per code
    )
    persons_all, killed_all = (sum(r[c] for r in levels if r.factor == RISK_FACTORS[0]) for c in ("persons", "killed"))
    effects = np.zeros(len(levels) + 1)
    if 0 < killed_all < persons_all:
        places = {(r.factor, r.level): i for i, r in enumerate(levels)}
        effects = fitted_effects(profiles, places, math.log(killed_all / (persons_all - killed_all)))
    rows = [(*r, float(math.exp(e))) for r, e in zip(levels, effects)]
    return spark.createDataFrame(rows, "factor string, level string, persons long, killed long, odds_ratio double")


def _continued_fraction(a: float, b: float, x: float) -> float:
    """The fraction that expands the incomplete beta function, from the front (Lentz's method)."""
    tiny = 1e-300
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1) or tiny)
    value = d
    for m in range(1, 100_000):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            d = 1 / (1 + term * d or tiny)
            c = 1 + term / c or tiny
            value *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return value


def at_least(successes: int, trials: int, chance: float) -> float:
    """The probability of ``successes`` or more in independent ``trials``."""
    if successes <= 0 or chance >= 1:
        return 1.0
    if chance <= 0:
        return 0.0
    a, b = float(successes), float(trials - successes + 1)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(chance) + b * math.log1p(-chance))
    if chance < (a + 1) / (a + b + 2):
        return front * _continued_fraction(a, b, chance) / a
    return 1 - front * _continued_fraction(b, a, 1 - chance) / b


@F.pandas_udf(DoubleType())
def _at_least(successes: pd.Series, trials: pd.Series, chance: pd.Series) -> pd.Series:
    return pd.Series([at_least(int(k), int(n), p) for k, n, p in zip(successes, trials, chance)], dtype="float64")


def unusual_make_risks(units: DataFrame, persons: DataFrame, max_rate: float = 0.05) -> DataFrame:
    """Makes in whose vehicles people are killed more often than chance explains.

    ``max_rate`` bounds the share of false alarms among the makes called unusual
    (Benjamini and Hochberg's procedure).
    """
    killed = persons.where(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID", "UNIT_NBR").distinct()
    makes = (
        units.where(F.col("VEH_MAKE_ID") != "NA").select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID").distinct()
        .join(killed.withColumn("fatal", F.lit(1)), ["CRASH_ID", "UNIT_NBR"], "left")
        .groupBy("VEH_MAKE_ID").agg(F.count("*").alias("units"), F.count("fatal").alias("fatal_units"))
    )
    # From here on there is one row per make.
    everything = Window.partitionBy()
    share = F.sum("fatal_units").over(everything) / F.sum("units").over(everything)
    tested = makes.withColumn("share", share).withColumn("p", _at_least("fatal_units", "units", "share"))
    rising = Window.orderBy("p", "VEH_MAKE_ID")
    scaled = tested.withColumn("scaled", F.col("p") * F.count("*").over(everything) / F.row_number().over(rising))
    q = F.least(F.lit(1.0), F.min("scaled").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    shown = lambda c: F.when(F.col(c) < NEGLIGIBLE, 0.0).otherwise(F.col(c))
    return scaled.withColumn("q", q).select(
        "VEH_MAKE_ID", "units", "fatal_units", (F.col("units") * F.col("share")).alias("expected"),
        shown("p").alias("p_value"), shown("q").alias("q_value"), (F.col("q") <= max_rate).alias("unusual"),
    )


def crash_items(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct ``CRASH_ID`` and ``item``: the factors, charges and injuries of each crash."""
    def items(table: DataFrame, kind: str, value: Column) -> DataFrame:
        found = table.select("CRASH_ID", value.alias("value")).where(F.col("value") != "NA")
        return found.select("CRASH_ID", F.concat(F.lit(f"{kind}: "), "value").alias("item"))

    return reduce(DataFrame.union, [
        items(units, "FACTOR", F.explode(F.array(*CONTRIBUTING_FACTOR_COLUMNS))),
        items(charges, "CHARGE", F.col("CHARGE")),
        items(persons, "INJURY", F.col("PRSN_INJRY_SEV_ID")),
    ]).distinct()


def factor_combinations(units: DataFrame, persons: DataFrame, charges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of two or more items that occur together in at least ``min_share`` of all crashes.

    Items that are too rare alone are left out before a crash's items are gathered, so a
    crash with thousands of different charges stays small.  ``lift`` tells how much more
    often a set occurs than if its items were independent.
    """
    spark = units.sparkSession
    items = store_and_reload(crash_items(units, persons, charges), fresh_dir(spark, "crash-items"))
    n = items.select("CRASH_ID").distinct().count()
    often = F.col("crashes") / F.lit(max(n, 1)) >= min_share
    single = items.groupBy("item").agg(F.count("*").alias("crashes")).where(often)
    single = store_and_reload(single, fresh_dir(spark, "frequent-items"))
    baskets = items.join(single, "item").groupBy("CRASH_ID").agg(F.collect_list("item").alias("items")).select("items")
    baskets = store_and_reload(baskets, fresh_dir(spark, "baskets"))
    # The miner rounds its threshold up; a hair less keeps sets that meet the share exactly.
    least = min_share * n / max(baskets.count(), 1) * (1 - 1e-9)
    sets = FPGrowth(itemsCol="items", minSupport=min(least, 1.0)).fit(baskets).freqItemsets if n else None
    if sets is None:
        sets = baskets.withColumn("freq", F.lit(0).cast("bigint"))
    sets = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias("crashes")).where(often)
    alone = single.select("item", (F.col("crashes") / F.lit(max(n, 1))).alias("alone"))
    expected = sets.select("items", "crashes", F.explode("items").alias("item")).join(alone, "item")
    return expected.groupBy("items", "crashes").agg(F.product("alone").alias("expected")).select(
        "items", "crashes", (F.col("crashes") / F.lit(max(n, 1))).alias("share"),
        (F.col("crashes") / F.lit(max(n, 1)) / F.col("expected")).alias("lift"),
    )
