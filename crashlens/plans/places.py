"""Places where crashes cluster."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.groups import connected
from crashlens.plans.trends import fatal_crashes
from crashlens.sources.sink import fresh_dir, store_and_reload

EARTH_RADIUS = 6_371_000.0


def crash_places(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per exact place: its smallest ``CRASH_ID`` (``place``), crashes, fatal crashes and coordinates.

    Places that are missing, impossible or both zero are left out.  ``x``, ``y`` and ``z``
    are metres from the centre of the earth, where no meridian or pole needs special care.
    """
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    real = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))  # NaN is above every number
    phi, lam = F.radians("lat"), F.radians("lon")
    return (
        crashes.where(real).select("CRASH_ID", (lat + 0.0).alias("lat"), (lon + 0.0).alias("lon"))
        .join(fatal_crashes(persons).withColumn("fatal", F.lit(1)), "CRASH_ID", "left").groupBy("lat", "lon")
        .agg(F.min("CRASH_ID").alias("place"), F.count("*").alias("crashes"), F.count("fatal").alias("fatal_crashes"))
        .withColumns({
            "x": EARTH_RADIUS * F.cos(phi) * F.cos(lam), "y": EARTH_RADIUS * F.cos(phi) * F.sin(lam),
            "z": EARTH_RADIUS * F.sin(phi),
        })
    )


def chord_of(radius: float) -> float:
    """The straight line between two places that are ``radius`` metres apart over the ground."""
    return 2 * EARTH_RADIUS * math.sin(min(radius / (2 * EARTH_RADIUS), math.pi / 2))


def close_places(places: DataFrame, radius: float, mine: str, other: str) -> DataFrame:
    """``mine`` of a place (``a``) with ``other`` of every place at most ``radius`` metres away (``b``), itself included.

    Space is cut into cubes four times as wide as the radius; a place meets those of every
    cube that it is within the radius of, mostly one to four.  Coordinates have five decimals,
    about a metre, which bounds the places of a cube however many crashes happen there.
    """
    chord = chord_of(radius)
    reach = max(chord, 1.0)
    width = 4 * reach
    cube = [f"c{axis}" for axis in "xyz"]
    one = places.select(F.col(mine).alias("a"), *[F.col(c).alias(f"{c}1") for c in "xyz"],
                        *[F.floor(F.col(c) / width).alias(f"c{c}") for c in "xyz"])
    two = places.select(F.col(other).alias("b"), *[F.col(c).alias(f"{c}2") for c in "xyz"])
    for c in "xyz":
        first, last = (F.floor((F.col(f"{c}2") + d) / width) for d in (-1.01 * reach, 1.01 * reach))
        two = two.withColumn(f"c{c}", F.explode(F.sequence(first, last)))
    apart = sum((F.col(f"{c}1") - F.col(f"{c}2")) ** 2 for c in "xyz")
    return one.join(two, cube).where(apart <= chord**2).select("a", "b")


def crash_hotspots(crashes: DataFrame, persons: DataFrame, radius: float = 100.0, min_crashes: int = 10) -> DataFrame:
    """Groups of dense crashes, each at most ``radius`` metres from another of its group.

    A crash is dense if ``min_crashes`` crashes, itself included, lie within the radius.
    Dense places of one small cube, whose corners are within the radius of each other,
    always belong together; so only links between such cubes are kept.
    """
    spark = crashes.sparkSession
    places = store_and_reload(crash_places(crashes, persons), fresh_dir(spark, "crash-places"))
    around = close_places(places, radius, "place", "crashes").groupBy(F.col("a").alias("place")).agg(F.sum("b").alias("around"))
    small = max(chord_of(radius) / 1.7321, 1e-9)  # just under the root of three: a cube's longest diagonal
    together = Window.partitionBy(*[F.floor(F.col(c) / small) for c in "xyz"])
    dense = store_and_reload(
        places.join(around.where(F.col("around") >= min_crashes).select("place"), "place")
        .withColumn("spot", F.min("place").over(together)),
        fresh_dir(spark, "dense-places"),
    )
    links = close_places(dense, radius, "spot", "spot").where(F.col("a") < F.col("b")).distinct()
    groups = connected(links).withColumnRenamed("node", "spot")
    mean = lambda c: F.sum(F.col(c) * F.col("crashes")) / F.sum("crashes")
    return (
        dense.join(groups, "spot", "left").groupBy(F.coalesce("label", "spot").alias("hotspot_id"))
        .agg(mean("lat").alias("latitude"), mean("lon").alias("longitude"), F.sum("crashes").alias("n"),
             F.sum("fatal_crashes").alias("fatal_crashes"))
        .select("hotspot_id", F.col("n").alias("crashes"), "fatal_crashes", "latitude", "longitude")
    )
