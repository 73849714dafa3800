"""The label of the nearest labelled place on the globe, by search in growing rings of cells.

Places are put on a sphere of EARTH_RADIUS metres and into cubes as wide as the ring's reach.
All places within reach of a point then lie in its own cube or the 26 around it, also at the
poles and the date line. Points that find none within reach go on to the next ring, whose reach is
four times as far; the last one covers the whole sphere. So most points meet only the few
places near them, and only remote ones are compared with places of a wide area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.warehouse import Warehouse

EARTH_RADIUS = 6_371_000
FIRST_REACH = 250
GROWTH = 4
CUBE = ["i", "j", "k"]


def _in_cubes(places: DataFrame, width: int) -> DataFrame:
    """`places` with the numbers of their cube along the three axes."""
    longitude, latitude = F.radians("longitude"), F.radians("latitude")
    axes = F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)
    return places.withColumns({c: F.floor(axis * EARTH_RADIUS / width) for c, axis in zip(CUBE, axes)})


def great_circle_metres(longitude, latitude, to_longitude, to_latitude):
    """Great-circle distance in metres between two places given in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    across = F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * half(longitude, to_longitude)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(F.lit(1.0), half(latitude, to_latitude) + across)))


def nearest_label(points: DataFrame, places: DataFrame, label: str) -> DataFrame:
    """`points` with `label` of the nearest of `places`, and `distance_m` to it in whole metres.

    Both have longitude and latitude in degrees, never NULL, and `points` has each pair once.
    Among places at the same whole distance the label that sorts first wins. Both new columns are
    NULL if there are no places.
    """
    warehouse = Warehouse.fresh(points.sparkSession, "nearest")
    places = warehouse.write(places.select("longitude", "latitude", label), "places")
    nothing = F.lit(None).cast(places.schema[label].dataType).alias(label), F.lit(None).cast("long").alias("distance_m")
    left = warehouse.write(points, "points")
    if places.isEmpty():
        return left.select("*", *nothing)

    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    there = [F.col(c).alias(f"to_{c}") for c in ("longitude", "latitude")]
    found, reach = left.select("*", *nothing).where(F.lit(False)), FIRST_REACH
    while not left.isEmpty():
        around = _in_cubes(left.select("longitude", "latitude"), reach)
        for c in CUBE:
            around = around.withColumn("step", F.explode(steps)).withColumn(c, F.col(c) + F.col("step")).drop("step")
        metres = great_circle_metres("longitude", "latitude", "to_longitude", "to_latitude")
        met = around.join(_in_cubes(places, reach).select(*CUBE, *there, label), CUBE)
        best = met.groupBy("longitude", "latitude").agg(
            F.min(F.struct(F.round(metres).cast("long").alias("distance_m"), label)).alias("best")
        )
        ring = left.join(best, ["longitude", "latitude"], "left").select(
            *left.columns, F.col(f"best.{label}").alias(label), F.col("best.distance_m").alias("distance_m")
        )
        ring = warehouse.write(ring, f"within-{reach}")
        # A place just outside the reach could still round to the same distance as one just inside.
        sure = F.lit(True) if reach > 2 * EARTH_RADIUS else F.coalesce(F.col("distance_m") < reach, F.lit(False))
        found, left = found.unionByName(ring.where(sure)), ring.where(~sure).select(*left.columns)
        reach *= GROWTH
    return found
