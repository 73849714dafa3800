"""What map points tell: the neighbourhood of records without a code, and busy places.

Published coordinates are snapped to a fixed set of map points, so records at one point
share its neighbourhood. Rows are counted per point before any join, so a point with very
many records costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.operators.components import components
from copperline.operators.nearest import nearest_label
from copperline.plans.report import STRUCTURAL_FORCE
from copperline.warehouse import Warehouse

POINT = ["longitude", "latitude"]
ON_MAP = "longitude is not null and latitude is not null and not (longitude = 0 and latitude = 0)"

# How far apart neighbouring points may lie, in millionths of a degree.
NEAR_LONGITUDE = 3_000
NEAR_LATITUDE = 2_000


def point_areas(crimes: DataFrame) -> DataFrame:
    """Per map point the code that most of its records carry (ties: the first in order), and how many do."""
    counts = crimes.where(ON_MAP).where("lsoa_code is not null").groupBy(*POINT, "lsoa_code").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("fewer"), "lsoa_code"))
    return counts.groupBy(*POINT).agg(best.alias("best")).select(
        *POINT, F.col("best.lsoa_code").alias("area"), (-F.col("best.fewer")).alias("evidence")
    )


def recover_missing_areas(crimes: DataFrame, structural_force: str = STRUCTURAL_FORCE) -> DataFrame:
    """Crime records that lack their neighbourhood code, with the code known for their map point.

    Records of the force without neighbourhood codes lack none and are left out.
    """
    missing = crimes.where(F.col("lsoa_code").isNull() & ~F.col("falls_within").eqNullSafe(structural_force))
    return missing.join(point_areas(crimes), POINT, "left").select(
        "crime_id", "month", "falls_within", "crime_type", *POINT,
        F.col("area").alias("recovered_code"),
        F.coalesce("evidence", F.lit(0)).cast("long").alias("evidence"),
    )


def nearest_area_codes(
    crimes: DataFrame, searches: DataFrame, structural_force: str = STRUCTURAL_FORCE
) -> DataFrame:
    """Map points whose records lack a neighbourhood code, with the code of the nearest point that has one.

    One row per point with searches or with crimes that lack their code. Points of the force
    without neighbourhood codes are left out. Both result columns are NULL if no point has a code.
    """
    structural = F.col("falls_within").eqNullSafe(structural_force)
    recorded = crimes.where(ON_MAP).groupBy(*POINT).agg(
        F.count_if(F.col("lsoa_code").isNull()).alias("crimes"),
        F.lit(0).cast("long").alias("searches"),
        F.max(structural | F.col("lsoa_code").isNotNull()).alias("settled"),
    )
    searched = searches.where(ON_MAP).groupBy(*POINT).agg(
        F.lit(0).cast("long").alias("crimes"), F.count("*").alias("searches"), F.lit(False).alias("settled")
    )
    points = recorded.unionByName(searched).groupBy(*POINT).agg(
        F.sum("crimes").alias("crimes"), F.sum("searches").alias("searches"), F.max("settled").alias("settled")
    )
    coded = point_areas(crimes).select(*POINT, F.col("area").alias("nearest_code"))
    return nearest_label(points.where(~F.col("settled")).drop("settled"), coded, "nearest_code")


def search_rate_by_area(searches: DataFrame, crimes: DataFrame) -> DataFrame:
    """Searches, arrests and crimes per neighbourhood; a search's map point names its neighbourhood."""
    per_point = searches.groupBy(*POINT).agg(
        F.count("*").alias("searches"), F.count_if(F.col("outcome") == "Arrest").alias("arrests")
    )
    searched = per_point.join(point_areas(crimes), POINT, "left").select(
        F.col("area").alias("lsoa_code"), "searches", "arrests", F.lit(0).cast("long").alias("crimes")
    )
    none = F.lit(0).cast("long")
    recorded = crimes.groupBy("lsoa_code").agg(F.count("crime_id").alias("crimes")).select(
        "lsoa_code", none.alias("searches"), none.alias("arrests"), "crimes"
    )
    totals = searched.unionByName(recorded).groupBy("lsoa_code").agg(
        *[F.sum(c).alias(c) for c in ("searches", "arrests", "crimes")]
    )
    return totals.withColumn("searches_per_crime", F.try_divide(F.col("searches").cast("double"), F.col("crimes")))


def hotspot_clusters(crimes: DataFrame, min_records: int = 20) -> DataFrame:
    """Busy map points joined into hotspots through chains of neighbouring points.

    The map is cut into cells as large as the distance between neighbours. Points of one
    cell are then always neighbours, so cells are linked, not points.
    """
    per_area = crimes.where(ON_MAP).groupBy(*POINT, "lsoa_code").agg(F.count("*").alias("n"))
    points = per_area.groupBy(*POINT).agg(F.sum("n").alias("records"), F.collect_set("lsoa_code").alias("codes"))
    x, y = ((F.col(c) * 1_000_000).cast("long") for c in POINT)
    points = points.where(F.col("records") >= min_records).withColumns({"x": x, "y": y})
    points = points.withColumns(
        {"column": F.floor(F.col("x") / NEAR_LONGITUDE), "row": F.floor(F.col("y") / NEAR_LATITUDE)}
    )
    # Coordinates have three digits before the point, so rows stay within half a million of 0.
    points = points.withColumn("cell", F.col("column") * 2_000_000 + F.col("row"))
    points = Warehouse.fresh(crimes.sparkSession, "hotspots").write(points, "points")

    # Each pair of adjacent cells is met once, from the cell to its west or south.
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in ((0, 1), (1, -1), (1, 0), (1, 1))])
    here = points.select(F.col("cell").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"), F.explode(steps).alias("step"))
    here = here.withColumn("b", F.col("a") + F.col("step.i") * 2_000_000 + F.col("step.j"))
    there = points.select(F.col("cell").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"))
    near = (F.abs(F.col("ax") - F.col("bx")) <= NEAR_LONGITUDE) & (F.abs(F.col("ay") - F.col("by")) <= NEAR_LATITUDE)
    linked = components(here.join(there, "b").where(near).select("a", "b").distinct())

    clustered = points.join(linked.withColumnRenamed("node", "cell"), "cell", "left").withColumn(
        "cluster", F.coalesce("component", "cell")
    )
    codes = clustered.select("cluster", F.explode_outer("codes").alias("code")).groupBy("cluster").agg(
        F.count_distinct("code").alias("areas")
    )
    busiest = F.min(F.struct((-F.col("records")).alias("fewer"), *POINT))
    totals = clustered.groupBy("cluster").agg(
        busiest.alias("top"), F.count("*").alias("points"), F.sum("records").alias("records")
    )
    return totals.join(codes, "cluster").select("top.longitude", "top.latitude", "points", "records", "areas")
