"""The year-to-date change report: map rows, headline figures and coverage.

The report is drawn from the year-to-date comparison; only these small result tables would ever reach a
renderer, never the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.functions import clamp, share, with_thousands
from copperline.operators.compare import global_top_k

# Default prior-year crimes an area needs before its change is mapped.
MIN_BASELINE = 20

# The force whose records carry no neighbourhood geography at all.
STRUCTURAL_FORCE = "Northern Loughland Police Service"

COVERAGE_STRUCTURAL = "Northern Ireland (no LSOA geography)"
COVERAGE_MISSING = "Missing LSOA code"
COVERAGE_MAPPED = "Mapped"


def change_map_rows(ytd: DataFrame, min_baseline: int = MIN_BASELINE) -> DataFrame:
    """Year-to-date areas with at least `min_baseline` prior-year crimes; change clamped for colour."""
    return ytd.where(F.col("ly_crimes") >= min_baseline).select(
        "lsoa_code",
        "cy_crimes",
        "ly_crimes",
        "crime_change",
        F.col("crime_change_pct").cast("double").alias("crime_change_pct"),
        clamp(F.col("crime_change_pct").cast("double")).alias("colour_change"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
        "comparison_period",
    )


def report_headlines(map_rows: DataFrame) -> DataFrame:
    """Areas mapped, with fewer and with more crimes; no row when nothing is mapped."""
    pct = F.col("crime_change_pct")
    return (
        map_rows.agg(
            F.count(F.lit(1)).alias("areas_mapped"),
            F.count_if(pct < 0).alias("areas_fewer"),
            F.count_if(pct > 0).alias("areas_more"),
            F.max("comparison_period").alias("comparison_period"),
        )
        .where(F.col("areas_mapped") > 0)
    )


def report_figures_text(headlines: DataFrame, min_baseline: int = MIN_BASELINE) -> DataFrame:
    """The three headline figures as display text, one row each."""
    figures = F.array(
        F.struct(F.lit(1).alias("position"), F.lit("Neighbourhoods mapped").alias("label"), F.col("areas_mapped").alias("n")),
        F.struct(F.lit(2).alias("position"), F.lit("Recorded fewer crimes").alias("label"), F.col("areas_fewer").alias("n")),
        F.struct(F.lit(3).alias("position"), F.lit("Recorded more crimes").alias("label"), F.col("areas_more").alias("n")),
    )
    return headlines.select(F.explode(figures).alias("f")).select(
        F.col("f.position").cast("int").alias("position"),
        F.col("f.label").alias("label"),
        with_thousands("f.n").alias("value"),
        F.lit(min_baseline).cast("int").alias("min_baseline"),
    )


def coverage_split(fct: DataFrame, structural_force: str = STRUCTURAL_FORCE) -> DataFrame:
    """Crime records mapped to an area, structurally unmappable, or missing their code."""
    category = (
        F.when(F.col("falls_within") == structural_force, F.lit(COVERAGE_STRUCTURAL))
        .when(F.col("lsoa_code").isNull(), F.lit(COVERAGE_MISSING))
        .otherwise(F.lit(COVERAGE_MAPPED))
    )
    counts = fct.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("crimes"))
    # At most three rows reach the un-partitioned window.
    total = F.sum("crimes").over(Window.partitionBy())
    return counts.select("category", "crimes", share(F.col("crimes"), total).alias("share"))


def area_biggest_changes(map_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k areas with the largest year-to-date rise and the k with the largest fall."""
    cols = ["direction", "rank", "lsoa_code", "crime_change", "crime_change_pct", "cy_crimes", "ly_crimes"]
    rise = global_top_k(
        map_rows.where(F.col("crime_change") > 0),
        [F.col("crime_change").desc(), F.col("lsoa_code").asc()],
        k,
    ).withColumn("direction", F.lit("rise"))
    fall = global_top_k(
        map_rows.where(F.col("crime_change") < 0),
        [F.col("crime_change").asc(), F.col("lsoa_code").asc()],
        k,
    ).withColumn("direction", F.lit("fall"))
    return rise.select(*cols).unionByName(fall.select(*cols))
