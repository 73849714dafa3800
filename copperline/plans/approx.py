"""Approximate measures for dashboards over very large histories.

Each uses a mergeable sketch or a bounded pre-aggregate, so per-task state stays
small however many rows a force, month or map point holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.operators.joins import scalar

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01

# Size of an id summary, as a power of two: below this many ids it is exact, above it the error of an
# overlap is under 1% of both sets together (one standard deviation). It takes at most 128 KB.
ID_SUMMARY_BITS = 14

# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_ids_by_force_month(crimes: DataFrame) -> DataFrame:
    """Estimated distinct crime ids per force and month (HyperLogLog++), with exact rows."""
    return crimes.groupBy("falls_within", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("crime_id", rsd=DISTINCT_RSD).cast("double").alias("approx_ids"),
    )


def approx_area_month_quantiles(area_types: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of monthly crimes per area, per force."""
    per_area_month = (
        area_types.where(F.col("lsoa_code").isNotNull())
        .groupBy("falls_within", "lsoa_code", "month")
        .agg(F.sum("crimes").cast("double").alias("crimes"))
    )
    q = F.percentile_approx("crimes", [0.5, 0.9], QUANTILE_ACCURACY)
    return per_area_month.groupBy("falls_within").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "falls_within",
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def approx_hotspot_points(crimes: DataFrame, support: float = 0.001) -> DataFrame:
    """Map points holding at least `support` of all located crime records.

    Counts per point are combined on the map side (the published points are a fixed
    set, so partial aggregates stay small) and only points at or above the support
    threshold are kept; their counts are exact, which is within any error bound.
    """
    lon, lat = F.col("longitude"), F.col("latitude")
    located = crimes.where(lon.isNotNull() & lat.isNotNull() & ~((lon == 0) & (lat == 0)))
    total = scalar(located, F.count(F.lit(1))) or 0
    per_point = located.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("n"))
    # The threshold in whole parts per million, compared in integers.
    ppm = round(support * 1_000_000)
    return per_point.where(F.col("n") * F.lit(1_000_000) >= F.lit(ppm * total)).select(
        "longitude", "latitude", F.col("n").cast("double").alias("approx_records")
    )


def id_summaries(facts: DataFrame) -> DataFrame:
    """One summary (a theta sketch) of the distinct crime ids per force and month, of bounded size."""
    known = facts.where(F.col("crime_id").isNotNull())
    return known.groupBy("falls_within", "month").agg(F.theta_sketch_agg("crime_id", ID_SUMMARY_BITS).alias("ids"))


def shared_ids_between_months(crime_ids: DataFrame, outcome_ids: DataFrame) -> DataFrame:
    """About how many of a force's crime ids of one month appear in its outcomes of another.

    Takes stored summaries (see `id_summaries`) and answers every pair of months from them.
    """
    crimes = crime_ids.select("falls_within", F.col("month").alias("crime_month"), F.col("ids").alias("crimes"))
    outcomes = outcome_ids.select(F.col("falls_within").alias("force"), F.col("month").alias("outcome_month"), F.col("ids").alias("outcomes"))
    pairs = crimes.join(outcomes, F.col("falls_within").eqNullSafe(F.col("force")))
    shared = F.theta_sketch_estimate(F.theta_intersection("crimes", "outcomes")).cast("double")
    return pairs.select("falls_within", "crime_month", "outcome_month", shared.alias("shared_ids"))
