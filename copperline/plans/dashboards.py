"""Dashboard measures over the marts and the search facts.

Each measure aggregates first and only then applies a window, so every window
sees an already-small table (months x forces, types, or areas of one force).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.functions import in_year, months_between_whole, share
from copperline.operators.compare import change_columns, global_top_k, share_of_total, top_k, with_prior
from copperline.operators.joins import scalar
from copperline.plans.ingest import file_no_of

# Searches whose outcome is an arrest carry exactly this label.
ARREST = "Arrest"


def cumulative_searches(searches: DataFrame) -> DataFrame:
    """Searches per month with a running total restarting each calendar year."""
    per_month = searches.groupBy(
        F.year("month").alias("year"), F.month("month").alias("month_no")
    ).agg(F.count(F.lit(1)).alias("searches"))
    running = Window.partitionBy("year").orderBy("month_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_month.withColumn("cumulative", F.sum("searches").over(running).cast("long"))


def _ytd_bounds(latest: date | None):
    if latest is None:
        return None
    start = date(latest.year, 1, 1)
    return start, latest, date(start.year - 1, 1, 1), date(latest.year - 1, latest.month, latest.day)


def search_ytd_card(searches: DataFrame) -> DataFrame:
    """Year-to-date searches against the same months of the previous year (one row)."""
    latest = scalar(searches, F.max("month"))
    bounds = _ytd_bounds(latest)
    if bounds is None:
        start = end = p_start = p_end = None
    else:
        start, end, p_start, p_end = bounds
    m = F.col("month")
    cur = m.between(F.lit(start), F.lit(end))
    prior = m.between(F.lit(p_start), F.lit(p_end))
    counts = searches.agg(
        F.count_if(F.coalesce(cur, F.lit(False))).alias("cy"),
        F.count_if(F.coalesce(prior, F.lit(False))).alias("ly"),
    )
    return counts.select(
        F.lit(start).cast("date").alias("period_start"),
        F.lit(end).cast("date").alias("period_end"),
        "cy",
        "ly",
        *change_columns("cy", "ly", "change", "change_pct"),
    )


def force_ytd_card(area_types: DataFrame) -> DataFrame:
    """Year-to-date crimes per force against the same months of the previous year."""
    latest = scalar(area_types, F.max("month"))
    bounds = _ytd_bounds(latest)
    if bounds is None:
        return area_types.where(F.lit(False)).select(
            "falls_within",
            *[F.lit(0).cast("long").alias(c) for c in ("cy", "ly", "change")],
            F.lit(None).cast("double").alias("change_pct"),
        )
    start, end, p_start, p_end = bounds
    m = F.col("month")
    cur, prior = m.between(F.lit(start), F.lit(end)), m.between(F.lit(p_start), F.lit(p_end))
    per_force = (
        area_types.where(cur | prior)
        .groupBy("falls_within")
        .agg(
            F.sum(F.when(cur, F.col("crimes")).otherwise(0)).cast("long").alias("cy"),
            F.sum(F.when(prior, F.col("crimes")).otherwise(0)).cast("long").alias("ly"),
        )
    )
    return per_force.select("falls_within", "cy", "ly", *change_columns("cy", "ly", "change", "change_pct"))


def outcome_by_legislation(searches: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Searches per legislation and outcome label, every pair of seen labels, empty as 0.

    Counts are aggregated per legislation into a small map (bounded by the number of
    outcome labels); each legislation row then expands over the outcome labels.
    """
    labelled = searches.select(
        F.coalesce("legislation", F.lit(unknown)).alias("legislation"),
        F.coalesce("outcome", F.lit(unknown)).alias("outcome"),
    )
    pairs = labelled.groupBy("legislation", "outcome").agg(F.count(F.lit(1)).alias("n"))
    # The label list is bounded by the number of distinct outcome labels, not by rows.
    outcome_labels = sorted(r["outcome"] for r in pairs.select("outcome").distinct().collect())
    per_leg = pairs.groupBy("legislation").agg(
        F.map_from_entries(F.collect_list(F.struct("outcome", "n"))).alias("counts")
    )
    labels = F.array(*[F.lit(v) for v in outcome_labels]) if outcome_labels else F.array().cast("array<string>")
    return per_leg.select("legislation", F.explode(labels).alias("outcome"), "counts").select(
        "legislation",
        "outcome",
        F.coalesce(F.element_at("counts", F.col("outcome")), F.lit(0)).cast("long").alias("searches"),
    )


def searches_by_hour(searches: DataFrame) -> DataFrame:
    """Searches per UTC hour of the day, all 24 hours present."""
    spark = searches.sparkSession
    per_hour = (
        searches.where(F.col("search_time").isNotNull())
        .groupBy(F.substring("search_time", 1, 2).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(per_hour), "hour", "left").select(
        "hour", F.coalesce("searches", F.lit(0)).cast("long").alias("searches")
    )


def _by_force_month_type(area_types: DataFrame) -> DataFrame:
    return area_types.groupBy("falls_within", "month", "crime_type").agg(
        F.sum("crimes").cast("long").alias("crimes")
    )


def leading_types_by_month(area_types: DataFrame, k: int = 3) -> DataFrame:
    """Top k crime types per force and month by crimes, ties by type."""
    per = _by_force_month_type(area_types).where(F.col("crimes") > 0)
    ranked = top_k(per, ["falls_within", "month"], [F.col("crimes").desc(), F.col("crime_type").asc()], k)
    return ranked.select("falls_within", "month", "crime_type", "crimes", F.col("rank").cast("int"))


def category_breakdown_national(area_types: DataFrame) -> DataFrame:
    """All-time crimes and share per crime type nationally."""
    per = area_types.groupBy("crime_type").agg(F.sum("crimes").cast("long").alias("crimes"))
    return share_of_total(per, "crimes", [])


def category_breakdown_by_force(area_types: DataFrame) -> DataFrame:
    """All-time crimes and share per crime type within each force."""
    per = area_types.groupBy("falls_within", "crime_type").agg(F.sum("crimes").cast("long").alias("crimes"))
    return share_of_total(per, "crimes", ["falls_within"])


def force_months(area_types: DataFrame) -> tuple[DataFrame, date | None]:
    first = scalar(area_types, F.min("month"))
    per = area_types.groupBy("falls_within", "month").agg(F.sum("crimes").cast("long").alias("crimes"))
    if first is None:
        return per.withColumn("x", F.lit(0)), None
    return per.withColumn("x", months_between_whole(F.col("month"), F.lit(first)).cast("double")), first


def crime_trend(area_types: DataFrame) -> DataFrame:
    """Monthly crimes per force with an ordinary least-squares straight line over months."""
    per, _ = force_months(area_types)
    w = Window.partitionBy("falls_within")
    y = F.col("crimes").cast("double")
    slope = F.regr_slope(y, F.col("x")).over(w)
    intercept = F.regr_intercept(y, F.col("x")).over(w)
    return per.select(
        "falls_within",
        "month",
        "crimes",
        slope.alias("slope"),
        (intercept + slope * F.col("x")).alias("trend"),
    )


def crime_forecast(area_types: DataFrame, horizon: int = 6, z: float = 1.96) -> DataFrame:
    """Straight-line forecast per force for `horizon` months after the latest month, with a band.

    Band: forecast -/+ z * s * sqrt(1 + 1/n + (x - xbar)^2 / Sxx), s^2 the residual
    variance with n - 2 degrees of freedom.
    """
    per, first = force_months(area_types)
    latest = scalar(area_types, F.max("month"))
    y = F.col("crimes").cast("double")
    fits = per.groupBy("falls_within").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("xbar"),
        F.regr_sxx(y, F.col("x")).alias("sxx"),
        F.regr_syy(y, F.col("x")).alias("syy"),
        F.regr_sxy(y, F.col("x")).alias("sxy"),
        F.regr_slope(y, F.col("x")).alias("b"),
        F.regr_intercept(y, F.col("x")).alias("a"),
    )
    if latest is None:
        return fits.where(F.lit(False)).select(
            "falls_within",
            F.lit(None).cast("date").alias("month"),
            *[F.lit(None).cast("double").alias(c) for c in ("forecast", "lower", "upper")],
        )
    base = months_between_whole(F.lit(latest), F.lit(first))
    steps = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    x = (base + F.col("step")).cast("double")
    forecast = F.when(F.col("n") >= 2, F.col("a") + F.col("b") * x)
    s2 = F.greatest(
        F.lit(0.0), (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2)
    )
    half = F.when(
        F.col("n") >= 3,
        F.lit(z)
        * F.sqrt(s2)
        * F.sqrt(1 + 1 / F.col("n") + (x - F.col("xbar")) * (x - F.col("xbar")) / F.col("sxx")),
    )
    return steps.select(
        "falls_within",
        F.add_months(F.lit(latest), F.col("step")).alias("month"),
        forecast.alias("forecast"),
        (forecast - half).alias("lower"),
        (forecast + half).alias("upper"),
    )


def top_categories(month_types: DataFrame, k: int = 5) -> DataFrame:
    """The k crime types with the most crimes over all months."""
    per = month_types.groupBy("crime_type").agg(F.sum("crimes").cast("long").alias("crimes"))
    ranked = global_top_k(per, [F.col("crimes").desc(), F.col("crime_type").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "crime_type", "crimes")


def top_areas_by_force(crimes: DataFrame, k: int = 10) -> DataFrame:
    """Each force's k areas with the most crimes in the latest year."""
    year = scalar(crimes, F.max(F.year("month")))
    in_latest = in_year("month", year) if year is not None else F.lit(False)
    per = (
        crimes.where(in_latest & F.col("lsoa_code").isNotNull())
        .groupBy("falls_within", "lsoa_code")
        .agg(F.count("crime_id").alias("crimes"))
    )
    ranked = top_k(per, ["falls_within"], [F.col("crimes").desc(), F.col("lsoa_code").asc()], k)
    return ranked.select("falls_within", F.col("rank").cast("int"), "lsoa_code", "crimes")


def area_type_share_ytd(area_types: DataFrame) -> DataFrame:
    """Crime-type mix per area for the latest year of the area-type counts."""
    year = scalar(area_types, F.max(F.year("month")))
    in_latest = in_year("month", year) if year is not None else F.lit(False)
    per = (
        area_types.where(F.col("lsoa_code").isNotNull() & in_latest)
        .groupBy("lsoa_code", "crime_type")
        .agg(F.sum("crimes").cast("long").alias("crimes"))
    )
    return share_of_total(per, "crimes", ["lsoa_code"])


def force_month_dashboard(area_types: DataFrame) -> DataFrame:
    """Per force and month: crimes, the same month last year, change and national share."""
    per = area_types.groupBy("falls_within", "month").agg(F.sum("crimes").cast("long").alias("crimes"))
    joined = with_prior(per, per, ["falls_within"], "month", "crimes", "ly_crimes")
    national = F.sum("crimes").over(Window.partitionBy("month"))
    return joined.select(
        "falls_within",
        "month",
        "crimes",
        "ly_crimes",
        *change_columns("crimes", "ly_crimes", "change", "change_pct"),
        share(F.col("crimes"), national).alias("national_share"),
    )


def type_month_vs_prior_year(month_types: DataFrame) -> DataFrame:
    """National crimes per type and month against the same month a year earlier."""
    joined = with_prior(month_types, month_types, ["crime_type"], "month", "crimes", "ly_crimes")
    return joined.select(
        "month", "crime_type", "crimes", "ly_crimes", *change_columns("crimes", "ly_crimes", "change", "change_pct")
    )


def map_point_hotspots(crimes: DataFrame, k: int = 100) -> DataFrame:
    """The k map points with the most crime records."""
    lon, lat = F.col("longitude"), F.col("latitude")
    located = crimes.where(lon.isNotNull() & lat.isNotNull() & ~((lon == 0) & (lat == 0)))
    per = located.groupBy("longitude", "latitude").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("crime_id").alias("crimes"),
        F.count_distinct("lsoa_code").alias("areas"),
    )
    ranked = global_top_k(per, [F.col("records").desc(), lon.asc(), lat.asc()], k)
    return ranked.select(F.col("rank").cast("int"), "longitude", "latitude", "records", "crimes", "areas")


def search_demographics(searches: DataFrame) -> DataFrame:
    """Searches and arrest share by age range, gender and officer-defined ethnicity."""
    return searches.groupBy("age_range", "gender", "officer_defined_ethnicity").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("outcome") == ARREST).alias("arrests"),
    ).withColumn("arrest_share", F.col("arrests").cast("double") / F.col("searches").cast("double"))


def ethnicity_agreement(searches: DataFrame) -> DataFrame:
    """Self-defined ethnic group against officer-defined ethnicity."""
    self_defined = F.col("self_defined_ethnicity")
    group = F.substring_index(self_defined, " - ", 1)
    group = F.when(group == "Other ethnic group", F.lit("Other")).otherwise(group)
    both = searches.where(self_defined.isNotNull() & F.col("officer_defined_ethnicity").isNotNull())
    return (
        both.groupBy(group.alias("self_group"), "officer_defined_ethnicity")
        .agg(F.count(F.lit(1)).alias("searches"))
        .withColumn("agree", F.col("self_group") == F.col("officer_defined_ethnicity"))
    )


def search_find_rate(searches: DataFrame) -> DataFrame:
    """Share of searches whose outcome was linked to the object sought, per legislation and month."""
    return searches.groupBy("legislation", "month").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("outcome_linked_to_object_of_search")).alias("linked"),
    ).withColumn("find_rate", F.col("linked").cast("double") / F.col("searches").cast("double"))


def searches_by_force_month(raw_searches: DataFrame, members: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Loaded search lines per force (from the file name) and folder month."""
    files = loaded_files.where(F.col("dataset") == "stop_and_search").select("file_id", "file_no")
    files = files.join(members.select("file_id", "force_slug"), "file_id").drop("file_id")
    lines = raw_searches.select(file_no_of("id").alias("file_no"), "source_month", "type", "outcome")
    joined = lines.join(files, "file_no", "left")
    return joined.groupBy("force_slug", "source_month").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("type").contains("Person")).alias("person_searches"),
        F.count_if(F.col("outcome") == ARREST).alias("arrests"),
    )



def area_rolling_three_months(area_types: DataFrame) -> DataFrame:
    """Crimes per mapped area, crime type and month with the sum over that month and the
    two before it; months without rows add nothing and are not filled in."""
    per = (
        area_types.where(F.col("lsoa_code").isNotNull())
        .groupBy("lsoa_code", "crime_type", "month")
        .agg(F.sum("crimes").cast("long").alias("crimes"))
        .withColumn("month_index", F.year("month") * 12 + F.month("month"))
    )
    w = Window.partitionBy("lsoa_code", "crime_type").orderBy("month_index").rangeBetween(-2, 0)
    return per.select(
        "lsoa_code",
        "crime_type",
        "month",
        "crimes",
        F.sum("crimes").over(w).cast("long").alias("rolling_3m"),
        F.count(F.lit(1)).over(w).alias("months_present"),
    )
