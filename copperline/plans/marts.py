"""The six aggregate marts over the crime fact table.

crimes_by_area_force_month_type  crimes per month, area code and name, force and type
crimes_by_month_type             national crimes per month and type, rolled up
force_share_by_month_type        each force's share of the national crimes per month and type
crimes_by_area_month             crimes and mean map coordinate per area and month
area_month_vs_prior_year         mapped area-months of the latest year against a year earlier
area_ytd_vs_prior_year           year to date per mapped area against the same months a year earlier

Counts use `count(crime_id)`: a row with no crime id belongs to its group but is not
counted. Coarse marts are built from finer ones (national and force totals from the
area-type counts, the yearly comparisons from the area-month counts), so the fact
table is aggregated only twice. Every aggregation is partial
on the map side, so a hot key (the NULL area) costs one combined row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.functions import exact_mean, in_year, rounded_ratio, share, year_month_text
from copperline.operators.compare import change_columns, with_prior
from copperline.operators.joins import scalar

A1_KEYS = ["month", "lsoa_code", "lsoa_name", "falls_within", "crime_type"]


def crimes_by_area_force_month_type(fct: DataFrame) -> DataFrame:
    """Crimes per (month, area code, area name, force, crime type), NULL a value."""
    return fct.groupBy(*A1_KEYS).agg(F.count("crime_id").alias("crimes")).select(
        "crimes", *A1_KEYS
    )


def crimes_by_month_type(area_types: DataFrame) -> DataFrame:
    """National crimes per (month, crime type), summed from the area-type counts."""
    return area_types.groupBy("month", "crime_type").agg(
        F.sum("crimes").cast("long").alias("crimes")
    ).select("crimes", "month", "crime_type")


def force_share_by_month_type(area_types: DataFrame, month_types: DataFrame) -> DataFrame:
    """Each force's share of the national crimes per month and crime type.

    The area-type counts are first collapsed to force grain, which is small (months x types x forces);
    the national total for the same month and type is then looked up null-safely.
    """
    forces = area_types.groupBy("month", "crime_type", "falls_within").agg(
        F.sum("crimes").cast("long").alias("falls_within_crimes")
    )
    national = month_types.select(
        F.col("month").alias("n_month"),
        F.col("crime_type").alias("n_type"),
        F.col("crimes").alias("total"),
    )
    joined = forces.join(
        national,
        F.col("month").eqNullSafe(F.col("n_month"))
        & F.col("crime_type").eqNullSafe(F.col("n_type")),
        "left",
    )
    total = F.coalesce("total", F.lit(0)).cast("long")
    return joined.select(
        "month",
        total.alias("total_crimes"),
        F.coalesce("falls_within", F.lit("Censored")).alias("falls_within"),
        "falls_within_crimes",
        share("falls_within_crimes", total).alias("crime_proportion"),
        "crime_type",
    )


def crimes_by_area_month(fct: DataFrame) -> DataFrame:
    """Crimes and exact mean coordinate (4 decimals) per (area code, month).

    The mean covers every row with a coordinate, id-less and zeroed ones included,
    while the count covers rows with a crime id.
    """
    return fct.groupBy("lsoa_code", "month").agg(
        F.count("crime_id").alias("crimes"),
        exact_mean("longitude").alias("longitude"),
        exact_mean("latitude").alias("latitude"),
    ).select("crimes", "lsoa_code", "month", "longitude", "latitude")


def latest_year(df: DataFrame, month: str = "month") -> int | None:
    """The largest calendar year of any month in `df` (one scalar to the driver)."""
    return scalar(df, F.max(F.year(month)))


def area_month_vs_prior_year(area_months: DataFrame, year: int | None = None) -> DataFrame:
    """Mapped area-months of the latest year against the same month a year earlier.

    The latest year comes from every area-month row, NULL area included, and becomes a
    literal filter; callers that hold only some months name it as `year`. Both sides of the
    self-join are cut to one year before the join.
    """
    year = year or latest_year(area_months)
    if year is None:
        return area_months.where(F.lit(False)).select(
            "lsoa_code",
            "month",
            F.col("crimes").alias("cy_crimes"),
            F.lit(None).cast("long").alias("ly_crimes"),
            F.lit(None).cast("long").alias("crime_change"),
            F.lit(None).cast("double").alias("crime_change_pct"),
            "longitude",
            "latitude",
        )
    mapped = area_months.where(F.col("lsoa_code").isNotNull())
    cur = mapped.where(in_year("month", year))
    prior = mapped.where(in_year("month", year - 1))
    joined = with_prior(cur, prior, ["lsoa_code"], "month", "crimes", "ly_crimes")
    return joined.select(
        "lsoa_code",
        "month",
        F.col("crimes").alias("cy_crimes"),
        "ly_crimes",
        *change_columns("crimes", "ly_crimes", "crime_change", "crime_change_pct"),
        "longitude",
        "latitude",
    )


def comparison_period(month_vs_prior: DataFrame) -> str | None:
    """'F - L vs F' - L'' from the first and last compared month over all rows."""
    bounds = month_vs_prior.agg(
        year_month_text(F.min("month")).alias("f"),
        year_month_text(F.max("month")).alias("l"),
        year_month_text(F.add_months(F.min("month"), -12)).alias("pf"),
        year_month_text(F.add_months(F.max("month"), -12)).alias("pl"),
    ).first()
    if bounds is None or bounds["f"] is None:
        return None
    return f"{bounds['f']} - {bounds['l']} vs {bounds['pf']} - {bounds['pl']}"


def area_ytd_vs_prior_year(month_vs_prior: DataFrame) -> DataFrame:
    """Year to date per mapped area against the same months a year earlier.

    Sums the monthly comparison, so a prior-year month with no current row is not counted. The change
    is recomputed from the sums; the coordinate is the plain mean of the monthly rounded
    values, rounded again. The period label is global and is attached as a literal.
    """
    period = comparison_period(month_vs_prior)
    sums = month_vs_prior.groupBy("lsoa_code").agg(
        F.sum("cy_crimes").cast("long").alias("cy_crimes"),
        F.sum("ly_crimes").cast("long").alias("ly_crimes"),
        exact_mean("longitude", as_decimal="decimal(10,4)").alias("longitude"),
        exact_mean("latitude", as_decimal="decimal(10,4)").alias("latitude"),
    )
    return sums.select(
        "lsoa_code",
        "cy_crimes",
        "ly_crimes",
        (F.col("cy_crimes") - F.col("ly_crimes")).alias("crime_change"),
        rounded_ratio(F.col("cy_crimes") - F.col("ly_crimes"), F.col("ly_crimes")).alias(
            "crime_change_pct"
        ),
        "longitude",
        "latitude",
        F.lit(period).cast("string").alias("comparison_period"),
    )
