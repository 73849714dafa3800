"""Which areas' yearly changes are more than chance and the national trend explain.

An area that only follows the national trend splits its crimes of both years as all areas
together do. How unlikely its own split is under that rule is its p-value. With tens of thousands
of areas some splits look unlikely by chance alone; the q-value allows for that: of the areas with
a q-value up to 0.05, about one in twenty at most is a false alarm (Benjamini-Hochberg).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FALSE_ALARMS = 0.05


def split_chance(first: int, total: int, rate: float) -> float:
    """Twice the smaller chance of at most and of at least `first` hits in `total` trials, 1 at most."""
    if not 0 < rate < 1:
        return 1.0
    odds = math.log(rate) - math.log1p(-rate)
    ways = math.lgamma(total + 1) - math.lgamma(first + 1) - math.lgamma(total - first + 1)
    here = ways + first * math.log(rate) + (total - first) * math.log1p(-rate)
    # Each chance follows from its neighbour's, so both sums start at `first` and walk away from it.
    fewer = np.arange(first, 0, -1)
    more = np.arange(first + 1, total + 1)
    below = np.cumsum(np.log(fewer / (total - fewer + 1)) - odds)
    above = np.cumsum(np.log((total - more + 1) / more) + odds)
    tails = (math.fsum(np.exp(here + side)) + math.exp(here) for side in (below, above))
    return min(1.0, 2 * min(tails))


def area_changes_beyond_chance(area_months: DataFrame) -> DataFrame:
    """Per area: crimes of both years, p-value, q-value and whether the change is significant.

    `area_months` holds lsoa_code, month, cy_crimes and ly_crimes. Months without a figure for the
    year before are left out, and so are areas without crimes in either year.
    """
    areas = area_months.where("ly_crimes is not null").groupBy("lsoa_code")
    areas = areas.agg(F.sum("cy_crimes").alias("cy_crimes"), F.sum("ly_crimes").alias("ly_crimes"))
    areas = areas.where("cy_crimes + ly_crimes > 0")
    current, total, count = areas.agg(F.sum("cy_crimes"), F.sum(F.expr("cy_crimes + ly_crimes")), F.count("*")).first()
    rate = current / total if total else 0.0

    @F.pandas_udf("double")
    def chance(cy: pd.Series, ly: pd.Series) -> pd.Series:
        return pd.Series([split_chance(c, c + p, rate) for c, p in zip(cy.tolist(), ly.tolist())], dtype=float)

    # Many areas share the same two counts, and with them the p-value.
    splits = areas.groupBy("cy_crimes", "ly_crimes").agg(F.count("*").alias("areas"))
    splits = splits.withColumn("p_value", chance("cy_crimes", "ly_crimes"))
    # The windows see one row per pair of counts; equal p-values share their last rank.
    rank = F.sum("areas").over(Window.orderBy("p_value"))
    ranked = splits.withColumn("bound", F.greatest("p_value", F.col("p_value") * count / rank))
    ranked = ranked.withColumn("q_value", F.min("bound").over(Window.orderBy(F.desc("p_value"))))
    return areas.join(ranked, ["cy_crimes", "ly_crimes"]).select(
        "lsoa_code", "cy_crimes", "ly_crimes", "p_value", "q_value", (F.col("q_value") <= FALSE_ALARMS).alias("significant")
    )
