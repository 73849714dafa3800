"""Months in which a force's crime trend changes lastingly.

Each force's monthly counts are split into segments with a straight line of their own. The
best split weighs how well the lines fit against how many there are. It is found by dynamic
programming from the last month back; running sums give the fit of any segment at once.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from copperline.plans.dashboards import force_months

# Months that a segment has at least, and the difference from which costs count as different.
SHORTEST = 6
SAME_COST = 1e-6

SEGMENTS = "falls_within string, segment int, first_month date, last_month date, months int, slope double"


class LineFits:
    """Least-squares lines over any stretch of a series."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        # Centred values keep the differences of large sums exact enough.
        x, y = x - x.mean(), y - y.mean()
        self.sums = np.concatenate([np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)], axis=1)

    def _spreads(self, start: int, stop: int) -> tuple[float, float, float]:
        sx, sy, sxx, sxy, syy = self.sums[:, stop] - self.sums[:, start]
        n = stop - start
        return sxx - sx * sx / n, sxy - sx * sy / n, syy - sy * sy / n

    def residual(self, start: int, stop: int) -> float:
        """Summed squared distances from the line of months start to stop - 1."""
        sxx, sxy, syy = self._spreads(start, stop)
        return max(0.0, syy - sxy * sxy / sxx) if sxx > 0 else 0.0

    def slope(self, start: int, stop: int) -> float | None:
        sxx, sxy, _ = self._spreads(start, stop)
        return sxy / sxx if stop - start > 1 else None


def best_split(fits: LineFits, n: int, shortest: int = SHORTEST) -> list[int]:
    """Where the segments of the cheapest split start, then n.

    A segment costs its squared residuals and 3 ln(n) times the variance around one line over
    all months. Equal costs go to fewer segments, then to the earlier break.
    """
    if n < 2 * shortest:
        return [0, n]
    price = 3 * math.log(n) * fits.residual(0, n) / (n - 2)
    # For each first month: cost of the best split from there on, its segments and its first break.
    best: dict[int, tuple[float, int, int]] = {n: (0.0, 0, n)}
    for start in range(n - shortest, -1, -1):
        for stop in range(start + shortest, n + 1):
            if stop not in best:
                continue
            cost, segments = fits.residual(start, stop) + price + best[stop][0], best[stop][1] + 1
            known = best.get(start)
            lower = known is None or cost < known[0] - SAME_COST
            if lower or (cost < known[0] + SAME_COST and segments < known[1]):
                best[start] = cost, segments, stop
    starts = [0]
    while starts[-1] < n:
        starts.append(best[starts[-1]][2])
    return starts


def _segments(series: pd.DataFrame, shortest: int) -> pd.DataFrame:
    """The segments of one force; a group holds one row for each of its months."""
    series = series.sort_values("x")
    fits, months = LineFits(series["x"].to_numpy(float), series["crimes"].to_numpy(float)), series["month"].tolist()
    starts = best_split(fits, len(months), shortest)
    rows = [
        (series["falls_within"].iloc[0], k, months[a], months[b - 1], b - a, fits.slope(a, b))
        for k, (a, b) in enumerate(zip(starts, starts[1:]), 1)
    ]
    return pd.DataFrame(rows, columns=["falls_within", "segment", "first_month", "last_month", "months", "slope"])


def trend_breaks(area_types: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Each force's segments: first and last month, number of months, and the line's slope per month.

    Only one row per force and month reaches the fitting; months without crimes are missing, not 0.
    """
    series, _ = force_months(area_types)
    return series.groupBy("falls_within").applyInPandas(partial(_segments, shortest=shortest), SEGMENTS)
