"""Crime forecasts that follow the seasons.

Each force's monthly counts get a level, a trend and a pattern over the calendar months, fitted
first by least squares. The pattern shrinks by how much of it could be chance. Exponential
smoothing then carries all three through the series; its rates are those that foretold each
next month best. Missing months carry the state on unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.operators.joins import scalar
from copperline.plans.dashboards import force_months

YEAR = 12
# Months that a series must have for a seasonal forecast, and parameters fitted to it.
FEWEST = 24
PARAMETERS = YEAR + 1
BAND = 1.96

# How much of a surprise goes into level, trend and pattern; the first choice keeps the fitted line.
RATES = np.array(list(product((0.0, 0.1, 0.3, 0.6), (0.0, 0.05, 0.2), (0.0, 0.1, 0.3)))).T

FORECASTS = (
    "falls_within string, step int, forecast double, lower double, upper double, seasonal_error double, line_error double"
)


def _design(x: np.ndarray) -> np.ndarray:
    """Columns for a line over the months and for each calendar month."""
    return np.column_stack([np.ones(len(x)), x, np.eye(YEAR)[x % YEAR]])


@dataclass
class SeasonalFit:
    """Level, trend and pattern after the last month of a series, and how surely they foretell."""

    last: int
    level: float
    trend: float
    pattern: np.ndarray
    rates: np.ndarray
    deviation: float
    spread: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> "SeasonalFit":
        """Fit counts `y` of the ascending month numbers `x`, at least FEWEST of them."""
        design = _design(x)
        spread = np.linalg.pinv(design.T @ design)
        weights = spread @ design.T @ y
        noise = float(((y - design @ weights) ** 2).sum()) / (len(x) - PARAMETERS)
        seen = np.isin(np.arange(YEAR), x % YEAR)
        pattern = np.where(seen, weights[2:] - weights[2:][seen].mean(), 0.0)
        explained = float((pattern[x % YEAR] ** 2).sum()) / (YEAR - 1)
        pattern *= max(0.0, 1 - noise / explained) if explained > 0 else 0.0
        slope, start = np.polyfit(x - x[0], y - pattern[x % YEAR], 1)

        # All choices of rates go through the months side by side.
        alpha, beta, gamma = RATES
        level, trend = np.full(len(alpha), start - slope), np.full(len(alpha), slope)
        patterns = np.repeat(pattern[:, None], len(alpha), axis=1)
        counts, errors = dict(zip(x.tolist(), y.tolist())), np.zeros(len(alpha))
        for month in range(x[0], x[-1] + 1):
            level = level + trend
            if month in counts:
                surprise = counts[month] - level - patterns[month % YEAR]
                errors += surprise**2
                level = level + alpha * surprise
                trend = trend + alpha * beta * surprise
                patterns[month % YEAR] += (1 - alpha) * gamma * surprise
        # Rates beyond the fitted line must earn their place: among near-equal errors the first wins.
        best = int(np.flatnonzero(errors <= errors.min() * 1.02 + 1e-9)[0])
        deviation = float(np.sqrt(errors[best] / (len(x) - PARAMETERS)))
        return cls(int(x[-1]), level[best], trend[best], patterns[:, best], RATES[:, best], deviation, spread)

    def forecast(self, months: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts expected in later months, and half the width of their 95% band."""
        ahead = months - self.last
        values = self.level + self.trend * ahead + self.pattern[months % YEAR]
        alpha, beta, gamma = self.rates
        passed = np.arange(1, ahead.max() + 1)
        carried = alpha * (1 + beta * passed) + (1 - alpha) * gamma * (passed % YEAR == 0)
        later = np.concatenate([[0.0], np.cumsum(carried**2)])[ahead - 1]
        design = _design(months)
        unsure = np.einsum("ij,jk,ik->i", design, self.spread, design)
        return values, BAND * self.deviation * np.sqrt(1 + later + unsure)


def _forecasts(series: pd.DataFrame, latest: int, horizon: int) -> pd.DataFrame:
    """The forecasts of one force; a group holds one row for each of its months."""
    series = series.sort_values("x")
    x, y = series["x"].to_numpy().astype(int), series["crimes"].to_numpy(float)
    steps = np.arange(1, horizon + 1)
    rows = pd.DataFrame({"falls_within": series["falls_within"].iloc[0], "step": steps})
    rows[["forecast", "lower", "upper", "seasonal_error", "line_error"]] = np.nan
    if len(x) >= FEWEST:
        values, half = SeasonalFit.of(x, y).forecast(latest + steps)
        rows["forecast"], rows["lower"], rows["upper"] = values, values - half, values + half
    held = x > latest - horizon
    past, known = x[~held], y[~held]
    if held.any() and len(past) >= FEWEST:
        rows["seasonal_error"] = np.abs(SeasonalFit.of(past, known).forecast(x[held])[0] - y[held]).mean()
    if held.any() and len(past) >= 2:
        rows["line_error"] = np.abs(np.polyval(np.polyfit(past, known, 1), x[held]) - y[held]).mean()
    return rows


def seasonal_forecast(area_types: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast and 95% band per force for the `horizon` months after the latest month.

    seasonal_error and line_error are the mean absolute errors of this method and of a straight line
    in the latest `horizon` months, each fitted without them. Forecasts are NULL for forces with
    fewer than FEWEST months. Only one row per force and month reaches the fitting.
    """
    series, first = force_months(area_types)
    latest = scalar(series, F.max("x")) if first else 0
    fitted = series.groupBy("falls_within").applyInPandas(
        partial(_forecasts, latest=int(latest), horizon=horizon), FORECASTS
    )
    values = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("forecast", "lower", "upper", "seasonal_error", "line_error")]
    return fitted.select("falls_within", F.add_months(F.lit(first), F.col("step") + int(latest)).alias("month"), *values)
