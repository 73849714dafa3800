"""Seasonal forecasts: exact on regular series, better than a line on noisy ones, NULL for short ones."""

from datetime import date

import numpy as np
import pytest

from copperline.plans.seasons import SeasonalFit, seasonal_forecast

SWING = np.array([30, 10, 0, -20, -40, -10, 0, 25, 45, 5, -15, -30])


def month(k):
    return date(2022 + k // 12, k % 12 + 1, 1)


def test_forecasts_of_forces(spark):
    rng = np.random.default_rng(2)
    regular = lambda k: int(500 + 3 * k + SWING[k % 12])
    rows = [("Regular", month(k), regular(k)) for k in range(42)]
    rows += [("Noisy", month(k), regular(k) + int(rng.normal(0, 8))) for k in range(42) if k not in (5, 17, 30)]
    rows += [("Short", month(k), 10 + k) for k in range(30, 42)]
    rows += [("Ended", month(k), regular(k)) for k in range(30)]
    rows += [(None, month(41), 7)]
    table = spark.createDataFrame(rows, "falls_within string, month date, crimes long")
    got = {(r.falls_within, r.month): r for r in seasonal_forecast(table).collect()}
    assert set(got) == {(force, month(k)) for force in ("Regular", "Noisy", "Short", "Ended", None) for k in range(42, 48)}
    for k in range(42, 48):
        assert got["Regular", month(k)].forecast == pytest.approx(regular(k), abs=1)
        noisy = got["Noisy", month(k)]
        assert noisy.lower < noisy.forecast < noisy.upper and noisy.lower < regular(k) < noisy.upper
    assert noisy.seasonal_error < noisy.line_error / 2
    assert got["Regular", month(42)].seasonal_error == pytest.approx(0, abs=1)
    short, ended, single = (got[force, month(42)] for force in ("Short", "Ended", None))
    assert short.forecast is None and short.seasonal_error is None and short.line_error == pytest.approx(0, abs=1e-6)
    assert ended.forecast is not None and ended.seasonal_error is None and ended.line_error is None
    assert single[2:] == (None,) * 5
    assert seasonal_forecast(table.limit(0)).count() == 0


def test_level_shift_is_followed():
    x = np.arange(48)
    y = 200.0 + SWING[x % 12] + np.where(x >= 30, 150, 0)
    values, _ = SeasonalFit.of(x, y).forecast(np.arange(48, 54))
    truth = 350 + SWING[np.arange(48, 54) % 12]
    line = np.polyval(np.polyfit(x, y, 1), np.arange(48, 54))
    assert np.abs(values - truth).mean() < np.abs(line - truth).mean()
