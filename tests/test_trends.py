"""Trend segments against all possible splits, and overlaps of ids against exact sets."""

import math
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from copperline.plans import approx, trends


def _residual(x, y):
    return float(((np.polyval(np.polyfit(x, y, 1), x) - y) ** 2).sum())


def by_all_splits(x, y, shortest):
    n = len(x)
    price = 3 * math.log(n) * _residual(x, y) / (n - 2)
    found = []
    for breaks in (b for k in range(n // shortest) for b in combinations(range(shortest, n - shortest + 1), k)):
        starts = [0, *breaks, n]
        if all(b - a >= shortest for a, b in zip(starts, starts[1:])):
            cost = sum(_residual(x[a:b], y[a:b]) + price for a, b in zip(starts, starts[1:]))
            found.append((round(cost, 5), len(starts), starts))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(12))
def test_best_split_equals_trying_all(seed):
    rng = np.random.default_rng(seed)
    x = np.flatnonzero(rng.random(30) < 0.8).astype(float)
    y = 50 + 3 * x + rng.normal(0, 4, len(x))
    y[len(x) // 2 :] += rng.choice([0, 60])
    assert trends.best_split(trends.LineFits(x, y), len(x)) == by_all_splits(x, y, trends.SHORTEST)


def test_segments_of_forces(spark):
    month = lambda k: date(2024 + k // 12, k % 12 + 1, 1)
    steps = [("Steps", month(k), 10 + k if k < 9 else 200 - 2 * k) for k in range(18)]
    rows = [*steps, ("Short", month(3), 5), (None, month(1), 4), (None, month(5), 12)]
    table = spark.createDataFrame(rows, "falls_within string, month date, crimes long")
    got = {(r[0], r[1]): r[2:] for r in map(tuple, trends.trend_breaks(table).collect())}
    slopes = {key: None if row[3] is None else round(row[3], 6) for key, row in got.items()}
    assert slopes == {("Steps", 1): 1.0, ("Steps", 2): -2.0, ("Short", 1): None, (None, 1): 2.0}
    assert got["Steps", 1][:3] == (month(0), month(8), 9) and got["Steps", 2][:3] == (month(9), month(17), 9)


def test_shared_ids_from_summaries(spark):
    first, second = date(2025, 1, 1), date(2025, 2, 1)
    kinds = "falls_within string, month date, crime_id string"
    many = [("A", first, f"c{k}") for k in range(40_000)]
    crimes = spark.createDataFrame([*many, *many[:50], (None, first, "x"), ("B", first, None)], kinds)
    late = [("A", second, f"c{k}") for k in range(30_000, 50_000)]
    outcomes = spark.createDataFrame([*late, ("A", first, "c1"), ("A", first, "z"), (None, second, "x"), ("B", first, "c1")], kinds)
    pairs = approx.shared_ids_between_months(approx.id_summaries(crimes), approx.id_summaries(outcomes)).collect()
    got = {tuple(r)[:3]: r["shared_ids"] for r in pairs}
    assert set(got) == {("A", first, first), ("A", first, second), (None, first, second)}
    assert got[None, first, second] == 1
    assert abs(got["A", first, second] - 10_000) <= 0.05 * 50_000
    assert abs(got["A", first, first] - 1) <= 0.05 * 40_001
