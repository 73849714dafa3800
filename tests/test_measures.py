"""Measures without SQL statements, checked against brute-force computations on collected rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from copperline import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_within_five_percent(spark, folder):
    fct = jobs.fct_crimes(spark, folder).collect()
    exact = defaultdict(set)
    rows = Counter()
    for r in fct:
        k = (r["falls_within"], r["month"])
        rows[k] += 1
        if r["crime_id"] is not None:
            exact[k].add(r["crime_id"])
    got = jobs.approx_distinct_ids_by_force_month(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        k = (r["falls_within"], r["month"])
        assert r["rows"] == rows[k]
        n = len(exact[k])
        assert (r["approx_ids"] == 0) if n == 0 else abs(r["approx_ids"] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, folder):
    area_types = jobs.crimes_by_area_force_month_type(spark, folder).collect()
    sums = defaultdict(int)
    for r in area_types:
        if r["lsoa_code"] is not None:
            sums[(r["falls_within"], r["lsoa_code"], r["month"])] += r["crimes"]
    samples = defaultdict(list)
    for (force, _, _), v in sums.items():
        samples[force].append(v)
    for r in jobs.approx_area_month_quantiles(spark, folder).collect():
        values = sorted(samples[r["falls_within"]])
        n = len(values)
        assert r["n"] == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_hotspots_meet_support_bounds(spark, folder):
    fct = jobs.fct_crimes(spark, folder).collect()
    located = [(r["longitude"], r["latitude"]) for r in fct
               if r["longitude"] is not None and r["latitude"] is not None and not (r["longitude"] == 0 and r["latitude"] == 0)]
    counts = Counter(located)
    n = len(located)
    got = {(r["longitude"], r["latitude"]): r["approx_records"] for r in jobs.approx_hotspot_points(spark, folder).collect()}
    assert {p for p, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[p] >= 0.0005 * n and abs(v - counts[p]) <= 0.0001 * n for p, v in got.items())


def test_trend_and_forecast_match_least_squares(spark, folder):
    trend = jobs.crime_trend(spark, folder).collect()
    first = min(r["month"] for r in trend)
    by_force = defaultdict(list)
    for r in trend:
        x = (r["month"].year - first.year) * 12 + r["month"].month - first.month
        by_force[r["falls_within"]].append((x, r["crimes"], r["slope"], r["trend"]))
    fits = {}
    for force, pts in by_force.items():
        xs = np.array([p[0] for p in pts], float)
        ys = np.array([p[1] for p in pts], float)
        if len(pts) < 2:
            assert all(p[2] is None for p in pts)
            continue
        b, a = np.polyfit(xs, ys, 1)
        fits[force] = (a, b, xs, ys)
        for x, _, slope, t in pts:
            assert slope == pytest.approx(b, rel=1e-6, abs=1e-6)
            assert t == pytest.approx(a + b * x, rel=1e-6, abs=1e-6)
    latest = max(r["month"] for r in trend)
    base = (latest.year - first.year) * 12 + latest.month - first.month
    forecast = jobs.crime_forecast(spark, folder).collect()
    assert len(forecast) == 6 * len(by_force)
    for r in forecast:
        if r["falls_within"] not in fits:
            continue
        a, b, xs, ys = fits[r["falls_within"]]
        step = (r["month"].year - latest.year) * 12 + r["month"].month - latest.month
        x = base + step
        assert 1 <= step <= 6
        assert r["forecast"] == pytest.approx(a + b * x, rel=1e-6, abs=1e-6)
        n = len(xs)
        if n >= 3:
            resid = ys - (a + b * xs)
            s = math.sqrt(float(resid @ resid) / (n - 2))
            half = 1.96 * s * math.sqrt(1 + 1 / n + (x - xs.mean()) ** 2 / float(((xs - xs.mean()) ** 2).sum()))
            assert r["upper"] - r["forecast"] == pytest.approx(half, rel=1e-6, abs=1e-6)


def test_cumulative_and_hours(spark, folder):
    searches = jobs.fct_stop_and_search(spark, folder).collect()
    per = Counter((r["month"].year, r["month"].month) for r in searches)
    running = {}
    for (y, m) in sorted(per):
        running[(y, m)] = sum(per[(y, k)] for k in range(1, m + 1))
    got = {(r["year"], r["month_no"]): (r["searches"], r["cumulative"]) for r in jobs.cumulative_searches(spark, folder).collect()}
    assert got == {k: (per[k], running[k]) for k in per}
    hours = {r["hour"]: r["searches"] for r in jobs.searches_by_hour(spark, folder).collect()}
    want = Counter(int(r["search_time"][:2]) for r in searches if r["search_time"] is not None)
    assert hours == {h: want.get(h, 0) for h in range(24)}


def test_a1_total_and_share_invariants(spark, folder):
    fct = jobs.fct_crimes(spark, folder)
    with_id = fct.where("crime_id is not null").count()
    assert sum(r["crimes"] for r in jobs.crimes_by_area_force_month_type(spark, folder).collect()) == with_id
    assert sum(r["crimes"] for r in jobs.crimes_by_area_month(spark, folder).collect()) == with_id
    totals = defaultdict(float)
    for r in jobs.force_share_by_month_type(spark, folder).collect():
        if r["total_crimes"] > 0:
            totals[(r["month"], r["crime_type"])] += r["crime_proportion"]
    assert all(abs(v - 1) < 1e-9 for v in totals.values())


def test_forecast_with_one_two_and_three_months(spark):
    from datetime import date as d

    from copperline.plans import dashboards

    # Invented force totals: one force with a single month, one with two, one with three.
    rows = [
        (1, d(2026, 1, 1), None, None, "One", "Drugs"),
        (4, d(2026, 1, 1), None, None, "Two", "Drugs"),
        (6, d(2026, 2, 1), None, None, "Two", "Drugs"),
        (1, d(2026, 1, 1), None, None, "Three", "Drugs"),
        (2, d(2026, 2, 1), None, None, "Three", "Drugs"),
        (4, d(2026, 3, 1), None, None, "Three", "Drugs"),
    ]
    a1 = spark.createDataFrame(rows, "crimes long, month date, lsoa_code string, lsoa_name string, falls_within string, crime_type string")
    got = {(r["falls_within"], r["month"]): r for r in dashboards.crime_forecast(a1, horizon=2).collect()}
    assert len(got) == 6
    one, two, three = got[("One", d(2026, 4, 1))], got[("Two", d(2026, 4, 1))], got[("Three", d(2026, 4, 1))]
    assert one["forecast"] is None and one["lower"] is None
    assert two["forecast"] == pytest.approx(10.0) and two["lower"] is None and two["upper"] is None
    assert three["forecast"] == pytest.approx(16 / 3) and three["lower"] < three["forecast"] < three["upper"]
