"""Changes beyond chance, against exact fractions; all counts are made up."""

from datetime import date
from fractions import Fraction
from math import comb, isclose

from copperline.plans.chance import area_changes_beyond_chance, split_chance

COLUMNS = "lsoa_code string, month date, cy_crimes long, ly_crimes long"


def exact(first, total, rate):
    chances = [comb(total, k) * rate**k * (1 - rate) ** (total - k) for k in range(total + 1)]
    return min(Fraction(1), 2 * min(sum(chances[: first + 1]), sum(chances[first:])))


def test_chance_of_a_split():
    for rate in (Fraction(1, 2), Fraction(3, 7), Fraction(1, 50)):
        for total in (1, 2, 9, 40, 300):
            for first in {0, 1, total // 3, total // 2, total - 1, total}:
                assert isclose(split_chance(first, total, float(rate)), exact(first, total, rate), rel_tol=1e-9)
    assert split_chance(0, 5, 0.0) == split_chance(5, 5, 1.0) == 1.0


def test_areas_against_exact_ranks(spark):
    pairs = [(40, 10), (12, 11), (12, 11), (5, 6), (0, 9), (30, 33), (1, 0), (200, 190)]
    rows = [(f"E{k}", date(2026, 1, 1), cy, ly) for k, (cy, ly) in enumerate(pairs)]
    # A second month adds up; one without a figure for last year does not count, nor does an area without crimes.
    rows += [("E0", date(2026, 2, 1), 5, 1), ("E0", date(2026, 3, 1), 70, None), ("none", date(2026, 1, 1), 0, 0)]
    pairs[0] = (45, 11)
    rate = Fraction(sum(cy for cy, _ in pairs), sum(map(sum, pairs)))
    p = [exact(cy, cy + ly, rate) for cy, ly in pairs]
    q = [min(other * len(p) / sum(x <= other for x in p) for other in p if other >= own) for own in p]
    got = {r.lsoa_code: r for r in area_changes_beyond_chance(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert len(got) == len(pairs)
    for k, pair in enumerate(pairs):
        row = got[f"E{k}"]
        assert (row.cy_crimes, row.ly_crimes) == pair
        assert isclose(row.p_value, p[k], rel_tol=1e-9) and isclose(row.q_value, q[k], rel_tol=1e-9)
        assert row.significant == (q[k] <= 0.05) and row.q_value >= row.p_value
    assert {code for code, row in got.items() if row.significant} == {"E0", "E4"}
    assert area_changes_beyond_chance(spark.createDataFrame([], COLUMNS)).count() == 0
