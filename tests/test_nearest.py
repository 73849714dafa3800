"""Nearest codes of map points: hand-worked rows, and all distances for places around the globe."""

import math
from decimal import Decimal

import numpy as np

from copperline.operators.nearest import nearest_label
from copperline.plans import areas

PLACE = "longitude decimal(9,6), latitude decimal(9,6)"


def metres(a, b):
    x, y, u, v = (math.radians(float(d)) for d in (*a, *b))
    half = math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, half)))


def test_nearest_against_all_distances(spark):
    rng = np.random.default_rng(5)
    place = lambda x, y: (Decimal(f"{x:.6f}"), Decimal(f"{y:.6f}"))
    town = lambda n: [place(-1.5 + x, 53 + y) for x, y in rng.normal(0, 0.02, (n, 2))]
    globe = lambda n: [place(x, y) for x, y in zip(rng.uniform(-180, 180, n), rng.uniform(-90, 90, n))]
    places = [*town(150), *globe(15), place(179.9999, 10), place(50, 89.999)]
    points = [*town(60), *globe(40), place(-179.9999, 10), place(-130, 89.999)]
    coded = [(*p, f"E{k % 40:02}") for k, p in enumerate(places)]
    got = nearest_label(
        spark.createDataFrame(points, PLACE), spark.createDataFrame(coded, f"{PLACE}, code string"), "code"
    ).collect()
    want = {p: min((math.floor(metres(p, c[:2]) + 0.5), c[2]) for c in coded) for p in points}
    assert {(r.longitude, r.latitude): (r.distance_m, r.code) for r in got} == want and len(got) == len(points)


def test_codes_of_map_points(spark):
    at = lambda x, y: (Decimal(x), Decimal(y))
    rows = [
        ("A", "E2", *at("1.000000", "50.000000")),
        ("A", "E1", *at("1.002000", "50.000000")),
        ("A", None, *at("1.001000", "50.000000")),  # as far from either code
        ("A", None, *at("1.001000", "50.000000")),
        ("A", None, *at("1.000000", "50.000000")),  # its point has a code
        ("N", None, *at("1.003000", "50.000000")),  # a force without codes
        ("A", None, *at("0", "0")),
        ("A", None, None, None),
    ]
    crimes = spark.createDataFrame(rows, f"falls_within string, lsoa_code string, {PLACE}")
    searched = [at("1.001000", "50.000000"), at("1.003000", "50.000000"), at("1.000000", "51.000000"), (None, None)]
    searches = spark.createDataFrame(searched, PLACE)
    got = areas.nearest_area_codes(crimes, searches, structural_force="N").collect()
    assert {(str(r[0]), str(r[1])): tuple(r)[2:] for r in got} == {
        ("1.001000", "50.000000"): (2, 1, "E1", 71),
        # E2 is nearer by 9 cm only, so both are equally far in whole metres.
        ("1.000000", "51.000000"): (0, 1, "E1", 111195),
    }
    bare = areas.nearest_area_codes(crimes.where("lsoa_code is null"), searches, structural_force="N").collect()
    assert len(bare) == 3 and all(r.nearest_code is None and r.distance_m is None for r in bare)
