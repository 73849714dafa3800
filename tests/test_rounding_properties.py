"""Exact means and ratios round half away from zero, checked against Python fractions."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from copperline.functions import exact_mean, rounded_ratio


def _round_half_away(q: Fraction, scale: int) -> Fraction:
    step = Fraction(1, 10**scale)
    units = abs(q) / step
    whole = int(units)
    if units - whole >= Fraction(1, 2):
        whole += 1
    return (whole * step) * (1 if q >= 0 else -1)


micro = st.integers(min_value=-180_000_000, max_value=180_000_000)


@settings(max_examples=25, deadline=None)
@given(st.lists(micro, min_size=1, max_size=12))
def test_exact_mean_matches_fractions(spark, values):
    rows = [(Decimal(v).scaleb(-6),) for v in values]
    got = spark.createDataFrame(rows, "x decimal(9,6)").agg(exact_mean("x")).first()[0]
    want = _round_half_away(Fraction(sum(values), len(values) * 10**6), 4)
    assert Fraction(str(got)) == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(-10**6, 10**6)), min_size=1, max_size=12))
def test_rounded_ratio_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
        else:
            assert Fraction(str(g)) == _round_half_away(Fraction(n, d), 4)
