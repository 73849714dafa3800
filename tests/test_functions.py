"""Column helpers: rounding half away from zero, parsing and display text."""

from datetime import date

import pytest

from copperline.functions import (
    clamp,
    display_date,
    month_start,
    percent_text,
    rounded_ratio,
    to_coordinate,
    with_thousands,
)


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (1, 3), (5, 0), (None, 2), (3, None)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, 0.33, None, None, None]


def test_coordinates_and_months(spark):
    df = spark.createDataFrame([("-1.907962",), ("+52.5",), ("abc",), (" 1.0",), ("1.",)], "x string")
    assert [r[0] for r in df.select(to_coordinate("x").cast("string")).collect()] == [
        "-1.907962", "52.500000", None, None, None]
    months = spark.createDataFrame([("2026-07",), (None,)], "m string")
    assert [r[0] for r in months.select(month_start("m")).collect()] == [date(2026, 7, 1), None]
    bad = spark.createDataFrame([("2026-7",)], "m string")
    with pytest.raises(Exception):
        bad.select(month_start("m")).collect()


def test_display_text(spark):
    df = spark.createDataFrame([(1234567, 0.1234, date(2026, 7, 24), 1.7), (0, -0.05, date(2026, 1, 2), None)],
                               "n long, p double, d date, c double")
    got = df.select(with_thousands("n"), percent_text("p"), display_date("d"), clamp("c")).collect()
    assert [tuple(r) for r in got] == [("1,234,567", "12.3%", "24 July 2026", 1.0), ("0", "-5.0%", "02 January 2026", None)]
