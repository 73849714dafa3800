"""Column expressions for the words of a text; everything stays in Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Runs of 0-9, a-z and non-ASCII characters, with A-Z lower-cased; none for a null text."""
    # Two letters outside ASCII have lower-case forms that hold an ASCII letter: swap them first.
    kept = F.replace(F.replace(text, F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    parts = F.split(F.lower(F.coalesce(kept, F.lit(""))), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
    return F.array_remove(parts, "")


def hashes(texts: Column) -> Column:
    return F.transform(texts, lambda w: F.xxhash64(w))


def once(values: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of an array. As a lambda's argument it is made once a row, not at every mention."""
    return F.get(F.transform(F.array(values), use), F.lit(0))


def windows(values: Column, masks: list[str]) -> Column:
    """For each place and mask, the hash of the values under the mask's ones.

    An array with len(masks) entries for each place from which the shortest mask fits; null
    for masks that reach beyond the end.
    """
    length = min(map(len, masks))

    def seeds(known: Column) -> Column:
        def seed(n: int, mask: str, place: Column) -> Column:
            value = F.xxhash64(F.lit(n), *(F.get(known, place + k) for k, bit in enumerate(mask) if bit == "1"))
            return value if len(mask) == length else F.when(place + len(mask) <= F.size(known), value)

        def at(place: Column) -> Column:
            return F.array(*(seed(n, mask, place) for n, mask in enumerate(masks)))

        places = F.slice(F.sequence(F.lit(0), F.size(known)), 1, F.greatest(F.size(known) - length + 1, F.lit(0)))
        return F.flatten(F.transform(places, at))

    return once(values, seeds)
