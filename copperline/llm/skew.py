"""Joins that no frequent key can slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one row in this many is joined by broadcast; so there are at most this many.
HOT_PART = 1_000


def with_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], met: str) -> DataFrame:
    """Left join of `rows` with `lookup`, which has one row per key and in `met` how many of `rows` have it.

    Keys that hold over a thousandth of all rows (never more than 1,000 keys) are broadcast.
    The other rows are shuffled, and no key among them is large. `rows` is read three times:
    pass a written table.
    """
    total = rows.count()
    hot = F.col(met) * HOT_PART > total
    frequent = F.broadcast(lookup.where(hot).drop(met))
    rest = rows.join(frequent.select(*keys), keys, "left_anti")
    rest = rest.join(lookup.where(~hot).drop(met), keys, "left")
    return rows.join(frequent, keys).unionByName(rest)
