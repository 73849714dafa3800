"""Period-over-period comparison and shares, as joins and windows on keys.

Months are sparse: an absent month is not a zero. So the prior value is found by
an equi-join against the same table shifted forward by the lag, never by `lag()`
over row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copperline.functions import rounded_ratio, share


def with_prior(
    current: DataFrame,
    prior: DataFrame,
    keys: list[str],
    month: str,
    value: str,
    prior_name: str,
    months: int = 12,
) -> DataFrame:
    """Attach `prior`'s `value` from `months` earlier to each `current` row.

    Keys compare null-safely, so a NULL key is a group of its own. The prior side
    is shifted by `months` and reduced to the join keys and the value before the
    join, so the shuffle carries two narrow sides.
    """
    shifted = prior.select(
        *[F.col(k).alias(f"__p_{k}") for k in keys],
        F.add_months(F.col(month), months).alias("__p_month"),
        F.col(value).alias(prior_name),
    )
    cond = F.col(month) == F.col("__p_month")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__p_{k}"))
    joined = current.join(shifted, cond, "left")
    return joined.drop("__p_month", *[f"__p_{k}" for k in keys])


def change_columns(cur: str, prior: str, change: str, pct: str) -> list[Column]:
    """cur - prior and (cur - prior) / prior to 4 decimals; NULL prior gives NULLs."""
    diff = F.col(cur) - F.col(prior)
    return [diff.alias(change), rounded_ratio(diff, F.col(prior)).alias(pct)]


def share_of_total(df: DataFrame, value: str, within: list[str], name: str = "share") -> DataFrame:
    """`value` divided by its total within `within` (0 when either is 0).

    `df` must already be aggregated to the grain of the result; the window then
    shuffles only those rows.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(F.col(value)).over(w)
    return df.withColumn(name, share(F.col(value), total))


def top_k(df: DataFrame, within: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by `order` (`row_number`, ties broken by `order`)."""
    w = Window.partitionBy(*within).orderBy(*order) if within else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def global_top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows of `df` by `order`, numbered 1..k.

    `orderBy().limit()` plans as a per-partition top-k followed by a merge of at most
    k rows per partition, so no task ever sorts the whole input; only the k kept
    rows reach the numbering window.
    """
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
