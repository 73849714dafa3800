"""Join helpers that broadcast only inputs whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup side is shuffled instead of broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it holds at most `max_rows` rows.

    The count stops at `max_rows + 1`, so checking a large side costs little; beyond
    the bound the join falls back to a shuffle join chosen by the planner.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def scalar(df: DataFrame, expr) -> object:
    """Evaluate a one-row aggregate and return its value to the driver."""
    row = df.agg(expr.alias("v")).first()
    return None if row is None else row["v"]
