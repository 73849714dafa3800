"""Column expressions used across the pipeline.

Every helper returns a JVM-side Column, so the expressions stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from copperline.schemas import COORDINATE

# A coordinate as text: optional sign, digits, then optionally a point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A raw month as text: four-digit year, dash, two-digit month.
MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

# Text spellings of a boolean flag, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Exactly '' becomes NULL; spaces and every other text are kept."""
    return F.nullif(col(c), F.lit(""))


def is_decimal_text(c: str | Column) -> Column:
    return col(c).rlike(DECIMAL_TEXT)


def to_coordinate(c: str | Column) -> Column:
    """Coordinate text as an exact decimal(9,6); NULL when the text is not a number.

    A number that decimal(9,6) cannot hold exactly fails the job.
    """
    c = col(c)
    value = c.try_cast(COORDINATE)
    misfit = F.raise_error(F.concat(F.lit("coordinate out of range: "), c)).cast(COORDINATE)
    return F.when(is_decimal_text(c), F.when(value == c.try_cast("decimal(38,20)"), value).otherwise(misfit))


def month_start(c: str | Column) -> Column:
    """`yyyy-MM` text to the first day of that month; anything else fails the job."""
    c = col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(c.rlike(MONTH_TEXT), F.to_date(F.concat(c, F.lit("-01"))))
        .otherwise(F.raise_error(F.concat(F.lit("malformed month: "), c)).cast("date"))
    )


def parse_flag(c: str | Column, name: str) -> Column:
    """A text flag as a boolean; NULL stays NULL and an unknown spelling fails the job."""
    c = col(c)
    word = F.lower(F.trim(c))
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(word.isin(TRUE_WORDS), F.lit(True))
        .when(word.isin(FALSE_WORDS), F.lit(False))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"invalid boolean in {name}: "), c)).cast("boolean")
        )
    )


def utc_instant(c: str | Column) -> Column:
    """ISO 8601 text with an offset as an absolute instant."""
    return col(c).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant; the session time zone must be UTC."""
    return ts.cast("date")


def utc_time(ts: Column) -> Column:
    """Wall-clock time of an instant as HH:mm:ss; the session time zone must be UTC."""
    return F.date_format(ts, "HH:mm:ss")


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 4) -> Column:
    """num / den rounded half away from zero, as a double; NULL when den is NULL or 0.

    The division runs in exact decimal arithmetic so the rounding never flips on a
    binary-floating-point near-tie.
    """
    n = col(num).cast("decimal(19,0)")
    d = F.nullif(col(den), F.lit(0)).cast("decimal(19,0)")
    return F.round(F.try_divide(n, d), scale).cast("double")


def exact_mean(c: str | Column, scale: int = 4, as_decimal: str = "decimal(12,6)") -> Column:
    """Mean of the non-NULL values, computed exactly and rounded half away from zero.

    An aggregate expression; NULL when the group holds no value.
    """
    x = col(c).cast(as_decimal)
    return F.round(F.try_divide(F.sum(x), F.count(x)), scale).cast("double")


def share(num: str | Column, den: str | Column) -> Column:
    """num / den as a double fraction, 0 when either side is 0."""
    n, d = col(num), col(den)
    return F.when((n == 0) | (d == 0), F.lit(0.0)).otherwise(n.cast("double") / d.cast("double"))


def clamp(c: str | Column, low: float = -1.0, high: float = 1.0) -> Column:
    """Limit a value to [low, high] for colouring; NULL stays NULL."""
    c = col(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), c)))


def with_thousands(c: str | Column) -> Column:
    """An integer as decimal digits with a comma every three digits."""
    return F.format_number(col(c).cast("long"), 0)


def display_date(c: str | Column) -> Column:
    """A date as day, month name and year, e.g. '24 July 2026'."""
    return F.date_format(col(c), "dd MMMM yyyy")


def percent_text(c: str | Column) -> Column:
    """A fraction as a percentage with one decimal, e.g. 0.1234 gives '12.3%'."""
    return F.format_string("%.1f%%", col(c) * 100)


def in_year(c: str | Column, year: int) -> Column:
    """`c` falls in calendar `year`, as a date range that Parquet statistics and
    month partitions can prune."""
    c = col(c)
    return (c >= F.lit(date(year, 1, 1))) & (c < F.lit(date(year + 1, 1, 1)))


def year_month_text(c: str | Column) -> Column:
    return F.date_format(col(c), "yyyy-MM")


def months_between_whole(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from `earlier` to `later` (both first-of-month dates)."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")
