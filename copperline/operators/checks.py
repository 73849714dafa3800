"""Data-quality assertions as lazy one-row DataFrames of failure counts.

Each check returns `(failures)` for one table; a check passes when it finds none.
Results of many checks are unioned into one report, so a whole suite runs as one
Spark job reading each table's columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique(df: DataFrame, column: str) -> DataFrame:
    """Values of `column` seen more than once; NULL is ignored."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key tuples seen more than once; NULLs compare equal."""
    return (
        df.groupBy(*columns)
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where `column` is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Non-NULL rows whose `column` is not exactly one of `values`."""
    c = F.col(column)
    return df.agg(F.count_if(c.isNotNull() & ~c.isin(values)).alias("failures"))


CHECKS = {
    "unique": lambda df, cols, _: unique(df, cols[0]),
    "not_null": lambda df, cols, _: not_null(df, cols[0]),
    "accepted_values": lambda df, cols, values: accepted_values(df, cols[0], values),
    "unique_combination": lambda df, cols, _: unique_combination(df, cols),
}


ROW_CHECKS = ("not_null", "accepted_values")


def _row_failure(check: str, cols: list[str], values) -> F.Column:
    c = F.col(cols[0])
    if check == "not_null":
        return F.count_if(c.isNull())
    return F.count_if(c.isNotNull() & ~c.isin(values))


def run_checks(tables: dict[str, DataFrame], declared: list[tuple]) -> DataFrame:
    """One row per declared check: model, check_name, columns, failures, passed.

    `declared` holds (model, check_name, [columns], accepted values or None). Checks
    that look at one row at a time (not-null, accepted values) share one aggregate
    pass per table; uniqueness checks each need their own grouping.
    """
    parts = []
    for model in dict.fromkeys(m for m, *_ in declared):
        mine = [d for d in declared if d[0] == model]
        row_checks = [d for d in mine if d[1] in ROW_CHECKS]
        if row_checks:
            counts = tables[model].agg(
                *[_row_failure(check, cols, values).alias(f"f{i}") for i, (_, check, cols, values) in enumerate(row_checks)]
            )
            entries = F.array(
                *[
                    F.struct(
                        F.lit(check).alias("check_name"),
                        F.lit(",".join(cols)).alias("columns"),
                        F.col(f"f{i}").cast("long").alias("failures"),
                    )
                    for i, (_, check, cols, _) in enumerate(row_checks)
                ]
            )
            parts.append(
                counts.select(F.explode(entries).alias("e")).select(
                    F.lit(model).alias("model"), "e.check_name", "e.columns", "e.failures"
                )
            )
        for _, check, cols, values in mine:
            if check in ROW_CHECKS:
                continue
            result = CHECKS[check](tables[model], cols, values)
            parts.append(
                result.select(
                    F.lit(model).alias("model"),
                    F.lit(check).alias("check_name"),
                    F.lit(",".join(cols)).alias("columns"),
                    F.col("failures").cast("long").alias("failures"),
                )
            )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)


class ChecksFailed(RuntimeError):
    """Raised when a declared data-quality assertion finds failures."""
