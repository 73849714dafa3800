"""The load-run log: the newest success, whether a publication date needs loading, new rows.

Runs append one row each: run number, publication date loaded, `success` or
`failure`, the failed months' messages and the end time. Newest means highest id.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "success"
FAILURE = "failure"


def latest_success(run_log: DataFrame) -> DataFrame:
    """The run with status exactly 'success' and the highest id; no row when none."""
    return run_log.where(F.col("status") == SUCCESS).orderBy(F.col("id").desc()).limit(1)


def needs_refresh(run_log: DataFrame, publication_date: date) -> DataFrame:
    """One row: the publication date, the last loaded one, and whether to load.

    Loads when no run has succeeded or the newest success loaded a different date,
    older or newer. The session time zone must be UTC.
    """
    last = run_log.where(F.col("status") == SUCCESS).agg(
        F.max_by("crime_last_updated", "id").alias("last")
    )
    last_date = F.to_date("last")
    pub = F.lit(publication_date).cast("date")
    return last.select(
        pub.alias("publication_date"),
        last_date.alias("last_success_date"),
        (last_date.isNull() | (last_date != pub)).alias("needs_refresh"),
    )


def failure_message(verdicts: DataFrame) -> DataFrame:
    """One row: failed months' parts, newest month first, joined by '; ' (NULL when none)."""
    parts = verdicts.where(~F.col("ok")).select(
        F.concat(F.col("source_month"), F.lit(": "), F.array_join("reasons", ", ")).alias("part")
    )
    return parts.agg(
        F.count(F.lit(1)).alias("failed"),
        F.array_join(F.sort_array(F.collect_list("part"), asc=False), "; ").alias("message"),
    )


def run_log_row(
    run_log: DataFrame,
    verdicts: DataFrame,
    publication_date: date,
    checked_at: datetime | None = None,
    max_id: int | None = None,
    needed: bool | None = None,
) -> DataFrame:
    """The row a refresh for `publication_date` appends; empty when the date is already loaded.

    `verdicts` are the run's month verdicts (one snapshot). Status is `success` when
    no month failed, including when no month was found to load. A caller that has
    already read the newest id or made the load decision passes them in.
    """
    checked_at = checked_at or datetime.now(timezone.utc)
    spark = run_log.sparkSession
    if needed is None:
        needed = needs_refresh(run_log, publication_date).first()["needs_refresh"]
    if max_id is None:
        max_id = run_log.agg(F.max("id").alias("m")).first()["m"] or 0
    failed = failure_message(verdicts).first()
    message = failed["message"] if failed["failed"] else None
    row = log_row(spark, max_id + 1, publication_date, message, checked_at)
    return row if needed else row.where(F.lit(False))


def log_row(
    spark: SparkSession, run_id: int, publication_date: date, error: str | None, checked_at: datetime
) -> DataFrame:
    """One run-log row: a failure when there is an error message, else a success."""
    return spark.range(1).select(
        F.lit(run_id).cast("long").alias("id"),
        F.to_timestamp(F.lit(publication_date.isoformat())).alias("crime_last_updated"),
        F.lit(SUCCESS if error is None else FAILURE).alias("status"),
        F.lit(error).cast("string").alias("error_message"),
        F.lit(checked_at).cast("timestamp").alias("checked_at"),
    )


def with_failed_months(run_log: DataFrame) -> DataFrame:
    """Log rows with the months that failed, newest first, as their messages name them."""
    named = F.regexp_extract_all("error_message", F.lit("(?:^|; )([0-9]{4}-[0-9]{2}): "), F.lit(1))
    months = F.coalesce(named, F.array().cast("array<string>"))
    return run_log.select("id", "crime_last_updated", "status", months.alias("failed_months"), "error_message", "checked_at")
