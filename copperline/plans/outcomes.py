"""Outcome histories: how and when status changes arrive for recorded crimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.functions import months_between_whole, share
from copperline.operators.joins import scalar

# Latest statuses that mean a charge or a court result.
RESOLVED = (
    "Suspect charged",
    "Suspect charged as part of another case",
    "Awaiting court outcome",
    "Court result unavailable",
    "Defendant found not guilty",
    "Offender sent to prison",
    "Offender given suspended prison sentence",
    "Offender given community sentence",
    "Offender fined",
)


def outcome_lag(outcomes: DataFrame, crimes: DataFrame) -> DataFrame:
    """Months from a crime's first recorded month to each outcome, per force and outcome type.

    Both sides are reduced before the join on the id: crimes to one first month per
    id, outcomes to a count per (force, type, month, id), so a heavily repeated id
    travels as one row per group rather than once per outcome.
    """
    first = (
        crimes.where(F.col("crime_id").isNotNull())
        .groupBy(F.col("crime_id").alias("first_id"))
        .agg(F.min("month").alias("first_month"))
    )
    per_id = outcomes.groupBy("falls_within", "outcome_type", "month", "crime_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = per_id.join(first, per_id["crime_id"] == first["first_id"], "left")
    lag = F.when(F.col("first_month").isNotNull(), months_between_whole(F.col("month"), F.col("first_month")))
    matched_n = F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)
    return (
        joined.withColumn("lag", lag)
        .groupBy("falls_within", "outcome_type")
        .agg(
            F.sum("n").cast("long").alias("outcomes"),
            F.sum(matched_n).cast("long").alias("matched"),
            (F.sum(F.col("lag") * F.col("n")) / F.sum(F.when(F.col("lag").isNotNull(), F.col("n")))).alias("mean_lag"),
            F.max("lag").cast("int").alias("max_lag"),
        )
    )


def latest_outcome_per_crime(outcomes: DataFrame) -> DataFrame:
    """Per crime id: updates, first and latest update month, and the latest month's types.

    Types are collected per (id, month) first, a set bounded by the number of
    outcome types, and the latest month's set is then picked by `max` over a struct.
    """
    per_month = (
        outcomes.where(F.col("crime_id").isNotNull())
        .groupBy("crime_id", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("outcome_type").alias("types"))
    )
    return per_month.groupBy("crime_id").agg(
        F.sum("n").cast("long").alias("updates"),
        F.min("month").alias("first_month"),
        F.max("month").alias("latest_month"),
        F.array_sort(F.max(F.struct("month", "types"))["types"]).alias("latest_types"),
    )


def outcome_type_mix_by_force_month(outcomes: DataFrame) -> DataFrame:
    """Share of each outcome type within its force and month."""
    counts = outcomes.groupBy("falls_within", "month", "outcome_type").agg(
        F.count(F.lit(1)).alias("outcomes")
    )
    total = F.sum("outcomes").over(Window.partitionBy("falls_within", "month"))
    return counts.withColumn("share", share(F.col("outcomes"), total))


def crime_outcome_coverage(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per force and crime month: distinct crime ids, how many have any outcome so far, share.

    Both sides are reduced to distinct ids before the join on the id (a hash, so the
    shuffle spreads evenly whichever force holds most rows).
    """
    crime_ids = crimes.where(F.col("crime_id").isNotNull()).select("falls_within", "month", "crime_id").distinct()
    with_outcome = (
        outcomes.where(F.col("crime_id").isNotNull())
        .select(F.col("crime_id").alias("outcome_id"))
        .distinct()
        .withColumn("has_outcome", F.lit(True))
    )
    flagged = crime_ids.join(with_outcome, crime_ids["crime_id"] == with_outcome["outcome_id"], "left")
    per = flagged.groupBy("falls_within", "month").agg(
        F.count(F.lit(1)).alias("crime_ids"),
        F.count_if(F.col("has_outcome").isNotNull()).alias("with_outcome"),
    )
    return per.withColumn("share", share(F.col("with_outcome"), F.col("crime_ids")))


def force_resolution_rate(crimes: DataFrame) -> DataFrame:
    """Per force and month: crimes, and how many of them led to a charge or a court result."""
    resolved = F.col("crime_id").isNotNull() & F.col("last_outcome_category").isin(*RESOLVED)
    counts = crimes.groupBy("falls_within", "month").agg(
        F.count("crime_id").alias("crimes"), F.count_if(resolved).alias("resolved")
    )
    return counts.withColumn("resolution_rate", share(F.col("resolved"), F.col("crimes")))


def outcome_status_changes(outcomes: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per crime its status changes in order, the crime's age at each and how long each status held.

    A month's status is the sorted set of its outcome types. Repeated outcomes are merged per
    crime and month before the windows, which then hold one row per month of a crime.
    """
    known = outcomes.where("crime_id is not null and outcome_type is not null")
    months = known.groupBy("crime_id", "month").agg(F.array_sort(F.collect_set("outcome_type")).alias("status"))
    in_order = Window.partitionBy("crime_id").orderBy("month")
    changes = months.withColumn("before", F.lag("status").over(in_order)).where("before is null or status <> before")
    changes = changes.select(
        "crime_id", "month", "status", F.row_number().over(in_order).alias("step"), F.lead("month").over(in_order).alias("next")
    )
    first = crimes.where("crime_id is not null").groupBy("crime_id").agg(F.min("month").alias("first_month"))
    return changes.join(first, "crime_id", "left").select(
        "crime_id", "step", "month", "status",
        months_between_whole(F.col("month"), F.col("first_month")).cast("int").alias("months_since_crime"),
        months_between_whole(F.col("next"), F.col("month")).cast("int").alias("months_held"),
    )


def outcome_waiting_times(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The share of cases still waiting for a first outcome, by whole months, per force and crime type.

    Cases without outcome count until the latest outcome month, so that recent crimes, which
    are still waiting, do not distort the shares (the Kaplan-Meier estimate). Ids meet once on
    each side; only counts per force, type and month reach the windows.
    """
    last = F.lit(scalar(outcomes, F.max("month"))).cast("date")
    known = crimes.where(F.col("crime_id").isNotNull())
    ids = known.groupBy("crime_id").agg(
        F.min("month").alias("start"), F.collect_set(F.struct("falls_within", "crime_type")).alias("cases")
    )
    first = outcomes.where(F.col("crime_id").isNotNull()).groupBy("crime_id").agg(F.min("month").alias("first"))
    wait = F.greatest(months_between_whole(F.col("first"), F.col("start")), F.lit(0))
    followed = F.when(F.col("first").isNotNull(), wait).otherwise(months_between_whole(last, F.col("start")))
    cases = ids.join(first, "crime_id", "left").select(
        F.explode("cases").alias("case"), followed.cast("int").alias("months"), F.col("first").isNotNull().alias("met")
    )
    keys = ["falls_within", "crime_type"]
    ended = cases.where(F.col("months") >= 0).groupBy("case.falls_within", "case.crime_type", "months").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if("met").alias("answered")
    )
    spans = ended.groupBy(*keys).agg(F.max("months").alias("longest"))
    every = spans.select(*keys, F.explode(F.sequence(F.lit(0), "longest")).alias("months"), F.lit(0).alias("ended"), F.lit(0).alias("answered"))
    counts = ended.unionByName(every).groupBy(*keys, "months").agg(F.sum("ended").alias("ended"), F.sum("answered").alias("answered"))
    group = Window.partitionBy(*keys)
    risk = counts.withColumn("at_risk", F.sum("ended").over(group.orderBy(F.desc("months"))))
    left = F.product(1 - F.col("answered") / F.col("at_risk")).over(group.orderBy("months"))
    return risk.select(*keys, "months", "at_risk", "answered", left.alias("waiting_share"))
