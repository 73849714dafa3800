"""Data audits over the facts and the archive: gaps, disagreements, repeats and revisions.

These measure how the published data behaves (orphan outcomes, missing areas,
repeated ids, late rows, republished months). They are metrics, not errors.
Every join key that carries crime ids is a hash, so shuffles on it spread evenly
even when one force holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.functions import blank_to_null, share
from copperline.operators.joins import broadcast_if_bounded, scalar
from copperline.plans.ingest import trailing_months


def _count_rows() -> F.Column:
    return F.count(F.lit(1))


def outcome_overlap(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per force and month: street rows, outcome rows, distinct outcome ids, and those in street."""
    keys = ["falls_within", "month"]
    street = crimes.groupBy(*keys).agg(_count_rows().alias("street_rows"))
    outs = outcomes.groupBy(*keys).agg(
        _count_rows().alias("outcome_rows"), F.count_distinct("crime_id").alias("outcome_ids")
    )
    street_ids = crimes.where(F.col("crime_id").isNotNull()).select(*keys, "crime_id").distinct()
    outcome_ids = outcomes.where(F.col("crime_id").isNotNull()).select(*keys, "crime_id").distinct()
    cond = (
        outcome_ids["crime_id"] == street_ids["crime_id"]
    ) & outcome_ids["falls_within"].eqNullSafe(street_ids["falls_within"]) & outcome_ids[
        "month"
    ].eqNullSafe(street_ids["month"])
    matched = (
        outcome_ids.join(street_ids, cond, "left_semi")
        .groupBy(*keys)
        .agg(_count_rows().alias("ids_in_street"))
    )
    zero = F.lit(0).cast("long")
    parts = [
        street.select(*keys, "street_rows", zero.alias("outcome_rows"), zero.alias("outcome_ids"), zero.alias("ids_in_street")),
        outs.select(*keys, zero.alias("street_rows"), "outcome_rows", "outcome_ids", zero.alias("ids_in_street")),
        matched.select(*keys, zero.alias("street_rows"), zero.alias("outcome_rows"), zero.alias("outcome_ids"), "ids_in_street"),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("street_rows", "outcome_rows", "outcome_ids", "ids_in_street")]
    )


def orphan_outcomes(outcomes: DataFrame, crimes: DataFrame) -> DataFrame:
    """Per force and month of the outcomes: rows whose crime id matches no held crime.

    Outcomes are first counted per (force, month, id) on the map side, so however many
    rows one id carries, the join on the id sees one row per force and month.
    """
    held = (
        crimes.where(F.col("crime_id").isNotNull())
        .select(F.col("crime_id").alias("held_id"))
        .distinct()
        .withColumn("held", F.lit(True))
    )
    per_id = outcomes.groupBy("falls_within", "month", "crime_id").agg(_count_rows().alias("n"))
    flagged = per_id.join(held, per_id["crime_id"] == held["held_id"], "left")
    orphan = F.col("crime_id").isNotNull() & F.col("held").isNull()
    return flagged.groupBy("falls_within", "month").agg(
        F.sum("n").cast("long").alias("outcome_rows"),
        F.sum(F.when(F.col("crime_id").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_id_rows"),
        F.sum(F.when(orphan, F.col("n")).otherwise(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_ids"),
    )


def missing_area_by_force(crimes: DataFrame) -> DataFrame:
    """Per force: rows without an area code, whether every row lacks one, ranked by the gap."""
    per_force = crimes.groupBy("falls_within").agg(
        _count_rows().alias("rows"),
        F.count_if(F.col("lsoa_code").isNull()).alias("null_area_rows"),
    )
    # One row per force reaches the ranking window.
    rank = F.rank().over(Window.orderBy(F.col("null_area_rows").desc()))
    return per_force.select(
        "falls_within",
        "rows",
        "null_area_rows",
        (F.col("rows") == F.col("null_area_rows")).alias("structural"),
        rank.cast("int").alias("rank"),
    )


def null_profile(crimes: DataFrame) -> DataFrame:
    """NULL count per column of the crime facts, with zeroed coordinates."""
    columns = crimes.columns
    aggs = [_count_rows().alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)]
    coords = ("longitude", "latitude")
    aggs += [F.count_if(F.col(c) == 0).alias(f"z_{c}") for c in coords]
    totals = crimes.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{i}").alias("nulls"),
                (F.col(f"z_{c}") if c in coords else F.lit(None).cast("long")).alias("zeros"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return totals.select("__rows", F.explode(entries).alias("e")).select(
        F.col("e.column_name").alias("column_name"),
        F.col("__rows").alias("rows"),
        F.col("e.nulls").alias("nulls"),
        (F.col("e.nulls") == F.col("__rows")).alias("all_null"),
        F.col("e.zeros").alias("zeros"),
    )


def force_agreement(crimes: DataFrame) -> DataFrame:
    """Per owning force: how often the reporting force differs (exact text, NULL-safe)."""
    differs = ~F.col("reported_by").eqNullSafe(F.col("falls_within"))
    return crimes.groupBy("falls_within").agg(
        _count_rows().alias("rows"), F.count_if(differs).alias("differing")
    ).withColumn("share", F.col("differing").cast("double") / F.col("rows").cast("double"))


def duplicate_crime_ids(crimes: DataFrame) -> DataFrame:
    """Crime ids on two or more rows, with how far the copies agree.

    Repeated ids are found first from the id column alone, so the first shuffle
    carries only ids (combined on the map side); only rows of repeated ids then
    travel with their content, collapsed to distinct (id, content) pairs with a count.
    """
    content = [c for c in crimes.columns if c not in ("id", "crime_id")]
    with_id = crimes.where(F.col("crime_id").isNotNull())
    repeated = with_id.groupBy("crime_id").agg(_count_rows().alias("n")).where(F.col("n") >= 2).select("crime_id")
    variants = (
        with_id.join(repeated, "crime_id", "left_semi")
        .groupBy("crime_id", *content)
        .agg(_count_rows().alias("n"))
    )
    return variants.groupBy("crime_id").agg(
        F.sum("n").cast("long").alias("rows"),
        _count_rows().alias("distinct_rows"),
        F.count_distinct("month").alias("months"),
        F.count_distinct("falls_within").alias("forces"),
    )


def late_rows(raw_crimes: DataFrame) -> DataFrame:
    """Loaded crimes whose own month text differs from the folder month they came in."""
    return (
        raw_crimes.where(F.col("month") != F.col("source_month"))
        .groupBy("source_month", "month", "falls_within")
        .agg(_count_rows().alias("rows"))
    )


def search_date_drift(searches: DataFrame) -> DataFrame:
    """Per folder month: searches whose UTC date falls before or after that month."""
    d, m = F.col("search_date"), F.col("month")
    return searches.groupBy("month").agg(
        _count_rows().alias("searches"),
        F.count("search_date").alias("dated"),
        F.count_if(d < m).alias("before_month"),
        F.count_if(d >= F.add_months(m, 1)).alias("after_month"),
    )


def archive_completeness(members: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Which datasets each force supplied per snapshot and month, with line counts.

    `line_counts` holds (file_id, lines) per member, aggregated from the row tables
    on the map side, so this join only ever sees one row per file.
    """
    named = members.where(F.col("force_slug").isNotNull()).select(
        "file_id", "snapshot", "source_month", "force_slug", "dataset"
    )
    with_lines = named.join(line_counts, "file_id", "left")
    lines = F.coalesce("lines", F.lit(0))
    out = []
    for ds, files_name, lines_name in (
        ("street", "street_files", "street_lines"),
        ("outcomes", "outcomes_files", "outcome_lines"),
        ("stop_and_search", "search_files", "search_lines"),
    ):
        out.append(F.count_if(F.col("dataset") == ds).alias(files_name))
        out.append(
            F.sum(F.when(F.col("dataset") == ds, lines).otherwise(0)).cast("long").alias(lines_name)
        )
    agg = with_lines.groupBy("snapshot", "source_month", "force_slug").agg(*out)
    return agg.select(
        "snapshot",
        "source_month",
        "force_slug",
        "street_files",
        "outcomes_files",
        "search_files",
        "street_lines",
        "outcome_lines",
        "search_lines",
    )


def member_line_counts(street: DataFrame, outcomes: DataFrame, searches: DataFrame) -> DataFrame:
    """Data lines per member file across the three row tables."""
    parts = [t.groupBy("file_id").agg(_count_rows().alias("lines")) for t in (street, outcomes, searches)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def snapshot_revisions(files: DataFrame, members: DataFrame, street: DataFrame) -> DataFrame:
    """How a month republished in the latest snapshot changed against the one before.

    Lines are compared per folder month and force: line counts per snapshot, crime
    ids only in one of them, and ids whose set of statuses (NULL included) moved.
    """
    snaps = members.select("snapshot").distinct()
    latest = scalar(snaps, F.max("snapshot"))
    older = scalar(snaps.where(F.col("snapshot") < F.lit(latest)), F.max("snapshot")) if latest else None
    street_files = members.where(F.col("dataset") == "street")
    if older is None:
        empty = street_files.where(F.lit(False))
        return empty.select(
            "source_month",
            F.lit(None).cast("string").alias("falls_within"),
            *[F.lit(0).cast("long").alias(c) for c in ("older_lines", "latest_lines", "ids_only_older", "ids_only_latest", "ids_status_changed")],
        )
    pair = street_files.where(F.col("snapshot").isin(older, latest))
    # Folder months of both snapshots, from every member path (one row per folder).
    both = (
        trailing_months(files)
        .where(F.col("snapshot").isin(older, latest))
        .groupBy("source_month")
        .agg(F.count_distinct("snapshot").alias("n"))
        .where(F.col("n") == 2)
        .select("source_month")
    )
    chosen = pair.join(both, "source_month").select(
        "file_id", "source_month", (F.col("snapshot") == F.lit(latest)).alias("is_latest")
    )
    lines = street.join(broadcast_if_bounded(chosen), "file_id").select(
        "source_month",
        "is_latest",
        blank_to_null("falls_within").alias("falls_within"),
        blank_to_null("crime_id").alias("crime_id"),
        blank_to_null("last_outcome_category").alias("status"),
    )
    keys = ["source_month", "falls_within"]
    counts = lines.groupBy(*keys).agg(
        F.count_if(~F.col("is_latest")).alias("older_lines"),
        F.count_if(F.col("is_latest")).alias("latest_lines"),
    )
    per_id = (
        lines.where(F.col("crime_id").isNotNull())
        .groupBy(*keys, "crime_id")
        .agg(
            F.max(~F.col("is_latest")).alias("in_older"),
            F.max(F.col("is_latest")).alias("in_latest"),
            F.array_sort(F.collect_set(F.when(~F.col("is_latest"), F.struct("status")))).alias("older_status"),
            F.array_sort(F.collect_set(F.when(F.col("is_latest"), F.struct("status")))).alias("latest_status"),
        )
    )
    ids = per_id.groupBy(*keys).agg(
        F.count_if(F.col("in_older") & ~F.col("in_latest")).alias("ids_only_older"),
        F.count_if(F.col("in_latest") & ~F.col("in_older")).alias("ids_only_latest"),
        F.count_if(
            F.col("in_older") & F.col("in_latest") & (F.col("older_status") != F.col("latest_status"))
        ).alias("ids_status_changed"),
    )
    cond = counts["source_month"].eqNullSafe(ids["source_month"]) & counts["falls_within"].eqNullSafe(
        ids["falls_within"]
    )
    joined = counts.join(ids, cond, "left")
    return joined.select(
        counts["source_month"],
        counts["falls_within"],
        "older_lines",
        "latest_lines",
        *[F.coalesce(ids[c], F.lit(0)).cast("long").alias(c) for c in ("ids_only_older", "ids_only_latest", "ids_status_changed")],
    )


def last_outcome_mix_by_force(crimes: DataFrame) -> DataFrame:
    """Distribution of crime records' latest status per force."""
    counts = crimes.groupBy("falls_within", "last_outcome_category").agg(_count_rows().alias("records"))
    total = F.sum("records").over(Window.partitionBy("falls_within"))
    return counts.withColumn("share", share(F.col("records"), total))
