"""Monthly marts kept current by redoing only the months that a load changed.

A load replaces whole folder months of the raw crimes. It touches the calendar months of the
crimes that these folders held before or hold now. Only the touched months are computed again,
from those folders alone that hold crimes of them; other months are neither read nor written.

Each mart is partitioned by month and by the load that wrote the month. The list of written
months is added last, in one step, and names each month's current version in all marts. So an
update stopped halfway changes nothing that readers see, and running it again writes the same.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copperline.functions import month_start
from copperline.plans import facts, marts
from copperline.plans.refresh import VERSIONS, RawStore
from copperline.warehouse import Warehouse

AREA_TYPES = "crimes_by_area_force_month_type"
MONTH_TYPES = "crimes_by_month_type"
FORCE_SHARES = "force_share_by_month_type"
AREA_MONTHS = "crimes_by_area_month"
COMPARISON = "area_month_vs_prior_year"

# The marts' columns, and the column that counts their crimes.
PLACE = "longitude double, latitude double"
SCHEMAS = {
    AREA_TYPES: "crimes long, month date, lsoa_code string, lsoa_name string, falls_within string, crime_type string",
    MONTH_TYPES: "crimes long, month date, crime_type string",
    FORCE_SHARES: "month date, total_crimes long, falls_within string, falls_within_crimes long, "
    "crime_proportion double, crime_type string",
    AREA_MONTHS: f"crimes long, lsoa_code string, month date, {PLACE}",
    COMPARISON: "lsoa_code string, month date, cy_crimes long, ly_crimes long, crime_change long, "
    f"crime_change_pct double, {PLACE}",
}
COUNTS = {FORCE_SHARES: "falls_within_crimes", COMPARISON: "cy_crimes"}

WRITTEN = "written_months"
HELD = "held_months"


def _shifted(months: set[date], years: int) -> set[date]:
    return {month.replace(year=month.year + years) for month in months}


class MonthlyMarts:
    """Five marts over the raw crimes of a refreshed store."""

    def __init__(self, store: RawStore, warehouse: Warehouse):
        self.spark, self.store, self.warehouse = store.spark, store, warehouse

    # ---- reading ---------------------------------------------------------------------
    def _small(self, name: str, schema: str) -> DataFrame:
        """A bookkeeping table with a few rows for each update."""
        if not self.warehouse.exists(name):
            return self.spark.createDataFrame([], f"{schema}, load_id long")
        return self.warehouse.read(name, f"{schema}, load_id long")

    def _current(self) -> DataFrame:
        """model, month, the load that wrote the month last, and the publication date that touched it."""
        written = self._small(WRITTEN, "model string, month date, last_touched date")
        return written.groupBy("model", "month").agg(
            F.max("load_id").alias("load_id"), F.max_by("last_touched", "load_id").alias("last_touched")
        )

    def _read(self, model: str, versions: dict[date, int]) -> DataFrame:
        columns = [field.split()[0] for field in SCHEMAS[model].split(", ")]
        if not self.warehouse.exists(model):
            return self.spark.createDataFrame([], SCHEMAS[model])
        stored = self.warehouse.read(model, f"{SCHEMAS[model]}, load_id long")
        key = F.concat_ws("/", F.col("month").cast("string"), F.col("load_id").cast("string"))
        return stored.where(key.isin([f"{m}/{load}" for m, load in versions.items()])).select(*columns)

    def table(self, model: str) -> DataFrame:
        """A mart as of the last update."""
        current = self._current().where(F.col("model") == model).collect()
        return self._read(model, {row["month"]: row["load_id"] for row in current})

    def summary(self) -> DataFrame:
        """Rows and crimes per mart and month, and the publication that last touched the month (NULL: none)."""
        parts = [
            self.table(model).groupBy("month").agg(
                F.lit(model).alias("model"), F.count("*").alias("rows"), F.sum(COUNTS.get(model, "crimes")).alias("crimes")
            )
            for model in SCHEMAS
        ]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows.join(F.broadcast(self._current()), ["model", "month"]).select(
            "model", "month", "rows", "crimes", "last_touched"
        )

    # ---- updates ---------------------------------------------------------------------
    def update(self, first_load: int | None = None) -> None:
        """Bring the marts up to date with all loads since the last update, one by one.

        The very first update builds all months at once, as they were before `first_load` (by
        default as they are now), and counts as no publication's touch.
        """
        if not self.store.warehouse.exists(VERSIONS):
            return
        loads = self.store.warehouse.read(VERSIONS).groupBy("load_id").agg(F.max("snapshot").alias("snapshot"))
        loads = sorted((row["load_id"], row["snapshot"]) for row in loads.collect())
        done = self._small(HELD, "source_month string, months array<date>").agg(F.max("load_id")).first()[0]
        if done is None:
            before = [load for load, _ in loads if first_load is None or load < first_load]
            done = before[-1] if before else 0
            if before:
                self._apply(done, None, everything=True)
        for load, snapshot in loads:
            if load > done:
                self._apply(load, snapshot)

    def _write(self, df: DataFrame, model: str, load: int) -> None:
        (
            df.withColumn("load_id", F.lit(load).cast("long"))
            .hint("rebalance", "month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "load_id")
            .parquet(self.warehouse.path(model))
        )

    def _note(self, rows: list[tuple], name: str, schema: str, load: int) -> None:
        table = self.spark.createDataFrame(rows, schema).coalesce(1)
        table.write.mode("overwrite").parquet(self.warehouse.path(f"{name}/load_id={load}"))

    def _apply(self, load: int, snapshot: date | None, everything: bool = False) -> None:
        # One entry per folder month, so these lists stay short.
        versions = {row["source_month"]: row["load_id"] for row in self.store.versions(load).collect()}
        replaced = [month for month, version in versions.items() if everything or version == load]
        keys = lambda months: [f"{month}/{versions[month]}" for month in months]
        known = self._small(HELD, "source_month string, months array<date>").where(F.col("load_id") < load)
        known = known.groupBy("source_month").agg(F.max_by("months", "load_id")).collect()
        before = {row[0]: set(row[1]) for row in known}
        holds = F.collect_set(month_start("month"))
        now = {row[0]: set(row[1]) for row in self.store.table("street", keys(replaced)).groupBy("source_month").agg(holds).collect()}
        after = before | {month: now.get(month, set()) for month in replaced}
        touched = set().union(*(before.get(month, set()) | after[month] for month in replaced))

        holding = [month for month in versions if after[month] & touched]
        crimes = facts.fct_crimes(self.store.table("street", keys(holding))).where(F.col("month").isin(list(touched)))
        fresh = dict.fromkeys(touched, load)
        self._write(marts.crimes_by_area_force_month_type(crimes), AREA_TYPES, load)
        area_types = self._read(AREA_TYPES, fresh)
        self._write(marts.crimes_by_month_type(area_types), MONTH_TYPES, load)
        self._write(marts.force_share_by_month_type(area_types, self._read(MONTH_TYPES, fresh)), FORCE_SHARES, load)
        self._write(marts.crimes_by_area_month(crimes), AREA_MONTHS, load)

        earlier, months = set().union(*before.values()), set().union(*after.values())
        year = max(months).year if months else None
        compared = touched | _shifted(touched, 1)
        if not earlier or year != max(earlier).year:
            compared |= earlier | months
        shown = {month for month in compared if month.year == year}
        if shown:
            current = self._current().where((F.col("model") == AREA_MONTHS) & (F.col("load_id") < load)).collect()
            area_months = {row["month"]: row["load_id"] for row in current} | fresh
            needed = {m: area_months[m] for m in shown | _shifted(shown, -1) if m in area_months}
            self._write(marts.area_month_vs_prior_year(self._read(AREA_MONTHS, needed), year), COMPARISON, load)

        redone = [(model, month, snapshot) for model in SCHEMAS for month in (compared if model == COMPARISON else touched)]
        self._note(redone, WRITTEN, "model string, month date, last_touched date", load)
        self._note([(m, sorted(after[m])) for m in replaced], HELD, "source_month string, months array<date>", load)
