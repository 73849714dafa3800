"""How each crime's record read after every load: reclassified, moved on, withdrawn or back.

A load replaces whole folder months, so a crime's record can change without a trace in the raw
crimes. After each load, the records are compared with how they read before. Only those that
changed are written, under the load's own key. Such a row ends the record's version before it and
begins the next one, or none if the crime was withdrawn. Nothing written is ever changed.

A load counts as followed once it stands in a small list, added to last. So an update stopped
halfway shows nothing new, and running it again writes the same rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copperline.plans.refresh import VERSIONS, RawStore

CHANGES = "record_changes"
FOLLOWED = "followed_loads"

# A record's state: the distinct values on the crime's rows, by the raw column they come from.
STATE = {"crime_types": "crime_type", "statuses": "last_outcome_category", "lsoa_codes": "lsoa_code"}
SCHEMA = "crime_id string, held boolean, published date, " + ", ".join(f"{name} array<string>" for name in STATE)


class RecordHistory:
    """Versions of every crime's record over the loads of a refreshed store, kept beside its tables."""

    def __init__(self, store: RawStore):
        self.spark, self.store, self.warehouse = store.spark, store, store.warehouse

    def _last(self) -> int:
        """The newest load whose changes are all written."""
        if not self.warehouse.exists(FOLLOWED):
            return 0
        return self.warehouse.read(FOLLOWED).agg(F.max("load_id")).first()[0]

    def _changes(self) -> DataFrame:
        schema = f"{SCHEMA}, load_id long"
        last = self._last()
        if not last:
            return self.spark.createDataFrame([], schema)
        return self.warehouse.read(CHANGES, schema).where(F.col("load_id") <= last)

    def update(self) -> None:
        """Compare the records after each load since the last update, in the order of the loads."""
        if not self.store.warehouse.exists(VERSIONS):
            return
        last = self._last()
        loads = self.store.warehouse.read(VERSIONS).where(F.col("load_id") > last)
        loads = loads.groupBy("load_id").agg(F.max("snapshot")).collect()
        for load, published in sorted(map(tuple, loads)):
            changed = self._changed(load, published)
            changed.write.mode("overwrite").parquet(self.warehouse.path(f"{CHANGES}/load_id={load}"))
            self.warehouse.append(self.spark.createDataFrame([(load,)], "load_id long").coalesce(1), FOLLOWED)

    def _changed(self, load: int, published: date) -> DataFrame:
        """The records that read otherwise after `load` than before it.

        The raw rows and the changes so far meet in one grouping by crime, so each is shuffled
        once. Rows of one crime shrink to their distinct values before the shuffle.
        """
        keys = [f"{row['source_month']}/{row['load_id']}" for row in self.store.versions(load).collect()]
        rows = self.store.table("street", keys).where("crime_id is not null")
        rows = rows.select("crime_id", *STATE.values(), F.lit(True).alias("held"))
        before = self._changes().select("crime_id", "load_id", F.struct("held", *STATE).alias("before"))
        both = rows.unionByName(before, allowMissingColumns=True).groupBy("crime_id").agg(
            F.coalesce(F.max("held"), F.lit(False)).alias("held"),
            *(F.sort_array(F.collect_set(column)).alias(name) for name, column in STATE.items()),
            F.max_by("before", "load_id").alias("before"),
        )
        known = F.coalesce(F.col("before.held"), F.lit(False))
        differs = F.struct("held", *STATE) != F.col("before")
        return both.where((F.col("held") | known) & F.coalesce(differs, F.lit(True))).select(
            "crime_id", "held", F.lit(published).alias("published"), *STATE
        )

    def table(self) -> DataFrame:
        """One row per crime and version of its record, with the publications that began and ended it."""
        loads = Window.partitionBy("crime_id").orderBy("load_id")
        spans = self._changes().withColumn("valid_to", F.lead("published").over(loads)).where("held")
        return spans.select(
            "crime_id",
            F.row_number().over(loads).alias("version"),
            F.col("published").alias("valid_from"),
            "valid_to",
            *STATE,
        )
