"""Where built tables live.

Tables are written as Parquet under a shared folder that every executor can reach.
The folder comes from the session: `copperline.warehouse.dir` if set, else the
cluster's `spark.checkpoint.dir`, else the session's `spark.sql.warehouse.dir`. Writing a table and reading it back cuts the
lineage of a long plan, so a table read several times downstream is computed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WAREHOUSE_CONF = "copperline.warehouse.dir"


def is_local(folder: str) -> bool:
    """Whether a folder lies on one machine's own disk, as far as its address tells."""
    return folder.startswith("file:") or "://" not in folder


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session; fails when the session names none."""
    for key in (WAREHOUSE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse and (spark.sparkContext.master.startswith("local") or not is_local(warehouse)):
        return warehouse.rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or copperline.warehouse.dir) on the session"
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: search instants are split into UTC dates and times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


class Warehouse:
    """A folder of Parquet tables, one sub-folder per table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "build") -> "Warehouse":
        """A new, empty warehouse under the session's shared folder."""
        return cls(spark, f"{shared_dir(spark)}/copperline/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Rebuild `name` in full from `df` and return the table as read back."""
        writer = df
        if partition_by:
            # Cluster rows of one partition value inside each task so every task keeps
            # few files open; no shuffle is added.
            writer = df.sortWithinPartitions(*partition_by)
        w = writer.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.read(name, schema or df.schema, list(df.columns))

    def read(self, name: str, schema: StructType | None = None, columns=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(jpath)
