"""Tables that a job writes once and reads several times, and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from copperline.warehouse import Warehouse


#: Bytes of rows that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep the batches for Python small: by default 10,000 whole texts meet in one.

    Each such batch lies in the worker and in Spark's own buffers beside the heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def written(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the shared folder and return it as read back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs no recomputation of the steps before.
    """
    bound_batches(df.sparkSession)
    return Warehouse.fresh(df.sparkSession, label).write(df, label)


def extended(df: DataFrame, added: str) -> StructType:
    """The schema of `df` followed by the fields of `added` (as in SQL)."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
