"""Bulk export of marts to a relational database over JDBC, and report queries back.

Rows are written by the executors in batches of 5,000 statements per round trip,
each partition over its own connection; `num_connections` caps how many partitions
write at once so the database is not flooded. Report queries run in the database
and come back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per JDBC batch insert.
BATCH_ROWS = 5_000


def export_tables(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    num_connections: int = 8,
    mode: str = "overwrite",
) -> None:
    """Write each DataFrame to the database table of the same name, rebuilt in full."""
    props = dict(properties or {})
    for name, df in tables.items():
        (
            df.write.format("jdbc")
            .option("url", url)
            .option("dbtable", name)
            .option("batchsize", BATCH_ROWS)
            .option("numPartitions", num_connections)
            .option("truncate", "true")
            .options(**props)
            .mode(mode)
            .save()
        )


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run `query` in the database and return its rows."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**(properties or {})).load()


def export_marts(models, url: str, properties: dict[str, str] | None = None) -> None:
    """Write the fact table and the six marts of a model build."""
    export_tables(
        {
            "fct_crimes": models.fct_crimes,
            "crimes_by_area_force_month_type": models.area_force_month_type,
            "crimes_by_month_type": models.month_type,
            "force_share_by_month_type": models.force_share,
            "crimes_by_area_month": models.area_month,
            "area_month_vs_prior_year": models.area_month_vs_prior,
            "area_ytd_vs_prior_year": models.area_ytd,
        },
        url,
        properties,
    )
