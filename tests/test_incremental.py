"""The streaming load ends as the batch load leaves the raw crimes, also across a restart."""

from pyspark.sql import functions as F

from copperline import jobs
from copperline.schemas import ARCHIVE_FILES, ROW_TABLE_SCHEMAS
from copperline.sources.tables import ROW_TABLE_NAMES
from copperline.streaming.incremental import IncrementalLoad
from copperline.warehouse import Warehouse


def land(spark, source: str, landing: str, members: list[int]) -> None:
    """Add the lines of some archive members, then the members, to the folders under `landing`."""
    tables = {name: ROW_TABLE_SCHEMAS[dataset] for dataset, name in ROW_TABLE_NAMES.items()}
    for name, schema in [*tables.items(), ("archive_files", ARCHIVE_FILES)]:
        rows = spark.read.schema(schema).parquet(f"{source}/{name}.parquet").where(F.col("file_id").isin(members))
        rows.coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def test_restart_from_checkpoint_matches_batch(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    files = spark.read.schema(ARCHIVE_FILES).parquet(f"{source}/archive_files.parquet")
    members = [row["file_id"] for row in files.orderBy("snapshot", "file_id").collect()]
    # The second part arrives after the stream has stopped; a new loader resumes.
    for start, stop in ((0, 200), (200, 400), (400, len(members))):
        land(spark, source, f"{scratch}/landing", members[start:stop])
        if start != 0:
            store = Warehouse(spark, f"{scratch}/warehouse")
            loader = IncrementalLoad(spark, f"{scratch}/landing", store, f"{scratch}/checkpoints")
            loader.run_available()
    loader.finish()
    got = loader.raw_crimes()
    want = jobs.load_street_snapshot(spark, source).select(*got.columns)
    assert got.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
