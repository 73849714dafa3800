"""Coordinates are exact: what the column cannot hold stops the job."""

import pytest
from pyspark.errors import PySparkException

from copperline.functions.columns import to_coordinate
from copperline.warehouse import is_local


def _one(spark, text):
    return spark.createDataFrame([(text,)], "c string").select(to_coordinate("c").alias("v")).first()["v"]


def test_exact_or_null(spark):
    assert [str(_one(spark, t)) for t in ("-1.5", "52.123456", "+3")] == ["-1.500000", "52.123456", "3.000000"]
    assert [_one(spark, t) for t in (None, "", "abc", "1.5\n")] == [None] * 4


@pytest.mark.parametrize("text", ["1234.5", "1.2345678"])
def test_misfits_fail(spark, text):
    with pytest.raises(PySparkException, match="out of range"):
        _one(spark, text)


def test_local_folders():
    assert is_local("file:/data") and is_local("/data") and not is_local("hdfs://names/data")
