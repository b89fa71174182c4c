"""Loops over graphs shuffle into as many partitions as their rows need, and leave the session's setting as it was."""

import pytest
from pyspark.sql import functions as F

from trellis.operators import iterate
from trellis.operators.hubs import SplitEdges

USUAL, NAME = "61", "spark.sql.shuffle.partitions"


@pytest.fixture
def path(spark):
    """1 - 2 - ... - 9 in a session that shuffles into many partitions."""
    before = spark.conf.get(NAME)
    spark.conf.set(NAME, USUAL)
    yield spark.range(1, 9).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"), F.col("id").alias("weight"))
    spark.conf.set(NAME, before)


def test_partitions_grow_with_the_rows(path, monkeypatch):
    spark = path.sparkSession
    assert SplitEdges(path).edges.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(iterate, "ROWS_PER_TASK", 100)
    assert iterate.partitions_for(spark, 12_301) == 124
