"""Loops over graphs broadcast only small tables, since every round sends them through Spark's driver again."""

import pytest
from pyspark.sql import functions as F

from trellis.operators.components import component_leaders
from trellis.operators.spanning import minimum_spanning_forest
from trellis.operators.strong import strong_components

MOST, VERTICES = 20_000, 30_000


@pytest.fixture
def broadcast_rows(monkeypatch):
    """The sizes of all tables that are marked for broadcast."""
    sizes, broadcast = [], F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: sizes.append(df.count()) or broadcast(df))
    return sizes


def pairs(spark):
    """1 - 2, 3 - 4, ... with a link each way."""
    one = spark.range(1, VERTICES, 2).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    return one.unionByName(one.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def test_component_leaders(spark, broadcast_rows):
    found = component_leaders(pairs(spark))
    assert found.filter("leader = id + id % 2 AND is_leader = (id % 2 = 0)").count() == found.count() == VERTICES
    assert max(broadcast_rows, default=0) <= MOST


def test_minimum_spanning_forest(spark, broadcast_rows):
    edges = pairs(spark).filter("src < dst").withColumn("weight", F.lit(1).cast("bigint"))
    assert minimum_spanning_forest(edges).count() == VERTICES // 2
    assert max(broadcast_rows, default=0) <= MOST


def test_strong_components(spark, broadcast_rows):
    assert strong_components(pairs(spark)).filter("component = id + id % 2").count() == VERTICES
    assert max(broadcast_rows, default=0) <= MOST
