"""One source with nine tenths of all edges: its edges are spread, and results stay the same."""

from pyspark.sql import functions as F

from trellis.operators.hubs import SplitEdges

HUB, SPOKES = 1, 45_000


def star(spark):
    """1 -> 2 ... 45001, each ninth of which links on to 1."""
    out = spark.range(2, SPOKES + 2).select(F.lit(HUB).cast("bigint").alias("src"), F.col("id").alias("dst"))
    back = out.filter("dst % 9 = 0").select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return out.unionByName(back)


def test_no_partition_holds_a_hub(spark):
    split = SplitEdges(star(spark))
    sizes = [r["count"] for r in split.edges.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == SPOKES + SPOKES // 9 and max(sizes) < 0.35 * sum(sizes)
    sent = split.senders(spark.createDataFrame([(HUB, 5), (9, 6)], "src bigint, value int"))
    met = sent.join(split.edges, ["src", "block"]).groupBy("src").count().collect()
    assert {tuple(r) for r in met} == {(HUB, SPOKES), (9, 1)}
    split.release()
