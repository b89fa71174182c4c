"""Documents joined with their labels, for operators that learn from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.operators.iterate import broadcast_if


def held_out(parts: int, part: int) -> Column:
    """Whether a row's doc_id belongs to the part of the ids that is kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, label) of the documents that `labels` (doc_id, label) covers; null labels and ids have no row."""
    labels = labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull()).dropDuplicates(["doc_id"])
    return (docs.select("doc_id", F.col("text").cast("string"))
            .join(broadcast_if(labels, labels.count()), "doc_id").select("text", (F.col("label") != 0).cast("int").alias("label")))
