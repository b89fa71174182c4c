"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; its result is written as
Parquet and read again as the next stage's `docs`. `folder` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.decontamination import find_benchmark_passages
from trellis.llm.line_dedup import drop_repeated_lines
from trellis.llm.packing import pack_documents
from trellis.llm.quality import score_quality
from trellis.llm.queries import quality_model
from trellis.llm.simhash import near_duplicates
from trellis.operators.iterate import broadcast_if, materialize
from trellis.session import scratch_path
from trellis.sources.tables import read_table

# Rows of text that a Python worker holds at once.
BATCH_ROWS = 2_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python workers in batches of at most BATCH_ROWS rows."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores at least 0.5.

    Each row is judged by its text alone, so repeated rows share their fate; a null text is empty.
    """
    bound_batches(spark)
    return score_quality(docs, quality_model(spark, folder)).filter("predicted = 1").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds, and without those left blank by that.

    Rows of one doc_id are one document, and rows without an id are the last one. A null text becomes empty
    and stays: it lost no line.
    """
    bound_batches(spark)
    left = drop_repeated_lines(docs)
    return (left.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.char_length(F.coalesce("text", F.lit(""))).cast("bigint")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id.

    Rows of one doc_id are one document, and rows without an id stay.
    """
    bound_batches(spark)
    gone = materialize(near_duplicates(docs, shingle=4, distance=4)
                       .filter("doc_id <> component_id").select("doc_id"))
    return docs.join(broadcast_if(gone, gone.count()), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage; each row is judged by its text, and null texts stay."""
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return found.filter(~F.col("contaminated")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 1024 tokens, with their token ids.

    Repeated rows are packed once each; a null or empty text is its end token alone.
    """
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of `folder`; results between them go to the checkpoint folder."""
    docs, batch_rows = read_table(spark, folder, "documents"), spark.conf.get(BATCH_SETTING)
    try:
        for name, stage in STAGES:
            path = scratch_path(spark, f"corpus-{name}")
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, batch_rows)
    return docs
