"""Tables read as streams, and the state that a stream keeps read as a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trellis.sinks.progress import is_file


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at `path` (a folder, a glob or one file).

    The schema is taken from the files once and then fixed, as a stream requires.
    """
    schema = spark.read.parquet(path).schema
    source = path
    if is_file(spark, path):
        # a file stream lists a directory or a glob; a glob on the file's own name selects just it
        source = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def aggregate_available(totals: DataFrame, checkpoint: str) -> None:
    """Bring the state of `totals`, a streaming group-by, up to date with everything available now.

    Read position and totals are both kept at `checkpoint` and move on together, so a later call
    resumes after the last finished micro-batch and counts every row once. `state_table` reads the totals.
    """
    (totals.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def state_table(spark: SparkSession, checkpoint: str, schema: StructType) -> DataFrame:
    """The totals at `checkpoint` as of the last finished micro-batch, in the columns of `schema`.

    `schema` is that of the streaming group-by: its keys, then its sums, counts, minima or maxima.
    Empty if no row has arrived yet.
    """
    if spark.read.format("state-metadata").load(checkpoint).isEmpty():
        return spark.createDataFrame([], schema)
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.*").toDF(*schema.names)


def run_available(stream: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything available now to `batch`, in micro-batches, then stop.

    Progress is kept at `checkpoint`, so a later call resumes after the last finished micro-batch.
    One that was cut off is handed over again with the same rows and number.
    """
    (stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
