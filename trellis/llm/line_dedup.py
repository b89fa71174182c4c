"""Removal of lines that an earlier document already holds, by levelled sorted runs of line hashes.

Documents are taken in batches of ascending ids. The line hashes a batch brings are
merge-anti-joined with the runs written before; those left are new to the corpus and become
the next run, with the smallest document id holding each. When a level has `FANOUT` runs they
are merged into one run of the next level, so a batch meets few runs however many came before.
At the end a line stays only in the document that its run names as its holder.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.session import scratch_path

FANOUT = 3
BLANKS = b" \t\n\x0b\x0c\r"
LAST_ID = (1 << 63) - 1  # stands for a null document id, after all others


def line_keys(text: str | None, least: int) -> list[bytes | None]:
    """For each line a 128-bit hash of it, stripped and with A-Z as a-z; None if under `least` characters."""
    keys = []
    for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n"):
        line = line.strip(BLANKS)
        short = len(line) < 4 * least and len(line.decode("utf-8", "surrogatepass")) < least
        keys.append(None if short else xxhash.xxh128_digest(line))
    return keys


class SortedRuns:
    """Runs of (key, holder) sorted by key; no key is in two runs."""

    def __init__(self, spark, fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.folder = scratch_path(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def all(self) -> DataFrame:
        runs = [run for level in self.levels for run in level]
        empty = self.spark.createDataFrame([], "key binary, holder bigint")
        return self.spark.read.parquet(*runs) if runs else empty

    def add(self, lines: DataFrame) -> None:
        """Add a later batch of (key, id): keys of no earlier run form a run of their own."""
        new = lines.groupBy("key").agg(F.min("id").alias("holder"))
        if self.written:
            new = new.join(self.all().hint("merge"), "key", "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self.spark.read.parquet(*self.levels[level]).repartition("key")
            self.levels[level] = []
            self._write(merged, level + 1)
            level += 1

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/{self.written}"
        run.sortWithinPartitions("key").write.parquet(path)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)


def drop_repeated_lines(docs: DataFrame, least: int = 10, batches: int = 4) -> DataFrame:
    """`docs` with each text cut down to the lines it holds first, plus n_lines and n_dropped.

    A line counts from `least` characters on, without blanks around it and with A-Z as a-z.
    If several documents hold it, all its lines go except those in the smallest doc_id; a
    document keeps repeats of its own lines. Rows of one doc_id are one document, and null ids
    are one document after all others. A null or empty text is one empty line and gives an
    empty text. Columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    added = {"text", "n_lines", "n_dropped"}
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID))
    texts = docs.select(doc_id.alias("id"), F.col("text").cast("string"))

    def keys(rows):
        for batch in rows:
            found = [(i, key) for i, text in zip(batch["id"], batch["text"])
                     for key in set(line_keys(text, least)) if key]
            yield pd.DataFrame(found, columns=["id", "key"])

    cuts = texts.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)])).first()[0] or []
    lines_folder = scratch_path(spark, "line-keys")
    (texts.mapInPandas(keys, "id bigint, key binary")
     .withColumn("batch", sum((F.col("id") > cut).cast("int") for cut in cuts) if cuts else F.lit(0))
     .write.partitionBy("batch").parquet(lines_folder))
    lines = spark.read.schema("id bigint, key binary, batch int").parquet(lines_folder)

    runs = SortedRuns(spark)
    for batch in range(len(cuts) + 1):
        runs.add(lines.filter(F.col("batch") == batch))
    held = runs.all().select("key", F.col("holder").alias("id"))
    dropped = (lines.select("id", "key").join(held, ["id", "key"], "left_anti")
               .groupBy("id").agg(F.collect_set("key").alias("dropped")))

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def without(text: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for body, gone in zip(text, dropped):
            lines = (body or "").split("\n")
            kept = lines
            if gone is not None:
                gone = set(gone)
                kept = [line for line, key in zip(lines, line_keys(body, least)) if key not in gone]
            out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    # else a filter on the result would cut every text a second time, in a second Python worker beside the first
    once = without.asNondeterministic()
    rows = docs.select(F.struct("*").alias("row"), doc_id.alias("id"))
    result = rows.join(dropped, "id", "left").withColumn("kept", once("row.text", "dropped"))
    return result.select(*[F.col(f"kept.{c}" if c == "text" else f"row.`{c}`").alias(c)
                           for c in docs.columns if c == "text" or c.lower() not in added],
                         "kept.n_lines", "kept.n_dropped")
