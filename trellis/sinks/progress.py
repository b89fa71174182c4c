"""Durable numbered results of an iteration, one per round.

Result n is written to `<root>/<prefix><n>/<attempt>`; an attempt counts once its
Parquet commit marker `_SUCCESS` exists, and the first committed attempt of each n
is the one read. Unfinished attempts are left in place and ignored, so a rerun of
n after a stop neither duplicates nor loses rows, and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def committed_attempts(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """{n: folder} of the committed attempt of every numbered result under `root`."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    found: dict[int, str] = {}
    if not fs.exists(base):
        return found
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        path = _first_committed(fs, jvm, status.getPath())
        if path:
            found[int(name[len(prefix):])] = path
    return found


def _first_committed(fs, jvm, folder) -> str | None:
    for attempt in sorted(fs.listStatus(folder), key=lambda s: s.getModificationTime()):
        if attempt.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
            return attempt.getPath().toString()
    return None


def _result_folder(root: str, prefix: str, n: int) -> str:
    return f"{root.rstrip('/')}/{prefix}{n:012d}"


def write_attempt(df: DataFrame, root: str, prefix: str, n: int) -> str:
    folder = f"{_result_folder(root, prefix, n)}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def last_finished_round(spark: SparkSession, state: str, most: int) -> tuple[int, str] | None:
    """(round, folder) of the highest finished round up to `most` under `state`, or None."""
    done = {r: path for r, path in committed_attempts(spark, state, "round-").items() if r <= most}
    if not done:
        return None
    r = max(done)
    return r, done[r]


def write_round(df: DataFrame, state: str, r: int) -> str:
    return write_attempt(df, state, "round-", r)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jvm = _fs(spark, path)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
