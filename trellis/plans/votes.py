"""Queries over the acknowledgement log (acceptances)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trellis.operators import votes as v
from trellis.session import scratch_path
from trellis.sinks.text import write_table
from trellis.sources.tables import read_table

N_VOTERS = 5
DEFAULT = 0


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "acceptances")


def resolve_votes(spark: SparkSession, folder: str) -> DataFrame:
    return v.resolve_votes(_log(spark, folder), N_VOTERS, DEFAULT)


def vote_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return v.vote_status_counts(resolve_votes(spark, folder))


def quorum_values(spark: SparkSession, folder: str) -> DataFrame:
    return v.quorum_values(_log(spark, folder), N_VOTERS)


def latest_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return v.latest_accepted_values(_log(spark, folder))


def duplicate_acknowledgements(spark: SparkSession, folder: str) -> DataFrame:
    return v.duplicate_acknowledgements(_log(spark, folder))


def vote_reconciliation_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One decision row per item, stored as a table."""
    output = output or scratch_path(spark, "vote-decisions")
    write_table(resolve_votes(spark, folder), output)
    return spark.read.parquet(output)


def replica_repair_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The value that each replica must be sent to agree with the decisions, stored as a table."""
    output = output or scratch_path(spark, "replica-repairs")
    write_table(v.replica_repairs(_log(spark, folder), N_VOTERS), output)
    return spark.read.parquet(output)
