"""Reconciliation of replicated acknowledgements (voter accepted value for item in ballot).

Two value rules of single-decree consensus, applied per item to a log:

quorum          (ballot, value) is chosen when at least q = floor(n_voters / 2) + 1
                distinct voters accepted it. status is 'undecided', 'decided' or
                'conflict' for 0, 1 or more distinct chosen values; the decision is
                the chosen value of the least ballot (least value on ties).
highest ballot  the value accepted in the greatest ballot (least value on ties), or
                `default` when the item has no non-null value.

Null values never count and repeated rows count once. Every step is a group-by on
a key finer than the item (item, ballot, value) until the last, so a very busy item
is reduced by partial aggregation before it reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quorum_size(n_voters: int) -> int:
    return n_voters // 2 + 1


def ballot_support(log: DataFrame) -> DataFrame:
    """(item_id, ballot, value, voters): distinct voters per non-null (item, ballot, value)."""
    distinct_votes = (log.filter(F.col("value").isNotNull())
                      .select("item_id", "ballot", "value", "voter").distinct())
    return distinct_votes.groupBy("item_id", "ballot", "value").agg(F.count("*").alias("voters"))


def quorum_values(log: DataFrame, n_voters: int) -> DataFrame:
    """(item_id, ballot, value, voters, first_at, quorum_at) for every chosen (ballot, value).

    quorum_at is the q-th smallest of the voters' first acceptance times.
    """
    q = quorum_size(n_voters)
    firsts = (log.filter(F.col("value").isNotNull())
              .groupBy("item_id", "ballot", "value", "voter")
              .agg(F.min("accepted_at").alias("first_at")))
    per_value = (firsts.groupBy("item_id", "ballot", "value")
                 .agg(F.count("*").alias("voters"), F.min("first_at").alias("first_at"),
                      F.sort_array(F.collect_list("first_at")).alias("times")))
    return (per_value.filter(F.col("voters") >= q)
            .select("item_id", "ballot", "value", "voters", "first_at",
                    F.element_at("times", q).alias("quorum_at")))


def _status(chosen_values: Column) -> Column:
    return (F.when(chosen_values == 0, F.lit("undecided"))
            .when(chosen_values == 1, F.lit("decided")).otherwise(F.lit("conflict")))


def resolve_votes(log: DataFrame, n_voters: int, default: int | None = None) -> DataFrame:
    """(item_id, status, decided_ballot, decided_value, latest_value), one row per item of `log`."""
    q = quorum_size(n_voters)
    support = ballot_support(log)
    chosen = (support.filter(F.col("voters") >= q)
              .groupBy("item_id", "value").agg(F.min("ballot").alias("ballot")))
    decisions = chosen.groupBy("item_id").agg(
        F.count("*").alias("chosen_values"),
        F.min(F.struct("ballot", "value")).alias("first"))
    latest = (support.groupBy("item_id", "ballot").agg(F.min("value").alias("value"))
              .groupBy("item_id").agg(F.max_by("value", "ballot").alias("latest_value")))
    items = log.select("item_id").distinct()
    return (items.join(decisions, "item_id", "left").join(latest, "item_id", "left")
            .select("item_id", _status(F.coalesce("chosen_values", F.lit(0))).alias("status"),
                    F.col("first.ballot").alias("decided_ballot"),
                    F.col("first.value").alias("decided_value"),
                    F.coalesce("latest_value", F.lit(default).cast("bigint")).alias("latest_value")))


def vote_status_counts(resolved: DataFrame) -> DataFrame:
    """(status, items, agreeing): items per status and how many end on their decision."""
    agree = F.when((F.col("status") != "undecided") &
                   (F.col("latest_value") == F.col("decided_value")), 1).otherwise(0)
    return resolved.groupBy("status").agg(F.count("*").alias("items"),
                                          F.sum(agree).cast("bigint").alias("agreeing"))


def latest_accepted_values(log: DataFrame) -> DataFrame:
    """(item_id, voter, ballot, value): each voter's greatest ballot with a value, least value on ties."""
    per_ballot = (log.filter(F.col("value").isNotNull())
                  .groupBy("item_id", "voter", "ballot").agg(F.min("value").alias("value")))
    return per_ballot.groupBy("item_id", "voter").agg(
        F.max("ballot").alias("ballot"), F.max_by("value", "ballot").alias("value"))


def replica_repairs(log: DataFrame, n_voters: int) -> DataFrame:
    """(item_id, voter, held_value, decided_ballot, decided_value) for every replica without the decided value.

    Every voter of the log is a replica of every item. There are as few of them as there are
    replicas, so they enter the plan as one array. A replica holds the value that
    `latest_accepted_values` gives it, or none.
    """
    voters = log.select(F.array_sort(F.collect_set("voter"))).scalar()
    due = (resolve_votes(log, n_voters).filter(F.col("status") == "decided")
           .select("item_id", F.explode(voters).alias("voter"), "decided_ballot", "decided_value"))
    held = latest_accepted_values(log).select("item_id", "voter", F.col("value").alias("held_value"))
    return (due.join(held, ["item_id", "voter"], "left")
            .filter(~F.col("held_value").eqNullSafe(F.col("decided_value")))
            .select("item_id", "voter", "held_value", "decided_ballot", "decided_value"))


def duplicate_acknowledgements(log: DataFrame) -> DataFrame:
    """(item_id, ballot, voter, rows, values, nulls) for every (item, ballot, voter) sent more than once."""
    return (log.groupBy("item_id", "ballot", "voter")
            .agg(F.count("*").alias("rows"), F.countDistinct("value").alias("values"),
                 F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("nulls"))
            .filter(F.col("rows") > 1))
