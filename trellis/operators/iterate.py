"""Lineage control for driver-side iteration.

Each round's state is persisted so that the round's one action both computes it
and caches it; every `interval` rounds it is replaced by a reliable checkpoint in
the session's checkpoint folder, which keeps its partitioning and survives the
loss of executors. Older states are released once the newer one is materialized.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from trellis.session import checkpoint_root, scratch_path


# Per-vertex tables with at most this many rows (counted, never estimated) are
# broadcast to the edge partitions instead of being joined by shuffle.
BROADCAST_VERTEX_ROWS = 2_000_000


def broadcast_if(df: DataFrame, rows: int) -> DataFrame:
    """`df` marked for broadcast when its counted size `rows` is within the bound."""
    from pyspark.sql import functions as F
    return F.broadcast(df) if rows <= BROADCAST_VERTEX_ROWS else df


# Every round of a loop sends its broadcast tables through Spark's driver again. So much fewer rows are
# broadcast there, and larger tables are shuffled: what the driver sees then depends on the rounds alone.
BROADCAST_ROUND_ROWS = 20_000


def looked_up(df: DataFrame, rows: int) -> DataFrame:
    """`df` as the side of a round's join that others look up: few rows for each key, `rows` (counted) in all."""
    from pyspark.sql import functions as F
    return F.broadcast(df) if rows <= BROADCAST_ROUND_ROWS else df.hint("shuffle_hash")


# Loops run hundreds of shuffles. With the session's usual number of partitions, nearly empty tasks take most of
# the time on a small graph, and each reports to Spark's driver. So their number follows the counted rows.
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = 1_000_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def fit_shuffles(df: DataFrame, rows: int) -> None:
    """Fit later shuffles in the session of `df` to tables of `rows` rows; only inside `restores_shuffles`."""
    df.sparkSession.conf.set(SHUFFLE_PARTITIONS, str(partitions_for(df.sparkSession, rows)))


def restores_shuffles(operator: Callable) -> Callable:
    """`operator`(df, ...), after which the session has its usual number of shuffle partitions again."""
    @wraps(operator)
    def run(df: DataFrame, *args, **kwargs):
        conf = df.sparkSession.conf
        usual = conf.get(SHUFFLE_PARTITIONS)
        try:
            return operator(df, *args, **kwargs)
        finally:
            conf.set(SHUFFLE_PARTITIONS, usual)
    return run


class RoundState:
    """Holds the current state of an iterative computation."""

    def __init__(self, df: DataFrame, interval: int = 4):
        checkpoint_root(df.sparkSession)
        self.interval = max(1, interval)
        self.rounds = 0
        self.df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached: list[DataFrame] = [self.df]

    def advance(self, new_df: DataFrame) -> DataFrame:
        """Persist the next state; the caller runs the round's action on it, then calls settle()."""
        self.rounds += 1
        new_df = new_df.persist(StorageLevel.MEMORY_AND_DISK)
        self._pending = new_df
        return new_df

    def settle(self) -> DataFrame:
        """Make the pending state current, checkpointing it on interval rounds."""
        new_df = self._pending
        if self.rounds % self.interval == 0:
            checkpointed = new_df.checkpoint(eager=True)
            new_df.unpersist()
            self.release()
            self.df = checkpointed
        else:
            self._cached.append(new_df)
            self.df = new_df
            if len(self._cached) > 2:
                self._cached.pop(0).unpersist()
        return self.df

    def release(self) -> None:
        """Drop all cached states; what still needs them must be materialized."""
        for df in self._cached:
            df.unpersist()
        self._cached = []

    def close(self) -> DataFrame:
        """Checkpoint the final state so no cached data or lineage is left behind."""
        if self._cached:
            final = self.df.checkpoint(eager=True)
            self.release()
            self.df = final
        return self.df


def materialize(df: DataFrame) -> DataFrame:
    """A reliable, eager checkpoint of `df`."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """`df` written to a new folder beside the checkpoints and read back.

    A checkpoint carries along what the optimizer has inferred about its columns. In a loop of many
    joins that multiplies until planning takes longer than the work; a table starts afresh.
    """
    path = scratch_path(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def steady_union(*parts: DataFrame) -> DataFrame:
    """All rows of `parts` in a session's usual number of partitions.

    A plain union adds up the partitions, which multiply when each round joins its result to the last one's.
    """
    spark, df = parts[0].sparkSession, parts[0]
    for part in parts[1:]:
        df = df.unionByName(part)
    return df.coalesce(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
