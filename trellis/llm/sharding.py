"""Reproducible global shuffle: a Feistel permutation of row numbers deals rows to shards.

Every row of a stored table has a global number: the rows of all files before its own, in
order of file path, plus its place in the file. A keyed Feistel network permutes the
numbers below the next even power of two, and cycle walking (permuting again until the
value is below the row count) turns that into a permutation of exactly the row numbers.
Position p goes to shard `p % shards`, slot `p // shards`, so shard sizes differ by at most
one, any row's place is computable from its number alone, and `row_number_at` inverts it.
No row is moved, sorted or grouped to find its place, whatever its content repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.operators.iterate import broadcast_if

ROUNDS = 4


def _round_keys(seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, ROUNDS, dtype=np.uint64)


def _mix(half: np.ndarray, key: np.uint64) -> np.ndarray:
    x = (half + key) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _feistel(x: np.ndarray, half_bits: int, keys: np.ndarray, inverse: bool) -> np.ndarray:
    bits, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    left, right = x >> bits, x & mask
    for key in keys[::-1] if inverse else keys:
        if inverse:
            left, right = right ^ (_mix(left, key) & mask), left
        else:
            left, right = right, left ^ (_mix(right, key) & mask)
    return (left << bits) | right


def permute(numbers: np.ndarray, count: int, seed: int, inverse: bool = False) -> np.ndarray:
    """A permutation of 0 .. count-1 applied to (or, with `inverse`, undone for) `numbers`."""
    half_bits = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    keys = _round_keys(seed)
    out = _feistel(np.asarray(numbers).astype(np.uint64), half_bits, keys, inverse)
    while (outside := out >= np.uint64(count)).any():
        out[outside] = _feistel(out[outside], half_bits, keys, inverse)
    return out.astype(np.int64)


def row_number_at(shard: int, slot: int, shards: int, count: int, seed: int = 0) -> int:
    """The global number of the row that lies in `slot` of `shard`."""
    return int(permute(np.array([slot * shards + shard]), count, seed, inverse=True)[0])


def shard_rows(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`table` with `row_number`, `shard` and `slot` (slots of a shard count from 0 without gaps).

    `table` must be read straight from Parquet files, whose paths and row positions number
    the rows; the result depends on the files, the number of shards and the seed only, not
    on the cluster. Nulls and repeated rows are rows like any other, an empty table gives no
    rows, and columns of the table named like an added one are replaced.
    """
    meta = table.metadataColumn("_metadata")
    added = {"row_number", "shard", "slot"}
    place = F.struct(meta["file_path"].alias("path"), meta["row_index"].alias("index"))
    rows = table.select(F.struct(*[table[f"`{c}`"] for c in table.columns if c.lower() not in added]
                                 ).alias("row"), place.alias("place"))
    files = rows.groupBy(F.col("place.path").alias("path")).agg(F.count("*").alias("rows"))
    size = files.agg(F.count("*"), F.sum("rows")).first()
    count = size[1] or 0
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))

    @F.pandas_udf("bigint")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, seed))

    number = F.col("offset") + F.col("place.index")
    return (rows.join(broadcast_if(offsets, size[0]), F.col("place.path") == F.col("path"))
            .select("row", number.alias("row_number"), position(number).alias("position"))
            .select("row.*", "row_number", F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
                    F.expr(f"position div {int(shards)}").alias("slot")))
