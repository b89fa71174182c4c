"""Importance resampling of documents towards a target distribution (Xie et al., 2023).

Documents and target texts are bags of hashed runs of words. How much more frequent each bucket is in
the target than in the corpus is its gain; a document's weight is the sum of the gains of its features.
Gumbel noise turns the choice of the highest scores into a draw without replacement by weight.

The scores are sorted in parallel by regular sampling: every partition sorts its own rows, rows at
regular distances in these runs give the splitters between segments, each segment is brought together
and merged, and the row counts of the segments before it turn places into exact ranks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trellis.operators.iterate import materialize

BUCKETS = 10_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEGMENT_ROWS = 2_000_000
# The splitters come from at most about the square of this many sampled rows.
MOST_SEGMENTS = 1_000


def feature_buckets(text: str | None, longest: int = 1) -> tuple[np.ndarray, int]:
    """The bucket of every run of 1 to `longest` words of a text, and how many words it has."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    runs, features = words, list(map(zlib.crc32, words))
    for length in range(2, longest + 1):
        runs = [b" ".join((run, word)) for run, word in zip(runs, words[length - 1:])]
        features += map(zlib.crc32, runs)
    return np.array(features, np.int64) % BUCKETS, len(words)


def count_buckets(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many features of all `text`s fall into each of BUCKETS buckets."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(feature_buckets(text, longest)[0], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": counts})

    found = (texts.select(F.col("text").cast("string")).mapInPandas(counted, "bucket int, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # BUCKETS rows
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in the target to that in the corpus."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus, target)], np.int64)


def rank_by_score(rows: DataFrame, segments: int | None = None) -> DataFrame:
    """`rows` (doc_id, score, ...) with `rank`: 1, 2, 3 ... from the highest score, the smaller doc_id first.

    Neither column may hold nulls. Rows that are equal in both get different ranks in any order.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    rows = materialize(rows)
    total = rows.count()
    parts = segments or min(MOST_SEGMENTS, max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // SEGMENT_ROWS)))
    in_run = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    runs = materialize(rows.repartition(parts).sortWithinPartitions(*order).withColumn("place", in_run))
    # at this distance at most parts * (parts + 1) rows are sampled
    sampled = (runs.filter(F.col("place") % max(1, -(-total // parts ** 2)) == 0)
               .select((-F.col("score")).alias("key"), "doc_id").toPandas().sort_values(["key", "doc_id"]))
    splitters = sampled.iloc[::max(1, -(-len(sampled) // parts))]
    keys, ids = splitters["key"].to_numpy(np.int64), splitters["doc_id"].to_numpy(np.int64)

    @F.pandas_udf("int")
    def segment_of(scores: pd.Series, doc_ids: pd.Series) -> pd.Series:
        low, high = (np.searchsorted(keys, -scores.to_numpy(), side) for side in ("left", "right"))
        found, tied = low.copy(), np.flatnonzero(low < high)
        for at in np.unique(low[tied]):  # splitters of the same score: the id decides
            same = tied[low[tied] == at]
            found[same] += np.searchsorted(ids[at:high[same[0]]], doc_ids.to_numpy()[same], "right")
        return pd.Series(found.astype(np.int32))

    placed = runs.drop("place").withColumn("segment", segment_of("score", "doc_id"))
    sizes = placed.groupBy("segment").count()  # a row per segment
    before = sizes.select("segment", (F.sum("count").over(Window.orderBy("segment")) - F.col("count")).alias("before"))
    return (placed.join(F.broadcast(before), "segment")
            .withColumn("rank", F.row_number().over(Window.partitionBy("segment").orderBy(*order)) + F.col("before"))
            .drop("segment", "before"))


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 10, fewest_words: int = 20,
                       longest: int = 1, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of `docs` (doc_id, text).

    Of the documents with at least `fewest_words` words, `percent` per cent are drawn by weight for
    texts like those of `target` (text); they have a rank, all others null. The same seed and tables give the same
    draw. A null or empty text has no features and weight 0. Repeated rows count and are drawn as often as
    they occur, and rows without doc_id are never drawn. An empty `target` favours no document but rare words.
    """
    gains = bucket_gains(count_buckets(docs, longest), count_buckets(target, longest))

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            buckets, n_words = feature_buckets(text, longest)
            rows.append((n_words, len(buckets), gains[buckets].sum()))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0 ** 32)))
    scored = materialize(docs.select("doc_id", weigh(F.col("text").cast("string")).alias("w"))
                         .select("doc_id", "w.*", (F.col("w.weight") + noise).alias("score")))
    may_be_drawn = (F.col("n_words") >= fewest_words) & F.col("doc_id").isNotNull()
    eligible = scored.filter(may_be_drawn)
    drawn = eligible.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = rank_by_score(eligible.select(*columns)).select(
        *columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
    return ranked.unionByName(scored.filter(~may_be_drawn).select(*columns, F.lit(None).cast("bigint").alias("rank")))
