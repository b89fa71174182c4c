"""Benchmark passages in training documents, found by winnowing.

A window is `window` consecutive words of a benchmark item; shorter items are one window. To
find windows of n words, both sides hash every run of k words, k about n / 2, and keep the
smallest hash of each n - k + 1 consecutive runs. Equal windows keep equal hashes, so every
shared window has at least one kept hash in common. These fingerprints are joined, and around
each hit the document's windows are compared whole with the benchmark's.

(Schleimer, Wilkerson and Aiken, 2003.) Everything is a DataFrame operation: texts are cut,
hashed and thinned out inside their rows, and only fingerprints are joined.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.columns import ascii_lower, let, over_windows, run_hashes, without_columns, word_hashes
from trellis.operators.iterate import broadcast_if, materialize

GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z as a-z; none for null."""
    return F.filter(F.split(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), GAPS), lambda w: w != "")


def winnowed(hashes: Column, window: int) -> Column:
    """Array of (hash, position from 0) of the runs of words that are smallest in some window.

    `hashes` has the words' hashes; a run is about half a `window` long.
    """
    length = (window + 1) // 2
    runs = window - length + 1

    def extreme(pick):
        return lambda elements: pick(*elements) if len(elements) > 1 else elements[0]

    def kept(found):
        # a run is the smallest of a window that holds it if the largest of those windows' minima is its hash
        return let(over_windows(found, runs, extreme(F.least)), lambda minima: F.filter(
            F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"), extreme(F.greatest)(
                [F.get(minima, i - k) for k in range(runs)]).alias("minimum"))),
            lambda run: run["hash"] == run["minimum"]))

    return let(run_hashes(hashes, length), kept)


def _windows_near(hashes: Column, hits: Column, window: int) -> Column:
    """Array of (hash, start) of the windows that hold a run starting at one of `hits`."""
    slack, last = window - (window + 1) // 2, F.size(hashes) - window
    starts = F.array_distinct(F.flatten(F.transform(hits, lambda at: F.sequence(
        F.greatest(at - slack, F.lit(0)), F.least(at, last)))))
    return F.transform(starts, lambda i: F.struct(
        F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]).alias("hash"), i.alias("start")))


def _for_widths(widths: list[int], runs: Callable[[int], Column]) -> Column:
    """One array of the structs in `runs(width)` of every width, each with its width."""
    arrays = [F.transform(runs(width), lambda run: run.withField("width", F.lit(width))) for width in widths]
    return F.flatten(F.array(*arrays)) if len(arrays) > 1 else arrays[0]


def _occurrences(docs: DataFrame, items: DataFrame, widths: list[int]) -> DataFrame:
    """(doc_key, item_id, start, end) of each window of `items` (item_id, hashes, width) found in `docs` (doc_key, text).

    All widths are looked for at once, so `docs` is read as often for ten as for one.
    """
    def of_items(runs: Callable[[int], Column]) -> DataFrame:
        """The exploded `runs(width)` of the items of every width."""
        parts = [items.filter(F.col("width") == width).select("item_id", "width", F.explode(runs(width)).alias("run"))
                 for width in widths]
        return reduce(DataFrame.unionByName, parts)

    ours = materialize(of_items(lambda width: winnowed(F.col("hashes"), width)).select("width", "run.hash").distinct())
    runs = docs.select("doc_key", F.explode(let(word_hashes(words_of(F.col("text"))), lambda hashes: _for_widths(
        widths, lambda width: winnowed(hashes, width)))).alias("run"))
    hits = materialize(runs.select("doc_key", "run.width", "run.hash", "run.at")
                       .join(broadcast_if(ours, ours.count()), ["width", "hash"], "left_semi")
                       .groupBy("doc_key").agg(F.collect_set(F.struct("width", "at")).alias("hits")))
    size = hits.agg(F.sum(F.size("hits"))).first()[0] or 0

    def hits_of(width: int) -> Column:
        return F.transform(F.filter("hits", lambda hit: hit["width"] == width), lambda hit: hit["at"])

    near = (docs.join(broadcast_if(hits, size), "doc_key")
            .select("doc_key", F.explode(let(word_hashes(words_of(F.col("text"))), lambda hashes: _for_widths(
                widths, lambda width: _windows_near(hashes, hits_of(width), width)))).alias("w"))
            .select("doc_key", "w.width", "w.hash", "w.start"))
    wanted = materialize(of_items(lambda width: run_hashes(F.col("hashes"), width))
                         .select("item_id", "width", F.col("run").alias("hash")).distinct())
    return (near.join(broadcast_if(wanted, wanted.count()), ["width", "hash"])
            .select("doc_key", "item_id", "start", (F.col("start") + F.col("width")).alias("end")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """`docs` with n_words, n_hit, items and contaminated.

    `docs` needs doc_id and text, `benchmark` item_id and text. n_hit counts the words inside any
    occurrence of a benchmark window, `items` lists the ids (as sorted strings) of the items whose
    windows occur, and a text with such words is contaminated. Null texts have no words, items
    without words or id are ignored, and repeated ids are one item. Every row is judged by its
    own text, also if its doc_id is null or repeated. Columns named like an added one are replaced.
    """
    key = F.struct("doc_id", F.xxhash64(F.col("text").cast("string")).alias("text")).alias("doc_key")
    texts = docs.select(key, F.col("text").cast("string").alias("text"))
    items = (benchmark.select(F.col("item_id").cast("string"), word_hashes(words_of(F.col("text"))).alias("hashes"))
             .withColumn("width", F.least(F.size("hashes"), F.lit(window)))
             .filter((F.col("width") > 0) & F.col("item_id").isNotNull()))
    widths = sorted(row["width"] for row in items.select("width").distinct().collect())  # at most `window`
    found = _occurrences(texts, items, widths or [window])

    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda sofar, span: F.struct(
            (sofar["words"] + F.greatest(span["end"] - F.greatest(span["start"], sofar["end"]), F.lit(0))).alias("words"),
            F.greatest(sofar["end"], span["end"]).alias("end")))["words"]
    found = materialize(found.groupBy("doc_key")
                        .agg(F.collect_set(F.struct("start", "end")).alias("spans"),
                             F.array_sort(F.collect_set("item_id")).alias("found"))
                        .select("doc_key", covered.cast("bigint").alias("covered"), "found"))
    size = found.agg(F.sum(F.size("found"))).first()[0] or 0
    added = {"n_words", "n_hit", "items", "contaminated"}
    rows = docs.select(F.struct(*without_columns(docs, added)).alias("row"), key,
                       F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    return (rows.join(broadcast_if(found, size), "doc_key", "left")
            .select("row.*", "n_words", F.coalesce("covered", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("found", F.array().cast("array<string>")).alias("items"),
                    F.col("covered").isNotNull().alias("contaminated")))
