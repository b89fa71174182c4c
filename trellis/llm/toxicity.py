"""Toxicity by two language models, one of toxic and one of ordinary text.

The models are Kneser-Ney's: a word's probability after the word before it backs off to its
probability alone, and that to the counts of both classes together. Each class counts in how
many of its documents an expression (a word or a pair of neighbours) occurs, so that one document's
repetitions count once. Of what a class has counted, the share that the common counts foretell
and a discount of `DISCOUNT` standard deviations are taken off. Only the rest sets the class apart:

    P(expression | class) ~ common share + discounted surplus of the class / size of the class

An expression that is rare, or as usual in both classes, thus gets one probability from both. A
text is judged by the difference of its two log-likelihoods divided by its number of words.

The counts are a table with one row for each expression, however many there are. Up to `HELD_ROWS`
expressions that set a class apart are held by every task, which then scores its texts at once. More are joined with
the texts' expressions; a bit table of fixed size leaves out most of the others beforehand.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.columns import without_columns
from trellis.operators.iterate import stored

DISCOUNT = 2.0
# One in so many labelled texts isn't counted but shows which score a difference deserves.
CALIBRATION_PART = 4
# Telling expressions that a task can hold, 16 bytes each.
HELD_ROWS = 2_000_000
# The bit table has 2 ** FILTER_BITS bits.
FILTER_BITS = 24
# Expressions that a task gathers before it hands on their counts.
GATHERED = 2_000_000
# What an expression is to the place in the text where it was found.
WORD_THERE, WORD_BEFORE, PAIR = 0, 1, 2

WORD = re.compile(rb"[^\x00-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def expressions(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's words (even numbers), and of each word with the one before it (odd numbers)."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:]) * np.uint64(0xBF58476D1CE4E5B9)
    pairs ^= pairs >> np.uint64(31)
    one = np.uint64(1)
    return (hashes & ~one).view(np.int64), (pairs | one).view(np.int64)


def count_expressions(labelled: DataFrame) -> DataFrame:
    """(expression, ordinary, toxic): in how many texts of either class each expression occurs."""
    def counted(batches):
        gathered, size = ([], []), 0

        def counts():
            found = [np.unique(np.concatenate([np.zeros(0, np.int64), *part]), return_counts=True) for part in gathered]
            for name, (hashes, n) in zip(("ordinary", "toxic"), found):
                yield pd.DataFrame({"expression": hashes, "ordinary": 0, "toxic": 0} | {name: n})

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found = np.unique(np.concatenate(expressions(text)))
                gathered[label].append(found)
                size += len(found)
                if size >= GATHERED:
                    yield from counts()
                    gathered, size = ([], []), 0
        yield from counts()

    return (labelled.mapInPandas(counted, "expression bigint, ordinary bigint, toxic bigint")
            .groupBy("expression").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def telling_expressions(counts: DataFrame) -> DataFrame:
    """(expression, ratio): the log of its probability in toxic text over that in ordinary text, where it isn't 0."""
    pair = F.col("expression").bitwiseAND(F.lit(1))
    sizes = {r["pair"]: r for r in counts.groupBy(pair.alias("pair")).agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).collect()}

    def size(name: str) -> Column:
        words, pairs = (float(max(sizes[kind][name], 1)) if kind in sizes else 1.0 for kind in (0, 1))
        return F.when(pair == 1, pairs).otherwise(words)

    common = (F.col("ordinary") + F.col("toxic")) / (size("ordinary") + size("toxic"))

    def share(name: str) -> Column:
        foretold = size(name) * common
        return common + F.greatest(F.col(name) - foretold - DISCOUNT * F.sqrt(foretold + 1), F.lit(0.0)) / size(name)

    return counts.select("expression", F.log(share("toxic") / share("ordinary")).alias("ratio")).filter("ratio <> 0")


@dataclass
class ToxicityModel:
    """The telling expressions and how a difference becomes a probability.

    `held` has the expressions in order and their ratios if a task can hold them, else `bits` is the table that knows them.
    """

    telling: DataFrame
    held: tuple[np.ndarray, np.ndarray] | None
    bits: np.ndarray | None
    slope: float = 1.0
    offset: float = -1.0

    def probability(self, step: Column) -> Column:
        return 1 / (1 + F.exp(-(self.slope * step + self.offset)))


def _held_difference(text: str | None, known: np.ndarray, ratios: np.ndarray) -> float:
    """The text's difference of log-likelihoods per word, from all telling expressions."""
    def ratio(hashes):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, ratios[at], 0.0)

    words, pairs = expressions(text)
    if not len(words) or not len(known):
        return 0.0
    alone, paired = ratio(words), ratio(pairs)
    after = np.where(paired != 0, paired - alone[:-1], alone[1:])
    return float((alone[0] + after.sum()) / len(words))


def _joined_differences(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """(key, difference) of the texts of `texts` (key, text) with telling expressions; equal keys have equal texts."""
    bits = model.bits

    def possible(batches):
        def known(hashes):
            cells = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            return np.flatnonzero(bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1)

        for batch in batches:
            parts = []
            for row, text in enumerate(batch["text"]):
                words, pairs = expressions(text)
                at, pair_at = known(words), known(pairs)
                for role, place, found in ((WORD_THERE, at, words[at]), (WORD_BEFORE, at + 1, words[at]),
                                           (PAIR, pair_at + 1, pairs[pair_at])):
                    if len(place):
                        parts.append((np.full(len(place), row), np.full(len(place), len(words)), place,
                                      np.full(len(place), role), found))
            if parts:
                row, n, place, role, found = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({"key": batch["key"].to_numpy()[row], "words": n, "place": place, "role": role,
                                    "expression": found})

    def ratio(role: int) -> Column:
        return F.max(F.when(F.col("role") == role, F.col("ratio")))

    return (texts.mapInPandas(possible, "key string, words int, place int, role int, expression bigint")
            .join(model.telling, "expression")
            .groupBy("key", "words", "place")
            .agg(F.coalesce(ratio(PAIR) - F.coalesce(ratio(WORD_BEFORE), F.lit(0.0)), ratio(WORD_THERE), F.lit(0.0)).alias("ratio"))
            .groupBy("key").agg((F.sum("ratio") / F.first("words")).alias("difference")))


def _with_steps(docs: DataFrame, model: ToxicityModel, step: str) -> DataFrame:
    """`docs` with the column `step`: its text's difference on a scale that is fine around 0, where long texts lie."""
    def scaled(difference: Column) -> Column:
        return F.signum(difference) * F.log1p(F.abs(difference) * 1000)

    text = F.col("text").cast("string")
    if model.held:
        known, ratios = model.held

        @F.pandas_udf("double")
        def difference(texts: pd.Series) -> pd.Series:
            return pd.Series([_held_difference(text, known, ratios) for text in texts], dtype=float)

        return docs.withColumn(step, difference(text)).withColumn(step, scaled(F.col(step)))
    key = step + "_key"
    keyed = docs.withColumn(key, F.md5(F.coalesce(text, F.lit("")).cast("binary")))
    found = _joined_differences(keyed.select(F.col(key).alias("key"), text.alias("text")), model)
    return (keyed.join(found.select(F.col("key").alias(key), scaled(F.col("difference")).alias(step)), key, "left")
            .drop(key).withColumn(step, F.coalesce(step, F.lit(0.0))))


def _logistic(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make 1 / (1 + exp(-slope * x - offset)) fit the labels, by Newton's method."""
    inputs, fit = np.stack((x, np.ones_like(x))), np.array([1.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(fit @ inputs, -30, 30)))
        slope = inputs @ (weights * (labels - p)) - 1e-2 * fit
        curve = (inputs * weights * p * (1 - p)) @ inputs.T + 1e-2 * np.eye(2)
        fit += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(fit[0]), float(fit[1])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from every row of `labelled` (text, label); label 1 is toxic, 0 ordinary.

    Texts without words only count when scores are calibrated. Without rows of both classes the
    scores say nothing, but are still between 0 and 1.
    """
    calibrates = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(CALIBRATION_PART)) == 0
    telling = stored(telling_expressions(stored(count_expressions(labelled.filter(~calibrates)))))
    if telling.count() <= HELD_ROWS:
        found = telling.toArrow().sort_by("expression")
        model = ToxicityModel(telling, (found["expression"].to_numpy(), found["ratio"].to_numpy()), None)
    else:
        cells = telling.select(F.shiftrightunsigned("expression", 64 - FILTER_BITS).cast("int").alias("cell")).distinct()
        known = np.zeros(1 << FILTER_BITS, np.uint8)
        known[cells.toArrow()["cell"].to_numpy()] = 1  # at most as many rows as there are bits
        model = ToxicityModel(telling, None, np.packbits(known, bitorder="little"))
    steps = (_with_steps(labelled.filter(calibrates), model, "step")
             .groupBy(F.round("step", 1).alias("step"), "label").count().toPandas())  # some 200 steps at most
    model.slope, model.offset = _logistic(*(steps[name].to_numpy(float) for name in ("step", "label", "count")))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """`docs` with `score`, the probability from 0 to 1 that `text` is toxic, and `predicted`, 1 from `threshold` on.

    Rows are scored by their text alone: repeats get equal scores and a null text counts as
    empty. Columns named like an added one are replaced. Where the model is too large for a task, the columns
    that are selected from the result are moved between tasks; a caller who needs scores alone should leave out `text`.
    """
    step = "toxicity_step" + "_" * max(map(len, docs.columns))  # longer than any other name
    kept = without_columns(docs, {"score", "predicted"})
    return (_with_steps(docs.select(*kept), model, step)
            .withColumn("score", model.probability(F.col(step))).drop(step)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
