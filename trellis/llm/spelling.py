"""Spelling variants in a vocabulary: words one edit apart, found by composing finite-state machines.

The words of a partition are the language of a minimised acceptor: words with the same possible
endings share a state. Composed with a transducer that changes exactly one character and with the
acceptor again, it accepts the pairs of words that are one edit apart, and these are read off without
comparing words that have no such partner.

Partitions are named by initial states. Two words one edit apart share their first characters or, if
the edit lies there, their last ones, so every word goes to the machine of its first characters and,
reversed, to that of its last ones. A large partition is split into blocks of words, and each two
blocks are composed in a task of their own.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.columns import LOWER, UPPER
from trellis.operators.iterate import broadcast_if, materialize

TO_LOWER = str.maketrans(UPPER, LOWER)
BLOCK_WORDS = 20_000
COUNTED_AT_ONCE = 300_000
WORDS_PER_TASK = 20_000

# What a language begins with, and the number of the state where its words part; 0 ends the word.
State = tuple[str, int]


class Acceptor:
    """The minimised acceptor of sorted, distinct words."""

    def __init__(self, words: list[str]):
        self.final, self.edges = [True], [{}]
        self.known: dict[tuple, int] = {}
        self.shared: dict[tuple[State, State], list[str]] = {}
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * len(words) + 1_000))
        self.start = self._state(words, 0, len(words), 0)

    def _state(self, words: list[str], first: int, end: int, at: int) -> State:
        """The state for what follows the first `at` characters of words[first:end], which share those."""
        low, high = words[first], words[end - 1]
        if end - first == 1:
            return low[at:], 0
        split = at  # sorted words begin with what the first and the last of them share
        while split < len(low) and low[split] == high[split]:
            split += 1
        final, edges = len(low) == split, {}
        i = first + final
        while i < end:
            sign, j = words[i][split], i + 1
            while j < end and words[j][split] == sign:
                j += 1
            edges[sign] = self._state(words, i, j, split + 1)
            i = j
        key = (final, tuple(edges.items()))
        if key not in self.known:
            self.known[key] = len(self.final)
            self.final.append(final)
            self.edges.append(edges)
        return low[at:split], self.known[key]

    def after(self, state: State, sign: str) -> State | None:
        """The state that `sign` leads to."""
        begins, node = state
        if begins:
            return (begins[1:], node) if begins[0] == sign else None
        return self.edges[node].get(sign)

    def common(self, one: State, other: State) -> list[str]:
        """The strings that both states accept."""
        one, other = sorted((one, other), key=lambda state: (len(state[0]), state))
        (begins, node), (longer, last) = one, other
        if not longer.startswith(begins):
            return []
        if node == 0:  # a single string
            return [begins] if begins == longer and self.final[last] else []
        key = one, other
        found = self.shared.get(key)
        if found is None:
            rest = longer[len(begins):]
            if rest:
                onward = self.edges[node].get(rest[0])
                pairs = [(rest[0], onward, (rest[1:], last))] if onward else []
                found = []
            else:
                edges = self.edges[last]
                pairs = [(sign, to, edges[sign]) for sign, to in self.edges[node].items() if sign in edges]
                found = [begins] if self.final[node] and self.final[last] else []
            for sign, to, also in pairs:
                found += [begins + sign + end for end in self.common(to, also)]
            self.shared[key] = found
        return found

    def one_edit_pairs(self) -> Iterator[tuple[str, str]]:
        """Each two words that one inserted, deleted or replaced character makes equal, once."""
        paths = [("", self.start)]
        while paths:
            path, (begins, node) = paths.pop()
            path += begins  # no edit fits in here: all words go on alike
            edges = list(self.edges[node].items())
            for i, (sign, to) in enumerate(edges):
                for other, also in edges[:i]:
                    for end in self.common(to, also):  # one sign replaced
                        yield path + sign + end, path + other + end
                # `sign` inserted; before another `sign` it would be the same edit as after that
                if self.final[node] and not to[0] and self.final[to[1]]:
                    yield path, path + sign
                for other, shorter in edges:
                    if other != sign and (longer := self.after(to, other)):
                        for end in self.common(shorter, longer):
                            yield path + other + end, path + sign + other + end
                if to[1]:
                    paths.append((path + sign, to))


def count_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """(word, n): how often each run of at least `shortest` Latin letters stands in `text`, A-Z lower-cased.

    Texts are read whole and may be null or empty; a repeated row counts again.
    """
    letters = re.compile(f"[A-Za-zÀ-ÿ]{{{shortest},}}")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()

        def table():
            found = pd.DataFrame({"word": list(counts), "n": list(counts.values())})
            counts.clear()
            return found

        for batch in batches:
            for text in batch["text"]:
                counts.update(letters.findall((text or "").translate(TO_LOWER)))
                if len(counts) > COUNTED_AT_ONCE:
                    yield table()
        if counts:
            yield table()

    return (docs.select(F.col("text").cast("string")).mapInPandas(counted, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _near_in_blocks(batches: Iterator[pd.DataFrame], shared: int) -> Iterator[pd.DataFrame]:
    """(word, n_near, best_n, best) from rows (side, start, low, high, word, n, block) sorted by the first four."""
    def rows():
        for batch in batches:
            yield from zip(*(batch[c] for c in ("side", "start", "low", "high", "word", "n", "block")))

    out: list[tuple] = []
    for (side, _, low, high), group in groupby(rows(), key=lambda row: row[:4]):
        words = {row[4]: row[5:] for row in group}
        if len(words) < 2:
            continue
        turned = -1 if side else 1
        near: dict[str, list] = {}
        for pair in Acceptor(sorted(word[::turned] for word in words)).one_edit_pairs():
            one, other = (word[::turned] for word in pair)
            (n, block), (m, beside) = words[one], words[other]
            if {block, beside} != {low, high} or side and one[:shared] == other[:shared]:
                continue  # found by another task
            for word, best in ((one, (-m, other)), (other, (-n, one))):
                seen = near.setdefault(word, [0, best])
                seen[0] += 1
                seen[1] = min(seen[1], best)
        out += [(word, count, -n, best) for word, (count, (n, best)) in near.items()]
        if len(out) > 10_000:
            yield pd.DataFrame(out, columns=["word", "n_near", "best_n", "best"])
            out = []
    if out:
        yield pd.DataFrame(out, columns=["word", "n_near", "best_n", "best"])


def near_words(words: DataFrame, shortest: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n_near, best_n, best) for the words with others one edit apart: how many, and the most frequent.

    `words` has distinct (word, n), each word of at least `shortest` (2 or more) characters. Of equally
    frequent ones the first in code-point order is `best`.
    """
    shared, rows = shortest // 2, words.count()
    sides = F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.substring("word", 1, shared).alias("start")),
        F.struct(F.lit(1).alias("side"), F.substring("word", -shared, shared).alias("start"))))
    placed = words.select("word", "n", sides.alias("at")).select("at.*", "word", "n")
    # at most 2 * rows / block_words partitions are larger than a block
    large = materialize(placed.groupBy("side", "start").count().filter(F.col("count") > block_words)
                        .select("side", "start", F.ceil(F.col("count") / block_words).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    spread = (placed.join(broadcast_if(large, large.count()), ["side", "start"], "left")
              .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("side", "start", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "word", "n", "block"))
    tasks = max(words.sparkSession.sparkContext.defaultParallelism, -(-2 * rows // WORDS_PER_TASK))
    keys = ["side", "start", "low", "high"]
    found = (spread.repartition(tasks, *keys).sortWithinPartitions(*keys)
             .mapInPandas(lambda batches: _near_in_blocks(batches, shared),
                          "word string, n_near bigint, best_n bigint, best string"))
    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b"))
            .select("word", "n_near", (-F.col("b.n")).alias("best_n"), F.col("b.word").alias("best")))


def group_variants(words: DataFrame, shortest: int = 7, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n): which word each is probably a misspelling of.

    `words` has distinct (word, n); words of fewer than `shortest` characters and null ones are left out.
    `form` is the most frequent word one edit apart if that is at least `ratio` times as frequent,
    else null; `root` is where following forms ends, the word itself if it has none.
    """
    words = materialize(words.filter(F.char_length("word") >= shortest).select("word", "n"))
    joined = words.join(near_words(words, shortest), "word", "left")
    is_form = F.col("best_n") >= ratio * F.col("n")
    formed = materialize(joined.select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n")))
    roots = materialize(formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    count, moved = roots.count(), 1
    while moved:  # each step doubles how far a root lies from its word
        onward = broadcast_if(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), count)
        roots = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = roots.filter("moved").count()
        roots = roots.drop("moved")
    return (formed.join(broadcast_if(roots, count), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
