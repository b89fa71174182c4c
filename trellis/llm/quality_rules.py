"""Quality rules: repetition inside a text, and lines that a host repeats across its documents.

Menus, notices and other furniture stand in many documents of one host. Lines are normalised and
hashed, and for each host and line the documents that hold it are counted. Lines in too many of a
host's documents are taken as removed, and a document of which too little is left is rejected.

Everything is a DataFrame operation. Only line hashes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.columns import ascii_lower, let, run_hashes, without_columns, word_hashes
from trellis.operators.iterate import broadcast_if, materialize

BLANKS = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """What stands between ASCII blanks."""
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def repeated_words(words: Column, window: int) -> Column:
    """How many words lie in runs of `window` words that occur at least twice."""
    def covered(hashes):
        runs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = let(runs, lambda runs: F.filter(F.transform(runs, lambda run, i: F.when(
            F.get(runs, i - 1)["hash"].eqNullSafe(run["hash"]) | F.get(runs, i + 1)["hash"].eqNullSafe(run["hash"]),
            run["at"])), lambda at: at.isNotNull()))
        return let(F.array_sort(again), lambda starts: F.aggregate(
            F.transform(starts, lambda at, i: F.coalesce(F.least(F.get(starts, i + 1) - at, F.lit(window)), F.lit(window))),
            F.lit(0), lambda total, new: total + new))

    hashes = let(word_hashes(words), lambda each: run_hashes(each, window))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_measures(text: Column, window: int = 8) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        repeated_words(words, window).cast("bigint").alias("n_repeat_words")))
    signs = F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))
    repeats = let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    return F.struct(measures.alias("words"), signs.cast("bigint").alias("n_symbols"),
                    repeats.cast("bigint").alias("n_dup_lines"))


def hashed_lines(text: Column) -> Column:
    """Array of (hash, words) of the lines with a word, without blanks around them and with A-Z as a-z."""
    lines = F.split(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), "\n")
    return F.filter(F.transform(lines, lambda line: let(words_of(line), lambda words: F.struct(
        F.xxhash64(F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")).alias("hash"),
        F.size(words).alias("words")))), lambda line: line["words"] > 0)


def apply_quality_rules(docs: DataFrame, host: str = "source", min_words: int = 20, max_repeated: float = 0.3,
                        max_documents: int = 20, min_left: float = 0.3) -> DataFrame:
    """`docs` with measures of each text, base_failed and kept.

    base_failed: under `min_words` words, or more than `max_repeated` of them in repeated runs
    of eight words. A line is furniture if over `max_documents` documents of its host hold it,
    however many the host has: menus and notices often stand in one section only. Blanks around a
    line and the case of A-Z don't count. A document is kept unless base_failed, or unless it has furniture and without it
    has under `min_words` words or under `min_left` of its words.

    Every row is a document, also if its doc_id is null or repeated; null texts are empty and rows
    without a host share one. Columns named like an added one are replaced.
    """
    owner = F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")
    key = F.struct("doc_id", owner, F.xxhash64(F.col("text").cast("string")).alias("text")).alias("doc_key")
    hashes = F.array_distinct(F.transform(hashed_lines(F.col("text")), lambda line: line["hash"]))
    lines = materialize(docs.select(key, F.explode(hashes).alias("hash")))
    common = materialize(lines.groupBy("doc_key.host", "hash").agg(F.count("*").alias("holders"))
                         .filter(F.col("holders") > max_documents).select("host", "hash"))
    furniture = materialize(
        lines.select("doc_key", F.col("doc_key.host").alias("host"), "hash")
        .join(broadcast_if(common, common.count()), ["host", "hash"], "left_semi")
        .groupBy("doc_key").agg(F.collect_set("hash").alias("furniture")))
    size = furniture.agg(F.sum(F.size("furniture"))).first()[0] or 0

    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    left = F.aggregate(F.filter("lines", lambda line: ~F.array_contains("furniture", line["hash"])),
                       F.lit(0), lambda total, line: total + line["words"])
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = docs.select(F.struct(*without_columns(docs, {*measures, "base_failed", "kept"})).alias("row"), key,
                       text_measures(F.col("text")).alias("m"), hashed_lines(F.col("text")).alias("lines"))
    return (rows.join(broadcast_if(furniture, size), "doc_key", "left")
            .select("row", "m.words.*", "m.n_symbols", "m.n_dup_lines",
                    F.when(F.col("furniture").isNotNull(), left).alias("left"))
            .select("row.*", *measures, failed.alias("base_failed"),
                    (~failed & (F.col("left").isNull() | (F.col("left") >= min_words)
                                & (F.col("left") >= min_left * F.col("n_words")))).alias("kept")))
