"""Small documents made up for the tests of the corpus operators, odd rows included."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def rows(seed=1):
    """(doc_id, text, lang, source, n_chars): prose, copies, near copies, shared lines and odd texts."""
    rng = random.Random(seed)
    texts = ["\n".join(words(rng, rng.randrange(3, 30)) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    shared = words(rng, 25)
    texts += [texts[3], texts[3].upper(), texts[5].replace("w1", "v1", 1), shared + "\n" + texts[7]]
    texts += [f"{words(rng, 12)}\n  {shared.upper()}\t\n{shared}" for _ in range(6)]
    base = words(rng, 300).split()
    for i in range(40):
        copy = list(base)
        copy[rng.randrange(len(copy))] = f"x{i}"
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t ", "one", "é" * 9, "É" * 10, "é" * 10, "\n\n\n", "a\x0bb\x0cc d\re",
              "日本語 " * 40, "Kelvin K " * 6, words(rng, 30_000), "same " * 5_000, "\x00 nul \x7f"]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(7 * k + 1, texts[i], "en", f"s{i % 3}", 0) for k, i in enumerate(order)]


def with_repeats_and_null_ids(docs):
    """The rows twice, once more with null ids, and with a column that clashes with results."""
    more = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    return docs.unionByName(docs).unionByName(more).withColumn("score", F.lit("x")).withColumn("Shard", F.lit(1))
