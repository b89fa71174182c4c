from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpus import with_repeats_and_null_ids
from trellis.llm.line_dedup import drop_repeated_lines


def key_of(line):
    line = line.strip(" \t\n\x0b\x0c\r")
    line = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)
    return line if len(line) >= 10 else None


def expected(rows):
    holders = defaultdict(set)
    last = float("inf")
    rows = [(last if d is None else d, t or "") for d, t in rows]
    for doc_id, text in rows:
        for line in text.split("\n"):
            holders[key_of(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = text.split("\n")
        kept = [x for x in lines if key_of(x) is None or min(holders[key_of(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def rows_of(df):
    return sorted((float("inf") if r.doc_id is None else r.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect())


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_matches_plain_rule(docs, batches):
    plain = docs.select("doc_id", "text").collect()
    out = rows_of(drop_repeated_lines(docs, batches=batches))
    assert out == expected(plain)
    assert any(r[3] for r in out)


def test_repeats_null_ids_clashing_columns_and_empty_table(docs, no_docs):
    many = with_repeats_and_null_ids(docs).withColumn("n_lines", F.lit("x")).withColumn("key", F.lit(0))
    out = drop_repeated_lines(many)
    assert sorted(out.columns) == sorted(many.columns + ["n_dropped"])
    assert rows_of(out) == expected(many.select("doc_id", "text").collect())
    assert drop_repeated_lines(no_docs).count() == 0
