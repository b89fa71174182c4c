import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

from corpus import with_repeats_and_null_ids
from trellis.llm.resampling import rank_by_score, resample_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(run.encode()) % 10_000 for run in runs)


def test_draw_like_plain_python(spark, docs, no_docs):
    target = docs.filter("doc_id % 5 = 0").select("text")
    rows = [(r.doc_id, *features(r.text, 2)) for r in docs.collect()]
    wanted = sum((features(r.text, 2)[1] for r in target.collect()), Counter())
    there = sum((row[2] for row in rows), Counter())
    s_all, t_all = there.total() + 10_000, wanted.total() + 10_000
    gain = {b: floor(1000 * log((wanted[b] + 1) * s_all / ((there[b] + 1) * t_all))) for b in there}
    scores = {}
    for doc_id, n_words, found in rows:
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in found.items())
        scores[doc_id] = found.total(), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2 ** 32))), n_words
    order = sorted((i for i in scores if scores[i][3] >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(order[:len(order) * 30 // 100])}
    found = resample_documents(docs, target, percent=30, longest=2, seed=7).collect()
    assert {tuple(r) for r in found} == {(i, *s[:3], ranks.get(i)) for i, s in scores.items()} and len(ranks) > 20
    assert resample_documents(no_docs, target).count() == 0
    many = with_repeats_and_null_ids(docs)
    drawn = resample_documents(many, no_docs).collect()
    assert len(drawn) == many.count() and all(r.rank is None for r in drawn if r.doc_id is None)
    assert sorted(r.rank for r in drawn if r.rank) == list(range(1, sum(2 * (s[3] >= 20) for s in scores.values()) // 10 + 1))


def test_ranks_with_many_ties(spark):
    rng = random.Random(1)
    rows = [(i, 5 if i % 3 else rng.randrange(-40, 40)) for i in range(3_000)]
    rng.shuffle(rows)
    ranked = rank_by_score(spark.createDataFrame(rows, "doc_id bigint, score bigint"), segments=13).collect()
    assert [r.doc_id for r in sorted(ranked, key=lambda r: r["rank"])] == [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert sorted(r["rank"] for r in ranked) == list(range(1, 3_001))
