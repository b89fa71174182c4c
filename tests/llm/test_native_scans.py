"""The DataFrame-only operators against plain Python versions of their rules."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from corpus import with_repeats_and_null_ids
from trellis.llm.decontamination import find_benchmark_passages
from trellis.llm.personal_data import estimate_reliability, find_personal_data
from trellis.llm.quality_rules import apply_quality_rules

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def item_words(text):
    return ITEM_WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def windows_of(text, width):
    words = item_words(text)
    n = min(width, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def test_benchmark_passages(spark, docs, no_docs):
    texts = [r.text for r in docs.select("text").collect()]
    long = sorted((t for t in texts if t and 30 < len(item_words(t)) < 500))
    items = [("a", " ".join(long[0].split()[3:25])), ("b", " ".join(long[5].split()[-12:]).upper()),
             ("b", " ".join(long[9].split()[:10])), ("c", " ".join(long[7].split()[4:7])), ("d", "one"),
             ("e", "same " * 12), ("f", None), ("g", " .. "), (None, long[3]), ("h", " ".join(long[0].split()[3:25]))]
    many = with_repeats_and_null_ids(docs).withColumn("Items", F.lit(1)).withColumn("doc_key", F.lit(1))
    found = find_benchmark_passages(many, spark.createDataFrame(items, "item_id string, text string"))
    wanted = {}
    for item, text in items:
        for window in windows_of(text, 10) if item else ():
            wanted.setdefault(window, set()).add(item)
    rows = found.collect()
    assert len(rows) == many.count()
    for r in rows:
        words, hit, ids = item_words(r.text), set(), set()
        for n in {len(w) for w in wanted}:
            for i in range(len(words) - n + 1):
                if here := wanted.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    ids |= here
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(words), len(hit), sorted(ids), bool(hit))
    assert sum(r.contaminated for r in rows) > 15
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    assert find_benchmark_passages(no_docs, benchmark).count() == 0
    assert not find_benchmark_passages(docs, benchmark.limit(0)).filter("contaminated").count()


def test_benchmark_items_of_every_length(spark):
    rng = random.Random(2)
    items = [(f"i{n}", " ".join(rng.choice("abcdefgh") * 2 + str(n) for _ in range(n))) for n in range(1, 14)]
    texts = [" ".join(rng.choice(items)[1] if rng.random() < 0.2 else f"{rng.choice('abcdefgh') * 2}{rng.randrange(1, 14)}"
                      for _ in range(40)) for _ in range(60)]
    found = find_benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                                    spark.createDataFrame(items, "item_id string, text string"))
    for r in found.collect():
        words, hit, ids = item_words(r.text), set(), set()
        for item, text in items:
            for window in windows_of(text, 10):
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        ids.add(item)
        assert (r.n_hit, r["items"]) == (len(hit), sorted(ids))


def test_quality_measures_and_furniture(spark, docs, no_docs):
    many = with_repeats_and_null_ids(docs).withColumn("KEPT", F.lit(1))
    for r in apply_quality_rules(many).collect():
        text = r.text or ""
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(runs)
        again = {k for i, run in enumerate(runs) if counts[run] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert apply_quality_rules(no_docs).count() == 0

    menu = " ".join(f"menu{i}" for i in range(30))
    body = [" ".join(f"w{d}x{i}" for i in range(40)) for d in range(60)]
    rows = [(d, f"  {menu.upper()} \n{body[d] if d % 3 else 'few words'}", "h") for d in range(60)]
    rows += [(100 + d, f"{menu}\n{body[d]}", "other") for d in range(3)]
    kept = {r.doc_id: r.kept for r in apply_quality_rules(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert kept == {d: d >= 100 or d % 3 > 0 for d, _, _ in rows}


def test_furniture_of_one_section_of_a_large_host(spark):
    menu = " ".join(f"menu{i}" for i in range(30))
    rows = []
    for d in range(400):  # every tenth document has the menu, every twentieth little else
        body = " ".join(f"w{d}x{i}" for i in range(5 if d % 20 == 0 else 40))
        rows.append((d, f"{menu}\n{body}" if d % 10 == 0 else f"{body}\n{body[::-1]}", "h"))
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == set(range(0, 400, 20))


def test_personal_data(spark, no_docs):
    # addresses and numbers made up for the test
    texts = ["mail é a.b@c-d.example.org_x@y.zz, 1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111-1111 1111 and 4111111111111112",
             "+1 (243) 555-5526. +12 +1234567", None, "", "1 " * 20_000, "a" * 50_000 + "@", "a.b@" + "c." * 20_000 + "d"]
    texts += [f"please call 555-{i:03d}-{2000 + i}" for i in range(100, 160)] + [f"order 55{i:03d}99 sent" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("Base", F.lit(1))
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    matches = [{kind: [s.match for s in found[i].base[kind]] for kind in ("email", "ip", "card", "phone")} for i in range(8)]
    assert matches[0] == {"email": ["a.b@c-d.example.org", "_x@y.zz"], "ip": ["1.2.3.4", "5.6.7.8"], "card": [], "phone": []}
    assert (found[0].base.email[0].start, found[0].base.email[0].end) == (7, 26)
    assert matches[1]["card"] == ["4111 1111-1111 1111"]
    assert matches[2]["phone"] == ["+1 (243) 555-5526"]
    assert not any(sum(m.values(), []) for m in matches[3:7])
    assert len(matches[7]["email"]) == 1
    assert [(s.start, s.end) for s in found[8].added] == [(12, 24)]
    assert not any(found[i].added for i in range(68, 268))
    assert find_personal_data(no_docs).count() == 0


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def counts_as(kind, match):
    number = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(number))]
        return 16 <= len(number) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(number) <= 15


def test_many_numbers_and_neighbours(spark):
    # numbers made up for the test
    rng = random.Random(3)
    parts = ["4111 1111 1111 1111", "5500005555555559", "+49 30 123456", "+1 (2) 3", "10.0.0.1", "10.0.0.256", "a@b.c", "é", "\n", "12-3", "x"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "", ".", "-", ", "]) for _ in range(rng.randrange(300))) for _ in range(20)]
    texts += [", ".join(f"{i * 7919 % 10**7:07d}" for i in range(20_000)), "call 212-736-5000 646-555-1234", "call 555-123-2222. 20 people"]
    texts += [f"please call 555-{i:03d}-{2000 + i}" for i in range(100, 160)] + [f"order 55{i:03d}99 sent" for i in range(200)]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in enumerate(texts):
        for kind, pattern in BASE.items():
            assert [(s.start, s.end) for s in rows[i].base[kind]] == [
                m.span() for m in re.finditer(pattern, text) if counts_as(kind, m[0])]
    assert [[texts[i][s.start:s.end] for s in rows[i].added] for i in (21, 22)] == [["212-736-5000", "646-555-1234"], ["555-123-2222"]]


def test_reliability_follows_agreement():
    chance = estimate_reliability({0: 900, 7: 80, 3: 10, 4: 10})
    assert chance[7] > 0.95 > 0.5 > chance[0]
