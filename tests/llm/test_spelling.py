import random
from itertools import combinations

import pytest

from corpus import with_repeats_and_null_ids
from trellis.llm.spelling import Acceptor, count_words, group_variants, near_words


def one_edit_apart(one, other):
    short, long = sorted((one, other), key=len)
    same = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return one != other and short[same + (len(short) == len(long)):] == long[same + 1:]


def test_acceptor_finds_each_pair_once():
    rng = random.Random(1)
    for _ in range(500):
        words = sorted({"".join(rng.choices("abc"[:rng.randrange(1, 4)], k=rng.randrange(7))) for _ in range(20)})
        found = sorted(tuple(sorted(pair)) for pair in Acceptor(words).one_edit_pairs())
        assert found == [pair for pair in combinations(words, 2) if one_edit_apart(*pair)]


def test_very_long_words():
    run = "a" * 200_000
    assert sorted(map(len, sum(Acceptor([run, run + "a", run + "ab"]).one_edit_pairs(), ()))) == [
        200_000, 200_001, 200_001, 200_002]


@pytest.mark.parametrize("block", [20_000, 7])
def test_variants_like_plain_python(spark, block):
    rng = random.Random(2)
    common = ["".join(rng.choices("abé", k=rng.randrange(4, 9))) for _ in range(60)]
    counts = {word: rng.choice([1, 2, 5, 30, 400]) for word in common}
    rows = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    assert {tuple(r) for r in near_words(rows, 4, block).collect()} == {
        (w, len(near[w]), counts[v], v) for w, v in best.items()}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    found = {r.word: r for r in group_variants(rows, 4).collect()}
    assert found.keys() == counts.keys() and len(form) > 3
    for word, r in found.items():
        root = word
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near) == (form.get(word), root, counts[word], len(near[word]))


def test_words_of_odd_texts(spark, docs, no_docs):
    texts = ["Straße STRASSE straßen", "éclairs Éclairs x123456789 abcdefg-hijklmn", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {tuple(r) for r in count_words(rows, 6).collect()} == {
        ("straße", 1), ("strasse", 1), ("straßen", 1), ("éclairs", 1), ("Éclairs", 1), ("abcdefg", 1), ("hijklmn", 1)}
    assert group_variants(count_words(no_docs)).count() == 0
    once, thrice = ({r.word: r.n for r in count_words(d, 3).collect()} for d in (docs, with_repeats_and_null_ids(docs)))
    assert thrice == {word: 3 * n for word, n in once.items()}
