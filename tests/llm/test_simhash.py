import random

import numpy as np
import pytest
import xxhash

from corpus import with_repeats_and_null_ids
from trellis.llm import simhash
from trellis.llm.simhash import block_masks, connecting_links, fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text, shingle=4):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        low = low.replace(blank, " ")
    words = [w for w in low.split(" ") if w]
    if not words:
        return 0
    shingles = [words[i:i + shingle] for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(pairs, distance):
    """Smallest id of each row's group by comparing all (id, fingerprint) pairs."""
    group = list(range(len(pairs)))
    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, (_, a) in enumerate(pairs):
        for j in range(i):
            if (a ^ pairs[j][1]).bit_count() <= distance:
                group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(pairs):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return [least.get(root(i)) for i in range(len(pairs))]


def test_matches_comparing_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in rows]
    expected = {d: (f"{fp:016x}", c) for (d, fp), c in zip(prints, components(prints, 4))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == expected
    assert len({c for _, c in expected.values()}) < len(expected)


def test_repeats_null_ids_and_empty_table(docs, no_docs):
    many = with_repeats_and_null_ids(docs)
    single = {r.fingerprint: r.component_id for r in near_duplicates(docs).collect()}
    out = near_duplicates(many).collect()
    assert len(out) == many.count()
    assert all(r.component_id == single[r.fingerprint] for r in out)
    assert near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("distinct", [10, 10**5, 10**7, 10**9, 10**12])
def test_close_fingerprints_agree_on_a_mask(distinct):
    rng, masks = random.Random(distinct), block_masks(distinct, 4)
    for _ in range(300):
        change = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(change & mask == 0 for mask in masks)


def dense_prints(n, seed=2):
    """Fingerprints around a few centres, so that most share all buckets."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(4)]
    return sorted({rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
                   for _ in range(n)})


@pytest.mark.parametrize("chunk", [50_000, 40])
def test_crowded_buckets_lose_no_link(spark, chunk):
    from trellis.operators.components import component_leaders
    fps = dense_prints(700)
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(x,) for x in signed], "fp bigint")
    links = fingerprint_links(table, len(fps), 4, chunk)
    found = {r.id: r.leader for r in component_leaders(links.distinct()).collect()}
    expected = components(list(enumerate(fps)), 4)
    groups = {}
    for fp, group in zip(signed, expected):
        groups.setdefault(group, set()).add(found.get(fp, fp))
    assert all(len(leaders) == 1 for leaders in groups.values())
    assert len({min(v) for v in groups.values()}) == len(groups)


def test_dense_group_gives_few_links():
    fps = np.array(dense_prints(3000), np.uint64)
    assert sum(len(a) for a, _ in connecting_links(fps, 4)) < len(fps)


def test_short_and_odd_texts():
    assert fingerprint(None) == fingerprint("") == fingerprint(" \t\n") == 0
    assert fingerprint("One") == xxhash.xxh64_intdigest(b"one", 42)
    assert simhash.fingerprint("É é a b") == plain_fingerprint("É é a b")
