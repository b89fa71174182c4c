"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other are linked.

The fingerprint of a text sets each bit that more than half of its word-shingle hashes set.
Two fingerprints that differ in at most d of 64 bits agree on at least b-d of any b blocks, so
comparing only fingerprints that agree on some choice of b-d blocks loses no link. b follows
from the number of distinct fingerprints: more blocks mean longer, more selective keys.

Equal fingerprints are merged before any comparison. A bucket's result is not its pairs but
a set of links that connect the same fingerprints, at most one per fingerprint, and a bucket
with very many fingerprints is cut into chunks that are compared pair by pair of chunks in
tasks of bounded size. Components of the links then carry the smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.operators.components import component_leaders
from trellis.operators.iterate import broadcast_if, materialize

BITS = 64
# Fingerprints of one bucket that a task compares at once; fuller buckets are cut into chunks.
CHUNK = 50_000
# Buckets up to this size are compared by shifting the whole batch against itself.
SMALL_BUCKET = 48


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The unsigned 64-bit SimHash of the text's shingles of `shingle` words.

    Words are separated by ASCII white space and A-Z count as a-z. A text with fewer words is
    one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], dtype=">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp) with the fingerprint as a signed 64-bit integer, one row per row of `docs`."""
    def prints(batches):
        for batch in batches:
            fps = np.array([fingerprint(text, shingle) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps.view(np.int64)})
    return docs.select("doc_id", F.col("text").cast("string")).mapInPandas(
        prints, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp bigint")


def block_masks(distinct: int, distance: int) -> list[int]:
    """Bit masks such that fingerprints within `distance` bits agree on all bits of at least one.

    The number of blocks grows until `distinct` evenly spread fingerprints leave a few per bucket.
    """
    blocks = distance + 1
    while distinct >> (BITS * (blocks - distance) // blocks) > 3 and comb(blocks + 1, distance) <= 100:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def connecting_links(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within `distance` that connect whatever such links connect, under one per element.

    Walks each component outwards and sets aside what it has reached, so that a dense group
    is finished after few comparisons.
    """
    found, left = [], fps
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            centre = frontier.pop()
            near = np.bitwise_count(left ^ centre) <= distance
            if near.any():
                reached = left[near]
                found.append((np.full(len(reached), centre), reached))
                frontier.extend(reached)
                left = left[~near]
    return found


def _bucket_links(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links of each bucket; rows come sorted by bucket, and a bucket may span batches."""
    held: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pd.DataFrame:
        buckets, fps = rows
        starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
        sizes = np.diff(np.append(starts, len(buckets)))
        found = []
        for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
            found += connecting_links(fps[start:start + size].view(np.uint64), distance)
        small = np.repeat(sizes <= SMALL_BUCKET, sizes)
        buckets, fps = buckets[small], fps[small].view(np.uint64)
        for lag in range(1, min(SMALL_BUCKET, len(fps))):
            same = buckets[lag:] == buckets[:-lag]
            if not same.any():
                break
            a, b = fps[:-lag][same], fps[lag:][same]
            near = np.bitwise_count(a ^ b) <= distance
            found.append((a[near], b[near]))
        src, dst = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.uint64) for i in (0, 1))
        return pd.DataFrame({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    for batch in batches:
        rows = np.stack((batch["bucket"].to_numpy(np.int64), batch["fp"].to_numpy(np.int64)))
        last = np.searchsorted(rows[0], rows[0][-1]) if len(batch) else 0
        if last:
            yield links(np.concatenate([*held, rows[:, :last]], axis=1))
            held = []
        held.append(rows[:, last:])
    if held:
        yield links(np.concatenate(held, axis=1))


def fingerprint_links(distinct: DataFrame, count: int, distance: int, chunk: int = CHUNK) -> DataFrame:
    """(src, dst) links that connect the `count` distinct fingerprints fp within `distance` bits."""
    masks = block_masks(count, distance)
    keys = distinct.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for i, m in enumerate(masks)])).alias("bucket"))
    full = keys.groupBy("bucket").count().filter(F.col("count") > chunk)
    parts = full.select("bucket", F.ceil(F.col("count") / chunk).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.xxhash64("bucket", F.least(part, other), F.greatest(part, other)))
    # a full bucket has over `chunk` of the count * len(masks) keys, which bounds their number
    dealt = (keys.join(broadcast_if(parts, count * len(masks) // chunk), "bucket", "left")
             .select("fp", F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(cells)
                                     ).alias("bucket")))
    return (dealt.repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(lambda batches: _bucket_links(batches, distance), "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of `docs` (doc_id, text).

    component_id is the smallest doc_id among all documents reachable over links of at most
    `distance` differing bits, the document itself included. fingerprint has 16 hexadecimal
    digits. A null text counts as empty; texts without words have fingerprint 0 and are linked
    like any other. A null doc_id is never a component's smallest unless all its ids are null.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("smallest")))
    count = distinct.count()
    leaders = component_leaders(materialize(fingerprint_links(distinct.select("fp"), count, distance)))
    named = (distinct.join(leaders.select(F.col("id").alias("fp"), "leader"), "fp", "left")
             .select("fp", "smallest", F.coalesce("leader", "fp").alias("leader")))
    least = named.groupBy("leader").agg(F.min("smallest").alias("component_id"))
    return (prints.join(named.join(least, "leader").select("fp", "component_id"), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
