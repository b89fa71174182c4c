"""Packing of tokenised documents into training windows of fixed length, best fit decreasing.

Every document becomes its token ids plus one separating id. Whole windows are cut off a
document first; what remains of it is shorter than a window. Remainders are placed from the
longest to the shortest, each into the open window with the least room that still holds it,
found in a segment tree indexed by remaining room. Every task packs the documents of its own
partition in blocks of bounded size, so nothing is shuffled and a lost task is simply rerun.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")

# How the byte-level vocabulary splits a text before merging: contractions, runs of letters,
# of digits and of other signs, each with one blank before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Remainders are packed once a block holds this many tokens: 32 MB of ids in memory.
BLOCK_TOKENS = 8_000_000


# The fast encoder's stack overflows on much longer runs of white space than this.
LONG_BLANK = re.compile(r"\s{100000}")


class TextEncoder:
    """Token ids by the byte-level vocabulary whose merge ranks `ranks_file` lists.

    Strings that are one token wherever they stand in a text are the added tokens of the JSON
    tokenizer of the same name beside it; without that file there are none. That slower tokenizer also
    encodes the texts with very long runs of white space, which need the file.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special, self.json_file = {}, os.path.splitext(ranks_file)[0] + ".json"
        if os.path.exists(self.json_file):
            with open(self.json_file, encoding="utf-8") as tokenizer:
                special = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if LONG_BLANK.search(text):
            return np.array(Tokenizer.from_file(self.json_file).encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


class OpenWindows:
    """Open windows by remaining room: a segment tree over the rooms 0 .. `window`."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """(room, window) of an open window with the least room of at least `size`, now removed."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what lies further right hangs off an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[tuple[int, int]], int]:
    """(window number, offset) for each length, and how many windows are used."""
    opened, free, placed = 0, OpenWindows(window), [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, number = free.take_tightest(lengths[i]) or (window, opened)
        opened = max(opened, number + 1)
        placed[i] = number, window - room
        if room > lengths[i]:
            free.add(room - lengths[i], number)
    return placed, opened


def _pieces(batches: Iterator[pd.DataFrame], ranks_file: str, window: int, end_id: int,
            block_tokens: int) -> Iterator[pd.DataFrame]:
    encoder = TextEncoder(ranks_file)
    sequence = TaskContext.get().partitionId() << 33
    columns = [part.split()[0] for part in PIECES.split(", ")]
    rest, held = [], 0

    def packed():
        nonlocal sequence
        placed, opened = best_fit_decreasing([piece[2] for piece in rest], window)
        out = [piece + (sequence + number, offset) for piece, (number, offset) in zip(rest, placed)]
        sequence += opened
        rest.clear()
        for i in range(0, len(out), 10_000):
            yield pd.DataFrame(out[i:i + 10_000], columns=columns)

    for batch in batches:
        whole = []
        for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
            doc_id = None if pd.isna(doc_id) else int(doc_id)
            ids = np.append(encoder.encode(text or ""), end_id).astype("<u4")
            cut = len(ids) - len(ids) % window
            for start in range(0, cut, window):
                whole.append((doc_id, start, window, ids[start:start + window].tobytes(), len(ids), sequence, 0))
                sequence += 1
            if cut < len(ids):
                rest.append((doc_id, cut, len(ids) - cut, ids[cut:].tobytes(), len(ids)))
                held += len(ids) - cut
            if len(whole) >= 10_000:
                yield pd.DataFrame(whole, columns=columns)
                whole = []
            if held >= block_tokens:
                yield from packed()
                held = 0
        if whole:
            yield pd.DataFrame(whole, columns=columns)
    yield from packed()


def pack_documents(docs: DataFrame, ranks_file: str | None = None, window: int = 1024, end_id: int = 0,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document: where it starts in the document and where it lies.

    `docs` needs doc_id and text; other columns are ignored. `ids` holds the piece's token ids
    as little-endian unsigned 32-bit integers, `doc_tokens` counts the whole document with its
    `end_id`. Sequences hold at most `window` tokens and are filled from offset 0 without
    gaps. A null or empty text is a document of `end_id` alone; a repeated row or id is packed
    again for each row; an empty table gives no rows. `ranks_file` must be readable on every
    executor; by default it is byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInPandas(lambda batches: _pieces(batches, ranks_file, window, end_id, block_tokens), PIECES))
