import os
import random
from collections import defaultdict

import numpy as np
import pytest

from corpus import with_repeats_and_null_ids
from trellis.llm.packing import TextEncoder, best_fit_decreasing, pack_documents

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def check_layout(pieces, window):
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
    return len(sequences)


def test_pieces_restore_every_document(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # made up for the test: texts that spell out a token of the vocabulary
    spelt = [(10**6, "one <|endoftext|> two<|endoftext|>\n<|endoftext", "en", "s", 0), (10**6 + 1, "<|endoftext|>", "en", "s", 0)]
    docs = docs.unionByName(spark.createDataFrame(spelt, docs.schema))
    pieces = pack_documents(docs, window=256).collect()
    sequences = check_layout(pieces, 256)
    parts = defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append(p)
    total = 0
    for doc_id, text in docs.select("doc_id", "text").collect():
        whole = b"".join(p.ids for p in sorted(parts[doc_id], key=lambda p: p.start))
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(whole, "<u4").tolist() == expected
        assert {p.doc_tokens for p in parts[doc_id]} == {len(expected)}
        total += len(expected)
    assert total / (256 * sequences) > 0.9


def test_very_long_runs_of_blanks():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    encoder = TextEncoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (f"a{' ' * 2_000_000}b", "\n" * 2_000_000, f"{' ' * 99_999}b c"):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_small_blocks_repeats_and_null_ids(docs, no_docs):
    many = with_repeats_and_null_ids(docs)
    pieces = pack_documents(many, window=64, block_tokens=500).collect()
    check_layout(pieces, 64)
    assert sum(p.start == 0 for p in pieces) == many.count()
    assert pack_documents(no_docs).count() == 0


def test_tightest_window_is_chosen():
    rng = random.Random(4)
    for window in (1, 7, 64, 100):
        lengths = [rng.randint(1, window) for _ in range(300)]
        placed, opened = best_fit_decreasing(lengths, window)
        room = []
        expected = [None] * len(lengths)
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            fits = [r for r in room if r >= lengths[i]]
            if fits:
                room.remove(min(fits))
            expected[i] = window - (min(fits) if fits else window)
            room.append((min(fits) if fits else window) - lengths[i])
        assert [offset for _, offset in placed] == expected
        assert opened == len(room)
