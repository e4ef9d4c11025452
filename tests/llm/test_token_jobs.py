"""Token counts and packed tokens against the tokenizer library, on the odd tables and made-up texts."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from quillmap.llm.packing import pack, plan_packing, token_pieces
from quillmap.llm.token_counts import count_tokens
from quillmap.llm.tokens import tokenizer_file
from tests.llm.conftest import ODD_TEXTS

TEXTS = [*ODD_TEXTS, "a  b", " a", "a\n\n b\t c ", "don't we'll <|endoftext|>x <|endoftext|> y", "\xa0x\x85 y\x1c z", "ﬁ Σας İ é ́x", "a'S it'S"]


def test_counts_equal_the_library(spark, documents):
    path = tokenizer_file("byte_bpe_50k.json")
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("doc_id", "text")
    table = table.unionByName(documents([(-i, t) for i, t in enumerate(TEXTS, 1)]))
    library = Tokenizer.from_file(path)
    want = Counter()
    for row in table.collect():
        text = row.text or ""
        want[row.doc_id, len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)] += 1
    assert Counter(tuple(r) for r in count_tokens(table, path).collect()) == want
    assert count_tokens(documents([]), path).count() == 0


def test_pieces_rebuild_the_tokens_and_fill_sequences(spark, documents):
    path = tokenizer_file("word_bpe_49k.json")
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("doc_id", "text")
    table = table.unionByName(documents([(-i, t) for i, t in enumerate(TEXTS, 1)])).persist()
    rows = pack(token_pieces(table, path, capacity=256), capacity=256).collect()
    library, found, places = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        assert 0 < r.length <= 256 and len(r.ids) == 4 * r.length and r.start == 256 * r.piece
        found[r.doc_id].append((r.piece, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    for row in table.collect():
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 0]
        assert zlib.crc32(b"".join(i for _, i in sorted(found[row.doc_id]))) == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    assert len(places) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_plans_use_every_piece_once():
    rng = np.random.default_rng(10)
    for most in (3, 40, 2000):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 60), rng.integers(1, most, 60), strict=True)}
        used: Counter[int] = Counter()
        for times, lengths in plan_packing(counts, 100):
            assert sum(lengths) <= 100
            for length in lengths:
                used[length] += times
        assert used == counts


def test_exact_fit_behind_many_longer_pieces():
    odd = dict.fromkeys(range(601, 681, 2), 1)  # none of them completes 1000 to 2048
    assert (1, (1000, 400, 350, 298)) in plan_packing({1000: 1, 400: 1, 350: 1, 298: 1, **odd}, 2048)
