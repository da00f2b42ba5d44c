import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.helpers import documents
from tradewind.llm.packing import TextEncoder, pack_documents, plan_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_tokenizers():
    with open(VOCABULARY, encoding="utf-8") as f:
        definition = f.read()
    parts = [" ", "  ", "\n", "\t", "\r\n", "a", "it's", "'s", "É", "漢字", "😀", " ", " ", "\u0085", "\x1c", "12", "!?", "<|endoftext|>", "\x00"]
    rng = random.Random(5)
    texts = ["", " ", "a ", " a"] + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    encode = TextEncoder(definition)
    assert encode.ranked is not None
    assert [encode(text) for text in texts] == [x.ids for x in whole]


def test_plan_uses_every_piece_once_and_fills_sequences():
    rng = np.random.default_rng(3)
    for size in (1, 30, 5000):
        lengths = rng.integers(1, 101, size)
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
        used = defaultdict(int)
        plan = plan_sequences(counts, 100)
        for group, times in plan:
            assert sum(group) <= 100
            for x in group:
                used[x] += times
        assert used == counts
    assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 100 + 1
    assert plan_sequences({}, 10) == []


def test_pieces_cover_documents_and_sequences_have_no_gap(spark):
    rows = [(i, None if i == 0 else "" if i == 1 else "Some words of text, été. " * (i * 7 % 90), "s") for i in range(300)]
    docs = documents(spark, rows + [rows[5]], "1 as length").selectExpr("*", "2 as task", "3 as tokens")
    got = pack_documents(docs, VOCABULARY, capacity=128).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces = defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        assert zlib.crc32(np.frombuffer(r.tokens, "<u2").astype("<u4")) == r.ids_crc32
    for i, text, _ in rows:
        if i == 5:
            assert len(pieces[i]) % 2 == 0
            continue
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.tokens, "<u2") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 128 for r in own[1:])
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 128 + 1
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
