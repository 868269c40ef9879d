"""Tokenizer alignment against an alignment of whole texts, token by token."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelframe.llm.perfect_hash import PerfectHash
from reelframe.llm.token_alignment import Alignment, byte_level_tokens, piece_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def test_perfect_hash_numbers_its_keys_and_refuses_others():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 5000)).astype(np.uint64)
    table = PerfectHash(keys)
    assert sorted(table.lookup(keys)) == list(range(len(keys))) and (table.keys[table.lookup(keys)] == keys).all()
    with pytest.raises(KeyError):
        table.lookup(np.array([12345], np.uint64))
    assert len(PerfectHash(np.zeros(0, np.uint64)).lookup(np.zeros(0, np.uint64))) == 0


def aligned_whole(text, first, second, a_bytes, b_bytes):
    """Groups of ids of one text, or none where a tokenizer changes its bytes."""
    a, b, exact = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text), (" " + text).encode()
    if not text or b"".join(a_bytes[i] for i in a) != exact or b"".join(b_bytes[i] for i in b) != exact:
        return []
    groups, i, j, a_end, b_end, start = [], 0, 0, 0, 0, (0, 0)
    while i < len(a) or j < len(b):
        if a_end <= b_end:
            a_end, i = a_end + len(a_bytes[a[i]]), i + 1
        else:
            b_end, j = b_end + len(b_bytes[b[j]]), j + 1
        if a_end == b_end:
            groups.append((a[start[0]:i], b[start[1]:j]))
            start = i, j
    return groups


@pytest.mark.skipif(not os.path.exists(FIRST), reason="TOKENIZER_DIR holds no tokenizers")
def test_alignment_equals_a_token_by_token_one(spark):
    rng = random.Random(5)
    parts = [*"abThe  \n\t.,;!'sé漢🙂\0\r  01▁", " the", " of", "<|endoftext|>", "</s>", "<0x41>", " ", " ", " ", " river", "tion"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    texts += [None, "", "same text", "same text", "long words in a row " * 5000, " ", "\n", "▁"]
    rows = [(2**60 + i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, "x")]

    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    with open(FIRST, encoding="utf-8") as f:
        a_bytes, b_bytes = byte_level_tokens(f.read()), piece_tokens(second)
    groups = {i: aligned_whole(t or "", first, second, a_bytes, b_bytes) for i, t, *_ in rows}
    counts = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    best = {b: max(n for (_, x), n in counts.items() if x == b) for _, b in counts}
    want = []
    for i, g in groups.items():
        links = [(a[-1], b[-1]) for a, b in g]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        want.append((i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
                     sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                     sha256(text.encode()).hexdigest() if g else ""))

    alignment = Alignment(spark, FIRST, SECOND)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, counts string")
    assert sorted(map(tuple, alignment.measured(docs.repartition(3)).collect()), key=str) == sorted(want, key=str)
    assert alignment.measured(docs.limit(0)).count() == 0
