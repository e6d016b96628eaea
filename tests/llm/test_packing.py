import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD, documents, prose
from tillcast.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_every_token_has_its_place(spark):
    texts = ODD + [prose(k, 1 + k * k % 900) for k in range(60)] + ["it's 3\u00a0000 \u2028\n\n  caf\u00e9's <|endoftext|>", "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n<|endoftext"]
    whole = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    capacity = 500
    got = packing.packed(documents(spark, texts), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), capacity, keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for k, text in enumerate(texts):
        own = sorted(by_doc[k], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [sum(x.length for x in own[:n]) for n in range(len(own))]
        assert all(r.length == capacity for r in own[1:])
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:n]) for n in range(len(own))]
        assert sum(r.length for r in own) <= capacity
    assert len(by_sequence) <= math.ceil(sum(r.length for r in got) / capacity) + 1


def test_plan_is_best_fit_decreasing():
    pick = np.random.default_rng(3)
    for capacity in (7, 50):
        counts = {int(n): int(pick.integers(1, 40)) for n in pick.integers(1, capacity + 1, capacity)}
        left = []
        for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            fits = [k for k, room in enumerate(left) if room >= length]
            if not fits:
                left.append(capacity)
                fits = [len(left) - 1]
            left[min(fits, key=lambda k: left[k])] -= length
        plan = packing.best_fit(counts, capacity)
        used = {}
        for length, low, high, each, first, offset in plan:
            for n in range(high - low):
                used.setdefault(first + n // each, []).append((offset + n % each * length, length))
        assert sum(h - lo for _, lo, h, *_ in plan) == sum(counts.values())
        assert sorted(capacity - sum(n for _, n in own) for own in used.values()) == sorted(left)


def test_empty_table(spark):
    assert packing.packed(documents(spark, []), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0


def test_very_long_runs_of_white_space():
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    encode, usual = packing.encoder(ranks), packing.tokenizer(ranks)
    text = "a  b" + " " * 120_000 + "c\n\n <|endoftext|> d" + "\n" * 100_001
    assert encode(text) == usual.encode(text, allowed_special="all")
    longest = encode("a" + " " * 1_000_000 + "b")
    assert usual.decode(longest) == "a" + " " * 1_000_000 + "b"
