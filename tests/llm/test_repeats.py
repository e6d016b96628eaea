import hashlib
from collections import Counter

from tests.llm.rows import ODD, documents, prose
from tillcast.llm import repeats


def plain(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def check(spark, texts, length):
    got = {r.doc_id: tuple(r)[1:] for r in repeats.without_repeats(documents(spark, texts), length).collect()}
    for k, expected in enumerate(plain(texts, length)):
        assert got[k] == expected, (k, got[k], expected)


def test_against_counting_all_windows(spark):
    passage, other = prose(1, 150), prose(2, 90)
    texts = [t for t in ODD if len(t or "") < 1000] + [None, "y" * 399, "y" * 401, "ab" * 300, "é" * 250]
    texts += [prose(k, 60) + passage[k:900 - 7 * k] + prose(k + 50, 40) for k in range(12)]
    texts += [other, other, other + "!", passage[:401], passage[1:401], passage[:399], other[:420] + passage[300:720] + other[:420]]
    check(spark, texts, 400)


def test_edits_close_to_each_other(spark):
    base = prose(9, 400)
    texts = [base] + [base[:at] + "#" + base[at + 1:] for at in range(100, 1900, 150)]
    check(spark, texts, 400)


def test_long_texts_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 700)
    text = prose(4, 500)
    found = list(repeats.cells_of(text.encode(), 400))
    starts = sorted(p for at, low, high in found for p in range(at - high, at - low + 1))
    assert starts == list(range(len(text) - 399))


def test_empty_table(spark):
    assert repeats.without_repeats(documents(spark, [])).count() == 0
